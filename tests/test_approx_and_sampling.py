"""Stated error bounds of the approximate jobs, and the reproducible sample."""

from pyspark.sql import functions as F

from telcoforge.plans.approx import daily_active, usage_quantiles
from telcoforge.plans.warehouse import Warehouse


def test_daily_active_within_bound(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    rows = wh.accepted("usage")
    exact = {r["usage_date"]: r["n"] for r in rows.groupBy("usage_date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in daily_active(rows).collect():
        n = exact[r["usage_date"]]
        assert (r["active_customers"] == n) if n < 100 else abs(r["active_customers"] - n) <= 0.05 * n


def test_usage_quantiles_rank_bound(spark, data_dir):
    fact = Warehouse(spark, f"{data_dir}/sf0.01").fact("usage")
    values = {}
    for r in fact.where(F.col("data_usage_mb").isNotNull()).select(F.trunc("usage_date", "month").alias("m"), "data_usage_mb").collect():
        values.setdefault(r["m"], []).append(r["data_usage_mb"])
    for r in usage_quantiles(fact).collect():
        vs = sorted(values[r["month"]])
        n = len(vs)
        assert r["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            # one rank of slack: with a handful of values (a month holding two dirty
            # rows) no input value may lie within 0.01 n of p n at all
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)
