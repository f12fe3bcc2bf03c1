"""Loads keep what was delivered: one poor file, a repaired delivery, a table that can't be read."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feed_rows import crm, delivery, usage, write_feeds
from telcoforge.operators.validation import accepted_frame, classify_frame
from telcoforge.plans.etl import run_etl
from telcoforge.plans.warehouse import Warehouse
from telcoforge.sources.contracts import CONTRACTS
from telcoforge.sources.feeds import read_if_present, read_table
from telcoforge.sources.versions import VersionedTables

# Made-up bills.
BILLS = (
    "customer_id string, billing_month date, monthly_fee double, discount_amount double, payment_status string, overdue_days int, "
    "package_price double, payment_method string, source_filename string, import_batch_id string, imported_at timestamp"
)


def bill(n, fee=20.0, batch="etl_1"):
    return (f"CUST-{n:08d}", dt.date(2025, 1, 1), fee, 1.0, "paid", 0, 20.0, "card", f"{batch}.csv", batch, dt.datetime(2025, 2, 1))


def test_a_file_without_a_required_column_leaves_the_others_alone(spark, tmp_path):
    path = str(tmp_path / "bills.parquet")
    spark.createDataFrame([bill(n, batch="etl_2") for n in range(5)], BILLS).drop("payment_status").coalesce(1).write.parquet(path)
    spark.createDataFrame([bill(n) for n in range(5, 12)], BILLS).coalesce(1).write.mode("append").parquet(path)
    contract = CONTRACTS["billing"]
    raw = read_table(spark, str(tmp_path), "bills")
    assert accepted_frame(raw, contract).count() == 7
    classified = classify_frame(raw, contract).groupBy("import_batch_id").agg(F.count("reason").alias("rejected")).collect()
    assert {r.import_batch_id: r.rejected for r in classified} == {"etl_1": 0, "etl_2": 5}


def test_quarantine_of_a_repaired_delivery_goes(spark, tmp_path):
    out, loads = str(tmp_path / "warehouse"), {"poor": -5.0, "repaired": 20.0}
    rejected = []
    for name, fee in loads.items():
        spark.createDataFrame([bill(1, fee), bill(2)], BILLS).withColumn("customer_id", F.when(F.lit(fee > 0), F.col("customer_id"))
            .otherwise(F.when(F.col("monthly_fee") > 0, F.col("customer_id")))).write.parquet(str(tmp_path / name / "bills.parquet"))
        run_etl(spark, str(tmp_path / name), out)
        rejected.append(VersionedTables(spark, out).read("quarantine_billing").count())
    assert rejected == [1, 0]


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made-up file that is no table")
    with pytest.raises(Exception) as error:
        read_if_present(spark, str(tmp_path / "broken")).count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_the_warehouse_has_one_file_for_each_delivery(spark, tmp_path):
    for part in range(4):
        bills = [bill(5 * part + n, batch=f"etl_{n}") for n in range(5)]
        spark.createDataFrame(bills, BILLS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "bills.parquet"))
    run_etl(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for table in ("_classified", "bronze"):
        files = [p for p in (tmp_path / "out").rglob("*.parquet") if p.is_file() and f"/{table}/billing/" in str(p)]
        assert len(files) == 5


def test_a_fact_is_shuffled_once(spark, tmp_path):
    rows = [("customer", delivery(1, "2025-01-01"), crm(n, "active")) for n in range(3)]
    rows += [("usage", delivery(d, f"2025-02-0{d}"), usage(n, f"2025-01-{day:02d}", float(d))) for d in (1, 2) for n in range(4) for day in range(1, 20)]
    base = write_feeds(spark, tmp_path / "feeds", rows)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with many customers
    try:
        fact = Warehouse(spark, base).fact("usage")
        facts = fact._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.customer_id[-1], r.usage_date.day, r.data_usage_mb) for r in fact.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [line.count("usage_date") for line in facts.splitlines() if "Exchange" in line].count(1) == 1
    assert got == [(str(n), day, 2.0) for n in range(3) for day in range(1, 20)]  # the fourth customer is unknown
