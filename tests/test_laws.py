"""Laws of the load over the delivered tables: partitions, keys, idempotence, resume."""

from pyspark.sql import functions as F

from telcoforge.plans.analytics import missing_bill_months
from telcoforge.plans.etl import run_etl
from telcoforge.plans.warehouse import FACT_COLUMNS, Warehouse
from telcoforge.sources.contracts import CONTRACTS, FACT_FEEDS
from telcoforge.sources.versions import VersionedTables


def test_accepted_and_rejected_partition_each_delivery(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    for feed in CONTRACTS:
        c = wh.classified(feed)
        per = c.groupBy("import_batch_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNull()).alias("a"),
            F.count_if(F.col("reason").isNotNull()).alias("r"))
        assert per.where(F.col("n") != F.col("a") + F.col("r")).count() == 0


def test_one_fact_row_per_feed_key_and_one_customer_row(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    for feed in FACT_FEEDS:
        fact = wh.fact(feed)
        assert fact.columns == [*FACT_COLUMNS[feed], "package_id", "region_name"]
        keys = list(CONTRACTS[feed].key)
        assert fact.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    dim = wh.dim_customer()
    assert dim.count() == dim.select("customer_id").distinct().count()


def test_etl_twice_changes_nothing(spark, data_dir, tmp_path):
    out = str(tmp_path / "wh")
    first = sorted(run_etl(spark, f"{data_dir}/sf0.001", out).collect())
    snapshot = {t: sorted(VersionedTables(spark, out).read(t).collect()) for t in ("dim_customer", "fact_billing", "fact_usage")}
    second = sorted(run_etl(spark, f"{data_dir}/sf0.001", out).collect())
    assert first == second
    for t, rows in snapshot.items():
        assert sorted(VersionedTables(spark, out).read(t).collect()) == rows
    assert VersionedTables(spark, out).number == 1 and VersionedTables(spark, out).read("kpi_revenue").count() > 0
    by_feed = {r["feed"]: r for r in first}
    assert by_feed["usage"]["rows_total"] == by_feed["usage"]["rows_accepted"] + by_feed["usage"]["rows_rejected"]


def test_jobs_read_the_written_warehouse_alike(spark, data_dir, tmp_path):
    from telcoforge.plans.kpis import revenue_block

    out = str(tmp_path / "wh")
    run_etl(spark, f"{data_dir}/sf0.001", out)
    live = Warehouse(spark, f"{data_dir}/sf0.001")
    written = Warehouse.from_etl(spark, out)
    assert sorted(revenue_block(live.fact("billing")).collect()) == sorted(revenue_block(written.fact("billing")).collect())
    assert sorted(live.dim_customer().collect()) == sorted(written.dim_customer().collect())


def test_quarantine_and_accepted_partition_the_input(spark, data_dir):
    from telcoforge.plans.monitoring import quarantine_rejected_rows
    from telcoforge.sources.feeds import read_table

    base = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, base)
    rejected = {r["feed"]: r["count"] for r in quarantine_rejected_rows(spark, base).groupBy("feed").count().collect()}
    for feed, contract in CONTRACTS.items():
        total = read_table(spark, base, contract.table).count()
        assert wh.accepted(feed).count() + rejected.get(feed, 0) == total, feed


def test_bills_are_not_sent_to_every_task(spark, data_dir):
    plan = missing_bill_months(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert [line.split("Join")[0].split()[-1] for line in plan.splitlines() if "LeftAnti" in line] == ["SortMerge"]
