"""Histories, paths, margins and user-supplied rules on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

import feed_rows
from telcoforge.operators.validation import classify_deliveries, classify_typed, delivery_sizes
from telcoforge.plans.analytics import ending_paths
from telcoforge.plans.history import customer_monthly_history, versions
from telcoforge.plans.margins import margins
from telcoforge.plans.quality_rules import failures
from telcoforge.plans.warehouse import Warehouse
from telcoforge.sources.contracts import CONTRACTS
from telcoforge.streaming.usage import start_feed_ingest

CRM = "customer_id string, imported_at timestamp, import_batch_id string, city string, province string, contract_type string, package_id string, status string"


def crm(customer, month, status, city="Wuhan"):
    return (customer, dt.datetime(2025, month, 1), f"b{month}", city, "Hubei", "prepaid", "P1", status)


def test_values_that_return_start_a_new_version(spark):
    rows = [crm("a", 1, "active"), crm("a", 2, "active"), crm("a", 3, "churned"), crm("a", 5, "active", None), crm("b", 4, "active", "")]
    got = versions(spark.createDataFrame(rows, CRM)).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.valid_from.month, r.valid_to and r.valid_to.month, r.snapshots, r.changed) for r in got] == [
        ("a", 1, 3, 2, []), ("a", 3, 5, 1, ["status"]), ("a", 5, None, 1, ["city", "status"]), ("b", 4, None, 1, [])]
    assert got[-1].city is None


def test_every_ending_of_a_sequence_is_a_path(spark):
    day = dt.date(2025, 1, 1)
    events = [("a", day, "x"), ("a", day, "x"), ("a", day + dt.timedelta(1), "y"), ("b", day, "y"), ("b", day, "x"), ("c", day, "x")]
    got = {r.path: (r.length, r.customers, r.share) for r in ending_paths(spark.createDataFrame(events, "customer_id string, d date, event string")).collect()}
    assert got == {"y": (1, 2, 2 / 3), "x > y": (2, 2, 2 / 3), "x": (1, 1, 1 / 3)}


def test_each_level_adds_up_to_the_total(spark):
    month = dt.date(2025, 1, 1)
    bills = spark.createDataFrame([("a", month, "P", "N", 10.0), ("b", month, None, "N", 30.0)],
                                  "customer_id string, billing_month date, package_id string, region_name string, net_revenue double")
    costs = spark.createDataFrame(
        [("a", month, "roaming", 4.0, "P", "N"), ("c", dt.date(2025, 1, 9), "retention_offer", 6.0, "P", None)],
        "customer_id string, cost_month date, cost_type string, cost_amount double, package_id string, region_name string")
    rows = margins(bills, costs).collect()
    total = next(r for r in rows if r.level == "total")
    assert (total.customers, total.revenue, total.direct_cost, total.offer_cost, total.gross_margin) == (2, 40.0, 10.0, 6.0, 0.75)
    for level in ("package", "region", "package_region"):
        own = [r for r in rows if r.level == level]
        assert (sum(r.revenue for r in own), sum(r.direct_cost for r in own)) == (40.0, 10.0)
    assert next(r for r in rows if r.level == "region" and r.region_name is None).gross_margin is None


def test_a_rule_that_cannot_be_evaluated_leaves_the_others(spark):
    rows = spark.createDataFrame([("d1", 1), ("d1", -1), ("d1", None), ("d2", None)], "import_batch_id string, n int")
    got = failures(rows, "usage", [("positive", "n > 0"), ("typo", "m > 0"), ("number", "n + 1"), ("broken", "n >")]).collect()
    assert {(r.rule, r.import_batch_id): tuple(r)[3:] for r in got} == {
        ("positive", "d1"): (3, 1, 1, 0.5), ("positive", "d2"): (1, 0, 1, None),
        **{(name, None): (None,) * 4 for name in ("typo", "number", "broken")}}


def test_monthly_history_keeps_the_sums_and_has_no_gaps(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = customer_monthly_history(spark, base, "2030-12-31").cache()
    sums = got.agg(F.sum("data_usage_mb"), F.sum("tickets"), F.sum("touches")).first()
    wh = Warehouse(spark, base)
    want = (wh.fact("usage").agg(F.sum("data_usage_mb")).first()[0], wh.fact("service").agg(F.sum("ticket_count")).first()[0], wh.fact("campaign").count())
    assert abs(sums[0] - want[0]) < 1e-3 and tuple(sums)[1:] == want[1:]
    gaps = got.groupBy("customer_id").agg((F.months_between(F.max("month"), F.min("month")) + 1 - F.count("*")).alias("gap")).where("gap <> 0")
    assert gaps.isEmpty()


def test_months_without_facts_are_filled_without_reading_the_facts_again(spark, tmp_path):
    rows = [("customer", feed_rows.delivery(1, "2025-01-01"), feed_rows.crm(n, "active")) for n in (1, 2)]
    days = [(1, "2025-02-03", 5.0), (1, "2025-02-04", 6.0), (1, "2025-05-01", 7.0), (2, "2024-12-31", 8.0)]
    rows += [("usage", feed_rows.delivery(2, "2025-05-02"), feed_rows.usage(*day)) for day in days]
    history = customer_monthly_history(spark, feed_rows.write_feeds(spark, tmp_path / "feeds", rows))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert sum("Scan parquet" in line and "usage_date" in line for line in plan.splitlines()) == 1
    got = sorted((r.customer_id[-1], str(r.month), r.data_usage_mb, r.tickets, r.payment_status) for r in history.collect())
    used = [("1", "2025-02-01", 11.0), ("1", "2025-03-01", 0.0), ("1", "2025-04-01", 0.0), ("1", "2025-05-01", 7.0), ("2", "2024-12-01", 8.0)]
    assert got == [(*row, 0, None) for row in used]


def test_a_delivery_in_several_files_and_triggers_is_kept_whole(spark, tmp_path):
    schema = ("customer_id string, usage_date date, voice_minutes double, sms_count int, data_usage_mb double, roaming_usage_mb double, "
              "peak_usage_mb double, international_minutes double, source_filename string, import_batch_id string, imported_at timestamp")
    rows = [(f"C{n}", dt.date(2025, 1, 1), 1.0, 1, float(n), 0.0, 0.0, 0.0, "u.csv", "b1", dt.datetime(2025, 1, 2)) for n in range(12)]
    path, out = str(tmp_path / "usage_daily.parquet"), str(tmp_path / "out")
    for part in (rows[:7], rows[5:], [(None, *rows[0][1:])]):  # two rows come twice
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
    start_feed_ingest(spark, str(tmp_path), "usage", out, max_files_per_trigger=1).awaitTermination()
    assert sorted(r.customer_id for r in spark.read.parquet(f"{out}/bronze/usage").collect()) == sorted(r[0] for r in rows)
    assert spark.read.parquet(f"{out}/quarantine/usage").count() == 3


def test_a_delivery_is_written_by_one_task(spark, tmp_path):
    usage = ("customer_id string, usage_date date, voice_minutes double, sms_count int, data_usage_mb double, roaming_usage_mb double, "
             "peak_usage_mb double, international_minutes double, source_filename string, import_batch_id string, imported_at timestamp")
    for part in range(4):
        rows = [(f"C{part}{n}", dt.date(2025, 1, 1), 1.0, 1, float(n), 0.0, 0.0, 0.0, "u.csv", f"b{n % 5}", dt.datetime(2025, 1, 2)) for n in range(20)]
        spark.createDataFrame(rows, usage).coalesce(1).write.mode("append").parquet(str(tmp_path / "usage_daily.parquet"))
    start_feed_ingest(spark, str(tmp_path), "usage", str(tmp_path / "out")).awaitTermination()
    for table in ("landed", "bronze"):
        assert len(list((tmp_path / "out" / table / "usage").rglob("*.parquet"))) == 5


def test_a_delivery_that_comes_at_once_is_shuffled_once(spark):
    schema = ", ".join(f"{c} {t}" for c, t in CONTRACTS["usage"].columns) + (
        ", source_filename string, import_batch_id string, imported_at timestamp, _src_file string, _src_row bigint")
    # Made-up rows: every key twice in the large delivery, and rows without a customer.
    rows = [(None if n % 10 == 9 else f"C{n // 2}", dt.date(2025, 1, 1), 1.0, 1, 1.0, 0.0, 0.0, 0.0, "u.csv", batch, dt.datetime(2025, 1, 2), "f", n)
            for batch, size in (("large", 60), ("small", 8)) for n in range(size)]
    typed = spark.createDataFrame(rows, schema)
    want = sorted(map(str, classify_typed(typed, CONTRACTS["usage"]).collect()))
    for task_rows in (20, 1000):
        dealt = classify_deliveries(typed, CONTRACTS["usage"], delivery_sizes(typed), task_rows)
        assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(map(str, dealt.collect())) == want
