"""Surrogate keys are unique, follow the deliveries, and last."""

import duckdb

import frames
from feed_rows import crm, delivery, usage, write_feeds
from telcoforge.plans.star_schema import STAR_SCHEMA_MEMBERS_SQL, star_schema_keys
from telcoforge.plans.warehouse import Warehouse, with_customers
from telcoforge.sources.contracts import CONTRACTS


def test_members_match_reference_sql_and_keys_follow_deliveries(spark, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for c in CONTRACTS.values():
        con.execute(f"create view {c.table} as select * from read_parquet('{data_dir}/sf0.01/{c.table}.parquet')")
    got, want = star_schema_keys(spark, f"{data_dir}/sf0.01").toPandas(), con.execute(STAR_SCHEMA_MEMBERS_SQL).fetchdf()
    plain = got.drop(columns="surrogate_key")
    assert frames.same(plain, want), frames.diff(plain, want)
    for _, rows in got.groupby("dimension"):
        assert sorted(rows.surrogate_key) == list(range(1, len(rows) + 1))
        assert rows.sort_values("surrogate_key").first_loaded.is_monotonic_increasing


def test_keys_last_when_members_come(spark, tmp_path):
    # Made-up customers; the second delivery brings one whose id sorts first.
    first = [("customer", delivery(1, "2024-01-01T00:00:00"), crm(n, "active")) for n in (5, 6, 7)]
    more = [("customer", delivery(2, "2024-02-01T00:00:00"), crm(n, "active")) for n in (1, 5)]
    root, found = str(tmp_path / "star"), []
    for name, rows in (("a", first), ("b", first + more), ("c", first + more)):
        result = star_schema_keys(spark, write_feeds(spark, tmp_path / name, rows), root).collect()
        found.append({(r.dimension, r.natural_key, r.province): r.surrogate_key for r in result})
    assert len(found[0]) == 5 and found[0].items() < found[1].items() and found[1] == found[2]
    assert found[1]["customer", "CUST-00000001", None] == 4


def test_customer_keys_are_joined_without_another_shuffle(spark, tmp_path):
    rows = [("customer", delivery(1, "2025-01-01"), crm(1, "active")), ("usage", delivery(1, "2025-02-01"), usage(1, "2025-01-01", 5.0))]
    fact = Warehouse(spark, write_feeds(spark, tmp_path / "feeds", rows)).fact("usage")
    keys = spark.createDataFrame([("CUST-00000001", 7)], "customer_id string, customer_key bigint")
    keyed = with_customers(fact, "usage", keys)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "usage_date" in line for line in plan.splitlines()) == 1
    assert [(r.customer_key, r.data_usage_mb) for r in keyed.collect()] == [(7, 5.0)]
