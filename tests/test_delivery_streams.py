"""Streams under the delivery rule end alike however the deliveries reach them."""

import datetime as dt

import pytest

from feed_rows import delivery, usage
from telcoforge.sources.contracts import CONTRACTS
from telcoforge.sources.versions import VersionedTables
from telcoforge.streaming.deliveries import closed_windows, shares, start_enriched_usage, start_usage_shares
from telcoforge.streaming.usage import daily_backfill, day_windows, dedup_backfill, first_arrivals, spells, spells_backfill

SCHEMA = ", ".join(f"{c} {t}" for c, t in CONTRACTS["usage"].columns) + ", source_filename string, import_batch_id string, imported_at timestamp"
# Made-up deliveries. With two days of delay, the third has a late row and one just in time.
D = [delivery(n, f"2024-05-{n:02d}T03:00:00") for n in range(1, 5)]
FILES = [
    [(*usage(1, "2024-04-20", 1.0), *D[0]), (*usage(2, "2024-04-25", 2.0), *D[0])],
    [(*usage(1, "2024-04-28", 3.0), *D[1]), (*usage(2, "2024-04-25", 4.0), *D[1])],
    [(*usage(1, "2024-04-25", 5.0), *D[2]), (*usage(1, "2024-04-26", 6.0), *D[2]), (*usage(1, "2024-04-26", 60.0), *D[2])],
    [(*usage(2, "2024-05-01", 7.0), *D[3]), (*usage(2, "2024-04-20", 8.0), *D[3])],
    [(*usage(3, "2024-04-29", 9.0), *D[1])],  # the rest of the second delivery, which makes the third later still
]


def add_file(spark, folder, number):
    spark.createDataFrame(FILES[number], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/usage_daily.parquet")


def accepted(spark, numbers):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(*r, n, i) for n in numbers for i, r in enumerate(FILES[n])], SCHEMA + ", _src_file int, _src_row int")
    return rows.where(F.col("data_usage_mb") != 60.0)  # a second row of the key in its delivery


@pytest.mark.parametrize("triggers", [[[0, 1, 2, 3, 4]], [[0], [1], [2], [3], [4]], [[0, 3], [2], [1, 4]]])
def test_results_follow_the_deliveries_not_the_triggers(spark, tmp_path, triggers):
    for files in triggers:
        for number in files:
            add_file(spark, tmp_path, number)
        start_usage_shares(spark, str(tmp_path), str(tmp_path / "out"), 2).awaitTermination()  # each time restarted from its checkpoint
    tables = VersionedTables(spark, str(tmp_path / "out" / "shares"))
    rows = accepted(spark, range(5))
    for result, want in (
        (first_arrivals(shares(tables, "in_time")), dedup_backfill(rows, 2)),
        (day_windows(shares(tables, "day_totals")), daily_backfill(rows, 2)),
        (spells(shares(tables, "in_time")), spells_backfill(rows, 2)),
    ):
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))
    closed = closed_windows(tables, day_windows(shares(tables, "day_totals")), 2).collect()
    assert {r.window_start.date() for r in closed} == {dt.date(2024, 4, 20), dt.date(2024, 4, 25), dt.date(2024, 4, 28)}


def test_a_new_package_shows_in_the_next_trigger(spark, tmp_path):
    package = {"now": "old"}

    def customers():
        return spark.createDataFrame([("CUST-00000001", "East", package["now"])], "customer_id string, region_name string, package_id string")

    for number, name in ((0, "old"), (1, "new")):
        package["now"] = name
        add_file(spark, tmp_path, number)
        start_enriched_usage(spark, str(tmp_path), str(tmp_path / "out"), customers).awaitTermination()
    rows = shares(VersionedTables(spark, str(tmp_path / "out" / "enriched")), "enriched_usage").collect()
    assert {(r.customer_id[-1], r.import_batch_id, r.package_id) for r in rows} == {
        ("1", "etl_1", "old"), ("2", "etl_1", None), ("1", "etl_2", "new"), ("2", "etl_2", None)}
