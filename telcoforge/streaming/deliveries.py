"""Usage streams under the delivery rule: what is late depends on the deliveries before, not on when triggers run.

Before a delivery the watermark is the greatest usage date of all earlier deliveries minus the
allowed delay; rows dated before it are late. Spark's own watermark moves with its triggers, so
these streams keep each delivery's greatest date as state and apply the rule themselves.

Every delivery has a share in the results: its rows that were in time, and their totals by day. A
trigger replaces the shares of the deliveries that it brought or whose watermark it moved, all at
once, so a stopped, repeated or reordered trigger ends in the same state. Results merge the shares.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.plans.daily_load import loaded_rows
from telcoforge.plans.warehouse import Warehouse
from telcoforge.session import run_dir
from telcoforge.sources.versions import PART, TABLE, Change, VersionedTables
from telcoforge.streaming.usage import (
    DEFAULT_DELAY_DAYS,
    DEFAULT_GAP_DAYS,
    day_windows,
    delivery_days,
    first_arrivals,
    sliding_windows,
    spells,
    start_feed_ingest,
    watermarks_of,
)


def _put(change: Change, table: str, rows: DataFrame) -> None:
    """Add rows under the number of the version that the change will make."""
    load = change.base.number + 1
    change.write(rows.withColumns({"load": F.lit(load), TABLE: F.lit(table), PART: F.lit(f"load-{load}")}), [table], append=True, rebalance=False)


def start_usage_shares(spark: SparkSession, base_dir: str, out_dir: str, delay_days: int = DEFAULT_DELAY_DAYS, **options):
    """Ingest the usage feed (see ``start_feed_ingest``) and keep what was in time in the tables under ``out_dir/shares``.

    ``deliveries`` has each delivery's watermark, ``in_time`` its rows that weren't
    late, ``day_totals`` their number and sums by usage date; read the latter two with
    ``shares``.
    """

    def update(accepted: DataFrame) -> None:
        tables = VersionedTables(spark, f"{out_dir}/shares")
        change, load, held = tables.change(), tables.number + 1, tables.read("deliveries")
        known = delivery_days(accepted).withColumns({"_before": F.lit(None).cast("date"), "load": F.lit(None).cast("int")})
        if held is not None:
            earlier = held.withColumnRenamed("_watermark", "_before").select(*known.columns)
            known = known.unionByName(earlier.join(known, "import_batch_id", "left_anti"))
        # New deliveries, and earlier ones whose watermark moves because one before them came late or in pieces.
        stays = F.col("load").isNotNull() & F.col("_watermark").eqNullSafe(F.col("_before"))
        known = known.join(watermarks_of(known, delay_days), "import_batch_id").withColumn("load", F.when(stays, F.col("load")).otherwise(load))
        change.write_table("deliveries", known.withColumn("feed", F.lit("usage")).drop("_before").coalesce(1))
        changed = change.read("deliveries").where(F.col("load") == load).select("import_batch_id", "_watermark")
        if held is not None:
            moved = changed.join(accepted.select("import_batch_id").distinct(), "import_batch_id", "left_anti")
            if not moved.isEmpty():
                bronze = spark.read.parquet(f"{out_dir}/bronze/usage").join(moved, "import_batch_id", "left_semi")
                # One row a key and delivery is left in bronze, so the order inside a delivery no longer matters.
                rest = {c: F.lit(None).cast(accepted.schema[c].dataType) for c in accepted.columns if c not in bronze.columns}
                accepted = accepted.unionByName(bronze.withColumns(rest))
        # One row for each delivery.
        rows = accepted.join(F.broadcast(changed), "import_batch_id")
        rows = rows.where(F.col("_watermark").isNull() | (F.col("usage_date") >= F.col("_watermark"))).drop("_watermark")
        _put(change, "in_time", rows)
        totals = rows.groupBy("import_batch_id", "usage_date").agg(
            F.count("*").alias("rows"), F.sum("data_usage_mb").alias("total_data_mb"), F.sum("voice_minutes").alias("total_voice_min"))
        _put(change, "day_totals", totals)
        change.publish()

    return start_feed_ingest(spark, base_dir, "usage", out_dir, then=update, **options)


def start_enriched_usage(spark: SparkSession, base_dir: str, out_dir: str, customers: Callable[[], DataFrame], **options):
    """Ingest the usage feed and add each customer's region and package as they are when the trigger runs.

    ``customers`` gives the current dimension and is called for each trigger. Rows of
    unknown customers stay, with nulls. The result is the table ``enriched_usage``
    under ``out_dir/enriched``.
    """

    def update(accepted: DataFrame) -> None:
        change = VersionedTables(spark, f"{out_dir}/enriched").change()
        held = change.read("deliveries")
        new = accepted.select(F.lit("usage").alias("feed"), "import_batch_id", F.lit(change.base.number + 1).alias("load")).distinct()
        if held is not None:
            new = new.unionByName(held.join(new, "import_batch_id", "left_anti"))
        change.write_table("deliveries", new.coalesce(1))
        rows = accepted.select("customer_id", "usage_date", "data_usage_mb", "import_batch_id").join(
            customers().select("customer_id", "region_name", "package_id"), "customer_id", "left")
        _put(change, "enriched_usage", rows)
        change.publish()

    return start_feed_ingest(spark, base_dir, "usage", out_dir, then=update, **options)


def shares(tables: VersionedTables, table: str) -> DataFrame:
    """The rows of a table that count, without those that a later trigger has replaced."""
    return loaded_rows(tables, table, "usage").drop("load")


def closed_windows(tables: VersionedTables, windows: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    """The windows that no further delivery can change: they end on or before the watermark of the next one."""
    next_watermark = tables.read("deliveries").agg(F.date_sub(F.max("_max_date"), delay_days).alias("_next"))
    return windows.crossJoin(F.broadcast(next_watermark)).where(F.to_date("window_end") <= F.col("_next")).drop("_next")


def _run(spark: SparkSession, base_dir: str, delay_days: int, out_dir: str | None) -> VersionedTables:
    """Run the stream over all deliveries that have arrived, and return its tables."""
    out = out_dir or run_dir(spark, "usage_shares")
    start_usage_shares(spark, base_dir, out, delay_days).awaitTermination()
    return VersionedTables(spark, f"{out}/shares")


def stream_dedup_usage(spark: SparkSession, base_dir: str, delay_days: int = DEFAULT_DELAY_DAYS, out_dir: str | None = None) -> DataFrame:
    """First arrival of each customer-day among rows that are not late."""
    return first_arrivals(shares(_run(spark, base_dir, delay_days, out_dir), "in_time"))


def stream_daily_usage_windows(spark: SparkSession, base_dir: str, delay_days: int = DEFAULT_DELAY_DAYS, out_dir: str | None = None) -> DataFrame:
    """Rows, data and voice per one-day event-time window, late rows ignored."""
    return day_windows(shares(_run(spark, base_dir, delay_days, out_dir), "day_totals"))


def stream_sliding_usage(spark: SparkSession, base_dir: str, delay_days: int = DEFAULT_DELAY_DAYS, out_dir: str | None = None) -> DataFrame:
    """Seven-day data usage totals sliding by one day, late rows ignored."""
    return sliding_windows(shares(_run(spark, base_dir, delay_days, out_dir), "day_totals"))


def stream_activity_spells(spark: SparkSession, base_dir: str, delay_days: int = DEFAULT_DELAY_DAYS, gap_days: int = DEFAULT_GAP_DAYS,
                           out_dir: str | None = None) -> DataFrame:
    """Each customer's runs of usage days, late rows ignored."""
    return spells(shares(_run(spark, base_dir, delay_days, out_dir), "in_time"), gap_days)


def stream_enriched_usage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted usage rows with the customer's region and package (null when unknown)."""
    out = out_dir or run_dir(spark, "enriched_usage")
    start_enriched_usage(spark, base_dir, out, lambda: Warehouse(spark, base_dir).dim_customer()).awaitTermination()
    rows = shares(VersionedTables(spark, f"{out}/enriched"), "enriched_usage")
    return rows.select("customer_id", "usage_date", "data_usage_mb", "import_batch_id", "region_name", "package_id")
