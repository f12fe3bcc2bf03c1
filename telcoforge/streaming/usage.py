"""Usage streams: incremental ingest, enrichment, deduplication, event-time
windows, activity spells, inactivity and volume alerts.

Live jobs (``start_*``) are Structured Streaming queries with checkpoints:

* per-delivery logic (validation, keep-first dedup inside a delivery, upsert
  of the latest CRM row) runs in ``foreachBatch`` and writes with dynamic
  partition overwrite keyed by delivery, so a replayed micro-batch rewrites
  exactly what it wrote before: restarts never lose or double rows;
* event-time logic uses ``withWatermark`` on 00:00 UTC of the usage date:
  ``dropDuplicatesWithinWatermark`` for dedup, ``window`` for tumbling and
  sliding totals, ``session_window`` for activity spells.

Spark filters late rows with the previous trigger's watermark and treats a
row on the watermark as late. ``streaming.deliveries`` has the streams whose
watermark follows the deliveries instead. The backfills below compute a
stream's final result in batch under either rule (``lag=1, inclusive=True``
for Spark's), which is how the live jobs are tested. Windows still open when a
live stream stops are only in the backfill.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcoforge.functions.columns import day_start
from telcoforge.operators.validation import accepted_columns, classify_deliveries, classify_typed, delivery_sizes
from telcoforge.plans.monitoring import load_report, quarantine
from telcoforge.plans.warehouse import Warehouse
from telcoforge.session import run_dir
from telcoforge.sources.contracts import CONTRACTS, LINEAGE_COLUMNS, FeedContract
from telcoforge.streaming.source import event_time, feed_stream

USAGE = CONTRACTS["usage"]
CUSTOMER = CONTRACTS["customer"]
DEFAULT_DELAY_DAYS = 3
DEFAULT_GAP_DAYS = 3
DEFAULT_IDLE_DAYS = 30
DAY = 86_400


# ---- live jobs ------------------------------------------------------------------------------------------

def _write_deliveries(df: DataFrame, path: str) -> None:
    """Replace the deliveries present in ``df`` (dynamic partition overwrite). Each should lie in few tasks: every task writes a file for each of its own."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("import_batch_id").parquet(path)


def start_feed_ingest(spark: SparkSession, base_dir: str, feed: str, out_dir: str, checkpoint: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      then: Callable[[DataFrame], None] | None = None):
    """Ingest a feed incrementally into bronze, quarantine and the load report.

    A delivery may arrive as several files over several triggers. Each trigger classifies
    its rows and adds them to the landed ones, under its own number so that a repeated
    trigger replaces them. Bronze, quarantine and report of the deliveries that it touched
    are built anew from their landed rows; only those with rows of other triggers are
    classified again. ``then`` gets the accepted rows of these deliveries, with their
    stored order, at the end of each trigger; a repeated trigger calls it again.
    """
    contract = CONTRACTS[feed]
    sdf = feed_stream(spark, base_dir, contract, max_files_per_trigger).select(
        "*", F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row")
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        landing = f"{out_dir}/landed/{feed}"
        sizes = delivery_sizes(batch)
        new = classify_deliveries(typed_columns(batch, contract), contract, sizes)
        (new.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("import_batch_id", "_epoch").parquet(landing))
        landed = spark.read.schema(T.StructType([*new.schema.fields, T.StructField("_epoch", T.LongType())])).parquet(landing)
        # The filters on deliveries leave out the folders of all others.
        landed = landed.where(F.col("import_batch_id").isin(list(sizes)))
        pieces = [r[0] for r in landed.where(F.col("_epoch") != epoch).select("import_batch_id").distinct().collect()]
        classified = landed.drop("_epoch")
        if pieces:
            again = classified.where(F.col("import_batch_id").isin(pieces)).drop("reason")
            again = classify_deliveries(again, contract, delivery_sizes(again))
            classified = classified.where(~F.col("import_batch_id").isin(pieces)).unionByName(again)
        accepted = classified.where(F.col("reason").isNull())
        _write_deliveries(accepted.select(*accepted_columns(contract)), f"{out_dir}/bronze/{feed}")
        _write_deliveries(quarantine(classified, feed), f"{out_dir}/quarantine/{feed}")
        # Small, but with a folder for each delivery: all cores write them.
        report = load_report(classified, feed).repartition(spark.sparkContext.defaultParallelism, "import_batch_id")
        _write_deliveries(report, f"{out_dir}/load_report/{feed}")
        if then is not None:
            then(accepted.select(*accepted_columns(contract, keep_order=True)))

    writer = sdf.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint or f"{out_dir}/_checkpoints/ingest_{feed}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def typed_columns(batch: DataFrame, contract: FeedContract) -> DataFrame:
    """A micro-batch whose stored order was captured at the source, projected on the contract."""
    return batch.select(
        *[(F.col(c).try_cast(t) if c in batch.columns else F.lit(None).cast(t)).alias(c) for c, t in contract.columns],
        *[F.col(c) for c in LINEAGE_COLUMNS], "_src_file", "_src_row",
    )


def start_customer_state(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str | None = None):
    """Upsert the latest accepted CRM row of every customer into a state table.

    Epoch ``e`` merges its deliveries into the state written by the previous
    epoch and writes ``state/epoch=e``; a replayed epoch rewrites the same
    folder, so a restart yields the same final state.
    """
    sdf = feed_stream(spark, base_dir, CUSTOMER).select(
        "*", F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row")
    )
    jvm = spark.sparkContext._jvm

    def previous_state(epoch: int):
        root = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/state")
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                e = int(name.split("=")[1])
                if e < epoch:
                    done.append(e)
        return max(done) if done else None

    def per_batch(batch: DataFrame, epoch: int) -> None:
        classified = classify_typed(typed_columns(batch, CUSTOMER), CUSTOMER)
        latest = state_rows(classified.where(F.col("reason").isNull()))
        prev = previous_state(epoch)
        if prev is not None:
            old = spark.read.parquet(f"{out_dir}/state/epoch={prev}")
            latest = state_rows(old.unionByName(latest))
        latest.write.mode("overwrite").parquet(f"{out_dir}/state/epoch={epoch}")

    return sdf.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint or f"{out_dir}/_checkpoints/customer_state"
    ).trigger(availableNow=True).start()


STATE_COLUMNS = ["customer_id", "gender", "age", "city", "province", "join_date", "contract_type", "package_id",
                 "status", "import_batch_id", "imported_at"]


def state_rows(rows: DataFrame) -> DataFrame:
    """Latest row per customer by delivery time (then batch id)."""
    cols = [c for c in STATE_COLUMNS if c != "customer_id"]
    packed = F.max_by(F.struct(*cols), F.struct("imported_at", "import_batch_id"))
    return rows.groupBy("customer_id").agg(packed.alias("_r")).select(
        "customer_id", *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def start_watermarked(sdf: DataFrame, kind: str, out_path: str, checkpoint: str, delay_days: int = DEFAULT_DELAY_DAYS,
                      gap_days: int = DEFAULT_GAP_DAYS):
    """Event-time jobs over a stream of accepted usage rows.

    kind: ``dedup`` (first arrival per customer-day), ``daily`` (tumbling
    one-day totals), ``sliding`` (seven-day totals sliding by a day) or
    ``spells`` (session windows with a ``gap_days`` gap).
    """
    s = sdf.withColumn("event_time", event_time("usage_date")).withWatermark("event_time", f"{delay_days} days")
    if kind == "dedup":
        out = s.dropDuplicatesWithinWatermark(["customer_id", "usage_date"]).drop("event_time")
        mode = "append"
    elif kind == "daily":
        out = s.groupBy(F.window("event_time", "1 day")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("data_usage_mb").alias("total_data_mb"),
            F.sum("voice_minutes").alias("total_voice_min"),
        ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                 "rows", "total_data_mb", "total_voice_min")
        mode = "append"
    elif kind == "sliding":
        out = s.groupBy(F.window("event_time", "7 days", "1 day")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("data_usage_mb").alias("total_data_mb"),
        ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                 "rows", "total_data_mb")
        mode = "append"
    elif kind == "spells":
        out = s.groupBy("customer_id", F.session_window("event_time", f"{gap_days} days")).agg(
            F.min("usage_date").alias("spell_start"), F.max("usage_date").alias("spell_end"),
            # distinct aggregates are not available on streams; a spell's day set
            # is bounded by its length in days
            F.size(F.collect_set("usage_date")).cast("int").alias("active_days"), F.count(F.lit(1)).alias("rows"),
        ).drop("session_window")
        mode = "append"
    else:
        raise ValueError(kind)
    return out.writeStream.outputMode(mode).format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_inactivity_alerts(sdf: DataFrame, out_path: str, checkpoint: str, idle_days: int = DEFAULT_IDLE_DAYS,
                            delay_days: int = DEFAULT_DELAY_DAYS):
    """Per-customer state with an event-time timeout: an alert when a customer
    has no usage for more than ``idle_days`` after a usage day.

    The state is the customer's last usage date. A later usage date more than
    ``idle_days`` after it raises the alert at once; otherwise a timer at the
    end of the idle period fires when the watermark passes it. The state per
    customer is one date, so it stays small whatever the volume.
    """
    idle = dt.timedelta(days=idle_days)

    def step(key, batches, state):
        customer = key[0]
        if state.hasTimedOut:
            (last,) = state.get
            state.remove()
            yield pd.DataFrame({"customer_id": [customer], "last_usage_date": [last], "alert_date": [last + idle]})
            return
        last = state.get[0] if state.exists else None
        days = sorted({d for b in batches for d in b["usage_date"] if d is not None})
        out = []
        for d in days:
            if last is not None and d > last and d - last > idle:
                out.append((customer, last, last + idle))
            if last is None or d > last:
                last = d
        state.update((last,))
        fire = dt.datetime.combine(last + idle + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
        state.setTimeoutTimestamp(int(fire.timestamp() * 1000))
        yield pd.DataFrame(out, columns=["customer_id", "last_usage_date", "alert_date"])

    s = sdf.select("customer_id", "usage_date", event_time("usage_date").alias("event_time")).withWatermark(
        "event_time", f"{delay_days} days")
    alerts = s.groupBy("customer_id").applyInPandasWithState(
        step, "customer_id string, last_usage_date date, alert_date date", "last_date date", "append", "EventTimeTimeout"
    )
    return alerts.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _latest_epoch(spark: SparkSession, root: str, before: int) -> int | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            e = int(name.split("=")[1])
            if e < before:
                done.append(e)
    return max(done) if done else None


def start_usage_alerts(spark: SparkSession, sdf: DataFrame, out_dir: str, checkpoint: str,
                       baseline_days: int = 28, min_days: int = 7, z_limit: float = 2.0):
    """Volume alerts as deliveries arrive.

    Each micro-batch adds its rows to a table of daily totals (one row per
    calendar day, versioned by epoch), then re-scores the days it touched and
    the days whose four-week baseline contains them, replacing their alerts
    (partitioned by day). Re-running an epoch rewrites the same folders, so the
    alert table always equals the batch rule on everything seen so far.
    """
    totals_root = f"{out_dir}/daily_totals"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        day = batch.groupBy("usage_date").agg(
            F.sum("data_usage_mb").alias("_sum"), F.count("data_usage_mb").alias("_n"))
        prev = _latest_epoch(spark, totals_root, epoch)
        if prev is not None:
            day = spark.read.parquet(f"{totals_root}/epoch={prev}").unionByName(day)
        merged = day.groupBy("usage_date").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        merged.write.mode("overwrite").parquet(f"{totals_root}/epoch={epoch}")
        merged = spark.read.parquet(f"{totals_root}/epoch={epoch}")
        touched = batch.select("usage_date").distinct().select(
            F.explode(F.sequence("usage_date", F.date_add("usage_date", baseline_days))).alias("usage_date")).distinct()
        daily = merged.where(F.col("_n") > 0).select("usage_date", F.col("_sum").alias("data_usage_mb"))
        alerts = volume_alerts(daily, baseline_days, min_days, z_limit).join(touched, "usage_date", "left_semi")
        # days re-scored without an alert must lose an earlier one: write an empty marker row set per day
        scored = touched.join(daily.select("usage_date"), "usage_date", "left_semi")
        out = scored.join(alerts, "usage_date", "left")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("usage_date")
         .parquet(f"{out_dir}/alerts"))

    return sdf.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


def read_usage_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current alerts written by ``start_usage_alerts``."""
    return spark.read.parquet(f"{out_dir}/alerts").where(F.col("z_score").isNotNull()).select(
        "usage_date", "total_data_mb", "baseline_mean", "baseline_std", "z_score", "severity")


# ---- backfills: final state of each stream over the delivery history ------------------------------------------

def delivery_watermarks(accepted: DataFrame, delay_days: int, lag: int = 0) -> DataFrame:
    """Per delivery, the watermark in force when it arrives (null for the first).

    ``lag=0`` is the delivery rule: the greatest usage date of all earlier
    deliveries minus the delay. Spark's micro-batch engine filters late rows
    with the watermark of the previous trigger, which is ``lag=1``.
    """
    return watermarks_of(delivery_days(accepted), delay_days, lag)


def delivery_days(accepted: DataFrame) -> DataFrame:
    """Per delivery, when it arrived and its greatest usage date."""
    return accepted.groupBy("import_batch_id").agg(F.max("imported_at").alias("_at"), F.max("usage_date").alias("_max_date"))


def watermarks_of(per: DataFrame, delay_days: int, lag: int = 0) -> DataFrame:
    """``delivery_watermarks`` from what ``delivery_days`` gives."""
    # one row per delivery: a few hundred rows a year
    w = Window.orderBy("_at", "import_batch_id").rowsBetween(Window.unboundedPreceding, -1 - lag)
    return per.select("import_batch_id", F.date_sub(F.max("_max_date").over(w), delay_days).alias("_watermark"))


def on_time(accepted: DataFrame, delay_days: int, lag: int = 0, inclusive: bool = False) -> DataFrame:
    """Accepted rows that are not late when their delivery arrives.

    A row is late when dated before the watermark (or on it, ``inclusive``,
    which is how Spark's stateful operators compare).
    """
    wm = delivery_watermarks(accepted, delay_days, lag)
    rows = accepted.join(F.broadcast(wm), "import_batch_id", "left")
    keep = F.col("usage_date") > F.col("_watermark") if inclusive else F.col("usage_date") >= F.col("_watermark")
    return rows.where(F.col("_watermark").isNull() | keep).drop("_watermark")


def dedup_backfill(accepted: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS, **rule) -> DataFrame:
    return first_arrivals(on_time(accepted, delay_days, **rule))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The row of each customer-day that arrived first."""
    values = ["voice_minutes", "sms_count", "data_usage_mb", "roaming_usage_mb", "peak_usage_mb",
              "international_minutes", "import_batch_id"]
    first = F.min_by(F.struct(*values), F.struct("imported_at", "import_batch_id", "_src_file", "_src_row"))
    return rows.groupBy("customer_id", "usage_date").agg(first.alias("_r")).select(
        "customer_id", "usage_date", *[F.col(f"_r.{c}").alias(c) for c in values]
    )


def daily_backfill(accepted: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS, **rule) -> DataFrame:
    return day_windows(day_totals(on_time(accepted, delay_days, **rule)))


def day_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("data_usage_mb").alias("total_data_mb"), F.sum("voice_minutes").alias("total_voice_min"))


def day_windows(totals: DataFrame) -> DataFrame:
    """One window for each day, from any number of partial totals of a day."""
    g = totals.groupBy("usage_date").agg(*[F.sum(c).alias(c) for c in ("rows", "total_data_mb", "total_voice_min")])
    start = day_start(F.col("usage_date"))
    return g.select(start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                    "rows", "total_data_mb", "total_voice_min")


def sliding_backfill(accepted: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS, size_days: int = 7, **rule) -> DataFrame:
    return sliding_windows(day_totals(on_time(accepted, delay_days, **rule)), size_days)


def sliding_windows(totals: DataFrame, size_days: int = 7) -> DataFrame:
    """Windows of ``size_days`` days that slide by one, from partial totals of days."""
    # pre-aggregated per day, then each day is counted in the windows that contain it
    spread = totals.select(F.col("rows").alias("_n"), F.col("total_data_mb").alias("_mb"), F.explode(F.sequence(F.date_sub("usage_date", size_days - 1), F.col("usage_date"))).alias("_start"))
    g = spread.groupBy("_start").agg(F.sum("_n").alias("rows"), F.sum("_mb").alias("total_data_mb"))
    start = day_start(F.col("_start"))
    return g.select(start.alias("window_start"), (start + F.expr(f"INTERVAL {size_days} DAYS")).alias("window_end"),
                    F.col("rows").cast("bigint"), "total_data_mb")


def spells_backfill(accepted: DataFrame, delay_days: int = DEFAULT_DELAY_DAYS, gap_days: int = DEFAULT_GAP_DAYS, **rule) -> DataFrame:
    return spells(on_time(accepted, delay_days, **rule), gap_days)


def spells(rows: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Each customer's runs of usage days without a gap of ``gap_days`` days or more."""
    days = rows.groupBy("customer_id", "usage_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("usage_date")
    starts = F.coalesce(F.datediff("usage_date", F.lag("usage_date").over(w)) >= gap_days, F.lit(True))
    s = days.withColumn("_spell", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return s.groupBy("customer_id", "_spell").agg(
        F.min("usage_date").alias("spell_start"), F.max("usage_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("active_days"), F.sum("_n").cast("bigint").alias("rows"),
    ).drop("_spell")


def inactivity_alerts(accepted: DataFrame, idle_days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    days = accepted.select("customer_id", "usage_date").distinct()
    end = accepted.agg(F.max("usage_date").alias("_end"))
    w = Window.partitionBy("customer_id").orderBy("usage_date")
    d = days.withColumn("_next", F.lead("usage_date").over(w)).crossJoin(F.broadcast(end))
    alert = F.when(F.col("_next").isNotNull(), F.datediff("_next", "usage_date") > idle_days).otherwise(
        F.datediff("_end", "usage_date") > idle_days)
    return d.where(alert).select("customer_id", F.col("usage_date").alias("last_usage_date"),
                                 F.date_add("usage_date", idle_days).alias("alert_date"))


def volume_alerts(accepted: DataFrame, baseline_days: int = 28, min_days: int = 7, z_limit: float = 2.0) -> DataFrame:
    daily = accepted.groupBy("usage_date").agg(F.sum("data_usage_mb").alias("total_data_mb")).where(
        F.col("total_data_mb").isNotNull())
    # one row per calendar day: a global window over a few thousand rows
    w = Window.orderBy(F.unix_date("usage_date")).rangeBetween(-baseline_days, -1)
    s = daily.select(
        "usage_date", "total_data_mb", F.count("total_data_mb").over(w).alias("_n"),
        F.avg("total_data_mb").over(w).alias("baseline_mean"), F.stddev_pop("total_data_mb").over(w).alias("baseline_std"),
    ).where((F.col("_n") >= min_days) & (F.col("baseline_std") != 0))
    s = s.withColumn("z_score", (F.col("total_data_mb") - F.col("baseline_mean")) / F.col("baseline_std"))
    return s.where(F.abs("z_score") >= z_limit).select(
        "usage_date", "total_data_mb", "baseline_mean", "baseline_std", "z_score",
        F.when(F.abs("z_score") >= 3, "HIGH").otherwise("MEDIUM").alias("severity"),
    )


# ---- query entry points -----------------------------------------------------------------------------------------

def _accepted_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).accepted("usage", keep_order=True)


def stream_usage_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the incremental usage ingest (checkpointed, exactly-once) and return bronze."""
    out = out_dir or run_dir(spark, "stream_usage_ingest")
    q = start_feed_ingest(spark, base_dir, "usage", out)
    q.awaitTermination()
    cols = [*USAGE.names, *LINEAGE_COLUMNS]
    return spark.read.parquet(f"{out}/bronze/usage").select(*cols)


def stream_customer_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the CRM state stream (upsert per micro-batch) and return the final state."""
    out = out_dir or run_dir(spark, "stream_customer_state")
    q = start_customer_state(spark, base_dir, out)
    q.awaitTermination()
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/state")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = [int(st.getPath().getName().split("=")[1]) for st in fs.listStatus(root) if st.getPath().getName().startswith("epoch=")]
    return spark.read.parquet(f"{out}/state/epoch={max(epochs)}").select(*[c for c in STATE_COLUMNS if c != "imported_at"])


def stream_inactivity_alerts(spark: SparkSession, base_dir: str, idle_days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """An alert when a customer has no usage for more than ``idle_days`` after a usage day."""
    return inactivity_alerts(_accepted_usage(spark, base_dir), idle_days)


def stream_usage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose total data usage deviates strongly from the preceding four weeks."""
    return volume_alerts(_accepted_usage(spark, base_dir))


# ---- reference SQL (DuckDB) of the final stream results ------------------------------------------------

def _accepted_usage_sql() -> str:
    from telcoforge.sources.contract_sql import accepted_sql

    return f"select * from {accepted_sql('usage')} a"


def _ontime_sql(delay_days: int = DEFAULT_DELAY_DAYS) -> str:
    from telcoforge.sources.contract_sql import accepted_sql

    return f"""(select a.* from {accepted_sql("usage")} a join (
       select import_batch_id, max(max(usage_date)) over (order by max(imported_at), import_batch_id
              rows between unbounded preceding and 1 preceding) - {delay_days} as wm
       from {accepted_sql("usage")} x group by import_batch_id) w on a.import_batch_id = w.import_batch_id
     where w.wm is null or a.usage_date >= w.wm)"""


STREAM_DEDUP_USAGE_SQL = f"""
select customer_id, usage_date, voice_minutes, sms_count, data_usage_mb, roaming_usage_mb, peak_usage_mb,
       international_minutes, import_batch_id
from (select *, row_number() over (partition by customer_id, usage_date order by imported_at, import_batch_id, _pos) as rn
      from {_ontime_sql()} t) r where rn = 1
"""

STREAM_DAILY_USAGE_WINDOWS_SQL = f"""
select cast(usage_date as timestamp) as window_start, cast(usage_date as timestamp) + interval 1 day as window_end,
       count(*) as rows, sum(data_usage_mb) as total_data_mb, sum(voice_minutes) as total_voice_min
from {_ontime_sql()} t group by usage_date
"""

STREAM_SLIDING_USAGE_SQL = f"""
with d as (select usage_date, count(*) as n, sum(data_usage_mb) as mb from {_ontime_sql()} t group by usage_date)
select cast(s as timestamp) as window_start, cast(s as timestamp) + interval 7 day as window_end,
       sum(n) as rows, sum(mb) as total_data_mb
from (select n, mb, unnest(generate_series(usage_date - 6, usage_date, interval 1 day))::date as s from d) x
group by s
"""

STREAM_ACTIVITY_SPELLS_SQL = f"""
with d as (select customer_id, usage_date, count(*) as n from {_ontime_sql()} t group by all),
l as (select *, lag(usage_date) over (partition by customer_id order by usage_date) as prev from d),
g as (select *, sum(case when prev is null or usage_date - prev >= 3 then 1 else 0 end)
                over (partition by customer_id order by usage_date) as spell from l)
select customer_id, min(usage_date) as spell_start, max(usage_date) as spell_end, cast(count(*) as int) as active_days,
       sum(n) as rows
from g group by customer_id, spell
"""

STREAM_INACTIVITY_ALERTS_SQL = f"""
with a as (select distinct customer_id, usage_date from ({_accepted_usage_sql()}) x),
e as (select max(usage_date) as e from ({_accepted_usage_sql()}) y),
n as (select customer_id, usage_date, lead(usage_date) over (partition by customer_id order by usage_date) as nx from a)
select customer_id, usage_date as last_usage_date, usage_date + 30 as alert_date
from n, e where (nx is not null and nx - usage_date > 30) or (nx is null and e.e - usage_date > 30)
"""

STREAM_USAGE_ALERTS_SQL = f"""
with d as (select usage_date, sum(data_usage_mb) as t from ({_accepted_usage_sql()}) x group by usage_date having sum(data_usage_mb) is not null),
b as (select d.usage_date, d.t, count(p.t) as n, avg(p.t) as m, stddev_pop(p.t) as s
      from d left join d p on p.usage_date between d.usage_date - 28 and d.usage_date - 1 group by d.usage_date, d.t)
select usage_date, t as total_data_mb, m as baseline_mean, s as baseline_std, (t - m) / s as z_score,
       case when abs((t - m) / s) >= 3 then 'HIGH' else 'MEDIUM' end as severity
from b where n >= 7 and s <> 0 and abs((t - m) / s) >= 2
"""


def _stream_refs():
    from telcoforge.plans.warehouse import DIM_CUSTOMER_SQL, INGEST_USAGE_FEED_SQL
    from telcoforge.sources.contract_sql import accepted_sql

    return DIM_CUSTOMER_SQL, INGEST_USAGE_FEED_SQL, accepted_sql("customer")


_DIMC, _INGEST_USAGE, _ACC_CUSTOMER = _stream_refs()

STREAM_USAGE_INGEST_SQL = _INGEST_USAGE

STREAM_ENRICHED_USAGE_SQL = f"""
select u.customer_id, u.usage_date, u.data_usage_mb, u.import_batch_id, d.region_name, d.package_id
from ({_accepted_usage_sql()}) u left join ({_DIMC}) d on u.customer_id = d.customer_id
"""

STREAM_CUSTOMER_STATE_SQL = f"""
select customer_id, gender, age, city, province, join_date, contract_type, package_id, status, import_batch_id
from (select *, row_number() over (partition by customer_id order by imported_at desc, import_batch_id desc) as rn
      from {_ACC_CUSTOMER} a) r where rn = 1
"""
