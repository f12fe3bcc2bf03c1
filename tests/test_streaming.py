"""The live watermark streams against their backfills, on deliveries made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from telcoforge.streaming.usage import dedup_backfill, daily_backfill, spells_backfill, start_watermarked

# Spark filters late rows with the previous trigger's watermark, a row on it counting as late
SPARK_RULE = {"lag": 1, "inclusive": True}

SCHEMA = ("customer_id string, usage_date date, voice_minutes double, sms_count int, data_usage_mb double, "
          "roaming_usage_mb double, peak_usage_mb double, international_minutes double, source_filename string, "
          "import_batch_id string, imported_at timestamp")


def deliveries():
    """Nine daily deliveries; one arrives with a row dated far ahead and later rows become late."""
    out = []
    for k in range(9):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=k)
        at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2), tzinfo=dt.timezone.utc)
        rows = [(f"C{c}", day, 1.0, 1, 10.0 * (c + 1), 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k}", at) for c in range(3) if (c + k) % 4]
        rows.append(("C9", day - dt.timedelta(days=2), 2.0, 0, 5.0, 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k}", at))  # arrives late
        if k == 5:
            rows.append(("C1", day + dt.timedelta(days=3), 1.0, 1, 99.0, 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k}", at))
        out.append(rows)
    return out


def land(spark, root):
    """Write each delivery as its own file, modification times in delivery order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, rows in enumerate(deliveries()):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/d{k:03d}")
    for k in range(len(deliveries())):
        d = jvm.org.apache.hadoop.fs.Path(f"{root}/landing/d{k:03d}")
        fs = d.getFileSystem(conf)
        for st in fs.listStatus(d):
            fs.setTimes(st.getPath(), 1_700_000_000_000 + k * 10_000, -1)
    files = []
    for k in range(len(deliveries())):
        files += [f"{root}/landing/d{k:03d}/{f}" for f in os.listdir(f"{root}/landing/d{k:03d}") if f.endswith(".parquet")]
    return files


def history(spark, root):
    rows = spark.read.parquet(f"{root}/landing/d*")
    return rows.select("*", F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row"))


def run(spark, root, kind):
    sdf = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
           .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(f"{root}/landing"))
    q = start_watermarked(sdf, kind, f"{root}/out_{kind}", f"{root}/ck_{kind}", delay_days=3)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out_{kind}")


def test_dedup_stream_equals_backfill(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root)
    live = run(spark, root, "dedup").select("customer_id", "usage_date", "data_usage_mb", "import_batch_id")
    back = dedup_backfill(history(spark, root), 3, **SPARK_RULE).select("customer_id", "usage_date", "data_usage_mb", "import_batch_id")
    assert sorted(live.collect()) == sorted(back.collect())
    strict = dedup_backfill(history(spark, root), 3)
    assert strict.where(F.col("customer_id") == "C9").count() < 9  # late rows were dropped


def test_closed_daily_windows_equal_backfill(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root)
    live = run(spark, root, "daily").collect()
    back = {r["window_start"]: r for r in daily_backfill(history(spark, root), 3, **SPARK_RULE).collect()}
    assert live
    for r in live:  # every window the watermark closed is final and equal
        b = back[r["window_start"]]
        assert (r["rows"], r["total_data_mb"]) == (b["rows"], b["total_data_mb"])


def test_closed_spells_equal_backfill(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root)
    live = run(spark, root, "spells").collect()
    back = {(r["customer_id"], r["spell_start"]): r for r in spells_backfill(history(spark, root), 3, 3, **SPARK_RULE).collect()}
    for r in live:
        b = back[(r["customer_id"], r["spell_start"])]
        assert (r["spell_end"], r["active_days"], r["rows"]) == (b["spell_end"], b["active_days"], b["rows"])


def test_inactivity_state_machine_equals_backfill(spark, tmp_path):
    from telcoforge.streaming.usage import inactivity_alerts, start_inactivity_alerts

    root = str(tmp_path)
    rows = []
    gaps = {"A": [0, 1, 40, 41, 90], "B": [5, 6, 7], "C": [0, 35, 36, 120]}  # day offsets of usage, made up
    for k in range(0, 121):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=k)
        at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2), tzinfo=dt.timezone.utc)
        batch = [(c, day, 1.0, 1, 1.0, 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k:03d}", at) for c, ds in gaps.items() if k in ds]
        batch.append(("Z", day, 1.0, 1, 1.0, 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k:03d}", at))  # keeps the watermark moving
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/d{k:03d}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k in range(0, 121):
        d = jvm.org.apache.hadoop.fs.Path(f"{root}/landing/d{k:03d}")
        fs = d.getFileSystem(conf)
        for st in fs.listStatus(d):
            fs.setTimes(st.getPath(), 1_700_000_000_000 + k * 10_000, -1)
    sdf = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 10)
           .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(f"{root}/landing"))
    q = start_inactivity_alerts(sdf, f"{root}/alerts", f"{root}/ck", idle_days=30, delay_days=0)
    q.awaitTermination()
    live = {(r["customer_id"], r["last_usage_date"]) for r in spark.read.parquet(f"{root}/alerts").collect()}
    back = {(r["customer_id"], r["last_usage_date"]) for r in inactivity_alerts(history(spark, root), 30).collect()}
    # the live job has emitted every alert whose idle period the watermark has passed
    assert live <= back
    assert {("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 2, 11)), ("C", dt.date(2024, 1, 1)),
            ("C", dt.date(2024, 2, 6)), ("B", dt.date(2024, 1, 8))} <= live


def test_live_usage_alerts_equal_batch_rule(spark, tmp_path):
    from telcoforge.streaming.usage import read_usage_alerts, start_usage_alerts, volume_alerts

    root = str(tmp_path)
    import random

    rnd = random.Random(5)
    for k in range(60):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=k)
        at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2), tzinfo=dt.timezone.utc)
        vol = 1000.0 + rnd.randint(-50, 50) + (4000.0 if k in (20, 45) else 0.0)  # two spikes, made up
        rows = [("C1", day, 1.0, 1, vol, 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k:03d}", at)]
        if k % 10 == 3:  # a late row for an earlier day
            rows.append(("C2", day - dt.timedelta(days=5), 1.0, 1, 50.0, 0.0, 1.0, 0.0, f"u{k}.csv", f"b{k:03d}", at))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/landing/d{k:03d}")
    sdf = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 7)
           .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(f"{root}/landing"))
    q = start_usage_alerts(spark, sdf, f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    live = sorted((r["usage_date"], round(r["z_score"], 9)) for r in read_usage_alerts(spark, f"{root}/out").collect())
    batch = sorted((r["usage_date"], round(r["z_score"], 9)) for r in volume_alerts(history(spark, root)).collect())
    assert live == batch and len(batch) >= 2


def test_stream_ingest_equals_batch_ingest_and_restarts_cleanly(spark, data_dir, tmp_path):
    from telcoforge.plans.warehouse import ingest_usage_feed
    from telcoforge.streaming.usage import stream_usage_ingest

    out = str(tmp_path / "stream")
    first = stream_usage_ingest(spark, f"{data_dir}/sf0.001", out)
    batch = ingest_usage_feed(spark, f"{data_dir}/sf0.001")
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(first.collect(), key=key) == sorted(batch.collect(), key=key)
    again = stream_usage_ingest(spark, f"{data_dir}/sf0.001", out)  # restart on the same checkpoint
    assert again.count() == batch.count()
