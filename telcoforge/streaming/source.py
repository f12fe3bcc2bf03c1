"""Streaming sources over delivered feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.sources.contracts import CONTRACTS, FeedContract
from telcoforge.sources.feeds import table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path: a landing folder as is, a single file as a glob of itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, base_dir: str, feed: str | FeedContract, max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of a delivered feed as they land, with stored-order columns."""
    contract = CONTRACTS[feed] if isinstance(feed, str) else feed
    path = table_path(base_dir, contract.table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def event_time(date_col: str) -> "F.Column":
    """Event time of a dated row: 00:00 UTC of the date (timestamp, not ntz)."""
    return F.timestamp_seconds(F.unix_date(F.col(date_col)).cast("long") * F.lit(86_400))
