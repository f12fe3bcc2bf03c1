"""Reading delivered feeds.

Every delivered table is read with the contract's declared schema: declared
columns are projected (extra columns are ignored, absent optional columns are
null) and cast to the declared types with ``try_cast`` so that a bad value
becomes null instead of failing the job. Two hidden columns carry the stored
row order (file path, row index inside the file), which decides "first row
wins" rules without relying on partition layout.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.sources.contracts import CONTRACTS, LINEAGE_COLUMNS, FeedContract

ORDER_COLUMNS = ("_src_file", "_src_row")


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A delivered table as stored (Parquet), without any projection.

    It has the columns of all its files: a column that one file lacks is null in
    that file's rows, and the other files keep theirs.
    """
    return spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, table))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the stored-order columns (file path, row index in file)."""
    return df.withColumns(
        {"_src_file": F.col("_metadata.file_path"), "_src_row": F.col("_metadata.row_index")}
    )


def stored_order() -> "F.Column":
    """A comparable value of the stored row position."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def project_contract(raw: DataFrame, contract: FeedContract) -> DataFrame:
    """Project a raw frame onto the contract's columns plus lineage and order."""
    present = set(raw.columns)
    cols = []
    for name, dtype in contract.columns:
        if name in present:
            src = raw[name]
            if raw.schema[name].dataType.simpleString() != dtype:
                src = src.try_cast(dtype)
            cols.append(src.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    for name in LINEAGE_COLUMNS:
        cols.append(raw[name] if name in present else F.lit(None).alias(name))
    cols += [F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row")]
    return raw.select(*cols)


def missing_required(raw: DataFrame, contract: FeedContract) -> list[str]:
    """Required contract columns absent from the delivered schema, sorted."""
    return sorted(c for c in contract.required if c not in raw.columns)


def extra_columns(raw: DataFrame, contract: FeedContract) -> list[str]:
    """Delivered columns the contract does not declare (lineage excluded), sorted."""
    known = set(contract.names) | set(LINEAGE_COLUMNS)
    return sorted(c for c in raw.columns if c not in known)


def read_feed(spark: SparkSession, base_dir: str, feed: str | FeedContract) -> DataFrame:
    """Read one feed under its contract (all deliveries, stored order kept)."""
    contract = CONTRACTS[feed] if isinstance(feed, str) else feed
    return project_contract(read_table(spark, base_dir, contract.table), contract)
