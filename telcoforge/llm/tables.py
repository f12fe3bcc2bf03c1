"""Steps of a job kept as tables in the shared folder, so that later steps read them instead of computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telcoforge.session import run_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new table in the shared folder and give back that table."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
