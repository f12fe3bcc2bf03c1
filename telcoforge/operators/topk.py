"""Top-k rows per group without ranking a whole hot group in one task.

A plain ``row_number() over (partition by g order by o) <= k`` sorts every
row of a group in one task. Here rows are first ranked inside ``buckets``
salted sub-groups (a hash of the row spreads a hot group over many tasks),
only the top ``k`` of each sub-group survive, and the final ranking runs on at
most ``buckets * k`` rows per group. The result is exact: every global top-k
row is in the top k of its own sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
    salt: Column | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be total)."""
    salt = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
