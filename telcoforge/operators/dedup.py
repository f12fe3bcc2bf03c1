"""Keep-first and keep-latest rules by rank inside each key.

The rank needs one sort of the columns that a query uses, while an aggregate
that picks whole rows carries every column twice and sorts before and after
its shuffle. Rows are numbered as they stream by, so a key with very many rows
(the fleet account sends thousands a day under one key) takes no memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _by_key(keys: Sequence[str], *more: Column) -> WindowSpec:
    # The hash comes first since keys often begin alike, which makes them slow to sort.
    return Window.partitionBy(F.xxhash64(*keys), *keys, *more)


def flag_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str = "_is_first", where: Column | None = None) -> DataFrame:
    """Add boolean ``flag``: the row is the first of its key group by the columns ``order``.

    ``order`` must be unique per row. Null key parts form a group of their
    own. Rows outside ``where`` (when given) do not compete and get null.
    """
    if where is None:
        return df.withColumn(flag, F.row_number().over(_by_key(keys).orderBy(*order)) == 1)
    # Rows that don't compete are groups of their own, however many of them share a key.
    alone = F.when(~F.coalesce(where, F.lit(False)), F.xxhash64(*order))
    first = F.row_number().over(Window.partitionBy(F.coalesce(alone, F.xxhash64(*keys)), alone.isNull(), *keys).orderBy(*order)) == 1
    return df.withColumn(flag, F.when(where, first))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], dealt_by: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (unique per key).

    Rows already dealt to tasks by ``dealt_by``, which must follow from the keys, stay there.
    """
    ranked = df.withColumn("_nth", F.row_number().over(_by_key(keys, *dealt_by).orderBy(*order)))
    return ranked.where(F.col("_nth") == 1).drop("_nth")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], dealt_by: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (unique per key)."""
    return first_per_key(df, keys, [F.col(c).desc() for c in order], dealt_by)
