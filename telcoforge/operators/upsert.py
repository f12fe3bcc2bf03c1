"""Upsert and insert-if-absent on plain Parquet tables, as joins.

Row-level MERGE needs a table format that supports it; on Parquet an upsert is
a full outer join of the target and the incoming rows on the key followed by
an overwrite of the table (written to a new folder, then switched).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    overwrite: Sequence[str] = (),
    keep_if_null: Sequence[str] = (),
) -> DataFrame:
    """Merged table: new keys inserted; for existing keys ``overwrite`` columns
    take the incoming value, ``keep_if_null`` columns take it unless it is null,
    and every other column keeps the target's value."""
    t = target.alias("t")
    s = incoming.alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    in_target = F.lit(False)
    for k in keys:
        in_target = in_target | F.col(f"t.{k}").isNotNull()
    cols = []
    for c in target.columns:
        tc, sc = F.col(f"t.{c}"), F.col(f"s.{c}") if c in incoming.columns else F.lit(None)
        if c in keys:
            v = F.coalesce(tc, sc)
        elif c in overwrite:
            v = F.when(F.col("_in_source"), sc).otherwise(tc)
        elif c in keep_if_null:
            v = F.when(F.col("_in_source"), F.coalesce(sc, tc)).otherwise(tc)
        else:
            v = F.when(in_target, tc).otherwise(sc)
        cols.append(v.alias(c))
    in_source = F.lit(False)
    for k in keys:
        in_source = in_source | F.col(f"s.{k}").isNotNull()
    return j.withColumn("_in_source", in_source).select(*cols)


def insert_missing(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not yet in the target (insert-if-absent)."""
    return incoming.join(target.select(*keys), list(keys), "left_anti")


def replace_slice(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete-then-insert: target rows whose key is in ``incoming`` are replaced."""
    kept = target.join(incoming.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*target.columns))
