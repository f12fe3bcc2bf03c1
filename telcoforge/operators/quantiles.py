"""Exact percentiles (linear interpolation) without gathering a column in one task.

``percentile`` keeps a value->count map per group in one task, which does not
scale for a percentile over millions of per-customer values. Here the exact
order statistics are found in two distributed passes:

1. per group, ``count`` and ``percentile_approx`` give for each probability a
   value bracket guaranteed to contain the two order statistics needed: the
   approximation's rank error is at most ``n / ACCURACY`` and the bracket is
   widened by twice that, which covers the interpolation neighbourhood once
   ``n`` reaches ``SMALL``; smaller groups use their full range;
2. values below each bracket are counted and only the bracketed values (about
   ``4 n / ACCURACY`` per group and probability) are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
SMALL = 4 * ACCURACY


def exact_percentiles_long(df: DataFrame, col: str, probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows (group..., _p_index, value): exact percentiles of ``col`` per group.

    Nulls are ignored; a group without values yields null values.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    eps = 2.0 / ACCURACY
    lo = F.percentile_approx("_v", F.array(*[F.lit(max(0.0, p - eps)) for p in probs]), ACCURACY)
    hi = F.percentile_approx("_v", F.array(*[F.lit(min(1.0, p + eps)) for p in probs]), ACCURACY)
    stats = values.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        lo.alias("_lo"), hi.alias("_hi"),
    )
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    small = F.col("_n") < SMALL
    b = stats.select(
        *g, "_n",
        F.posexplode(F.arrays_zip(
            probs_arr.alias("p"),
            F.when(small, F.array_repeat("_min", len(probs))).otherwise(F.col("_lo")).alias("lo"),
            F.when(small, F.array_repeat("_max", len(probs))).otherwise(F.col("_hi")).alias("hi"),
        )).alias("_p_index", "_b"),
    )
    pos = F.col("_b.p") * (F.col("_n") - 1)
    b = b.select(
        *g, "_p_index", F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi"),
        F.floor(pos).alias("_k1"), F.ceil(pos).alias("_k2"), (pos - F.floor(pos)).alias("_frac"),
    )
    # groups x probabilities is small next to the values
    tagged = values.join(b, g) if g else values.crossJoin(F.broadcast(b))
    below = tagged.groupBy(*g, "_p_index").agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = tagged.where(F.col("_v").between(F.col("_lo"), F.col("_hi"))).select(*g, "_p_index", "_v")
    w = Window.partitionBy(*g, "_p_index").orderBy("_v")
    ranked = inside.withColumn("_r", F.row_number().over(w) - 1).join(below, [*g, "_p_index"]).join(b, [*g, "_p_index"])
    ranked = ranked.withColumn("_rank", F.col("_r") + F.col("_below"))
    picked = ranked.where((F.col("_rank") == F.col("_k1")) | (F.col("_rank") == F.col("_k2"))).groupBy(*g, "_p_index").agg(
        F.max(F.when(F.col("_rank") == F.col("_k1"), F.col("_v"))).alias("_v1"),
        F.max(F.when(F.col("_rank") == F.col("_k2"), F.col("_v"))).alias("_v2"),
        F.max("_frac").alias("_frac"),
    )
    value = F.col("_v1") + (F.col("_v2") - F.col("_v1")) * F.col("_frac")
    return b.select(*g, "_p_index").join(picked, [*g, "_p_index"], "left").select(*g, "_p_index", value.alias("value"))


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """One row with the exact linear-interpolation percentiles of ``col``."""
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    long = exact_percentiles_long(df, col, probs)
    aggs = [F.max(F.when(F.col("_p_index") == i, F.col("value"))).alias(n) for i, n in enumerate(names)]
    return long.agg(*aggs)


def exact_percentiles_by(df: DataFrame, col: str, probs: Sequence[float], group_cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Exact percentiles per group, one row per group with one column per probability."""
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    long = exact_percentiles_long(df, col, probs, group_cols)
    aggs = [F.max(F.when(F.col("_p_index") == i, F.col("value"))).alias(n) for i, n in enumerate(names)]
    return long.groupBy(*group_cols).agg(*aggs)
