"""Time-series analytics over long-format series ``(metric, month, value)``.

Every operator handles all metrics at once: windows and aggregates are
partitioned by ``metric``, and each metric's series holds one point per month,
so partitions stay small however many customers produced the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import ratio


def _ordered(series: DataFrame) -> Window:
    return Window.partitionBy("metric").orderBy("month")


def trend(series: DataFrame) -> DataFrame:
    """Least-squares slope against the point index, direction and confidence."""
    idx = series.withColumn("_i", (F.row_number().over(_ordered(series)) - 1).cast("double"))
    g = idx.groupBy("metric").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.avg("value").alias("mean"),
        F.regr_slope(F.col("value"), F.col("_i")).alias("_slope"),
    )
    slope = F.when(F.col("points") < 2, F.lit(0.0)).otherwise(F.coalesce(F.col("_slope"), F.lit(0.0)))
    g = g.withColumn("slope", slope)
    m = F.when(F.col("mean") == 0, F.lit(1.0)).otherwise(F.abs(F.col("mean")))
    direction = (
        F.when(F.col("points") < 2, "stable")
        .when(F.col("slope") > 0.02 * m, "up")
        .when(F.col("slope") < -0.02 * m, "down")
        .otherwise("stable")
    )
    return g.select(
        "metric", "points", "first_month", "last_month", "mean", "slope",
        direction.alias("direction"),
        F.least(F.lit(0.5) + F.lit(10.0) * F.abs(F.col("slope")), F.lit(0.95)).alias("confidence"),
    )


def anomalies_zscore(series: DataFrame, min_points: int = 5, z_limit: float = 2.0) -> DataFrame:
    w = Window.partitionBy("metric")
    s = series.withColumns({
        "_n": F.count(F.lit(1)).over(w),
        "_mean": F.avg("value").over(w),
        "_std": F.stddev_pop("value").over(w),
    })
    s = s.where((F.col("_n") >= min_points) & (F.col("_std") != 0))
    s = s.withColumn("z_score", (F.col("value") - F.col("_mean")) / F.col("_std"))
    s = s.where(F.abs(F.col("z_score")) >= z_limit)
    dev = F.when(F.col("_mean") == 0, F.lit(0.0)).otherwise(
        F.round((F.col("value") - F.col("_mean")) / F.col("_mean") * 100, 2)
    )
    return s.select(
        "metric", "month", F.col("value").alias("observed"),
        F.round(F.col("_mean"), 4).alias("expected"), "z_score", dev.alias("deviation_pct"),
        F.when(F.abs(F.col("z_score")) >= 3, "HIGH").otherwise("MEDIUM").alias("severity"),
    )


def anomalies_iqr(series: DataFrame, k: float = 1.5, min_points: int = 4) -> DataFrame:
    q = series.groupBy("metric").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile(F.col("value"), F.lit(0.25)).alias("q1"),
        F.percentile(F.col("value"), F.lit(0.75)).alias("q3"),
    ).where(F.col("_n") >= min_points)
    s = series.join(q, "metric")
    iqr = F.col("q3") - F.col("q1")
    low = F.col("value") < F.col("q1") - k * iqr
    high = F.col("value") > F.col("q3") + k * iqr
    return s.where(low | high).select(
        "metric", "month", F.col("value").alias("observed"), "q1", "q3",
        F.when(low, "low").otherwise("high").alias("direction"),
    )


def anomalies_rolling(series: DataFrame, w: int = 3, threshold_pct: float = 20.0) -> DataFrame:
    win = _ordered(series)
    s = series.withColumns({
        "_k": F.row_number().over(win) - 1,
        "baseline": F.avg("value").over(win.rowsBetween(-w, -1)),
    })
    s = s.where((F.col("_k") >= w) & (F.col("baseline") != 0))
    s = s.withColumn("deviation_pct", (F.col("value") - F.col("baseline")) / F.abs(F.col("baseline")) * 100)
    return s.where(F.abs(F.col("deviation_pct")) > threshold_pct).select(
        "metric", "month", F.col("value").alias("observed"), "baseline", "deviation_pct"
    )


def period_over_period(series: DataFrame) -> DataFrame:
    kinds = F.explode(F.array(
        F.struct(F.lit("mom").alias("kind"), F.lit(1).alias("k")),
        F.struct(F.lit("qoq").alias("kind"), F.lit(3).alias("k")),
        F.struct(F.lit("yoy").alias("kind"), F.lit(12).alias("k")),
    )).alias("_kind")
    left = series.select("metric", "month", "value", kinds).select(
        "metric", "month", "value", "_kind.kind", F.add_months("month", -F.col("_kind.k")).alias("_prev_month")
    )
    prev = series.select("metric", F.col("month").alias("_prev_month"), F.col("value").alias("previous"))
    j = left.join(prev, ["metric", "_prev_month"], "left")
    change = F.col("value") - F.col("previous")
    direction = (
        F.when(F.col("previous").isNull(), F.lit(None).cast("string"))
        .when(change > 0, "up").when(change < 0, "down").otherwise("flat")
    )
    return j.select(
        "metric", "month", "kind", "value", "previous", change.alias("change"),
        (ratio(change, F.abs(F.col("previous"))) * 100).alias("rate_pct"), direction.alias("direction"),
    )


def variance_vs_baseline(series: DataFrame) -> DataFrame:
    win = _ordered(series)
    s = series.withColumns({
        "hist_avg": F.avg("value").over(win.rowsBetween(Window.unboundedPreceding, -1)),
        "prev_value": F.lag("value").over(win),
    })
    diff_hist = F.col("value") - F.col("hist_avg")
    diff_prev = F.col("value") - F.col("prev_value")
    return s.select(
        "metric", "month", "value", "hist_avg", diff_hist.alias("diff_hist"),
        (ratio(diff_hist, F.abs(F.col("hist_avg"))) * 100).alias("pct_hist"),
        "prev_value", diff_prev.alias("diff_prev"),
        (ratio(diff_prev, F.abs(F.col("prev_value"))) * 100).alias("pct_prev"),
    )
