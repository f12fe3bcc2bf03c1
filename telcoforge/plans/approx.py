"""Approximate aggregates for very large usage volumes, with stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import month_start
from telcoforge.plans.warehouse import Warehouse

RSD = 0.01  # HyperLogLog++ relative standard deviation: 5 % is five sigma
EXACT_BELOW = 1000  # days whose estimate is below this are counted exactly


def daily_active(accepted_usage: DataFrame) -> DataFrame:
    """Distinct customers per usage day: HyperLogLog++ sketches, exact on small days.

    Sketches are merged map-side, so a day costs one sketch per task whatever
    its volume. Days whose estimate is small are recounted exactly from their
    own rows (few customers by definition), which makes small counts exact.
    """
    rows = accepted_usage.select("usage_date", "customer_id").where(F.col("customer_id").isNotNull())
    est = rows.groupBy("usage_date").agg(F.approx_count_distinct("customer_id", RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select("usage_date")
    exact = rows.join(small, "usage_date", "left_semi").groupBy("usage_date").agg(
        F.countDistinct("customer_id").alias("_exact"))
    return est.join(exact, "usage_date", "left").select(
        "usage_date", F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("active_customers")
    )


def usage_quantiles(fact_usage: DataFrame, accuracy: int = 1000) -> DataFrame:
    """p50 / p90 / p99 of daily data per month, rank error at most n / accuracy."""
    rows = fact_usage.where(F.col("data_usage_mb").isNotNull()).withColumn("month", month_start(F.col("usage_date")))
    q = F.percentile_approx("data_usage_mb", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    g = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("month", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_daily_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active customers per usage day within 5 % (exact for small days)."""
    return daily_active(Warehouse(spark, base_dir).accepted("usage"))


def approx_usage_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of daily data usage per month within 1 % rank error."""
    return usage_quantiles(Warehouse(spark, base_dir).fact("usage"))
