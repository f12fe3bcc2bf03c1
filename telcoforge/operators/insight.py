"""Insight records with their evidence, built from any analytical result.

An insight carries a title, the metric, a trend word (up / down / stable), a
confidence in [0, 1] (checked with ``assert_true`` so a bad value fails the
job instead of being stored) and its evidence: the source table, the SQL or
job that produced it, the sample size and the observed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRENDS = ("up", "down", "stable")


def to_insights(result: DataFrame, title: Column, metric: Column, trend: Column, confidence: Column,
                source_table: str, statement: str, sample_size: Column, values: Column) -> DataFrame:
    """One insight row per result row, with a deterministic id."""
    checked_conf = F.when(
        F.assert_true(confidence.between(0, 1), F.lit("confidence outside [0, 1]")).isNull(), confidence)
    checked_trend = F.when(
        F.assert_true(trend.isin(list(TRENDS)), F.lit("trend must be up, down or stable")).isNull(), trend)
    evidence = F.array(F.struct(
        F.lit(source_table).alias("source_table"), F.lit(statement).alias("statement"),
        sample_size.cast("bigint").alias("sample_size"), values.alias("values"),
    ))
    out = result.select(
        title.alias("title"), metric.alias("metric"), checked_trend.alias("trend"),
        checked_conf.cast("double").alias("confidence"), evidence.alias("evidence"),
    )
    return out.withColumn("insight_id", F.sha2(F.concat_ws("|", "metric", "title"), 256)).select(
        "insight_id", "title", "metric", "trend", "confidence", "evidence")


def trend_insights(trends: DataFrame, source_table: str = "kpi blocks") -> DataFrame:
    """Insights from ``operators.timeseries.trend`` output."""
    title = F.concat(F.col("metric"), F.lit(" is "), F.when(F.col("direction") == "stable", F.lit("stable"))
                     .otherwise(F.concat(F.lit("trending "), F.col("direction"))))
    return to_insights(
        trends, title, F.col("metric"), F.col("direction"), F.col("confidence"), source_table,
        "least-squares slope of the monthly series", F.col("points"),
        F.array(F.col("mean"), F.col("slope")),
    )
