"""Trend and anomaly rules on hand-made monthly series."""

import datetime as dt

from telcoforge.operators import timeseries as ts


def series(spark, values, metric="m"):
    rows = [(metric, dt.date(2024 + (i // 12), i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, month date, value double")


def test_trend_directions(spark):
    df = (series(spark, [10, 11, 12, 13, 14, 15], "up").unionByName(series(spark, [50, 45, 40, 35, 30, 25], "down"))
          .unionByName(series(spark, [42] * 6, "flat")).unionByName(series(spark, [7], "short")))
    got = {r["metric"]: r for r in ts.trend(df).collect()}
    assert got["up"]["direction"] == "up" and got["up"]["slope"] > 0
    assert got["down"]["direction"] == "down"
    assert got["flat"]["direction"] == "stable"
    assert got["short"]["direction"] == "stable" and got["short"]["slope"] == 0.0
    assert got["up"]["confidence"] == 0.95


def test_zscore_spike_and_quiet_series(spark):
    spike = ts.anomalies_zscore(series(spark, [50] * 7 + [500])).collect()
    assert len(spike) == 1
    assert spike[0]["severity"] == "MEDIUM" and abs(spike[0]["z_score"] - 2.6458) < 1e-3
    assert ts.anomalies_zscore(series(spark, [50] * 8)).count() == 0
    assert ts.anomalies_zscore(series(spark, [1, 2, 300])).count() == 0


def test_iqr_rolling_and_period_changes(spark):
    s = series(spark, [10, 11, 9, 10, 10, 40, 10, 11, 10, 10, 9, 10, 12])
    iqr = ts.anomalies_iqr(s).collect()
    assert [r["observed"] for r in iqr] == [40.0] and iqr[0]["direction"] == "high"
    roll = {r["month"]: r for r in ts.anomalies_rolling(s, 3, 50.0).collect()}
    assert dt.date(2024, 6, 1) in roll and abs(roll[dt.date(2024, 6, 1)]["baseline"] - 29 / 3) < 1e-9
    pop = {(r["month"], r["kind"]): r for r in ts.period_over_period(s).collect()}
    assert pop[(dt.date(2025, 1, 1), "yoy")]["previous"] == 10.0
    assert pop[(dt.date(2024, 1, 1), "mom")]["direction"] is None
    var = {r["month"]: r for r in ts.variance_vs_baseline(s).collect()}
    assert var[dt.date(2024, 3, 1)]["hist_avg"] == 10.5


def test_trend_insights_and_checks(spark):
    import pytest
    from pyspark.sql import functions as F

    from telcoforge.operators.insight import to_insights, trend_insights

    t = ts.trend(series(spark, [10, 11, 12, 13, 14, 15], "up"))
    ins = trend_insights(t).collect()
    assert ins[0]["trend"] == "up" and ins[0]["evidence"][0]["sample_size"] == 6
    bad = t.withColumn("confidence", F.lit(1.5))
    with pytest.raises(Exception):
        to_insights(bad, F.lit("x"), F.col("metric"), F.col("direction"), F.col("confidence"), "t", "s",
                    F.col("points"), F.array(F.col("mean"))).collect()
