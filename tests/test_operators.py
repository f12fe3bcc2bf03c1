"""Exact distributed percentiles, running sums and salted top-k against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcoforge.operators.quantiles import exact_percentiles, exact_percentiles_by
from telcoforge.operators.topk import top_k_per_group


@pytest.mark.parametrize("n", [1, 2, 3, 10, 101, 50_000])
def test_exact_percentiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.normal(size=n).round(3)
    vals[: n // 10] = vals[0]  # ties
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    got = exact_percentiles(df, "x", [0.1, 0.5, 0.8, 0.99]).first()
    want = np.percentile(vals, [10, 50, 80, 99])
    assert np.allclose(list(got), want, rtol=0, atol=1e-9)


def test_grouped_percentiles_and_empty_group(spark):
    rows = [("a", float(i)) for i in range(10)] + [("b", 5.0), ("c", None)]
    got = {r["g"]: r for r in exact_percentiles_by(spark.createDataFrame(rows, "g string, x double"), "x", [0.5], ["g"]).collect()}
    assert got["a"]["p50"] == 4.5 and got["b"]["p50"] == 5.0 and "c" not in got


def test_top_k_with_a_hot_group(spark):
    rows = [("hot", i, float(i % 1000)) for i in range(20_000)] + [("cold", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5).collect()
    hot = sorted((r["rank"], r["id"]) for r in top if r["g"] == "hot")
    want = sorted(range(20_000), key=lambda i: (-(i % 1000), i))[:5]
    assert [i for _, i in hot] == want
    assert sorted(r["id"] for r in top if r["g"] == "cold") == [0, 1, 2]
