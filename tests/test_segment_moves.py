"""Monthly segments: the mixture on made-up customers of two kinds, moves and the index against plain versions."""

import datetime as dt
import random

import numpy as np
import pytest

from telcoforge.plans.segment_moves import davies_bouldin, mixture_segments, moves

MONTHS = [dt.date(2025, m, 1) for m in range(1, 5)]


def test_mixture_finds_heavy_and_light_customers(spark, tmp_path):
    rng = random.Random(5)
    rows, heavy = [], {}
    for n in range(120):
        for month in MONTHS:
            # Every tenth customer becomes a heavy user in March; a third of the light months have no use at all.
            heavy[f"C{n}", month] = n % 2 == 1 or (n % 10 == 0 and month.month >= 3)
            if heavy[f"C{n}", month]:
                rows.append((f"C{n}", month, rng.uniform(80, 120), rng.uniform(8e3, 12e3), rng.uniform(400, 600)))
            else:
                rows.append((f"C{n}", month, 0.0, 0.0, 0.0) if n % 3 == 0 else (f"C{n}", month, rng.uniform(0, 1), rng.uniform(0, 2), None))
    history = spark.createDataFrame(rows, "customer_id string, month date, net_revenue double, data_usage_mb double, voice_minutes double")
    found = mixture_segments(history, str(tmp_path), k=2, seed=1).collect()
    assert {(r.customer_id, r.month): r.segment == 1 for r in found} == heavy
    sizes = {r.segment: r for r in spark.read.parquet(f"{tmp_path}/segments").collect()}
    assert sizes[1].size == sum(heavy.values())
    assert sizes[0].size_ratio == max(s.size for s in sizes.values()) / min(s.size for s in sizes.values())


def test_moves_compare_neighbouring_months_only(spark):
    rows = [("A", 1, 0), ("A", 2, 0), ("A", 3, 1), ("B", 1, 0), ("B", 2, 1), ("C", 1, 1), ("C", 3, 1), ("D", 2, 1), ("D", 3, 1)]
    table = spark.createDataFrame([(c, MONTHS[m - 1], s) for c, m, s in rows], "customer_id string, month date, segment int")
    found = {(r.month.month, r.from_segment, r.to_segment): (r.customers, r.share, r.stability) for r in moves(table).collect()}
    assert found == {(2, 0, 0): (1, 0.5, 0.5), (2, 0, 1): (1, 0.5, 0.5), (3, 0, 1): (1, 1.0, 0.5), (3, 1, 1): (1, 1.0, 0.5)}


def test_davies_bouldin_index_equals_its_definition(spark):
    rng = np.random.default_rng(2)
    segment = rng.integers(0, 4, 90)
    points = rng.normal(size=(90, 2)) + segment[:, None] * 1.5
    table = spark.createDataFrame([(int(s), *map(float, p)) for s, p in zip(segment, points)], "segment int, x double, y double")
    mid = [points[segment == s].mean(axis=0) for s in range(4)]
    spread = [np.linalg.norm(points[segment == s] - mid[s], axis=1).mean() for s in range(4)]
    want = np.mean([max((spread[a] + spread[b]) / np.linalg.norm(mid[a] - mid[b]) for b in range(4) if b != a) for a in range(4)])
    assert davies_bouldin(table, ["x", "y"]).first()[0] == pytest.approx(want, rel=1e-9)
    assert davies_bouldin(table.where("segment = 0"), ["x", "y"]).first()[0] is None
