"""Accepted and current rows take one shuffle, and jobs that combine tables derive each of them once."""

import pytest

from feed_rows import crm, delivery, usage, write_feeds
from telcoforge.plans.analytics import usage_by_grain
from telcoforge.plans.monitoring import duplicate_keys
from telcoforge.plans.warehouse import Warehouse

ONE, TWO = delivery(1, "2025-01-03"), delivery(2, "2025-01-04")


@pytest.fixture
def feeds(spark, tmp_path):
    """Made-up feeds: one customer-day comes twice in a delivery and again in the next."""
    rows = [("customer", ONE, crm(1, "active")), ("customer", ONE, crm(2, "active"))]
    rows += [("usage", ONE, usage(1, "2025-01-01", 5.0)), ("usage", ONE, usage(1, "2025-01-01", 6.0)), ("usage", ONE, usage(2, "2025-01-01", 1.0))]
    rows += [("usage", TWO, usage(1, "2025-01-01", 7.0)), ("usage", TWO, usage(1, "2025-01-02", 2.0))]
    return write_feeds(spark, tmp_path, rows)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_current_rows_take_one_shuffle(spark, feeds):
    current = Warehouse(spark, feeds).current("usage")
    assert {(r.customer_id[-1], r.usage_date.day, r.data_usage_mb) for r in current.collect()} == {("1", 1, 7.0), ("2", 1, 1.0), ("1", 2, 2.0)}
    assert current._jdf.queryExecution().sparkPlan().toString().count("SortAggregate") == 0
    shuffles = [line for line in current._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1


def test_only_repeated_keys_are_dealt_for_distinct_counts(spark, feeds):
    found = duplicate_keys(Warehouse(spark, feeds).accepted("usage"), "usage")
    assert [(r.customer_id[-1], r.rows, r.deliveries, r.variants) for r in found.collect()] == [("1", 2, 2, 2)]
    assert "_n" in plan(found).split("Expand")[-1]


def test_active_customers_by_grain(spark, feeds):
    found = usage_by_grain(Warehouse(spark, feeds).fact("usage"))
    got = {(r.grain, str(r.period_start)): (r.total_data_mb, r.active_customers) for r in found.collect()}
    assert got == {("day", "2025-01-01"): (8.0, 2), ("day", "2025-01-02"): (2.0, 1), ("week", "2024-12-30"): (10.0, 2), ("month", "2025-01-01"): (10.0, 2)}
    assert "Expand" not in plan(found) and "distinct" not in plan(found)
