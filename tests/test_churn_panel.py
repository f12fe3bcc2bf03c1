"""The churn panel uses only what was known at each snapshot."""

import datetime as dt

import pytest

from feed_rows import crm, delivery, usage, write_feeds
from telcoforge.plans.churn_panel import churn_panel, point_in_time_churn_set
from telcoforge.plans.warehouse import Warehouse

# Made-up deliveries: three CRM snapshots, a corrected usage row that arrives between them, and a late one.
S1, S2, S3 = delivery(1, "2024-04-01T05:00:00"), delivery(2, "2024-07-01T05:00:00"), delivery(3, "2024-10-01T05:00:00")
U1, U2, U3 = delivery(4, "2024-03-31T01:00:00"), delivery(5, "2024-04-01T05:00:00"), delivery(6, "2024-04-01T05:00:01")


ROWS = [
    *[("customer", S1, crm(n, "active")) for n in (1, 2, 3)], ("customer", S1, crm(4, "suspended")),
    ("customer", S2, crm(1, "active")), ("customer", S2, crm(2, "churned")), ("customer", S2, crm(4, "active")),
    ("customer", S3, crm(1, "churned")), ("customer", S3, crm(4, "active")),
    ("usage", U1, usage(1, "2024-03-30", 100.0)), ("usage", U1, usage(1, "2024-01-02", 7.0)), ("usage", U1, usage(1, "2024-01-01", 999.0)),
    ("usage", U2, usage(1, "2024-03-30", 300.0)), ("usage", U2, usage(1, "2024-04-02", 500.0)),
    ("usage", U3, usage(1, "2024-03-30", 900.0)),
]


def test_features_are_those_known_at_the_snapshot(spark, tmp_path):
    base = write_feeds(spark, tmp_path / "all", ROWS)
    rows = {(str(r.snapshot_date), r.customer_id[-1]): r for r in point_in_time_churn_set(spark, base).collect()}
    # Customer 3 isn't in the next snapshot and 4 is suspended in the first one.
    assert {k: r.is_churn for k, r in rows.items()} == {("2024-04-01", "1"): 0, ("2024-04-01", "2"): 1, ("2024-07-01", "1"): 1, ("2024-07-01", "4"): 0}
    first = rows["2024-04-01", "1"]
    # The correction delivered at the snapshot's own time counts, the one a second later doesn't; 90 days reach back to 2 January.
    assert (first.usage_days, first.avg_daily_data_mb, first.tenure_days) == (2, 153.5, 82)
    assert (first.arpu, first.drop_rate_avg, first.overdue_bills, first.complaints, first.touches) == (None, None, 0, 0, 0)
    assert rows["2024-07-01", "1"].usage_days == 1 and rows["2024-07-01", "1"].avg_daily_data_mb == 500.0
    # Outcomes that no snapshot shows are unknown.
    last = churn_panel(Warehouse(spark, base)).where("is_churn is null").collect()
    assert sorted((str(r.snapshot_date), r.customer_id[-1]) for r in last) == [("2024-04-01", "3"), ("2024-10-01", "4")]


@pytest.mark.parametrize("known_until", ["2024-07-01T05:00:00", "2024-10-01T04:00:00"])
def test_later_deliveries_change_no_earlier_row(spark, tmp_path, known_until):
    until = dt.datetime.fromisoformat(known_until)
    early = write_feeds(spark, tmp_path / "early", [r for r in ROWS if r[1][2] <= until])
    before = set(map(tuple, point_in_time_churn_set(spark, early).collect()))
    after = set(map(tuple, point_in_time_churn_set(spark, write_feeds(spark, tmp_path / "all", ROWS)).collect()))
    assert before and before < after
