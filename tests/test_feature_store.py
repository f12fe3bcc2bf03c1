"""The feature store keeps whole versions, and drops those past retention from all tables at once."""

import datetime as dt

from feed_rows import crm, delivery, usage, write_feeds
from telcoforge.plans.features import feature_store_refresh
from telcoforge.sources.versions import VersionedTables

# Made-up rows.
ROWS = [("customer", delivery(1, "2024-02-01T00:00:00"), crm(n, "active")) for n in (1, 2)]
ROWS += [("usage", delivery(2, f"2024-0{m}-03T00:00:00"), usage(1, f"2024-0{m}-02", 10.0 * m)) for m in (2, 3, 6)]


def test_versions_come_and_go_whole(spark, tmp_path):
    base, store = write_feeds(spark, tmp_path / "feeds", ROWS), str(tmp_path / "store")
    for day, name, kept in (("2024-03-01", "first: a/b", ["first: a/b"]), ("2024-03-05", "second", ["first: a/b", "second"]), ("2024-07-01", "third", ["third"])):
        found = feature_store_refresh(spark, base, dt.date.fromisoformat(day), name, store).collect()
        assert [(r.feature_version, r.customers) for r in found] == [(v, 2) for v in kept]
        tables = VersionedTables(spark, store)
        assert len(tables.tables) == 8
        assert all(tables.parts(t) == set(kept) and tables.read(t).count() == 2 * len(kept) for t in tables.tables if t != "versions")
    signals = tables.read("churn_features").columns
    assert "complaint_spike_indicator" in signals and "usage_decline_velocity" in signals
