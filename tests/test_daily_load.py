"""The daily load changes only what new deliveries touch, and ends where a full build does."""

import datetime as dt

import pytest

from feed_rows import crm, delivery, usage, write_feeds
from telcoforge.plans.warehouse import Warehouse
from telcoforge.sources.versions import VersionedTables

# Made-up deliveries over four days. Customer 2 reaches the CRM only on the third; 3 never does.
D1, D2, D3, D4 = (delivery(n, f"2024-05-0{n}T03:00:00") for n in (1, 2, 3, 4))
C1, C3 = delivery(11, "2024-05-01T05:00:00"), delivery(13, "2024-05-03T05:00:00")
ROWS = [
    ("customer", C1, crm(1, "active")), ("customer", C3, crm(1, "suspended")), ("customer", C3, crm(2, "active")),
    ("usage", D1, usage(1, "2024-04-30", 1.0)), ("usage", D1, usage(1, "2024-03-01", 1.0)), ("usage", D1, usage(2, "2024-02-01", 1.0)),
    ("usage", D2, usage(1, "2024-04-30", 2.0)), ("usage", D2, usage(2, "2024-02-01", 2.0)), ("usage", D2, usage(3, "2024-04-30", 2.0)),
    ("usage", D2, usage(1, "2035-01-01", 2.0)), ("usage", D2, usage(1, "2024-04-29", -5.0)),
    ("usage", D3, usage(1, "2024-05-02", 3.0)), ("usage", D4, usage(1, "2024-04-30", 4.0)), ("usage", D4, usage(1, "2024-04-30", 5.0)),
]
WANT = {
    ("2024-05-01", 2, 0, ("2024-03-01", "2024-04-01")),
    ("2024-05-02", 0, 1, ("2024-04-01",)),
    ("2024-05-03", 2, 0, ("2024-02-01", "2024-05-01")),
    ("2024-05-04", 0, 1, ("2024-04-01",)),
}


def changes(warehouse):
    return {(str(r.load_date), r.inserted, r.updated, tuple(map(str, r.months))) for r in warehouse.changes().collect()}


def facts(warehouse):
    return sorted(map(tuple, warehouse.fact("usage").collect()))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_feeds(spark, tmp_path_factory.mktemp("feeds") / "all", ROWS)


@pytest.fixture(scope="module")
def full(spark, base):
    return facts(Warehouse(spark, base))


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    one, two = (VersionedTables(spark, str(tmp_path / "t")).change() for _ in range(2))
    one.write_table("t", spark.range(3))
    two.write_table("t", spark.range(5))
    one.publish()
    with pytest.raises(RuntimeError):
        two.publish()
    assert VersionedTables(spark, str(tmp_path / "t")).read("t").count() == 3
