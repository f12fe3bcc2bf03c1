"""User-supplied rules: one that fails on a value leaves the others alone."""

from telcoforge.plans.quality_rules import counted


def test_a_condition_that_fails_on_a_value_stops_no_other(spark):
    rows = spark.createDataFrame([("d1", 0, "x"), ("d1", 2, "7"), ("d2", None, "8")], "import_batch_id string, n int, text string")
    rules = [("positive", "n > 0"), ("divides", "1 / n > 0"), ("number", "cast(text as int) > 7"), ("no_column", "missing > 0")]
    found = {(r.rule, r.import_batch_id): (r.rows_total, r.failed, r.unknown, r.pass_rate) for r in counted(rows, "usage", rules).collect()}
    assert found == {
        ("positive", "d1"): (2, 1, 0, 0.5), ("positive", "d2"): (1, 0, 1, None),
        ("divides", None): (None,) * 4, ("number", None): (None,) * 4, ("no_column", None): (None,) * 4,
    }
