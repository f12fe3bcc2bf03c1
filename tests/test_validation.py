"""Row validation and keep-first dedup of delivered feed rows (built by the tests)."""

import datetime as dt

import pytest

from telcoforge.operators.validation import classify_frame
from telcoforge.sources.contracts import CONTRACTS

TS = dt.datetime(2024, 2, 1, 4, 0, tzinfo=dt.timezone.utc)
BILL_SCHEMA = (
    "customer_id string, billing_month date, monthly_fee double, discount_amount double, payment_status string, "
    "overdue_days int, package_price double, payment_method string, source_filename string, "
    "import_batch_id string, imported_at timestamp"
)


def bill(cid, fee=50.0, disc=0.0, status="paid", batch="b1", price=50.0, month=dt.date(2024, 1, 1), method="cash"):
    return (cid, month, fee, disc, status, 0, price, method, f"{batch}.csv", batch, TS)


def classify(spark, tmp_path, rows, schema=BILL_SCHEMA, feed="billing"):
    path = str(tmp_path / f"{feed}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    out = classify_frame(spark.read.parquet(path), CONTRACTS[feed]).orderBy("_src_row").collect()
    return [r["reason"] for r in out]


def test_valid_row_accepted(spark, tmp_path):
    assert classify(spark, tmp_path, [bill("CUST-00000001")]) == [None]


def test_reasons_in_rule_order(spark, tmp_path):
    rows = [
        bill("CUST-00000001", status="PAID"),
        bill("", status="bad"),
        bill("CUST-00000002", fee=50.0, disc=80.0),
        bill("CUST-00000003", fee=-1.0, status="nope"),
        bill("CUST-00000004", price=None),
    ]
    assert classify(spark, tmp_path, rows) == [
        "invalid_enum:payment_status",
        "missing_required:customer_id",
        "business_rule:discount_exceeds_fee",
        "invalid_enum:payment_status",
        "missing_required:package_price",
    ]


def test_keep_first_inside_a_delivery_only(spark, tmp_path):
    rows = [
        bill("CUST-00000001", fee=10.0, batch="b1"),
        bill("CUST-00000001", fee=20.0, batch="b1"),
        bill("CUST-00000001", fee=30.0, batch="b2"),
        bill("CUST-00000002", status="wrong", batch="b1"),
        bill("CUST-00000002", batch="b1"),
    ]
    # a rejected row does not take the key: the later valid row is the first accepted one
    assert classify(spark, tmp_path, rows) == [
        None, "duplicate_primary_key", None, "invalid_enum:payment_status", None,
    ]


def test_three_rows_one_bad(spark, tmp_path):
    rows = [bill("CUST-00000001"), bill("CUST-00000002", status="x"), bill("CUST-00000003")]
    reasons = classify(spark, tmp_path, rows)
    assert reasons.count(None) == 2 and len(reasons) == 3


SERVICE_SCHEMA = (
    "customer_id string, ticket_date date, ticket_count int, complaint_type string, waiting_time_min double, "
    "resolution_time_min double, csat_score int, escalation_count int, source_filename string, "
    "import_batch_id string, imported_at timestamp"
)


@pytest.mark.parametrize("csat,reason", [(None, None), (5, None), (7, "out_of_range:csat_score"), (0, "out_of_range:csat_score")])
def test_csat_rule(spark, tmp_path, csat, reason):
    row = ("CUST-00000001", dt.date(2024, 1, 1), 1, "network", 3.0, 10.0, csat, 0, "s.csv", "b1", TS)
    assert classify(spark, tmp_path, [row], SERVICE_SCHEMA, "service") == [reason]


def test_null_complaint_type_is_a_key_of_its_own(spark, tmp_path):
    def mk(t):
        return ("CUST-00000001", dt.date(2024, 1, 1), 1, t, 3.0, 10.0, None, 0, "s.csv", "b1", TS)

    reasons = classify(spark, tmp_path, [mk(None), mk(None), mk("network")], SERVICE_SCHEMA, "service")
    assert reasons == [None, "duplicate_primary_key", None]


def test_missing_required_column_quarantines_the_file(spark, tmp_path):
    path = str(tmp_path / "no_status.parquet")
    spark.createDataFrame([bill("CUST-00000001")], BILL_SCHEMA).drop("payment_status").write.parquet(path)
    out = classify_frame(spark.read.parquet(path), CONTRACTS["billing"]).collect()
    assert [r["reason"] for r in out] == ["schema_violation"]
