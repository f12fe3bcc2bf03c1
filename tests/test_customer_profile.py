"""The complete customer view on facts made up for the test, and risk factors of a model of known shape."""

import datetime as dt
from types import SimpleNamespace

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from telcoforge.plans.customer_profile import customer_sections, scores_with_factors


def day(text):
    return dt.date.fromisoformat(text)


def test_sections_hold_all_data_and_are_never_null(spark):
    person = ("M", 30, "Wuhan", "Hubei", "Central")
    make = spark.createDataFrame
    customers = make([("A", *person, day("2025-06-01"), "prepaid", "P1", "active", "new"), ("B", *[None] * 6, None, "P9", None, None)],
                     "customer_id string, gender string, age int, city string, province string, region_name string, join_date date, contract_type string, package_id string, status string, lifecycle_stage string")
    facts = {
        "usage": make([("A", day("2025-06-02"), 10.0, 100.0, 5.0, 50.0), ("A", day("2025-06-03"), None, 300.0, 2.0, 75.0)],
                      "customer_id string, usage_date date, voice_minutes double, data_usage_mb double, roaming_usage_mb double, peak_usage_mb double"),
        "billing": make([("A", day("2025-06-01"), 8.0, 2.0, 8.0, "paid", 0, 10.0), ("A", day("2025-07-01"), 6.0, 4.0, 6.0, "overdue", 9, 0.0)],
                        "customer_id string, billing_month date, monthly_fee double, discount_amount double, net_revenue double, payment_status string, overdue_days int, package_price double"),
        "network": make([("A", day("2025-06-02"), 20.0, 0.5, None)], "customer_id string, measurement_date date, latency_ms double, drop_rate double, coverage_score double"),
        "service": make([("A", day("2025-04-02"), "bill", 1, 3.0, 10.0), ("A", day("2025-04-03"), "bill", 2, 5.0, 20.0), ("A", day("2025-07-01"), None, 4, None, None)],
                        "customer_id string, ticket_date date, complaint_type string, ticket_count int, csat_score double, resolution_time_min double"),
        "campaign": make([], "customer_id string, campaign_id string, campaign_date date, campaign_cost double"),
    }
    packages = make([("P1", "Data 1", "data", 10.0)], "package_id string, package_name string, package_type string, monthly_price double")
    catalog = make([("P1", 5.0, None)] * 2, "package_id string, data_quota_gb double, voice_quota_min int")
    scores = make([("A", 0.7, ["x"])], "customer_id string, churn_score double, factors array<string>")
    wh = SimpleNamespace(as_of=day("2025-07-01"), dim_customer=lambda: customers, dim_package=lambda: packages, fact=facts.get)
    found = {r.customer_id: r for r in customer_sections(wh, catalog, scores).collect()}
    a, b = found["A"], found["B"]
    assert (a.profile.region, a.profile.tenure_days) == ("Central", 30)
    assert tuple(a.package) == ("P1", "Data 1", "data", 10.0, 5.0, None)
    assert tuple(a.billing)[:4] == (7.0, "overdue", 9, 0.2)
    assert [tuple(x) for x in a.billing.monthly_bills] == [(day("2025-07-01"), 6.0, "overdue"), (day("2025-06-01"), 8.0, "paid")]
    assert tuple(a.usage) == (200.0, 10.0, 0.375, 7.0) and tuple(a.network) == (20.0, 0.5, None)
    assert tuple(a.service) == (6, 4.0, 15.0) and tuple(a.prediction) == (0.7, "HIGH", ["x"])
    assert [(e.event_date.isoformat()[5:], e.event_type) for e in a.timeline] == [
        ("07-01", "bill"), ("07-01", "ticket"), ("06-03", "usage"), ("06-02", "network"), ("06-02", "usage"),
        ("06-01", "bill"), ("06-01", "registration"), ("04-03", "ticket"), ("04-02", "ticket")]
    assert tuple(b.package) == (None,) * 6 and tuple(b.billing) == (None, None, None, None, [])
    assert tuple(b.service) == (0, None, None) and tuple(b.prediction) == (None, None, []) and b.timeline == []


def test_factors_explain_a_tree_by_what_raises_its_score(spark):
    rows = [(f"C{n}", int(n % 4 == 0), float(n % 4 == 0), float(n % 3)) for n in range(60)]
    table = spark.createDataFrame(rows, "customer_id string, label int, matters double, unused double")
    features = ["unused", "matters"]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), DecisionTreeClassifier(maxDepth=1)]).fit(table)
    found = {r.customer_id: (r.churn_score, r.factors) for r in scores_with_factors(model, table, features).collect()}
    assert found == {c: (1.0, ["matters"]) if label else (0.0, []) for c, label, *_ in rows}
