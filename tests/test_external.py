"""Profiling and quality scoring of a small external churn file made up for the test."""

from pyspark.sql import functions as F

from telcoforge.plans.external import categorical_profile, histograms, numeric_profile, quality_issues, quality_report
from telcoforge.sources.external import read_external

COLS = ("customerID gender SeniorCitizen Partner Dependents tenure PhoneService MultipleLines InternetService "
        "OnlineSecurity OnlineBackup DeviceProtection TechSupport StreamingTV StreamingMovies Contract "
        "PaperlessBilling PaymentMethod MonthlyCharges TotalCharges Churn").split()
TYPES = {"SeniorCitizen": "bigint", "tenure": "bigint", "MonthlyCharges": "double"}


def frame(spark, tmp_path, rows):
    schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in COLS)
    path = str(tmp_path / "telco_churn.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return read_external(spark, str(tmp_path))


def row(cid, tenure, monthly, total, churn="No", gender="Male"):
    return (cid, gender, 0, "Yes", "No", tenure, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "Month-to-month", "Yes", "Mailed check", monthly, total, churn)


def test_profile_quality_and_issues(spark, tmp_path):
    rows = [row(f"000{i}-ABCDE", i, 10.0 * i, str(10.0 * i * i), "Yes" if i % 2 else "No") for i in range(1, 7)]
    rows.append(row("0009-ZZZZZ", 0, 20.0, " ", gender="M"))  # blank total, unknown gender
    rows.append(row("0001-ABCDE", 1, 10.0, "10.0"))  # repeated id
    df = frame(spark, tmp_path, rows)
    prof = {r["column_name"]: r for r in numeric_profile(df).collect()}
    assert prof["tenure"]["min"] == 0 and prof["tenure"]["max"] == 6
    assert prof["TotalCharges"]["missing"] == 1 and prof["TotalCharges"]["count"] == 7
    hist = histograms(df).where(F.col("column_name") == "tenure").collect()
    assert len(hist) == 10 and sum(r["count"] for r in hist) == 8
    rep = quality_report(df).first()
    assert rep["rows_total"] == 8 and rep["uniqueness"] == 75.0
    issues = {(r["column_name"], r["rule"]): r for r in quality_issues(df).collect()}
    assert issues[("gender", "validity")]["failed_count"] == 1
    assert issues[("customerID", "uniqueness")]["failed_count"] == 2
    assert issues[("total_gte_monthly", "consistency")]["samples"] == ["0009-ZZZZZ"]
    top = categorical_profile(df).where(F.col("column_name") == "Churn").orderBy("rank").collect()
    assert [r["value"] for r in top] == ["No", "Yes"] and top[0]["count"] == 5


def test_constant_and_hundred_value_histograms(spark, tmp_path):
    rows = [row(f"{i:04d}-AAAAA", 5, float(i), "1.0") for i in range(100)]
    df = frame(spark, tmp_path, rows)
    h = {r["column_name"]: r for r in histograms(df).where(F.col("bin") == 0).collect()}
    monthly = histograms(df).where(F.col("column_name") == "MonthlyCharges").collect()
    assert len(monthly) == 10 and all(r["count"] == 10 for r in monthly)
    assert h["tenure"]["count"] == 100 and histograms(df).where(F.col("column_name") == "tenure").count() == 1


def test_upsert_policies(spark):
    from telcoforge.operators.upsert import insert_missing, replace_slice, upsert

    old = spark.createDataFrame([("a", "M", "active", "One year"), ("b", "F", "active", "Two year")],
                                "id string, gender string, status string, contract string")
    new = spark.createDataFrame([("a", "F", "churned", None), ("c", "M", "active", "One year")],
                                "id string, gender string, status string, contract string")
    got = {r["id"]: r for r in upsert(old, new, ["id"], overwrite=["gender", "status"], keep_if_null=["contract"]).collect()}
    assert (got["a"]["gender"], got["a"]["status"], got["a"]["contract"]) == ("F", "churned", "One year")
    assert got["b"]["status"] == "active" and got["c"]["contract"] == "One year"
    assert [r["id"] for r in insert_missing(old, new, ["id"]).collect()] == ["c"]
    merged = sorted(tuple(r) for r in replace_slice(old, new, ["id"]).collect())
    assert merged == [("a", "F", "churned", None), ("b", "F", "active", "Two year"), ("c", "M", "active", "One year")]
