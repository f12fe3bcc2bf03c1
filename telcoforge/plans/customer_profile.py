"""The complete customer view with fixed sections, for pages that show one customer at a time.

Every section is always there: without data its fields are null and its lists
empty. Risk factors belong to the model that gives the score, whatever its kind.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, risk_level
from telcoforge.plans.customer import timeline, usage_summary
from telcoforge.plans.ml import DEFAULT_SEED, MODEL_FEATURES, feature_matrix, promoted_model
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse
from telcoforge.sources.feeds import read_table

COMPLAINT_DAYS = 90


def scores_with_factors(model: PipelineModel, rows: DataFrame, features: list[str], k: int = 5) -> DataFrame:
    """customer_id, churn_score and the ``k`` features that raise it most, for rows of customer_id and the features.

    A feature raises a customer's score by what the score loses when the mean of
    all rows takes the place of the customer's value. All variants are scored in one pass.
    """
    means = rows.agg(F.array(*[F.avg(c) for c in features]).alias("means"))  # one row
    variants = rows.select("customer_id", F.array(*[F.col(c).cast("double") for c in features]).alias("own")).crossJoin(F.broadcast(means))
    variants = variants.withColumn("at", F.explode(F.sequence(F.lit(-1), F.lit(len(features) - 1))))
    values = F.transform("own", lambda value, i: F.when(i == F.col("at"), F.element_at("means", i + 1)).otherwise(value))
    scored = model.stages[-1].transform(variants.select("customer_id", "at", array_to_vector(values).alias("features")))
    scored = scored.select("customer_id", "at", vector_to_array("probability")[1].alias("score"))
    names = F.array(*[F.lit(c) for c in features])
    found = scored.groupBy("customer_id").agg(  # one value for each feature
        F.max(F.when(F.col("at") < 0, F.col("score"))).alias("score"),
        F.sort_array(F.collect_list(F.when(F.col("at") >= 0, F.struct("score", "at")))).alias("without"))
    raising = F.filter("without", lambda w: w["score"] < F.col("score"))
    return found.select("customer_id", F.round("score", 4).alias("churn_score"),
                        F.transform(F.slice(raising, 1, k), lambda w: F.get(names, w["at"])).alias("factors"))


def customer_sections(wh: Warehouse, catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """One nested row per customer. ``catalog`` has the packages' quotas, ``scores`` customer_id, churn_score and factors."""
    as_of = as_date(wh.as_of)
    bills = wh.fact("billing").groupBy("customer_id").agg(
        F.avg("net_revenue").alias("arpu"),
        F.max_by(F.struct("payment_status", "overdue_days"), "billing_month").alias("last"),
        F.avg(F.when(F.col("package_price") > 0, F.try_divide("discount_amount", "package_price"))).alias("discount_ratio"),
        F.sort_array(F.collect_list(F.struct(F.col("billing_month").alias("month"), F.col("net_revenue").cast("double").alias("net_revenue"),
                                             F.col("payment_status").alias("status"))), asc=False).alias("monthly_bills"))
    use = usage_summary(wh.fact("usage")).join(
        wh.fact("usage").groupBy("customer_id").agg(F.sum("roaming_usage_mb").alias("roaming_usage_mb")), "customer_id")
    network = wh.fact("network").groupBy("customer_id").agg(
        *[F.avg(c).alias(c) for c in ("latency_ms", "drop_rate", "coverage_score")])
    lately = (F.col("ticket_date") > F.date_sub(as_of, COMPLAINT_DAYS)) & (F.col("ticket_date") <= as_of)
    tickets = wh.fact("service").groupBy("customer_id").agg(
        F.sum(F.when(lately, F.col("ticket_count"))).cast("bigint").alias("complaints"),
        F.avg("csat_score").alias("avg_csat"), F.avg("resolution_time_min").alias("avg_resolution_time_min"))
    # Ascending with the date turned round: newest first, then by type and detail, nulls first.
    event = F.struct((-F.unix_date("event_date")).alias("age"), "event_type", "detail", "amount", "event_date")
    events = timeline(wh).groupBy("customer_id").agg(F.sort_array(F.collect_list(event)).alias("events"))
    quotas = catalog.groupBy("package_id").agg(F.first("data_quota_gb").alias("data_quota_gb"), F.first("voice_quota_min").alias("voice_quota_min"))
    package = wh.dim_package().join(quotas, "package_id", "left")
    package = package.select("package_id", F.struct("package_id", "package_name", "package_type", "monthly_price", "data_quota_gb", "voice_quota_min").alias("package"))
    rows = wh.dim_customer().join(package, "package_id", "left")
    for part in (bills, use, network, tickets, events, scores):
        rows = rows.join(part, "customer_id", "left")

    def field(column: str, name: str, kind: str = "double"):
        return F.col(column).cast(kind).alias(name)

    def listed(column, kind: str):
        return F.coalesce(column, F.array().cast(f"array<{kind}>"))

    return rows.select(
        "customer_id",
        F.struct("gender", field("age", "age", "int"), "city", F.col("region_name").alias("region"), "join_date", "contract_type", "status",
                 "lifecycle_stage", F.datediff(as_of, "join_date").alias("tenure_days")).alias("profile"),
        F.struct(*[F.col(f"package.{c}").alias(c) for c in ("package_id", "package_name", "package_type", "monthly_price", "data_quota_gb")],
                 field("package.voice_quota_min", "voice_quota_min", "int")).alias("package"),
        F.struct(field("arpu", "arpu"), F.col("last.payment_status").alias("last_payment_status"), field("last.overdue_days", "overdue_days", "int"),
                 field("discount_ratio", "discount_ratio"),
                 listed(F.col("monthly_bills"), "struct<month:date,net_revenue:double,status:string>").alias("monthly_bills")).alias("billing"),
        F.struct(field("avg_data_mb", "avg_daily_data_mb"), field("avg_voice_min", "avg_daily_voice_min"), field("avg_peak_ratio", "peak_usage_ratio"),
                 field("roaming_usage_mb", "roaming_usage_mb")).alias("usage"),
        F.struct(field("latency_ms", "avg_latency_ms"), field("drop_rate", "drop_rate"), field("coverage_score", "coverage_score")).alias("network"),
        F.struct(F.coalesce("complaints", F.lit(0).cast("bigint")).alias("total_complaints_90d"), "avg_csat", "avg_resolution_time_min").alias("service"),
        F.struct(F.col("churn_score").alias("churn_risk_score"), F.when(F.col("churn_score").isNotNull(), risk_level(F.col("churn_score"))).alias("risk_level"),
                 listed(F.col("factors"), "string").alias("top_risk_factors")).alias("prediction"),
        listed(F.transform("events", lambda e: F.struct(*[e[c].alias(c) for c in ("event_date", "event_type", "detail", "amount")])),
               "struct<event_date:date,event_type:string,detail:string,amount:double>").alias("timeline"),
    )


def complete_customer_view(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile, package, billing, usage, network, service, churn prediction and whole timeline of every customer."""
    wh = Warehouse(spark, base_dir, as_of, materialize=True)
    model, _, _ = promoted_model(wh, seed, as_of)
    scores = scores_with_factors(model, feature_matrix(wh, as_of), MODEL_FEATURES)
    return customer_sections(wh, read_table(spark, base_dir, "package_catalog"), scores)
