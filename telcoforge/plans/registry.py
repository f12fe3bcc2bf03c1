"""Metric and feature registries as tables, and the all-KPI report.

The registries are declared data: the fifty KPIs with their category, unit
and what is computed, and the forty-four customer features. The
all-KPI report computes every KPI for one month (and optionally one region)
from the per-fact KPI blocks, one aggregate per fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, month_start, ratio
from telcoforge.plans.analytics import campaign_churn, campaign_returns
from telcoforge.plans.kpis import DEFAULT_SLA_MINUTES, customer_block, marketing_block, network_block, revenue_block, service_block, usage_block
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse

#: KPIs by category: unit, and what all_kpis computes for the month (and region) asked for.
_KPIS = {
    "customer": {
        "active_customers": ("count", "customers whose latest status is active"),
        "new_customers": ("count", "customers who joined within the month"),
        "churned_customers": ("count", "customers whose latest status is churned, whenever they left"),
        "premium_customers": ("count", "active customers on a premium package"),
        "at_risk_customers": ("count", "customers scored 0.6 or more by the churn model; empty without scores"),
        "churn_rate": ("%", "churned customers as a share of all customers known by the month's end"),
        "retention_rate": ("%", "still active among customers who had joined before the month"),
        "customer_growth_rate": ("%", "joined less churned, per customer known before the month"),
        "customer_lifetime": ("months", "mean time since joining, in months of average length"),
        "clv": ("USD", "revenue per paying customer x margin x expected months"),
    },
    "revenue": {
        "net_revenue": ("USD", "fees less discounts on the month's bills"),
        "mrr": ("USD", "net revenue of one billing month"),
        "revenue_growth_rate": ("%", "net revenue against the month before"),
        "arpu": ("USD", "net revenue per customer billed"),
        "arpu_by_region": ("USD", "net revenue per customer billed, region by region"),
        "package_revenue": ("USD", "net revenue, package by package"),
        "upsell_revenue": ("USD", "extra net revenue of customers who moved to a dearer package"),
        "average_discount": ("USD", "mean discount on a bill"),
        "discount_ratio": ("%", "mean share of the package price that is discounted"),
        "gross_margin": ("%", "the margin given as a parameter"),
    },
    "usage": {
        "avg_daily_data": ("MB", "mean data of a customer-day"),
        "avg_daily_voice": ("min", "mean calling time of a customer-day"),
        "avg_daily_sms": ("count", "mean messages of a customer-day"),
        "roaming_usage": ("MB", "all data used abroad"),
        "peak_usage_ratio": ("%", "share of data used in peak hours"),
        "night_usage_ratio": ("%", "share of data used outside peak hours"),
        "weekend_usage_ratio": ("%", "share of data used on Saturdays and Sundays"),
        "data_quota_utilization": ("%", "thirty days' data against the quota in the package name"),
    },
    "network": {
        "service_availability": ("%", "what mean dropped calls and lost packets leave of 1"),
        "drop_rate": ("%", "mean share of dropped calls"),
        "packet_loss": ("%", "mean share of lost packets"),
        "avg_latency": ("ms", "mean delay"),
        "coverage_score": ("score", "mean coverage, 0 to 100"),
        "signal_strength": ("score", "mean signal, 0 to 100"),
    },
    "service": {
        "complaint_count": ("count", "tickets opened"),
        "complaint_by_type": ("count", "tickets opened, type by type"),
        "first_response_time": ("min", "mean wait for an answer"),
        "ticket_resolution_time": ("min", "mean time to a solution"),
        "resolution_rate": ("%", "share of tickets solved within the agreed time"),
        "escalation_rate": ("%", "share of ticket rows with an escalation"),
        "csat": ("score", "mean satisfaction, 1 to 5"),
        "csat_trend": ("delta", "mean satisfaction less that of the month before"),
    },
    "marketing": {
        "campaign_cost": ("USD", "what the month's touches cost"),
        "campaign_revenue": ("USD", "net revenue of converted customers within the window after their touch"),
        "campaign_roi": ("ratio", "what campaigns brought in beyond their cost, per unit of cost"),
        "cac": ("USD", "campaign cost per new customer"),
        "promotion_conversion": ("%", "share of touches that converted"),
        "channel_conversion": ("%", "share of touches that converted, channel by channel"),
        "coupon_usage": ("%", "share of touches whose coupon was used"),
        "retention_campaign_success": ("%", "churn of customers never reached less churn of those reached"),
    },
}
METRICS = [(name, category, unit, text) for category, kpis in _KPIS.items() for name, (unit, text) in kpis.items()]

#: Customer features by branch, with what the feature builder computes.
_FEATURES = {
    "profile": {
        "customer_age": "age in years",
        "tenure_days": "days since joining",
        "contract_duration_months": "whole months since joining",
        "is_prepaid": "1 for prepaid contracts",
        "is_postpaid": "1 for postpaid contracts",
    },
    "usage": {
        "avg_daily_data_mb": "mean data of a day with usage in the window",
        "avg_daily_voice_min": "mean calling time of a day with usage in the window",
        "data_usage_trend": "slope of daily data over the window",
        "voice_usage_trend": "slope of daily calling time over the window",
        "peak_usage_ratio": "share of data in peak hours",
        "night_usage_ratio": "share of data outside peak hours",
        "weekend_usage_ratio": "share of data on weekends",
        "roaming_ratio": "share of data used abroad",
        "international_ratio": "share of calling time to other countries",
        "data_quota_utilization": "a month's data against the package quota",
        "is_heavy_user": "1 above the 80th percentile of daily data",
    },
    "billing": {
        "arpu": "mean net revenue of the last bills",
        "revenue_trend": "slope of net revenue over the last bills",
        "discount_ratio": "mean discounted share of the package price",
        "overdue_count": "bills paid late or not at all",
        "payment_delay_avg": "mean days overdue",
        "recharge_frequency": "mean days from one bill to the next",
        "package_upgrade_count": "moves to a dearer package",
        "package_downgrade_count": "moves to a cheaper package",
        "is_premium": "1 on a premium package or above the 80th percentile of revenue",
    },
    "network": {
        "network_quality_index": "coverage, less penalties for dropped calls and delay",
        "coverage_score_avg": "mean coverage in the window",
        "signal_stability": "1 less the signal's relative deviation",
        "drop_rate_avg": "mean share of dropped calls in the window",
        "drop_rate_trend": "slope of the share of dropped calls",
        "latency_avg_ms": "mean delay in the window",
        "latency_trend": "slope of the delay",
    },
    "service": {
        "complaint_frequency": "tickets for each day of the window",
        "complaint_trend": "slope of daily tickets",
        "days_since_last_complaint": "days since the latest ticket",
        "network_complaint_ratio": "share of tickets about the network",
        "billing_complaint_ratio": "share of tickets about bills",
        "escalation_frequency": "escalations for each day of the window",
        "avg_waiting_time_min": "mean wait for an answer",
        "avg_resolution_time_min": "mean time to a solution",
        "csat_avg": "mean satisfaction, where given",
        "csat_trend": "slope of satisfaction",
    },
    "campaign": {
        "promotion_response_rate": "share of touches that converted",
        "days_since_last_campaign": "days since the latest touch",
    },
}
FEATURES = [(name, branch, text) for branch, features in _FEATURES.items() for name, text in features.items()]


def registry_frame(spark: SparkSession, category: str | None = None, include_deprecated: bool = False) -> DataFrame:
    rows = [("metric", n, c, u, f, False) for n, c, u, f in METRICS]
    rows += [("feature", n, c, None, f, False) for n, c, f in FEATURES]
    df = spark.createDataFrame(rows, "kind string, name string, category string, unit string, formula string, deprecated boolean")
    if category is not None:
        df = df.where(F.col("category") == category)
    if not include_deprecated:
        df = df.where(~F.col("deprecated"))
    return df.orderBy("kind", "category", "name")


def metric_registry_table(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    """The metric and feature registries as one table, optionally for one category.

    Each registered metric also carries how many monthly values the delivered
    data yields for it, so the registry doubles as a coverage report.
    """
    from telcoforge.plans.kpis import metric_series

    reg = registry_frame(spark, category)
    series = metric_series(Warehouse(spark, base_dir)).select(
        F.split("metric", ":")[0].alias("name"), "month"
    ).groupBy("name").agg(F.countDistinct("month").alias("months_with_values"))
    series = series.withColumn("kind", F.lit("metric"))  # some features share a metric's name
    return reg.join(series, ["kind", "name"], "left").select(
        "kind", "name", "category", "unit", "formula", "deprecated",
        F.coalesce("months_with_values", F.lit(0)).cast("bigint").alias("months_with_values"),
    )


def all_kpis(wh: Warehouse, period: dt.date, region: str | None = None, margin: float = 0.3,
             lifetime_months: float = 24.0, sla_minutes: float = DEFAULT_SLA_MINUTES,
             scores: DataFrame | None = None) -> DataFrame:
    """Every registered KPI for one month (and region), long form with unit and category."""
    spark = wh.spark
    if region is not None:
        wh = wh.in_region(region)
    month = as_date(period)
    period_end = F.date_sub(F.add_months(month, 1), 1)

    facts = {f: wh.fact(f) for f in ("usage", "network", "service", "campaign", "billing")}
    dim = wh.dim_customer()
    blocks = (
        usage_block(facts["usage"]).unionByName(network_block(facts["network"]))
        .unionByName(service_block(facts["service"], sla_minutes))
        .unionByName(marketing_block(facts["campaign"], dim))
        .unionByName(revenue_block(facts["billing"]))
        .where(F.col("month") == month).drop("month")
    )
    period_end_date = (dt.date(period.year + period.month // 12, period.month % 12 + 1, 1) - dt.timedelta(days=1))
    cust = customer_block(dim, wh.dim_package(), period, period_end_date, wh.as_of)
    bills = facts["billing"].where(F.col("billing_month").between(month, period_end))
    quota = wh.dim_package().select(
        "package_id", F.regexp_extract("package_name", r"(\d+)\s*GB", 1).try_cast("double").alias("_gb"))
    usage_m = facts["usage"].where(month_start(F.col("usage_date")) == month).join(quota, "package_id", "left")
    extras = bills.agg(F.sum("net_revenue").alias("net_revenue"), ratio(F.sum("net_revenue"), F.countDistinct("customer_id")).alias("_arpu")).crossJoin(
        usage_m.agg(F.avg(ratio(F.col("data_usage_mb") * 30, F.col("_gb") * 1024)).alias("data_quota_utilization"))
    ).crossJoin(
        dim.agg(ratio(F.count_if((F.col("join_date") < month) & (F.col("status") == "active")),
                      F.count_if(F.col("join_date") < month)).alias("retention_rate"))
    )
    camp = campaign_returns(wh).join(
        facts["campaign"].where(month_start(F.col("campaign_date")) == month).select("campaign_id").distinct(), "campaign_id"
    ).agg(F.sum("attributed_revenue").alias("campaign_revenue"), F.sum("cost").alias("_cost"))
    success = campaign_churn(wh).where(F.col("promotion_type") == "all").select(F.col("success").alias("retention_campaign_success"))
    if scores is not None:
        scores = scores.join(dim, "customer_id", "left_semi")
    at_risk = (scores.agg(F.count_if(F.col("churn_score") >= 0.6).alias("at_risk_customers")) if scores is not None
               else spark.range(1).select(F.lit(None).cast("long").alias("at_risk_customers")))
    wide = extras.crossJoin(camp).crossJoin(success).crossJoin(at_risk).select(
        "net_revenue", "data_quota_utilization", "retention_rate", "campaign_revenue",
        ratio(F.col("campaign_revenue") - F.col("_cost"), F.col("_cost")).alias("campaign_roi"),
        "retention_campaign_success", "at_risk_customers",
        F.lit(margin).alias("gross_margin"),
        (F.col("_arpu") * F.lit(margin) * F.lit(lifetime_months)).alias("clv"),
    )
    extra_long = wide.unpivot([], [c for c in wide.columns], "metric", "value").select(
        "metric", F.round(F.col("value").cast("double"), 4).alias("value"))
    allv = blocks.unionByName(cust).unionByName(extra_long)
    reg = spark.createDataFrame([(n, c, u) for n, c, u, _ in METRICS], "name string, category string, unit string")
    out = allv.withColumn("name", F.split("metric", ":")[0]).join(F.broadcast(reg), "name", "inner")
    return out.select(
        "metric", "category", "unit", "value", month.alias("period"),
        F.lit(region).cast("string").alias("region"),
    )
