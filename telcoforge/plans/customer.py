"""Customer-level views: summaries, search page, timeline and the 360 row.

All summaries are grouped aggregates over every customer at once (no per
customer queries); a point lookup is a filter on their result.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse

SORTABLE = ("customer_id", "join_date", "age", "status")


def usage_summary(fact_usage: DataFrame) -> DataFrame:
    ok = F.col("peak_usage_mb").isNotNull() & F.col("data_usage_mb").isNotNull() & (F.col("data_usage_mb") > 0)
    return fact_usage.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("usage_days"),
        F.avg("data_usage_mb").alias("avg_data_mb"),
        F.avg("voice_minutes").alias("avg_voice_min"),
        F.avg(F.when(ok, F.col("peak_usage_mb") / F.col("data_usage_mb"))).alias("avg_peak_ratio"),
        F.max("usage_date").alias("last_usage_date"),
    )


def billing_summary(fact_billing: DataFrame) -> DataFrame:
    return fact_billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.avg("monthly_fee").alias("avg_monthly_fee"),
        F.count_if(F.col("payment_status") == "overdue").alias("overdue_bills"),
        F.max("overdue_days").alias("max_overdue_days"),
        F.max("billing_month").alias("last_billing_month"),
        # the status of the latest bill, not the alphabetical maximum
        F.max_by("payment_status", "billing_month").alias("last_payment_status"),
    )


def service_summary(fact_service: DataFrame) -> DataFrame:
    return fact_service.groupBy("customer_id").agg(
        F.sum("ticket_count").cast("bigint").alias("tickets"),
        F.avg("csat_score").alias("avg_csat"),
        F.avg("resolution_time_min").alias("avg_resolution_min"),
        F.avg("waiting_time_min").alias("avg_waiting_min"),
        F.sum("escalation_count").cast("bigint").alias("escalations"),
        F.max("ticket_date").alias("last_ticket_date"),
    )


def network_summary(fact_network: DataFrame) -> DataFrame:
    return fact_network.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.avg("drop_rate").alias("avg_drop_rate"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg("coverage_score").alias("avg_coverage_score"),
        F.avg("signal_strength").alias("avg_signal_strength"),
        F.max("measurement_date").alias("last_measurement_date"),
    )


def timeline(wh: Warehouse) -> DataFrame:
    """One row per customer event from registration and the five facts."""
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")

    def ev(df: DataFrame, date_col: str, kind: str, detail: Column, amount: Column) -> DataFrame:
        return df.select(
            "customer_id",
            F.col(date_col).alias("event_date"),
            F.lit(kind).alias("event_type"),
            detail.cast("string").alias("detail"),
            amount.cast("double").alias("amount"),
        )

    reg = wh.dim_customer().where(F.col("join_date").isNotNull())
    parts = [
        ev(reg, "join_date", "registration", null_s, null_d),
        ev(wh.fact("usage"), "usage_date", "usage", null_s, F.col("data_usage_mb")),
        ev(wh.fact("billing"), "billing_month", "bill", F.col("payment_status"), F.col("net_revenue")),
        ev(wh.fact("network"), "measurement_date", "network", null_s, F.col("drop_rate")),
        ev(wh.fact("service"), "ticket_date", "ticket", F.col("complaint_type"), F.col("ticket_count")),
        ev(wh.fact("campaign"), "campaign_date", "campaign", F.col("campaign_id"), F.col("campaign_cost")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search(
    dim_customer: DataFrame,
    status: str | None = None,
    lifecycle_stage: str | None = None,
    region_name: str | None = None,
    contract_type: str | None = None,
    search: str | None = None,
    sort_by: str = "customer_id",
    descending: bool = False,
    page: int = 1,
    size: int = 20,
) -> DataFrame:
    """One page of matching customers with the total and the page count.

    The page is a top-k (``offset`` + ``limit`` after ``orderBy``): each task
    keeps only ``page * size`` rows; the total is a separate distributed count.
    """
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    df = dim_customer
    for col, val in (("status", status), ("lifecycle_stage", lifecycle_stage),
                     ("region_name", region_name), ("contract_type", contract_type)):
        if val is not None:
            df = df.where(F.col(col) == F.lit(val))
    if search:
        # contains() is a literal substring test: % and _ carry no meaning
        df = df.where(F.lower(F.col("customer_id")).contains(search.lower()))
    key = F.col(sort_by).desc_nulls_first() if descending else F.col(sort_by).asc_nulls_last()
    order = [key] if sort_by == "customer_id" else [key, F.col("customer_id").asc()]
    rows = df.orderBy(*order).offset((page - 1) * size).limit(size)
    total = df.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("int").alias("total_pages")
    )
    return rows.crossJoin(F.broadcast(total)).select(
        "customer_id", "status", "lifecycle_stage", "region_name", "contract_type", "join_date", "age",
        F.col("total").cast("bigint"), "total_pages",
    )


def customer_360_rows(wh: Warehouse, scores: DataFrame | None = None) -> DataFrame:
    """One nested row per customer: profile, region, package, usage, billing,
    service, network, latest score with its factors, and the timeline, newest first.

    ``scores`` is an optional prediction log (customer_id, churn_score,
    risk_level, scored_at, factors); the latest row per customer is shown.
    A timeline has at most a few events per calendar day, as feed keys are unique.
    """
    pk = wh.dim_package()
    base = wh.dim_customer().join(pk, "package_id", "left")
    us = usage_summary(wh.fact("usage"))
    bs = billing_summary(wh.fact("billing"))
    ss = service_summary(wh.fact("service"))
    ns = network_summary(wh.fact("network"))
    event = F.struct("event_date", "event_type", "detail", "amount")
    recent = timeline(wh).groupBy("customer_id").agg(F.sort_array(F.collect_list(event), asc=False).alias("timeline"))
    from telcoforge.plans.features import churn_feature_rows

    indicators = churn_feature_rows(wh, wh.as_of).select(
        "customer_id",
        F.struct("complaint_spike_indicator", "payment_risk_score", "inactivity_risk",
                 "retention_campaign_eligible").alias("risk_indicators"),
    )
    out = base
    for part in (us, bs, ss, ns, recent, indicators):
        out = out.join(part, "customer_id", "left")
    if scores is not None:
        latest = scores.groupBy("customer_id").agg(
            F.max_by(F.struct("churn_score", "risk_level", "factors"), "scored_at").alias("latest_score")
        )
        out = out.join(latest, "customer_id", "left")
    else:
        out = out.withColumn(
            "latest_score",
            F.lit(None).cast("struct<churn_score:double,risk_level:string,factors:array<struct<feature:string,contribution:double>>>"),
        )
    return out.select(
        "customer_id",
        F.struct("gender", "age", "join_date", "contract_type", "status", "lifecycle_stage").alias("profile"),
        F.struct("city", "province", "region_name").alias("region"),
        F.struct("package_id", "package_name", "package_type", "monthly_price").alias("package"),
        F.struct("usage_days", "avg_data_mb", "avg_voice_min", "avg_peak_ratio", "last_usage_date").alias("usage"),
        F.struct("bills", "total_net_revenue", "avg_monthly_fee", "overdue_bills", "max_overdue_days",
                 "last_billing_month", "last_payment_status").alias("billing"),
        F.struct("tickets", "avg_csat", "avg_resolution_min", "avg_waiting_min", "escalations",
                 "last_ticket_date").alias("service"),
        F.struct("measurements", "avg_drop_rate", "avg_latency_ms", "avg_coverage_score",
                 "avg_signal_strength", "last_measurement_date").alias("network"),
        "latest_score",
        "risk_indicators",
        F.coalesce("timeline", F.array().cast("array<struct<event_date:date,event_type:string,detail:string,amount:double>>")).alias("timeline"),
    )


def history(wh: Warehouse, kind: str, customer_id: str | None = None, preset: str = "last_90d") -> DataFrame:
    """One customer's (or every customer's) usage, billing or ticket series in a period."""
    from telcoforge.functions.columns import time_range

    spec = {
        "usage": ("usage", "usage_date", ["data_usage_mb", "voice_minutes", "sms_count"]),
        "billing": ("billing", "billing_month", ["monthly_fee", "net_revenue", "payment_status"]),
        "service": ("service", "ticket_date", ["complaint_type", "ticket_count", "csat_score"]),
    }[kind]
    feed, date_col, cols = spec
    df = wh.fact(feed)
    if customer_id is not None:
        df = df.where(F.col("customer_id") == customer_id)
    return df.where(time_range(F.col(date_col), preset, wh.as_of)).select("customer_id", date_col, *cols)


# ---- query entry points ----------------------------------------------------------

def customer_usage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: usage days, average daily data and voice, mean peak share, last usage day."""
    return usage_summary(Warehouse(spark, base_dir).fact("usage"))


def customer_billing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: bills, revenue, average fee, overdue bills, worst delay, latest bill status."""
    return billing_summary(Warehouse(spark, base_dir).fact("billing"))


def customer_service_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: tickets, satisfaction, resolution and waiting times, escalations, last ticket."""
    return service_summary(Warehouse(spark, base_dir).fact("service"))


def customer_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer event (registration, usage, bill, network, ticket, campaign)."""
    return timeline(Warehouse(spark, base_dir))


def customer_search(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """One page of customers under optional filters and an id search; see ``search``."""
    return search(Warehouse(spark, base_dir).dim_customer(), **params)


def customer_360(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The nested customer-360 row of every customer.

    The latest score and its factors come from the promoted churn model, which is
    trained first where these inputs have none.
    """
    from telcoforge.plans.ml import registered_scores

    wh = Warehouse(spark, base_dir, as_of, materialize=True)
    return customer_360_rows(wh, registered_scores(wh, as_of=as_of))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

def _refs():
    from telcoforge.plans.warehouse import FACT_BILLING_SQL, FACT_SERVICE_SQL, FACT_USAGE_SQL
    return FACT_USAGE_SQL, FACT_BILLING_SQL, FACT_SERVICE_SQL


_FU, _FB, _FS = _refs()

CUSTOMER_USAGE_SUMMARY_SQL = f"""
select customer_id, count(*) as usage_days, avg(data_usage_mb) as avg_data_mb, avg(voice_minutes) as avg_voice_min,
       avg(case when peak_usage_mb is not null and data_usage_mb > 0 then peak_usage_mb / data_usage_mb end) as avg_peak_ratio,
       max(usage_date) as last_usage_date
from ({_FU}) u group by customer_id
"""

CUSTOMER_BILLING_SUMMARY_SQL = f"""
select customer_id, count(*) as bills, sum(net_revenue) as total_net_revenue, avg(monthly_fee) as avg_monthly_fee,
       count(*) filter (where payment_status = 'overdue') as overdue_bills, max(overdue_days) as max_overdue_days,
       max(billing_month) as last_billing_month, arg_max(payment_status, billing_month) as last_payment_status
from ({_FB}) b group by customer_id
"""

CUSTOMER_SERVICE_SUMMARY_SQL = f"""
select customer_id, cast(sum(ticket_count) as bigint) as tickets, avg(csat_score) as avg_csat,
       avg(resolution_time_min) as avg_resolution_min, avg(waiting_time_min) as avg_waiting_min,
       cast(sum(escalation_count) as bigint) as escalations, max(ticket_date) as last_ticket_date
from ({_FS}) s group by customer_id
"""


def _timeline_refs():
    from telcoforge.plans.warehouse import DIM_CUSTOMER_SQL, FACT_CAMPAIGN_SQL, FACT_NETWORK_SQL
    return DIM_CUSTOMER_SQL, FACT_NETWORK_SQL, FACT_CAMPAIGN_SQL


_DIMC, _FN, _FC = _timeline_refs()

CUSTOMER_TIMELINE_SQL = f"""
select customer_id, join_date as event_date, 'registration' as event_type, cast(null as varchar) as detail,
       cast(null as double) as amount from ({_DIMC}) d where join_date is not null
union all select customer_id, usage_date, 'usage', null, data_usage_mb from ({_FU}) u
union all select customer_id, billing_month, 'bill', payment_status, net_revenue from ({_FB}) b
union all select customer_id, measurement_date, 'network', null, drop_rate from ({_FN}) n
union all select customer_id, ticket_date, 'ticket', complaint_type, ticket_count from ({_FS}) s
union all select customer_id, campaign_date, 'campaign', campaign_id, campaign_cost from ({_FC}) c
"""

CUSTOMER_SEARCH_SQL = f"""
with d as ({_DIMC}), t as (select count(*) as total from d)
select customer_id, status, lifecycle_stage, region_name, contract_type, join_date, age, total,
       cast(ceil(total / 20) as int) as total_pages
from d, t order by customer_id limit 20
"""
