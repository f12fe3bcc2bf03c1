"""The KPI registry compiled to one aggregate per fact table.

Each block groups its fact by calendar month once, computes every metric of
the block as a column of that single aggregate, and unpivots to the long
``(metric, month, value)`` form. Per-value metrics (by complaint type,
channel, package, region) come from a second grouped aggregate of the same
fact. Values are rounded to 4 decimals; a zero or null denominator gives null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, month_start, ratio
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse

DEFAULT_SLA_MINUTES = 1440.0


def money_sum(col) -> Column:
    """Exact sum of a money column (decimal, six places), returned as double.

    A floating-point sum depends on the order rows arrive in, so a KPI rounded
    to four decimals could change from one run to the next; the decimal sum
    does not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,6)")).cast("double")


# KPI values are rounded half away from zero on their shortest decimal form
# (Spark's ``round`` on doubles); the reference SQL rounds through a decimal.


def _long(wide: DataFrame, metrics: list[str]) -> DataFrame:
    """Unpivot metric columns of a per-month aggregate to (metric, month, value)."""
    return wide.unpivot(["month"], metrics, "metric", "value").select(
        "metric", "month", F.round(F.col("value").cast("double"), 4).alias("value")
    )


def _per_value(df: DataFrame, prefix: str, col: str, value: Column) -> DataFrame:
    """Rows of ``prefix:<value of col>`` per month; a null value is named 'null'."""
    name = F.concat(F.lit(prefix + ":"), F.coalesce(F.col(col).cast("string"), F.lit("null")))
    return df.groupBy("month", name.alias("metric")).agg(value.alias("value")).select(
        "metric", "month", F.round(F.col("value").cast("double"), 4).alias("value")
    )


def _previous_month_value(df: DataFrame, metric_col: str) -> DataFrame:
    """Attach the value of the previous calendar month (null when absent)."""
    prev = df.select(F.add_months("month", 1).alias("month"), F.col(metric_col).alias(f"_prev_{metric_col}"))
    return df.join(prev, "month", "left")


def usage_block(fact_usage: DataFrame) -> DataFrame:
    u = fact_usage.withColumn("month", month_start(F.col("usage_date")))
    both = F.col("data_usage_mb").isNotNull() & F.col("peak_usage_mb").isNotNull()
    weekend = F.dayofweek("usage_date").isin(1, 7)
    data = F.col("data_usage_mb")
    wide = u.groupBy("month").agg(
        F.avg("data_usage_mb").alias("avg_daily_data"),
        F.avg("voice_minutes").alias("avg_daily_voice"),
        F.avg("sms_count").alias("avg_daily_sms"),
        F.sum("roaming_usage_mb").alias("roaming_usage"),
        F.sum(F.when(both, F.col("peak_usage_mb"))).alias("_peak"),
        F.sum(F.when(both, data)).alias("_data_both"),
        F.sum(F.when(both, data - F.col("peak_usage_mb"))).alias("_offpeak"),
        F.sum(F.when(weekend, data)).alias("_weekend"),
        F.sum(data).alias("_data"),
    )
    wide = wide.select(
        "month", "avg_daily_data", "avg_daily_voice", "avg_daily_sms", "roaming_usage",
        ratio(F.col("_peak"), F.col("_data_both")).alias("peak_usage_ratio"),
        ratio(F.col("_offpeak"), F.col("_data_both")).alias("night_usage_ratio"),
        ratio(F.col("_weekend"), F.col("_data")).alias("weekend_usage_ratio"),
    )
    return _long(wide, [c for c in wide.columns if c != "month"])


def network_block(fact_network: DataFrame) -> DataFrame:
    n = fact_network.withColumn("month", month_start(F.col("measurement_date")))
    wide = n.groupBy("month").agg(
        F.avg("drop_rate").alias("drop_rate"),
        F.avg("latency_ms").alias("avg_latency"),
        F.avg("coverage_score").alias("coverage_score"),
        F.avg("signal_strength").alias("signal_strength"),
        F.avg("packet_loss").alias("packet_loss"),
    )
    wide = wide.withColumn("service_availability", F.lit(1.0) - F.col("drop_rate") - F.col("packet_loss"))
    return _long(wide, [c for c in wide.columns if c != "month"])


def service_block(fact_service: DataFrame, sla_minutes: float = DEFAULT_SLA_MINUTES) -> DataFrame:
    s = fact_service.withColumn("month", month_start(F.col("ticket_date")))
    wide = s.groupBy("month").agg(
        F.sum("ticket_count").alias("complaint_count"),
        F.avg("resolution_time_min").alias("ticket_resolution_time"),
        F.avg("csat_score").alias("csat"),
        F.avg("waiting_time_min").alias("first_response_time"),
        ratio(F.count_if(F.col("escalation_count") > 0), F.count(F.lit(1))).alias("escalation_rate"),
        ratio(F.count_if(F.col("resolution_time_min") <= F.lit(sla_minutes)), F.count(F.lit(1))).alias("resolution_rate"),
    )
    wide = _previous_month_value(wide, "csat").withColumn("csat_trend", F.col("csat") - F.col("_prev_csat")).drop("_prev_csat")
    metrics = ["complaint_count", "ticket_resolution_time", "csat", "first_response_time",
               "escalation_rate", "resolution_rate", "csat_trend"]
    by_type = _per_value(s, "complaint_by_type", "complaint_type", F.count(F.lit(1)))
    return _long(wide, metrics).unionByName(by_type)


def marketing_block(fact_campaign: DataFrame, dim_customer: DataFrame) -> DataFrame:
    c = fact_campaign.withColumn("month", month_start(F.col("campaign_date")))
    conv = F.coalesce(F.col("converted"), F.lit(False))
    coupon = F.coalesce(F.col("coupon_used"), F.lit(False))
    wide = c.groupBy("month").agg(
        ratio(F.count_if(conv), F.count(F.lit(1))).alias("promotion_conversion"),
        ratio(F.count_if(coupon), F.count(F.lit(1))).alias("coupon_usage"),
        money_sum("campaign_cost").alias("campaign_cost"),
    )
    joiners = dim_customer.where(F.col("join_date").isNotNull()).groupBy(
        month_start(F.col("join_date")).alias("month")
    ).agg(F.count(F.lit(1)).alias("_new"))
    wide = wide.join(joiners, "month", "left").withColumn("cac", ratio(F.col("campaign_cost"), F.col("_new")))
    metrics = ["promotion_conversion", "coupon_usage", "campaign_cost", "cac"]
    by_channel = _per_value(c, "channel_conversion", "channel", ratio(F.count_if(conv), F.count(F.lit(1))))
    return _long(wide, metrics).unionByName(by_channel)


def revenue_block(fact_billing: DataFrame) -> DataFrame:
    b = fact_billing.withColumn("month", month_start(F.col("billing_month")))
    price_ok = F.col("discount_amount").isNotNull() & F.col("package_price").isNotNull() & (F.col("package_price") > 0)
    # previous bill of the same customer: a customer has at most one bill per month,
    # so this window's partitions stay small even for the largest account
    w = Window.partitionBy("customer_id").orderBy("billing_month")
    b = b.withColumns({
        "_prev_price": F.lag("package_price").over(w),
        "_prev_rev": F.lag("net_revenue").over(w),
    })
    upsell = F.when(F.col("package_price") > F.col("_prev_price"), F.col("net_revenue") - F.col("_prev_rev"))
    wide = b.groupBy("month").agg(
        money_sum("net_revenue").alias("mrr"),
        F.countDistinct("customer_id").alias("_customers"),
        F.avg("discount_amount").alias("average_discount"),
        F.avg(F.when(price_ok, F.col("discount_amount") / F.col("package_price"))).alias("discount_ratio"),
        money_sum(upsell).alias("upsell_revenue"),
    )
    wide = wide.withColumn("arpu", ratio(F.col("mrr"), F.col("_customers")))
    prev = wide.select(F.add_months("month", 1).alias("month"), F.col("mrr").alias("_prev_mrr"))
    wide = wide.join(prev, "month", "left").withColumn(
        "revenue_growth_rate", ratio(F.col("mrr") - F.col("_prev_mrr"), F.col("_prev_mrr"))
    )
    metrics = ["mrr", "arpu", "revenue_growth_rate", "average_discount", "discount_ratio", "upsell_revenue"]
    by_package = _per_value(b, "package_revenue", "package_id", money_sum("net_revenue"))
    by_region = _per_value(b, "arpu_by_region", "region_name", ratio(money_sum("net_revenue"), F.countDistinct("customer_id")))
    return _long(wide, metrics).unionByName(by_package).unionByName(by_region)


def customer_block(dim_customer: DataFrame, dim_package: DataFrame, period_start, period_end, as_of) -> DataFrame:
    ps, pe, ao = as_date(period_start), as_date(period_end), as_date(as_of)
    types = dim_package.select("package_id", "package_type")
    c = dim_customer.join(types, "package_id", "left")
    agg = c.agg(
        F.count_if(F.col("status") == "active").alias("active_customers"),
        F.count_if(F.col("status") == "churned").alias("churned_customers"),
        F.count_if(F.col("join_date").between(ps, pe)).alias("new_customers"),
        F.count_if(F.col("join_date") < ps).alias("customers_at_start"),
        F.count(F.lit(1)).alias("_all"),
        F.avg(F.datediff(ao, F.col("join_date")) / F.lit(30.44)).alias("customer_lifetime"),
        F.count_if(F.col("package_type") == "premium").alias("premium_customers"),
    )
    agg = agg.withColumns({
        "churn_rate": ratio(F.col("churned_customers"), F.col("_all")),
        "customer_growth_rate": ratio(F.col("new_customers") - F.col("churned_customers"), F.col("customers_at_start")),
    })
    metrics = ["active_customers", "new_customers", "churned_customers", "customers_at_start", "churn_rate",
               "customer_growth_rate", "customer_lifetime", "premium_customers"]
    return agg.unpivot([], metrics, "metric", "value").select(
        "metric", F.round(F.col("value").cast("double"), 4).alias("value")
    )


def slices(fact_billing: DataFrame, dim_customer: DataFrame, dim_package: DataFrame, as_of) -> DataFrame:
    """Revenue and paying customers by five dimensions and overall, one pass."""
    ao = as_date(as_of)
    cust = dim_customer.select(
        "customer_id", F.col("package_id").alias("_pkg"), "contract_type", "age", "join_date"
    )
    rows = fact_billing.select("customer_id", "net_revenue", "region_name").join(cust, "customer_id", "left")
    rows = rows.join(dim_package.select(F.col("package_id").alias("_pkg"), "package_type"), "_pkg", "left")
    age = F.col("age")
    age_group = (
        F.when(age.isNull(), "unknown").when(age < 25, "<25").when(age < 35, "25-34")
        .when(age < 45, "35-44").when(age < 55, "45-54").otherwise("55+")
    )
    days = F.datediff(ao, F.col("join_date"))
    tenure = (
        F.when(days.isNull(), "unknown").when(days < 90, "0-3m").when(days < 365, "3-12m")
        .when(days < 730, "1-2y").otherwise("2y+")
    )
    def pair(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("dim_value"))

    pairs = F.array(
        pair("all", F.lit(None)),
        pair("region_name", F.col("region_name")),
        pair("package_type", F.col("package_type")),
        pair("contract_type", F.col("contract_type")),
        pair("age_group", age_group),
        pair("tenure_band", tenure),
    )
    exploded = rows.select("customer_id", "net_revenue", F.inline(pairs))
    g = exploded.groupBy("dimension", "dim_value").agg(
        F.sum("net_revenue").alias("revenue"), F.countDistinct("customer_id").alias("customers")
    )
    return g.select(
        "dimension", "dim_value", F.col("revenue").cast("double"), F.col("customers").cast("bigint"),
        ratio(F.col("revenue"), F.col("customers")).alias("arpu"),
    )


def metric_series(wh: Warehouse, sla_minutes: float = DEFAULT_SLA_MINUTES) -> DataFrame:
    """All monthly KPI series (metric, month, value) with null values dropped."""
    blocks = [
        usage_block(wh.fact("usage")),
        network_block(wh.fact("network")),
        service_block(wh.fact("service"), sla_minutes),
        marketing_block(wh.fact("campaign"), wh.dim_customer()),
        revenue_block(wh.fact("billing")),
    ]
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out.where(F.col("value").isNotNull())


# ---- query entry points --------------------------------------------------------

def kpi_usage_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage KPIs per month: per customer-day averages, roaming, peak/off-peak/weekend shares."""
    return usage_block(Warehouse(spark, base_dir).fact("usage"))


def kpi_network_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network KPIs per month: drop rate, latency, coverage, signal, packet loss, availability."""
    return network_block(Warehouse(spark, base_dir).fact("network"))


def kpi_service_block(spark: SparkSession, base_dir: str, sla_minutes: float = DEFAULT_SLA_MINUTES) -> DataFrame:
    """Service KPIs per month: complaints, times, satisfaction, escalation and SLA rates."""
    return service_block(Warehouse(spark, base_dir).fact("service"), sla_minutes)


def kpi_marketing_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing KPIs per month: conversion, coupon use, cost, channel conversion, CAC."""
    wh = Warehouse(spark, base_dir)
    return marketing_block(wh.fact("campaign"), wh.dim_customer())


def kpi_revenue_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue KPIs per month: MRR, ARPU, growth, discounts, per package/region, upsell."""
    return revenue_block(Warehouse(spark, base_dir).fact("billing"))


def kpi_customer_block(
    spark: SparkSession,
    base_dir: str,
    period_start=dt.date(2025, 6, 1),
    period_end=dt.date(2025, 6, 30),
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Customer KPIs for one period: active, new, churned, premium, churn and growth rates, lifetime."""
    wh = Warehouse(spark, base_dir, as_of)
    return customer_block(wh.dim_customer(), wh.dim_package(), period_start, period_end, as_of)


def kpi_slices(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net revenue, paying customers and ARPU by region, package type, contract, age group, tenure band."""
    wh = Warehouse(spark, base_dir, as_of)
    return slices(wh.fact("billing"), wh.dim_customer(), wh.dim_package(), as_of)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

def _refs():
    from telcoforge.plans.warehouse import FACT_NETWORK_SQL, FACT_USAGE_SQL
    return FACT_USAGE_SQL, FACT_NETWORK_SQL


_FU, _FN = _refs()

KPI_USAGE_BLOCK_SQL = f"""
with g as (
  select date_trunc('month', usage_date)::date as month,
         avg(data_usage_mb) as avg_daily_data, avg(voice_minutes) as avg_daily_voice, avg(sms_count) as avg_daily_sms,
         sum(roaming_usage_mb) as roaming_usage,
         sum(peak_usage_mb) filter (where data_usage_mb is not null and peak_usage_mb is not null)
           / nullif(sum(data_usage_mb) filter (where data_usage_mb is not null and peak_usage_mb is not null), 0) as peak_usage_ratio,
         sum(data_usage_mb - peak_usage_mb) filter (where data_usage_mb is not null and peak_usage_mb is not null)
           / nullif(sum(data_usage_mb) filter (where data_usage_mb is not null and peak_usage_mb is not null), 0) as night_usage_ratio,
         sum(data_usage_mb) filter (where dayofweek(usage_date) in (0, 6)) / nullif(sum(data_usage_mb), 0) as weekend_usage_ratio
  from ({_FU}) u group by 1)
select metric, month, cast(round(cast(value as decimal(38,10)), 4) as double) as value
from g unpivot include nulls (value for metric in (avg_daily_data, avg_daily_voice, avg_daily_sms, roaming_usage,
  peak_usage_ratio, night_usage_ratio, weekend_usage_ratio))
"""

KPI_NETWORK_BLOCK_SQL = f"""
with g as (
  select date_trunc('month', measurement_date)::date as month, avg(drop_rate) as drop_rate, avg(latency_ms) as avg_latency,
         avg(coverage_score) as coverage_score, avg(signal_strength) as signal_strength, avg(packet_loss) as packet_loss,
         1 - avg(drop_rate) - avg(packet_loss) as service_availability
  from ({_FN}) n group by 1)
select metric, month, cast(round(cast(value as decimal(38,10)), 4) as double) as value
from g unpivot include nulls (value for metric in (drop_rate, avg_latency, coverage_score, signal_strength, packet_loss,
  service_availability))
"""


def _more_refs():
    from telcoforge.plans.warehouse import DIM_CUSTOMER_SQL, FACT_BILLING_SQL, FACT_CAMPAIGN_SQL, FACT_SERVICE_SQL
    return FACT_SERVICE_SQL, FACT_CAMPAIGN_SQL, FACT_BILLING_SQL, DIM_CUSTOMER_SQL


_FS, _FC, _FB, _DIMC = _more_refs()

KPI_SERVICE_BLOCK_SQL = f"""
with s as (select *, date_trunc('month', ticket_date)::date as month from ({_FS}) x),
g as (select month, sum(ticket_count) as complaint_count, avg(resolution_time_min) as ticket_resolution_time,
             avg(csat_score) as csat, avg(waiting_time_min) as first_response_time,
             count(*) filter (where escalation_count > 0) / count(*) as escalation_rate,
             count(*) filter (where resolution_time_min <= 1440) / count(*) as resolution_rate
      from s group by month),
t as (select g.*, g.csat - p.csat as csat_trend from g left join g p on p.month = g.month - interval 1 month)
select metric, month, cast(round(cast(value as decimal(38,10)), 4) as double) as value
from t unpivot include nulls (value for metric in (complaint_count, ticket_resolution_time, csat, first_response_time,
  escalation_rate, resolution_rate, csat_trend))
union all
select 'complaint_by_type:' || coalesce(complaint_type, 'null'), month, round(count(*), 4) from s group by all
"""

KPI_MARKETING_BLOCK_SQL = f"""
with c as (select *, date_trunc('month', campaign_date)::date as month from ({_FC}) x),
n as (select date_trunc('month', join_date)::date as month, count(*) as k from ({_DIMC}) d where join_date is not null group by 1),
g as (select c.month, count(*) filter (where coalesce(converted, false)) / count(*) as promotion_conversion,
             count(*) filter (where coalesce(coupon_used, false)) / count(*) as coupon_usage,
             cast(sum(cast(campaign_cost as decimal(38,6))) as double) as campaign_cost
      from c group by c.month),
w as (select g.*, g.campaign_cost / nullif(n.k, 0) as cac from g left join n on g.month = n.month)
select metric, month, cast(round(cast(value as decimal(38,10)), 4) as double) as value
from w unpivot include nulls (value for metric in (promotion_conversion, coupon_usage, campaign_cost, cac))
union all
select 'channel_conversion:' || coalesce(channel, 'null'), month,
       cast(round(cast(count(*) filter (where coalesce(converted, false)) / count(*) as decimal(38,10)), 4) as double) from c group by all
"""

KPI_REVENUE_BLOCK_SQL = f"""
with b as (select *, date_trunc('month', billing_month)::date as month,
                  lag(package_price) over (partition by customer_id order by billing_month) as pp,
                  lag(net_revenue) over (partition by customer_id order by billing_month) as pr
           from ({_FB}) x),
g as (select month, cast(sum(cast(net_revenue as decimal(38,6))) as double) as mrr,
             cast(sum(cast(net_revenue as decimal(38,6))) as double) / nullif(count(distinct customer_id), 0) as arpu,
             avg(discount_amount) as average_discount,
             avg(case when discount_amount is not null and package_price > 0 then discount_amount / package_price end) as discount_ratio,
             cast(sum(cast(case when package_price > pp then net_revenue - pr end as decimal(38,6))) as double) as upsell_revenue
      from b group by month),
w as (select g.*, (g.mrr - p.mrr) / nullif(p.mrr, 0) as revenue_growth_rate from g left join g p on p.month = g.month - interval 1 month)
select metric, month, cast(round(cast(value as decimal(38,10)), 4) as double) as value
from w unpivot include nulls (value for metric in (mrr, arpu, revenue_growth_rate, average_discount, discount_ratio, upsell_revenue))
union all
select 'package_revenue:' || coalesce(package_id, 'null'), month,
       cast(round(sum(cast(net_revenue as decimal(38,6))), 4) as double) from b group by all
union all
select 'arpu_by_region:' || coalesce(region_name, 'null'), month,
       cast(round(cast(cast(sum(cast(net_revenue as decimal(38,6))) as double) / nullif(count(distinct customer_id), 0) as decimal(38,10)), 4) as double)
from b group by all
"""


def _slice_refs():
    from telcoforge.plans.warehouse import DIM_PACKAGE_SQL
    return DIM_PACKAGE_SQL


_DIMP = _slice_refs()

KPI_SLICES_SQL = f"""
with r as (
  select b.customer_id, b.net_revenue, b.region_name, p.package_type, c.contract_type,
         case when c.age is null then 'unknown' when c.age < 25 then '<25' when c.age < 35 then '25-34'
              when c.age < 45 then '35-44' when c.age < 55 then '45-54' else '55+' end as age_group,
         case when c.join_date is null then 'unknown' when date '2025-07-01' - c.join_date < 90 then '0-3m'
              when date '2025-07-01' - c.join_date < 365 then '3-12m' when date '2025-07-01' - c.join_date < 730 then '1-2y'
              else '2y+' end as tenure_band
  from ({_FB}) b left join ({_DIMC}) c on b.customer_id = c.customer_id
  left join ({_DIMP}) p on c.package_id = p.package_id),
l as (select customer_id, net_revenue, 'all' as dimension, cast(null as varchar) as dim_value from r
      union all select customer_id, net_revenue, 'region_name', region_name from r
      union all select customer_id, net_revenue, 'package_type', package_type from r
      union all select customer_id, net_revenue, 'contract_type', contract_type from r
      union all select customer_id, net_revenue, 'age_group', age_group from r
      union all select customer_id, net_revenue, 'tenure_band', tenure_band from r)
select dimension, dim_value, sum(net_revenue) as revenue, count(distinct customer_id) as customers,
       sum(net_revenue) / nullif(count(distinct customer_id), 0) as arpu
from l group by dimension, dim_value
"""

KPI_CUSTOMER_BLOCK_SQL = f"""
with c as (select d.*, p.package_type from ({_DIMC}) d left join ({_DIMP}) p on d.package_id = p.package_id),
a as (select count(*) filter (where status = 'active') as active_customers,
             count(*) filter (where join_date between date '2025-06-01' and date '2025-06-30') as new_customers,
             count(*) filter (where status = 'churned') as churned_customers,
             count(*) filter (where join_date < date '2025-06-01') as customers_at_start,
             count(*) as n, avg((date '2025-07-01' - join_date) / 30.44) as customer_lifetime,
             count(*) filter (where package_type = 'premium') as premium_customers from c)
select metric, cast(round(cast(value as decimal(38,10)), 4) as double) as value from (
  select active_customers::double as active_customers, new_customers::double as new_customers,
         churned_customers::double as churned_customers, customers_at_start::double as customers_at_start,
         churned_customers / nullif(n, 0) as churn_rate,
         (new_customers - churned_customers) / nullif(customers_at_start, 0) as customer_growth_rate,
         customer_lifetime, premium_customers::double as premium_customers from a)
unpivot include nulls (value for metric in (active_customers, new_customers, churned_customers, customers_at_start,
  churn_rate, customer_growth_rate, customer_lifetime, premium_customers))
"""
