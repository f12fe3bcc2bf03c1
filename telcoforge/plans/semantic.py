"""Semantic views over the star schema (persisted, refreshed by overwrite).

* ``kpi_arpu_view``  -- revenue, paying customers and ARPU of active customers
  by year, month, region and package name;
* ``kpi_revenue_view`` -- monthly recurring revenue, its change from the
  preceding month present and total discounts;
* ``kpi_churn_rate_view`` -- per month start and region, customers joined by
  then and the share currently churned.

The churn-rate view does not join customers to the 132 month starts (a
non-equi join that grows with customers x months): it counts customers per
(region, first month start they count in) and takes a running sum over a
bounded month calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, ratio
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse

CALENDAR_FIRST_MONTH = dt.date(2020, 1, 1)
CALENDAR_LAST_MONTH = dt.date(2030, 12, 1)


def month_calendar(spark: SparkSession, first: dt.date = CALENDAR_FIRST_MONTH, last: dt.date = CALENDAR_LAST_MONTH) -> DataFrame:
    """One row per month start between ``first`` and ``last`` (bounded, tiny)."""
    return spark.range(1).select(
        F.explode(F.sequence(as_date(first), as_date(last), F.expr("interval 1 month"))).alias("month_start")
    )


def arpu_view(fact_billing: DataFrame, dim_customer: DataFrame, dim_package: DataFrame) -> DataFrame:
    active = dim_customer.where((F.col("status") == "active") & F.col("region_name").isNotNull()).select(
        "customer_id", F.col("region_name").alias("_region"), F.col("package_id").alias("_pkg")
    )
    names = dim_package.select(F.col("package_id").alias("_pkg"), "package_name")
    rows = fact_billing.select("customer_id", "billing_month", "net_revenue").join(active, "customer_id")
    rows = rows.join(names, "_pkg", "left")
    g = rows.groupBy(
        F.year("billing_month").alias("year"),
        F.month("billing_month").alias("month"),
        F.col("_region").alias("region_name"),
        "package_name",
    ).agg(F.sum("net_revenue").alias("total_revenue"), F.countDistinct("customer_id").alias("customer_count"))
    return g.select(
        "year", "month", "region_name", "package_name",
        ratio(F.col("total_revenue"), F.col("customer_count")).alias("arpu"),
        F.col("customer_count").cast("bigint"),
        F.col("total_revenue").cast("double"),
    )


def revenue_view(fact_billing: DataFrame) -> DataFrame:
    g = fact_billing.groupBy(F.year("billing_month").alias("year"), F.month("billing_month").alias("month")).agg(
        F.sum("net_revenue").alias("mrr"), F.sum("discount_amount").alias("total_discounts")
    )
    # one row per month present: a global window over a few hundred rows
    w = Window.orderBy("year", "month")
    return g.select(
        "year", "month", "mrr", (F.col("mrr") - F.lag("mrr").over(w)).alias("mrr_change"), "total_discounts"
    )


def churn_rate_view(spark: SparkSession, dim_customer: DataFrame) -> DataFrame:
    c = dim_customer.where(F.col("region_name").isNotNull() & F.col("join_date").isNotNull())
    jd = F.col("join_date")
    # first month start on or after the join date
    first_start = F.when(F.dayofmonth(jd) == 1, jd).otherwise(F.add_months(F.trunc(jd, "month"), 1))
    first_start = F.greatest(first_start, as_date(CALENDAR_FIRST_MONTH))
    counts = (
        c.where(first_start <= as_date(CALENDAR_LAST_MONTH))
        .groupBy("region_name", first_start.alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "churned").alias("n_churned"))
    )
    regions = counts.select("region_name").distinct()
    grid = F.broadcast(month_calendar(spark)).crossJoin(regions)
    w = Window.partitionBy("region_name").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    running = grid.join(counts, ["region_name", "month_start"], "left").select(
        "region_name",
        "month_start",
        F.sum(F.coalesce("n", F.lit(0))).over(w).alias("total_customers"),
        F.sum(F.coalesce("n_churned", F.lit(0))).over(w).alias("churned_count"),
    )
    return running.where(F.col("total_customers") > 0).select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "region_name",
        ratio(F.col("churned_count"), F.col("total_customers")).alias("churn_rate"),
        F.col("churned_count").cast("bigint"),
        F.col("total_customers").cast("bigint"),
    )


def kpi_arpu_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARPU of active customers by year, month, region and package name."""
    wh = Warehouse(spark, base_dir)
    return arpu_view(wh.fact("billing"), wh.dim_customer(), wh.dim_package())


def kpi_revenue_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly recurring revenue, change from the preceding month present, discounts."""
    return revenue_view(Warehouse(spark, base_dir).fact("billing"))


def kpi_churn_rate_view(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers joined by each month start, per region, and the share churned."""
    return churn_rate_view(spark, Warehouse(spark, base_dir, as_of).dim_customer())


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

def _with(**ctes: str) -> str:
    return "with " + ", ".join(f"{k} as ({v})" for k, v in ctes.items()) + " "


def _refs():
    from telcoforge.plans.warehouse import DIM_CUSTOMER_SQL, DIM_PACKAGE_SQL, FACT_BILLING_SQL
    return DIM_CUSTOMER_SQL, DIM_PACKAGE_SQL, FACT_BILLING_SQL


_DIMC, _DIMP, _FB = _refs()

KPI_ARPU_VIEW_SQL = _with(dimc=_DIMC, dimp=_DIMP, fb=_FB) + """
select cast(year(fb.billing_month) as int) as year, cast(month(fb.billing_month) as int) as month,
       c.region_name, p.package_name,
       sum(fb.net_revenue) / nullif(count(distinct fb.customer_id), 0) as arpu,
       count(distinct fb.customer_id) as customer_count, sum(fb.net_revenue) as total_revenue
from fb join dimc c on fb.customer_id = c.customer_id
left join dimp p on c.package_id = p.package_id
where c.status = 'active' and c.region_name is not null
group by 1, 2, 3, 4
"""

KPI_REVENUE_VIEW_SQL = _with(fb=_FB) + """
select year, month, mrr, mrr - lag(mrr) over (order by year, month) as mrr_change, total_discounts
from (select cast(year(billing_month) as int) as year, cast(month(billing_month) as int) as month,
             sum(net_revenue) as mrr, sum(discount_amount) as total_discounts
      from fb group by 1, 2) g
"""

KPI_CHURN_RATE_VIEW_SQL = _with(dimc=_DIMC) + """
select cast(year(m.ms) as int) as year, cast(month(m.ms) as int) as month, c.region_name,
       count(*) filter (where c.status = 'churned') / count(*) as churn_rate,
       count(*) filter (where c.status = 'churned') as churned_count, count(*) as total_customers
from (select unnest(generate_series(date '2020-01-01', date '2030-12-01', interval 1 month))::date as ms) m
join dimc c on c.join_date <= m.ms
where c.region_name is not null and c.join_date is not null
group by 1, 2, 3
"""
