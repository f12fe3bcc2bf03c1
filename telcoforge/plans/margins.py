"""Direct costs, gross margin, and how well packages fit what customers use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, month_start, ratio
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse
from telcoforge.sources.feeds import read_table


def build_fact_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cost fact: latest delivery per feed key, known customers only, with package and region."""
    return Warehouse(spark, base_dir).fact("cost")


def margins(bills: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, costs and gross margin per month: in total, by package, by region and by both.

    A customer has one package and region, so rows are summed up by customer and month
    first and customers with a bill are then counted by adding.
    """
    place = ["package_id", "region_name"]
    revenue = bills.select("customer_id", month_start(F.col("billing_month")).alias("month"), *place, "net_revenue", F.lit(1).alias("billed"))
    cost = costs.select(
        "customer_id", month_start(F.col("cost_month")).alias("month"), *place, "cost_amount",
        F.when(F.col("cost_type") == "retention_offer", F.col("cost_amount")).alias("offer"),
    )
    rows = revenue.unionByName(cost, allowMissingColumns=True).groupBy("customer_id", "month", *place).agg(
        F.max("billed").alias("billed"), *[F.sum(c).alias(c) for c in ("net_revenue", "cost_amount", "offer")])
    cells = rows.groupBy("month", *place).agg(*[F.sum(c).alias(c) for c in ("billed", "net_revenue", "cost_amount", "offer")])
    none = F.lit(None).cast("string")
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), package.alias("package_id"), region.alias("region_name"))
        for level, package, region in (
            ("total", none, none), ("package", F.col("package_id"), none), ("region", none, F.col("region_name")),
            ("package_region", F.col("package_id"), F.col("region_name")))
    ])
    cells = cells.select("month", "billed", "net_revenue", "cost_amount", "offer", F.inline(levels))
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("billed", "net_revenue", "cost_amount", "offer")}
    return cells.groupBy("level", "month", *place).agg(
        total["billed"].cast("bigint").alias("customers"), total["net_revenue"].alias("revenue"),
        total["cost_amount"].alias("direct_cost"), total["offer"].alias("offer_cost"),
    ).withColumn("gross_margin", ratio(F.col("revenue") - F.col("direct_cost"), F.col("revenue")))


def margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross margin per month, package and region, with all subtotals."""
    wh = Warehouse(spark, base_dir)
    return margins(wh.fact("billing"), wh.fact("cost"))


def fitting_packages(wh: Warehouse, catalog: DataFrame) -> DataFrame:
    """Each active customer's mean monthly use over three months, and the cheapest package on sale that covers it.

    The packages on sale travel as one array, sorted by price, in a single row.
    """
    end = F.trunc(as_date(wh.as_of), "month")

    def recent(date: str):
        return (F.col(date) >= F.add_months(end, -3)) & (F.col(date) < end)

    use = wh.fact("usage").where(recent("usage_date")).groupBy("customer_id").agg(
        (F.sum("data_usage_mb") / 1024 / 3).alias("data_gb"), (F.sum("voice_minutes") / 3).alias("voice_min"))
    prices = wh.fact("billing").where(recent("billing_month") & F.col("package_price").isNotNull()).groupBy("package_id", "package_price").count()
    prices = prices.groupBy("package_id").agg(F.max_by("package_price", F.struct("count", -F.col("package_price"))).alias("price"))
    packages = catalog.dropDuplicates(["package_id"]).join(prices, "package_id", "full")
    as_of = as_date(wh.as_of)
    on_sale = F.col("price").isNotNull() & F.coalesce(F.col("launched_date") <= as_of, F.lit(True)) & F.coalesce(F.col("retired_date") >= as_of, F.lit(True))
    listed = packages.join(catalog.select("package_id").distinct(), "package_id", "left_semi").where(on_sale)
    offers = listed.agg(F.sort_array(F.collect_list(F.struct("price", "package_id", "data_quota_gb", "voice_quota_min"))).alias("offers"))
    customers = wh.dim_customer().where("status = 'active'").select("customer_id", "package_id").join(use, "customer_id", "left")
    customers = customers.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("data_gb", "voice_min")})
    rows = customers.join(packages.select("package_id", "price", "data_quota_gb"), "package_id", "left").crossJoin(F.broadcast(offers))
    best = F.get(F.filter("offers", lambda p: (p["data_quota_gb"].isNull() | (F.col("data_gb") <= p["data_quota_gb"]))
                          & (p["voice_quota_min"].isNull() | (F.col("voice_min") <= p["voice_quota_min"]))), F.lit(0))
    return rows.withColumn("best", best).select(
        "customer_id", "package_id", "data_gb", "voice_min", ratio(F.col("data_gb"), F.col("data_quota_gb")).alias("utilization"),
        ratio(F.col("price"), F.col("data_quota_gb")).alias("price_to_quota_ratio"),
        F.col("best.package_id").alias("best_package_id"), (F.col("price") - F.col("best.price")).alias("saving"),
    )


def package_fit(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active customers' use against package quotas, with the cheapest package that covers it."""
    return fitting_packages(Warehouse(spark, base_dir, as_of), read_table(spark, base_dir, "package_catalog"))
