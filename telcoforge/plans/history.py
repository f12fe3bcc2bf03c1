"""Customer histories: attribute versions, monthly series and moves between lifecycle states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, empty_to_null, month_start, ratio, utc_date
from telcoforge.plans.warehouse import DEFAULT_AS_OF, DELIVERY_ORDER, Warehouse

#: In ascending order, as changes are listed.
TRACKED = ("city", "contract_type", "package_id", "province", "status")


def versions(snapshots: DataFrame) -> DataFrame:
    """Longest runs of a customer's successive CRM rows with equal tracked columns, with validity and changes.

    snapshots: accepted CRM rows with lineage. The current version has no valid_to.
    """
    in_order = Window.partitionBy("customer_id").orderBy(*DELIVERY_ORDER)
    rows = snapshots.withColumns({c: empty_to_null(F.col(c)) for c in ("city", "province")})
    rows = rows.select("customer_id", "imported_at", "import_batch_id", *TRACKED, F.row_number().over(in_order).alias("place"),
                       *[F.lag(c).over(in_order).alias(f"{c}_before") for c in TRACKED])
    differs = [F.when((F.col("place") > 1) & ~F.col(c).eqNullSafe(F.col(f"{c}_before")), F.lit(c)) for c in TRACKED]
    rows = rows.withColumn("changed", F.array_compact(F.array(*differs)))
    starts = rows.where((F.col("place") == 1) | (F.size("changed") > 0))
    last = rows.groupBy("customer_id").agg(F.max("place").alias("last_place"))
    by_start = Window.partitionBy("customer_id").orderBy("place")
    return starts.join(last, "customer_id").select(
        "customer_id", F.col("imported_at").alias("valid_from"), F.lead("imported_at").over(by_start).alias("valid_to"),
        "city", "province", "contract_type", "package_id", "status",
        (F.coalesce(F.lead("place").over(by_start), F.col("last_place") + 1) - F.col("place")).cast("bigint").alias("snapshots"),
        "changed",
    )


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's attribute history from the CRM snapshots."""
    return versions(Warehouse(spark, base_dir).accepted("customer"))


def monthly_history(wh: Warehouse) -> DataFrame:
    """Per customer a row for every month from the first to the last with a fact: use, bills, latency, tickets, touches.

    Each fact is summed up by month first; sums and counts are 0 in months without values.
    """

    def by_month(feed: str, date: str, *values) -> DataFrame:
        rows = wh.fact(feed).where(F.col(date) <= as_date(wh.as_of))
        return rows.groupBy("customer_id", month_start(F.col(date)).alias("month")).agg(*values)

    latest = F.max_by(F.struct("payment_status", "overdue_days"), "billing_month").alias("bill")
    parts = [
        by_month("usage", "usage_date", F.sum("data_usage_mb").alias("data_usage_mb"), F.sum("voice_minutes").alias("voice_minutes"),
                 F.sum("sms_count").alias("sms_count")),
        by_month("billing", "billing_month", F.sum("net_revenue").alias("net_revenue"), latest)
        .select("customer_id", "month", "net_revenue", "bill.payment_status", "bill.overdue_days"),
        by_month("network", "measurement_date", F.avg("latency_ms").alias("avg_latency_ms")),
        by_month("service", "ticket_date", F.sum("ticket_count").alias("tickets")),
        by_month("campaign", "campaign_date", F.count("*").alias("touches")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in ("customer_id", "month")]
    known = rows.groupBy("customer_id", "month").agg(*[F.max(c).alias(c) for c in values])  # one part has each value
    # Every month with values also stands for the months without any up to the next one.
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    known = known.withColumn("until", F.coalesce(F.add_months(following, -1), "month"))
    months = known.select("*", F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("each"))
    own = {c: F.when(F.col("each") == F.col("month"), F.col(c)) for c in values}
    own |= {c: F.coalesce(own[c], F.lit(0)) for c in ("data_usage_mb", "voice_minutes", "sms_count", "net_revenue", "tickets", "touches")}
    return months.select("customer_id", F.col("each").alias("month"), *[own[c].alias(c) for c in values])


def customer_monthly_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer's gap-free monthly series for history charts."""
    return monthly_history(Warehouse(spark, base_dir, as_of))


def transitions(wh: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Customers by their lifecycle state on successive month starts, from ``first`` to ``last``.

    On a month start a customer is none before joining, new for 90 days, churned by the CRM or
    without use in the 90 days before unless suspended, else active. A customer's states
    stay in one row, as an array with an entry for each month.
    """
    months = F.sequence(F.add_months(as_date(first), -1), as_date(last), F.expr("interval 1 month"))
    in_order = Window.partitionBy("customer_id").orderBy(*DELIVERY_ORDER)
    crm = wh.accepted("customer").select("customer_id", "status", utc_date(F.col("imported_at")).alias("day"),
                                         utc_date(F.lead("imported_at").over(in_order)).alias("next_day"))
    crm = crm.select("customer_id", "status", F.explode(F.filter(
        months, lambda m: (F.col("day") < m) & (F.col("next_day").isNull() | (F.col("next_day") >= m)))).alias("month"))
    crm = crm.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "status"))).alias("statuses"))
    used = wh.fact("usage").groupBy("customer_id", month_start(F.col("usage_date"))).agg(F.max("usage_date").alias("day"))
    used = used.select("customer_id", F.explode(F.filter(
        months, lambda m: (F.col("day") < m) & (F.date_add("day", 90) >= m))).alias("month"))
    used = used.groupBy("customer_id").agg(F.collect_set("month").alias("used"))
    customers = wh.dim_customer().select("customer_id", "join_date").join(crm, "customer_id", "left").join(used, "customer_id", "left")

    def state(m):
        status = F.try_element_at("statuses", m)
        idle = ~F.coalesce(F.array_contains("used", m), F.lit(False))
        return (F.when(F.col("join_date") >= m, "none").when(status == "churned", "churned")
                .when(F.datediff(m, "join_date") <= 90, "new")
                .when(idle & ~F.coalesce(status == "suspended", F.lit(False)), "churned").otherwise("active"))

    states = customers.select(F.transform(months, lambda m: F.struct(m.alias("month"), state(m).alias("state"))).alias("s"))
    moves = states.select(F.explode(F.transform(F.slice("s", 2, F.size("s") - 1), lambda x, i: F.struct(
        x["month"].alias("month"), F.get("s", i)["state"].alias("from_state"), x["state"].alias("to_state")))).alias("m")).select("m.*")
    counts = moves.where("from_state <> 'none' or to_state <> 'none'").groupBy("month", "from_state", "to_state").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("month", "from_state"))
    return counts.withColumn("share", ratio(F.col("customers"), total))


def lifecycle_transitions(spark: SparkSession, base_dir: str, first=dt.date(2024, 5, 1), last=dt.date(2025, 7, 1)) -> DataFrame:
    """Monthly moves of customers between new, active and churned, returns included."""
    return transitions(Warehouse(spark, base_dir), first, last)
