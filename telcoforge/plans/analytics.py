"""Customer analytics: funnel, cohorts, journeys, billing gaps and streaks,
package moves, churn observations and campaign effects.

Windows are only ever partitioned by customer over per-customer series that
are bounded by the calendar (one bill per month, one usage row per day, one
CRM row per snapshot), never by a value that a hot account could inflate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, month_number, month_start, ratio, utc_date
from telcoforge.operators.quantiles import exact_percentiles
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse, delivery_order


# ---- multi-grain usage trend ------------------------------------------------------

def usage_by_grain(fact_usage: DataFrame) -> DataFrame:
    """Totals and active customers per period; ``fact_usage`` has one row for each customer and day.

    So a day's customers are its rows, and only weeks and months need distinct customers.
    """
    d, customer = F.col("usage_date"), F.col("customer_id")
    grains = F.array(*[
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"), member.alias("_member"))
        for grain, start, member in (("day", d, F.lit(None).cast("string")), ("week", F.trunc(d, "week"), customer), ("month", F.trunc(d, "month"), customer))
    ])
    rows = fact_usage.select("data_usage_mb", "voice_minutes", F.inline(grains))
    members = rows.groupBy("grain", "period_start", "_member").agg(
        F.sum("data_usage_mb").alias("_mb"), F.sum("voice_minutes").alias("_min"), F.count(F.lit(1)).alias("_rows"))
    return members.groupBy("grain", "period_start").agg(
        F.sum("_mb").alias("total_data_mb"),
        F.sum("_min").alias("total_voice_min"),
        F.when(F.col("grain") == "day", F.sum("_rows")).otherwise(F.count("_member")).alias("active_customers"),
    )


def usage_trend_by_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data and voice totals and active customers per day, ISO week and month."""
    return usage_by_grain(Warehouse(spark, base_dir).fact("usage"))


# ---- lifecycle funnel -----------------------------------------------------------

def funnel(wh: Warehouse) -> DataFrame:
    used = wh.fact("usage").select("customer_id").distinct().withColumn("_used", F.lit(True))
    billed = wh.fact("billing").groupBy("customer_id").agg(
        F.lit(True).alias("_billed"), F.bool_or(F.col("payment_status") == "paid").alias("_paid")
    )
    c = wh.dim_customer().select("customer_id", "status").join(used, "customer_id", "left").join(billed, "customer_id", "left")
    s1 = F.lit(True)
    s2 = F.coalesce("_used", F.lit(False))
    s3 = s2 & F.coalesce("_billed", F.lit(False))
    s4 = s3 & F.coalesce("_paid", F.lit(False))
    s5 = s4 & (F.col("status") == "active")
    counts = c.agg(*[F.count_if(s).alias(f"s{i}") for i, s in enumerate([s1, s2, s3, s4, s5], 1)])
    stages = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("customers"))
        for i, name in enumerate(["registered", "used", "billed", "paid", "active"], 1)
    ])
    long = counts.select(F.inline(stages)).crossJoin(counts.select(F.col("s1").alias("_first")))
    w = Window.orderBy("step")  # five rows
    return long.select(
        F.col("step").cast("int"),
        "stage",
        F.col("customers").cast("bigint"),
        F.round(ratio(F.col("customers"), F.col("_first")) * 100, 2).alias("pct_of_first"),
        F.coalesce(F.lag("customers").over(w) - F.col("customers"), F.lit(0)).cast("bigint").alias("drop_off"),
    )


def lifecycle_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers through registered, used, billed, paid and active, with drop-off."""
    return funnel(Warehouse(spark, base_dir))


# ---- cohorts ----------------------------------------------------------------------

def cohorts(wh: Warehouse, from_month=dt.date(2024, 1, 1)) -> DataFrame:
    members = (
        wh.dim_customer()
        .where(F.col("join_date").isNotNull())
        .select("customer_id", month_start(F.col("join_date")).alias("cohort"))
        .where(F.col("cohort") >= as_date(from_month))
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    usage_months = wh.fact("usage").select("customer_id", month_start(F.col("usage_date")).alias("month"))
    last_month = usage_months.agg(F.max("month").alias("_last"))
    retained = (
        usage_months.distinct()
        .join(members, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    revenue = (
        wh.fact("billing").select("customer_id", month_start(F.col("billing_month")).alias("month"), "net_revenue")
        .join(members, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    span = F.months_between(F.col("_last"), F.col("cohort")).cast("int")
    grid = sizes.crossJoin(F.broadcast(last_month)).where(F.col("cohort") <= F.col("_last")).select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("month_index")
    ).withColumn("month", F.add_months("cohort", F.col("month_index")))
    g = grid.join(retained, ["cohort", "month"], "left").join(revenue, ["cohort", "month"], "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    w = Window.partitionBy("cohort").orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "cohort",
        F.col("month_index").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
        ratio(F.coalesce(F.col("retained"), F.lit(0)), F.col("cohort_size")).alias("retention_rate"),
        rev.alias("revenue"),
        ratio(F.sum(rev).over(w), F.col("cohort_size")).alias("ltv"),
    )


def cohort_retention(spark: SparkSession, base_dir: str, from_month=dt.date(2024, 1, 1)) -> DataFrame:
    """Acquisition-month cohorts: retained users, revenue and cumulative revenue per customer."""
    return cohorts(Warehouse(spark, base_dir), from_month)


# ---- billing gaps and overdue streaks -------------------------------------------------

def missing_bills(wh: Warehouse, from_month=dt.date(2024, 1, 1), to_month=dt.date(2025, 6, 1)) -> DataFrame:
    start = F.greatest(as_date(from_month), F.coalesce(month_start(F.col("join_date")), as_date(from_month)))
    end = as_date(to_month)
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))
    expected = wh.dim_customer().where(F.col("status") == "active").select("customer_id", F.explode(months).alias("month"))
    billed = wh.fact("billing").select("customer_id", month_start(F.col("billing_month")).alias("month"))
    # Files of bills are far smaller than their rows in memory, so Spark would take them for a table to broadcast.
    return expected.join(billed.hint("merge"), ["customer_id", "month"], "left_anti")


def missing_bill_months(spark: SparkSession, base_dir: str, from_month=dt.date(2024, 1, 1), to_month=dt.date(2025, 6, 1)) -> DataFrame:
    """Months in which an active customer received no bill."""
    return missing_bills(Warehouse(spark, base_dir), from_month, to_month)


def overdue_runs(fact_billing: DataFrame, min_len: int = 3) -> DataFrame:
    months = (
        fact_billing.where(F.col("payment_status") == "overdue")
        .select("customer_id", month_start(F.col("billing_month")).alias("month"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    island = month_number(F.col("month")) - F.row_number().over(w)
    runs = months.withColumn("_island", island).groupBy("customer_id", "_island").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months")
    )
    return runs.where(F.col("months") >= min_len).drop("_island")


def overdue_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more consecutive calendar months with an overdue bill."""
    return overdue_runs(Warehouse(spark, base_dir).fact("billing"))


# ---- package and payment changes ------------------------------------------------------------

def package_changes(wh: Warehouse) -> DataFrame:
    known = wh.dim_customer().select("customer_id")
    bills = wh.current("billing").join(known, "customer_id", "left_semi")
    w = Window.partitionBy("customer_id").orderBy("billing_month")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    b = bills.select(
        "customer_id",
        "billing_month",
        "package_price",
        "payment_method",
        F.last("package_price", ignorenulls=True).over(before).alias("_prev_price"),
        F.last("payment_method", ignorenulls=True).over(before).alias("_prev_method"),
        F.lag("billing_month").over(w).alias("_prev_month"),
    )
    price = F.col("package_price")
    return b.groupBy("customer_id").agg(
        F.count_if(price.isNotNull() & (price > F.col("_prev_price"))).cast("int").alias("upgrades"),
        F.count_if(price.isNotNull() & (price < F.col("_prev_price"))).cast("int").alias("downgrades"),
        F.count_if(F.col("payment_method").isNotNull() & (F.col("payment_method") != F.col("_prev_method"))).cast("int").alias("method_changes"),
        F.avg(F.datediff("billing_month", "_prev_month").cast("double")).alias("avg_days_between_bills"),
    )


def package_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: package upgrades and downgrades, payment method changes, mean gap between bills."""
    return package_changes(Warehouse(spark, base_dir))


# ---- CRM snapshot history -------------------------------------------------------------------

def snapshots(wh: Warehouse) -> DataFrame:
    """Accepted CRM rows with the UTC snapshot date of their delivery."""
    return wh.accepted("customer").withColumn("snapshot_date", utc_date(F.col("imported_at")))


def package_then_and_now(wh: Warehouse) -> DataFrame:
    """As-of join of usage days to the CRM snapshot in force, by a sorted union.

    Snapshot rows and usage rows of a customer are interleaved by date
    (snapshots first on the same day) and the last snapshot package seen is
    carried forward: no join fan-out, one pass per customer.
    """
    usage = wh.fact("usage").select(
        "customer_id", F.col("usage_date").alias("_d"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("imported_at"), F.lit(None).cast("string").alias("import_batch_id"),
        F.lit(None).cast("string").alias("_pkg"), F.col("package_id").alias("package_now"),
    )
    snaps = snapshots(wh).select(
        "customer_id", F.col("snapshot_date").alias("_d"), F.lit(0).alias("_kind"),
        "imported_at", "import_batch_id", F.col("package_id").alias("_pkg"),
        F.lit(None).cast("string").alias("package_now"),
    )
    w = (
        Window.partitionBy("customer_id")
        .orderBy("_d", "_kind", "imported_at", "import_batch_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    both = usage.unionByName(snaps).withColumn("package_then", F.last("_pkg", ignorenulls=True).over(w))
    return both.where(F.col("_kind") == 1).select(
        "customer_id", F.col("_d").alias("usage_date"), "package_then", "package_now"
    )


def package_at_usage_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usage day with the package in force then (CRM snapshot) and the current package."""
    return package_then_and_now(Warehouse(spark, base_dir))


def observations(wh: Warehouse) -> DataFrame:
    s = snapshots(wh)
    w = Window.partitionBy("customer_id").orderBy(*[F.col(c) for c in ("imported_at", "import_batch_id")])
    s = s.select(
        "customer_id", "status", "snapshot_date", "imported_at", "import_batch_id",
        F.lag("status").over(w).alias("_prev_status"),
        F.row_number().over(w).alias("_seq"),
    )
    churned = F.col("status") == "churned"
    first = s.where(churned).groupBy("customer_id").agg(
        F.min_by(F.struct("snapshot_date", "_prev_status", "_seq"), delivery_order()).alias("_f")
    )
    later = s.select("customer_id", "_seq", "status")
    back = (
        first.join(later, "customer_id")
        .where((F.col("_seq") > F.col("_f._seq")) & (F.col("status") != "churned"))
        .select("customer_id").distinct().withColumn("returned", F.lit(True))
    )
    return first.join(back, "customer_id", "left").select(
        "customer_id",
        F.col("_f.snapshot_date").alias("observed_on"),
        F.col("_f._prev_status").alias("previous_status"),
        F.coalesce(F.col("returned"), F.lit(False)).alias("returned"),
    )


def churn_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """First CRM snapshot showing each customer churned, the status before, and whether they came back."""
    return observations(Warehouse(spark, base_dir))


def overview(wh: Warehouse) -> DataFrame:
    obs = observations(wh).select("customer_id", "observed_on")
    dates = snapshots(wh).select("snapshot_date").distinct()
    last = dates.agg(F.max("snapshot_date").alias("_last"))
    prev = dates.crossJoin(last).where(F.col("snapshot_date") < F.col("_last")).agg(F.max("snapshot_date").alias("_prev"))
    marks = last.crossJoin(prev)
    c = wh.dim_customer().join(obs, "customer_id", "left").crossJoin(F.broadcast(marks))

    def pair(name, value):
        return F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("dim_value"))

    rows = c.select(
        "status", "observed_on", "_last", "_prev",
        F.inline(F.array(pair("all", F.lit(None)), pair("region_name", F.col("region_name")),
                         pair("contract_type", F.col("contract_type")))),
    )
    g = rows.groupBy("dimension", "dim_value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("status") == "churned").alias("churned"),
        F.count_if(F.col("observed_on") == F.col("_last")).alias("newly_churned_last"),
        F.count_if(F.col("observed_on") == F.col("_prev")).alias("newly_churned_prev"),
    )
    return g.select(
        "dimension", "dim_value", F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        ratio(F.col("churned"), F.col("customers")).alias("churn_rate"),
        F.col("newly_churned_last").cast("bigint"), F.col("newly_churned_prev").cast("bigint"),
    )


def churn_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate overall, by region and by contract type, with churn seen in the last two snapshots."""
    return overview(Warehouse(spark, base_dir))


# ---- campaigns ----------------------------------------------------------------------------

def campaign_returns(wh: Warehouse, window_days: int = 90) -> DataFrame:
    touches = wh.fact("campaign")
    base = touches.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if(F.col("converted")).alias("conversions"),
        F.sum("campaign_cost").alias("cost"),
    )
    conv = touches.where(F.col("converted")).select("campaign_id", "customer_id", "campaign_date").distinct()
    bills = wh.fact("billing").select("customer_id", "billing_month", "net_revenue")
    hits = (
        conv.join(bills, "customer_id")
        .where((F.col("billing_month") > F.col("campaign_date"))
               & (F.col("billing_month") <= F.date_add(F.col("campaign_date"), window_days)))
        .select("campaign_id", "customer_id", "billing_month", "net_revenue")
        .dropDuplicates(["campaign_id", "customer_id", "billing_month"])
    )
    revenue = hits.groupBy("campaign_id").agg(F.sum("net_revenue").alias("attributed_revenue"))
    out = base.join(revenue, "campaign_id", "left")
    rev = F.coalesce(F.col("attributed_revenue"), F.lit(0.0))
    return out.select(
        "campaign_id", F.col("touches").cast("bigint"), F.col("conversions").cast("bigint"),
        F.col("cost").cast("double"), rev.alias("attributed_revenue"),
        ratio(rev - F.col("cost"), F.col("cost")).alias("roi"),
    )


def campaign_roi(spark: SparkSession, base_dir: str, window_days: int = 90) -> DataFrame:
    """Revenue of converted customers after each campaign's touches, cost and return on investment."""
    return campaign_returns(Warehouse(spark, base_dir), window_days)


def campaign_churn(wh: Warehouse) -> DataFrame:
    cust = wh.dim_customer().select("customer_id", (F.col("status") == "churned").alias("_churned"))
    touched = wh.fact("campaign").select("customer_id", "promotion_type")
    per_type = touched.select("customer_id", F.col("promotion_type").alias("ptype"), F.lit(False).alias("_all")).distinct()
    per_all = touched.select("customer_id").distinct().select(
        "customer_id", F.lit("all").alias("ptype"), F.lit(True).alias("_all")
    )
    reached = per_type.unionByName(per_all).join(cust, "customer_id")
    g = reached.groupBy("ptype", "_all").agg(
        F.count(F.lit(1)).alias("reached"), F.count_if("_churned").alias("_n_churned")
    )
    baseline = cust.join(touched.select("customer_id").distinct(), "customer_id", "left_anti").agg(
        ratio(F.count_if("_churned"), F.count(F.lit(1))).alias("baseline_churn")
    )
    out = g.crossJoin(F.broadcast(baseline))
    camp = ratio(F.col("_n_churned"), F.col("reached"))
    return out.select(
        F.col("ptype").alias("promotion_type"), F.col("reached").cast("bigint"),
        camp.alias("campaign_churn"), "baseline_churn", (F.col("baseline_churn") - camp).alias("success"),
    )


def retention_campaign_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn of customers reached by each promotion type against never-reached customers."""
    return campaign_churn(Warehouse(spark, base_dir))


# ---- heavy users and package features -----------------------------------------------------

def customer_value(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    data = wh.fact("usage").groupBy("customer_id").agg(F.avg("data_usage_mb").alias("avg_daily_data_mb"))
    arpu = wh.fact("billing").groupBy("customer_id").agg(F.avg("net_revenue").alias("arpu"))
    v = wh.dim_customer().select("customer_id", "package_id").join(data, "customer_id", "left").join(arpu, "customer_id", "left")
    return v, data, arpu


def heavy_users(wh: Warehouse) -> DataFrame:
    v, data, arpu = customer_value(wh)
    # facts hold only known customers, so the per-customer aggregates are the
    # customers' non-null values: thresholds need not wait for the joins
    p = exact_percentiles(data, "avg_daily_data_mb", [0.8], ["p80_data"]).crossJoin(
        exact_percentiles(arpu, "arpu", [0.8], ["p80_arpu"])
    )
    types = wh.dim_package().select("package_id", "package_type")
    r = v.join(types, "package_id", "left").crossJoin(F.broadcast(p))
    return r.select(
        "customer_id", "avg_daily_data_mb", "arpu", "p80_data", "p80_arpu",
        F.coalesce(F.col("avg_daily_data_mb") > F.col("p80_data"), F.lit(False)).alias("is_heavy_user"),
        (F.coalesce(F.col("package_type") == "premium", F.lit(False))
         | F.coalesce(F.col("arpu") > F.col("p80_arpu"), F.lit(False))).alias("is_premium"),
    )


def heavy_user_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-user and premium flags against the 80th percentiles of daily data and ARPU."""
    return heavy_users(Warehouse(spark, base_dir))


def package_stats(wh: Warehouse) -> DataFrame:
    pk = wh.dim_package().select("package_id", "monthly_price")
    dim = wh.dim_customer()
    arpu = wh.fact("billing").groupBy("customer_id").agg(F.avg("net_revenue").alias("_arpu"))
    csat = wh.fact("service").select("customer_id", "csat_score")
    subs = dim.join(arpu, "customer_id", "left")
    current = subs.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("subscriber_count"),
        F.avg(F.datediff(as_date(wh.as_of), F.col("join_date")).cast("double")).alias("avg_tenure_days"),
        ratio(F.count_if(F.col("status") == "churned"), F.count(F.lit(1))).alias("churn_rate"),
        F.avg("_arpu").alias("avg_arpu"),
    )
    sat = csat.join(dim.select("customer_id", "package_id"), "customer_id").groupBy("package_id").agg(
        F.avg("csat_score").alias("avg_csat")
    )
    snaps = wh.accepted("customer").select("customer_id", "package_id", "imported_at", "import_batch_id")
    w = Window.partitionBy("customer_id").orderBy("imported_at", "import_batch_id")
    moves = snaps.withColumn("_from", F.lag("package_id").over(w)).where(
        F.col("_from").isNotNull() & (F.col("_from") != F.col("package_id"))
    )
    price_from = pk.select(F.col("package_id").alias("_from"), F.col("monthly_price").alias("_p_from"))
    price_to = pk.select("package_id", F.col("monthly_price").alias("_p_to"))
    moves = moves.join(price_from, "_from", "left").join(price_to, "package_id", "left")
    ups = moves.where(F.col("_p_to") > F.col("_p_from")).groupBy(F.col("_from").alias("package_id")).agg(
        F.countDistinct("customer_id").alias("_ups")
    )
    downs = moves.where(F.col("_p_to") < F.col("_p_from")).groupBy("package_id").agg(
        F.countDistinct("customer_id").alias("_downs")
    )
    ever = snaps.groupBy("package_id").agg(F.countDistinct("customer_id").alias("_ever"))
    out = pk.select("package_id")
    for part in (current, sat, ups, downs, ever):
        out = out.join(part, "package_id", "left")
    return out.select(
        "package_id",
        F.coalesce(F.col("subscriber_count"), F.lit(0)).cast("bigint").alias("subscriber_count"),
        "avg_tenure_days", "churn_rate", "avg_arpu", F.col("avg_csat").cast("double"),
        ratio(F.coalesce(F.col("_ups"), F.lit(0)), F.col("_ever")).alias("upgrade_from_rate"),
        ratio(F.coalesce(F.col("_downs"), F.lit(0)), F.col("_ever")).alias("downgrade_to_rate"),
    )


def package_features(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per package: subscribers, tenure, churn rate, ARPU, satisfaction, upgrade and downgrade rates."""
    return package_stats(Warehouse(spark, base_dir, as_of))


# ---- journeys to churn ---------------------------------------------------------------------------------

def ending_paths(events: DataFrame) -> DataFrame:
    """How many customers' event sequences end with each path.

    events: customer_id, d (date) and event. A sequence is ordered by date, then
    event; neighbouring equal events are one. Every ending counts, from the last event
    alone to the whole sequence. share is among all customers with an event.
    """
    seqs = events.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("d", "event"))).alias("_ev"))
    seqs = seqs.select(F.transform("_ev", lambda e: e["event"]).alias("_all"))
    seqs = seqs.select(F.filter("_all", lambda x, i: (i == 0) | (x != F.get("_all", i - 1))).alias("_names"))
    endings = seqs.select("_names", F.explode(F.sequence(F.lit(1), F.size("_names"))).alias("length"))
    path = F.array_join(F.slice("_names", F.size("_names") - F.col("length") + 1, F.col("length")), " > ")
    counts = endings.groupBy(path.alias("path"), "length").agg(F.count("*").alias("customers"))
    return counts.crossJoin(F.broadcast(seqs.agg(F.count("*").alias("_total")))).select(
        "path", "length", "customers", ratio(F.col("customers"), F.col("_total")).alias("share"))


def _before_churn(wh: Warehouse, events: DataFrame) -> DataFrame:
    return events.join(observations(wh).select("customer_id", "observed_on"), "customer_id").where(F.col("d") < F.col("observed_on"))


def churn_journey_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event sequences that precede churn: tickets by type, unpaid bills by status and campaigns by promotion."""
    wh = Warehouse(spark, base_dir)

    def events(feed: str, date: str, kind: str, detail: str) -> DataFrame:
        name = F.concat(F.lit(f"{kind}:"), F.coalesce(detail, F.lit("unknown")))
        return wh.fact(feed).select("customer_id", F.col(date).alias("d"), name.alias("event"))

    found = events("service", "ticket_date", "ticket", "complaint_type")
    found = found.unionByName(events("billing", "billing_month", "bill", "payment_status").where("event <> 'bill:paid'"))
    found = found.unionByName(events("campaign", "campaign_date", "campaign", "promotion_type"))
    return ending_paths(_before_churn(wh, found))


def churn_event_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of registration, complaint, campaign, overdue bill and downgrade that precede churn."""
    wh = Warehouse(spark, base_dir)
    bills = wh.fact("billing").where("package_price is not null")
    before = F.lag("package_price").over(Window.partitionBy("customer_id").orderBy("billing_month"))

    def events(df: DataFrame, date: str, name: str) -> DataFrame:
        return df.select("customer_id", F.col(date).alias("d"), F.lit(name).alias("event"))

    found = events(wh.dim_customer().where("join_date is not null"), "join_date", "registration")
    for more in (
        events(wh.fact("service"), "ticket_date", "complaint"),
        events(wh.fact("campaign"), "campaign_date", "campaign"),
        events(wh.fact("billing").where("payment_status = 'overdue'"), "billing_month", "overdue"),
        events(bills.withColumn("_before", before).where("package_price < _before"), "billing_month", "downgrade"),
    ):
        found = found.unionByName(more)
    return ending_paths(_before_churn(wh, found))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

def _refs():
    from telcoforge.plans.warehouse import DIM_CUSTOMER_SQL, DIM_PACKAGE_SQL, FACT_BILLING_SQL, FACT_USAGE_SQL
    return DIM_CUSTOMER_SQL, FACT_USAGE_SQL, FACT_BILLING_SQL, DIM_PACKAGE_SQL


_DIMC, _FU, _FB, _DIMP = _refs()

LIFECYCLE_FUNNEL_SQL = f"""
with c as (
  select d.customer_id, d.status,
         exists (select 1 from ({_FU}) u where u.customer_id = d.customer_id) as used,
         exists (select 1 from ({_FB}) b where b.customer_id = d.customer_id) as billed,
         exists (select 1 from ({_FB}) b where b.customer_id = d.customer_id and b.payment_status = 'paid') as paid
  from ({_DIMC}) d),
s as (
  select 1 as step, 'registered' as stage, count(*) as customers from c
  union all select 2, 'used', count(*) filter (where used) from c
  union all select 3, 'billed', count(*) filter (where used and billed) from c
  union all select 4, 'paid', count(*) filter (where used and billed and paid) from c
  union all select 5, 'active', count(*) filter (where used and billed and paid and status = 'active') from c)
select cast(step as int) as step, stage, customers,
       round(customers * 100.0 / first_value(customers) over (order by step), 2) as pct_of_first,
       coalesce(lag(customers) over (order by step) - customers, 0) as drop_off
from s
"""

OVERDUE_STREAKS_SQL = f"""
with m as (select distinct customer_id, date_trunc('month', billing_month)::date as month
           from ({_FB}) b where payment_status = 'overdue'),
g as (select *, (year(month) * 12 + month(month)) - row_number() over (partition by customer_id order by month) as isl from m)
select customer_id, min(month) as first_month, max(month) as last_month, cast(count(*) as int) as months
from g group by customer_id, isl having count(*) >= 3
"""

MISSING_BILL_MONTHS_SQL = f"""
with c as (select customer_id, greatest(date '2024-01-01', coalesce(date_trunc('month', join_date)::date, date '2024-01-01')) as s
           from ({_DIMC}) d where status = 'active'),
e as (select customer_id, unnest(generate_series(s, date '2025-06-01', interval 1 month))::date as month
      from c where s <= date '2025-06-01')
select e.customer_id, e.month from e
where not exists (select 1 from ({_FB}) b where b.customer_id = e.customer_id
                  and date_trunc('month', b.billing_month)::date = e.month)
"""

USAGE_TREND_BY_GRAIN_SQL = f"""
with u as ({_FU})
select 'day' as grain, usage_date as period_start, sum(data_usage_mb) as total_data_mb, sum(voice_minutes) as total_voice_min,
       count(distinct customer_id) as active_customers from u group by 2
union all
select 'week', date_trunc('week', usage_date)::date, sum(data_usage_mb), sum(voice_minutes), count(distinct customer_id) from u group by 2
union all
select 'month', date_trunc('month', usage_date)::date, sum(data_usage_mb), sum(voice_minutes), count(distinct customer_id) from u group by 2
"""


def _more_refs():
    from telcoforge.plans.warehouse import FACT_CAMPAIGN_SQL
    from telcoforge.sources.contract_sql import accepted_sql

    return FACT_CAMPAIGN_SQL, accepted_sql("customer"), accepted_sql("billing")


_FC, _ACC_CUSTOMER, _ACC_BILLING = _more_refs()

COHORT_RETENTION_SQL = f"""
with m as (select customer_id, date_trunc('month', join_date)::date as cohort from ({_DIMC}) d
           where join_date is not null and date_trunc('month', join_date) >= date '2024-01-01'),
sz as (select cohort, count(*) as cohort_size from m group by cohort),
last as (select max(date_trunc('month', usage_date))::date as lm from ({_FU}) u),
grid as (select cohort, cohort_size, i as month_index, (cohort + to_months(i))::date as month
         from sz, last, range(0, 100000) r(i) where cohort + to_months(i) <= lm),
ret as (select m.cohort, date_trunc('month', u.usage_date)::date as month, count(distinct u.customer_id) as retained
        from ({_FU}) u join m on u.customer_id = m.customer_id group by all),
rev as (select m.cohort, date_trunc('month', b.billing_month)::date as month, sum(b.net_revenue) as revenue
        from ({_FB}) b join m on b.customer_id = m.customer_id group by all)
select g.cohort, cast(g.month_index as int) as month_index, g.cohort_size, coalesce(ret.retained, 0) as retained,
       coalesce(ret.retained, 0) / g.cohort_size as retention_rate, coalesce(rev.revenue, 0) as revenue,
       sum(coalesce(rev.revenue, 0)) over (partition by g.cohort order by g.month_index) / g.cohort_size as ltv
from grid g left join ret on g.cohort = ret.cohort and g.month = ret.month
left join rev on g.cohort = rev.cohort and g.month = rev.month
"""

CHURN_OBSERVATIONS_SQL = f"""
with s as (select customer_id, status, cast(timezone('UTC', imported_at) as date) as snapshot_date,
                  lag(status) over (partition by customer_id order by imported_at, import_batch_id) as prev,
                  row_number() over (partition by customer_id order by imported_at, import_batch_id) as seq
           from {_ACC_CUSTOMER} a),
f as (select customer_id, arg_min(snapshot_date, seq) as observed_on, arg_min_null(prev, seq) as previous_status, min(seq) as fseq
      from s where status = 'churned' group by customer_id)
select f.customer_id, f.observed_on, f.previous_status,
       exists (select 1 from s where s.customer_id = f.customer_id and s.seq > f.fseq and s.status <> 'churned') as returned
from f
"""

CAMPAIGN_ROI_SQL = f"""
with c as ({_FC}), b as ({_FB}),
base as (select campaign_id, count(*) as touches, count(*) filter (where converted) as conversions, sum(campaign_cost) as cost
         from c group by campaign_id),
hits as (select distinct c.campaign_id, b.customer_id, b.billing_month, b.net_revenue
         from c join b on c.customer_id = b.customer_id
         where c.converted and b.billing_month > c.campaign_date and b.billing_month <= c.campaign_date + 90),
rev as (select campaign_id, sum(net_revenue) as r from hits group by campaign_id)
select base.campaign_id, touches, conversions, cost, coalesce(r, 0) as attributed_revenue,
       (coalesce(r, 0) - cost) / nullif(cost, 0) as roi
from base left join rev on base.campaign_id = rev.campaign_id
"""

HEAVY_USER_FLAGS_SQL = f"""
with v as (select d.customer_id, d.package_id,
                  (select avg(data_usage_mb) from ({_FU}) u where u.customer_id = d.customer_id) as avg_daily_data_mb,
                  (select avg(net_revenue) from ({_FB}) b where b.customer_id = d.customer_id) as arpu
           from ({_DIMC}) d),
p as (select quantile_cont(avg_daily_data_mb, 0.8) as p80_data, quantile_cont(arpu, 0.8) as p80_arpu from v),
t as (select package_id, package_type from ({_DIMP}) k)
select v.customer_id, v.avg_daily_data_mb, v.arpu, p.p80_data, p.p80_arpu,
       coalesce(v.avg_daily_data_mb > p.p80_data, false) as is_heavy_user,
       coalesce(t.package_type = 'premium', false) or coalesce(v.arpu > p.p80_arpu, false) as is_premium
from v cross join p left join t on v.package_id = t.package_id
"""

PACKAGE_AT_USAGE_TIME_SQL = f"""
with u as ({_FU}),
s as (select customer_id, cast(timezone('UTC', imported_at) as date) as d, imported_at, import_batch_id, package_id from {_ACC_CUSTOMER} a)
select u.customer_id, u.usage_date,
       (select arg_max(s.package_id, (s.d, s.imported_at, s.import_batch_id)) from s
        where s.customer_id = u.customer_id and s.d <= u.usage_date) as package_then,
       u.package_id as package_now
from u
"""

RETENTION_CAMPAIGN_SUCCESS_SQL = f"""
with d as (select customer_id, status = 'churned' as churned from ({_DIMC}) x),
c as ({_FC}),
base as (select count(*) filter (where churned) / nullif(count(*), 0) as baseline_churn
         from d where customer_id not in (select customer_id from c)),
per as (select promotion_type, count(*) as reached, count(*) filter (where churned) / nullif(count(*), 0) as campaign_churn
        from (select distinct c.customer_id, c.promotion_type, d.churned from c join d on c.customer_id = d.customer_id) t
        group by promotion_type
        union all
        select 'all', count(*), count(*) filter (where churned) / nullif(count(*), 0)
        from (select distinct c.customer_id, d.churned from c join d on c.customer_id = d.customer_id) t)
select promotion_type, reached, campaign_churn, baseline_churn, baseline_churn - campaign_churn as success
from per cross join base
"""

CHURN_OVERVIEW_SQL = f"""
with o as ({CHURN_OBSERVATIONS_SQL}),
dates as (select distinct cast(timezone('UTC', imported_at) as date) as d from {_ACC_CUSTOMER} a),
m as (select max(d) as last, (select max(d) from dates where d < (select max(d) from dates)) as prev from dates),
c as (select d.*, o.observed_on from ({_DIMC}) d left join o on d.customer_id = o.customer_id),
l as (select status, observed_on, 'all' as dimension, cast(null as varchar) as dim_value from c
      union all select status, observed_on, 'region_name', region_name from c
      union all select status, observed_on, 'contract_type', contract_type from c)
select dimension, dim_value, count(*) as customers, count(*) filter (where status = 'churned') as churned,
       count(*) filter (where status = 'churned') / count(*) as churn_rate,
       count(*) filter (where observed_on = m.last) as newly_churned_last,
       count(*) filter (where observed_on = m.prev) as newly_churned_prev
from l, m group by dimension, dim_value
"""

PACKAGE_CHANGE_COUNTS_SQL = f"""
with b as (
  select c.customer_id, c.billing_month, c.package_price, c.payment_method
  from (select *, row_number() over (partition by customer_id, billing_month order by imported_at desc, import_batch_id desc) as rn
        from {_ACC_BILLING} a where billing_month between date '2020-01-01' and date '2030-12-31') c
  where c.rn = 1 and c.customer_id in (select customer_id from ({_DIMC}) d)),
s as (select *, last_value(package_price ignore nulls) over (partition by customer_id order by billing_month
                  rows between unbounded preceding and 1 preceding) as pp,
             last_value(payment_method ignore nulls) over (partition by customer_id order by billing_month
                  rows between unbounded preceding and 1 preceding) as pm,
             lag(billing_month) over (partition by customer_id order by billing_month) as pmonth
      from b)
select customer_id, cast(count(*) filter (where package_price > pp) as int) as upgrades,
       cast(count(*) filter (where package_price < pp) as int) as downgrades,
       cast(count(*) filter (where payment_method is not null and payment_method <> pm) as int) as method_changes,
       avg(cast(billing_month - pmonth as double)) as avg_days_between_bills
from s group by customer_id
"""


def _pkg_refs():
    from telcoforge.plans.warehouse import FACT_SERVICE_SQL
    return FACT_SERVICE_SQL


_FS = _pkg_refs()

PACKAGE_FEATURES_SQL = f"""
with p as ({_DIMP}), d as ({_DIMC}),
arpu as (select customer_id, avg(net_revenue) as a from ({_FB}) b group by customer_id),
cur as (select d.package_id, count(*) as subscriber_count, avg(cast(date '2025-07-01' - d.join_date as double)) as avg_tenure_days,
               count(*) filter (where d.status = 'churned') / count(*) as churn_rate, avg(arpu.a) as avg_arpu
        from d left join arpu on d.customer_id = arpu.customer_id group by d.package_id),
sat as (select d.package_id, avg(s.csat_score) as avg_csat from ({_FS}) s join d on s.customer_id = d.customer_id group by d.package_id),
snaps as (select customer_id, package_id, imported_at, import_batch_id from {_ACC_CUSTOMER} a),
mv as (select *, lag(package_id) over (partition by customer_id order by imported_at, import_batch_id) as frm from snaps),
moves as (select mv.customer_id, mv.frm, mv.package_id as dst, pf.monthly_price as pfrom, pt.monthly_price as pto
          from mv left join p pf on pf.package_id = mv.frm left join p pt on pt.package_id = mv.package_id
          where mv.frm is not null and mv.frm <> mv.package_id),
ups as (select frm as package_id, count(distinct customer_id) as u from moves where pto > pfrom group by frm),
downs as (select dst as package_id, count(distinct customer_id) as dn from moves where pto < pfrom group by dst),
ever as (select package_id, count(distinct customer_id) as e from snaps group by package_id)
select p.package_id, coalesce(cur.subscriber_count, 0) as subscriber_count, cur.avg_tenure_days, cur.churn_rate, cur.avg_arpu,
       cast(sat.avg_csat as double) as avg_csat,
       coalesce(ups.u, 0) / nullif(ever.e, 0) as upgrade_from_rate, coalesce(downs.dn, 0) / nullif(ever.e, 0) as downgrade_to_rate
from p left join cur on p.package_id = cur.package_id left join sat on p.package_id = sat.package_id
left join ups on p.package_id = ups.package_id left join downs on p.package_id = downs.package_id
left join ever on p.package_id = ever.package_id
"""
