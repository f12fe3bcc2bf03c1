"""Feature store: five per-customer feature branches, the 44-column customer
feature table, churn features, drift and versioned refresh.

Each branch is one grouped aggregate over its fact (partial aggregation
before the shuffle, so the fleet account costs one row per map task), joined
to the customer dimension so that every customer gets a row; customers
without activity get 0 (recency columns 999). Branches are aggregated first
and joined second: joins never fan out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, day_number, month_number, ratio
from telcoforge.operators.quantiles import exact_percentiles, exact_percentiles_by
from telcoforge.operators.ranking import running_sums
from telcoforge.plans.analytics import package_changes
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse
from telcoforge.sources.versions import PART, TABLE, VersionedTables
from telcoforge.session import run_dir

DEFAULT_WINDOW_DAYS = 90
DEFAULT_BILL_MONTHS = 6
NO_RECENCY = 999


def _in_window(date_col: str, as_of, window_days: int) -> Column:
    ao = as_date(as_of)
    d = F.col(date_col)
    return (d > F.date_sub(ao, window_days)) & (d <= ao)


def _slope(y: str, x: Column) -> Column:
    return F.coalesce(F.regr_slope(F.col(y).cast("double"), x.cast("double")), F.lit(0.0))


def _fill(dim: DataFrame, branch: DataFrame, zero: list[str], recency: list[str] = (), ints: list[str] = ()) -> DataFrame:
    """Left-join a branch to every customer; missing values become 0 / 999."""
    out = dim.select("customer_id").join(branch, "customer_id", "left")
    cols = [F.col("customer_id")]
    for c in zero:
        v = F.coalesce(F.col(c), F.lit(0))
        cols.append((v.cast("int") if c in ints else v.cast("double")).alias(c))
    for c in recency:
        cols.append(F.coalesce(F.col(c), F.lit(NO_RECENCY)).cast("int").alias(c))
    return out.select(*cols)


USAGE_FEATURES = [
    "avg_daily_data_mb", "avg_daily_voice_min", "data_usage_trend", "voice_usage_trend",
    "weekend_usage_ratio", "night_usage_ratio", "peak_usage_ratio", "roaming_ratio", "international_ratio",
]
BILLING_FEATURES = ["arpu", "revenue_trend", "discount_ratio", "payment_delay_avg", "overdue_count"]
NETWORK_FEATURES = [
    "drop_rate_avg", "drop_rate_trend", "latency_avg_ms", "latency_trend", "coverage_score_avg",
    "signal_stability", "network_quality_index",
]
SERVICE_FEATURES = [
    "complaint_frequency", "complaint_trend", "network_complaint_ratio", "billing_complaint_ratio",
    "avg_resolution_time_min", "avg_waiting_time_min", "csat_avg", "csat_trend", "escalation_frequency",
    "days_since_last_complaint",
]
CAMPAIGN_FEATURES = ["touches", "promotion_response_rate", "days_since_last_campaign"]


def usage_aggregates(fact_usage: DataFrame, as_of, window_days: int) -> DataFrame:
    u = fact_usage.where(_in_window("usage_date", as_of, window_days))
    data, voice, peak = F.col("data_usage_mb"), F.col("voice_minutes"), F.col("peak_usage_mb")
    both = data.isNotNull() & peak.isNotNull()
    x = day_number(F.col("usage_date"))
    return u.groupBy("customer_id").agg(
        F.avg(data).alias("avg_daily_data_mb"),
        F.avg(voice).alias("avg_daily_voice_min"),
        _slope("data_usage_mb", x).alias("data_usage_trend"),
        _slope("voice_minutes", x).alias("voice_usage_trend"),
        ratio(F.sum(F.when(F.dayofweek("usage_date").isin(1, 7), data)), F.sum(data)).alias("weekend_usage_ratio"),
        ratio(F.sum(F.when(both, data - peak)), F.sum(F.when(both, data))).alias("night_usage_ratio"),
        F.avg(F.when(data > 0, peak / data)).alias("peak_usage_ratio"),
        F.avg(F.when(data > 0, F.col("roaming_usage_mb") / data)).alias("roaming_ratio"),
        F.avg(F.when(voice > 0, F.col("international_minutes") / voice)).alias("international_ratio"),
    )


def usage_branch(wh: Warehouse, as_of, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    return _fill(wh.dim_customer(), usage_aggregates(wh.fact("usage"), as_of, window_days), USAGE_FEATURES)


def billing_branch(wh: Warehouse, as_of, bill_months: int = DEFAULT_BILL_MONTHS) -> DataFrame:
    ao = as_date(as_of)
    start = F.add_months(F.trunc(ao, "month"), -bill_months)
    b = wh.fact("billing").where((F.col("billing_month") >= start) & (F.col("billing_month") < ao))
    ok = F.col("discount_amount").isNotNull() & F.col("package_price").isNotNull() & (F.col("package_price") > 0)
    agg = b.groupBy("customer_id").agg(
        F.avg("net_revenue").alias("arpu"),
        _slope("net_revenue", month_number(F.col("billing_month"))).alias("revenue_trend"),
        F.avg(F.when(ok, F.col("discount_amount") / F.col("package_price"))).alias("discount_ratio"),
        F.avg("overdue_days").alias("payment_delay_avg"),
        F.count_if(F.col("payment_status") == "overdue").alias("overdue_count"),
    )
    return _fill(wh.dim_customer(), agg, BILLING_FEATURES, ints=["overdue_count"])


def network_aggregates(fact_network: DataFrame, as_of, window_days: int) -> DataFrame:
    n = fact_network.where(_in_window("measurement_date", as_of, window_days))
    x = day_number(F.col("measurement_date"))
    return n.groupBy("customer_id").agg(
        F.avg("drop_rate").alias("drop_rate_avg"),
        _slope("drop_rate", x).alias("drop_rate_trend"),
        F.avg("latency_ms").alias("latency_avg_ms"),
        _slope("latency_ms", x).alias("latency_trend"),
        F.avg("coverage_score").alias("coverage_score_avg"),
        F.coalesce(F.lit(1.0) - ratio(F.stddev_samp("signal_strength"), F.avg("signal_strength")), F.lit(0.0)).alias("signal_stability"),
    )


def network_branch(wh: Warehouse, as_of, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    agg = network_aggregates(wh.fact("network"), as_of, window_days)
    filled = _fill(wh.dim_customer(), agg, [c for c in NETWORK_FEATURES if c != "network_quality_index"])
    nqi = F.col("coverage_score_avg") - F.col("drop_rate_avg") * 100 - F.col("latency_avg_ms") / 50
    return filled.withColumn("network_quality_index", nqi).select("customer_id", *NETWORK_FEATURES)


def service_branch(wh: Warehouse, as_of, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    s = wh.fact("service")
    x = day_number(F.col("ticket_date"))
    rows = F.count(F.lit(1))
    agg = s.where(_in_window("ticket_date", as_of, window_days)).groupBy("customer_id").agg(
        (F.sum("ticket_count") / F.lit(float(window_days))).alias("complaint_frequency"),
        _slope("ticket_count", x).alias("complaint_trend"),
        ratio(F.count_if(F.col("complaint_type") == "network"), rows).alias("network_complaint_ratio"),
        ratio(F.count_if(F.col("complaint_type") == "billing"), rows).alias("billing_complaint_ratio"),
        F.avg("resolution_time_min").alias("avg_resolution_time_min"),
        F.avg("waiting_time_min").alias("avg_waiting_time_min"),
        F.avg("csat_score").alias("csat_avg"),
        _slope("csat_score", x).alias("csat_trend"),
        (F.sum("escalation_count") / F.lit(float(window_days))).alias("escalation_frequency"),
    )
    last = s.where(F.col("ticket_date") <= as_date(as_of)).groupBy("customer_id").agg(
        F.datediff(as_date(as_of), F.max("ticket_date")).alias("days_since_last_complaint")
    )
    return _fill(wh.dim_customer(), agg.join(last, "customer_id", "full_outer"), SERVICE_FEATURES[:-1],
                 recency=["days_since_last_complaint"])


def campaign_branch(wh: Warehouse, as_of, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    c = wh.fact("campaign")
    agg = c.where(_in_window("campaign_date", as_of, window_days)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("touches"),
        ratio(F.count_if(F.coalesce(F.col("converted"), F.lit(False))), F.count(F.lit(1))).alias("promotion_response_rate"),
    )
    last = c.where(F.col("campaign_date") <= as_date(as_of)).groupBy("customer_id").agg(
        F.datediff(as_date(as_of), F.max("campaign_date")).alias("days_since_last_campaign")
    )
    return _fill(wh.dim_customer(), agg.join(last, "customer_id", "full_outer"), ["touches", "promotion_response_rate"],
                 recency=["days_since_last_campaign"], ints=["touches"])


def profile_features(wh: Warehouse, as_of) -> DataFrame:
    ao = as_date(as_of)
    return wh.dim_customer().select(
        "customer_id",
        F.datediff(ao, F.col("join_date")).alias("tenure_days"),
        F.col("age").alias("customer_age"),
        F.floor(F.months_between(ao, F.col("join_date"))).cast("int").alias("contract_duration_months"),
        (F.col("contract_type") == "postpaid").alias("is_postpaid"),
        (F.col("contract_type") == "prepaid").alias("is_prepaid"),
        "status",
        "package_id",
    )


CUSTOMER_FEATURES = [
    "tenure_days", "customer_age", "contract_duration_months", "is_postpaid", "is_prepaid",
    *USAGE_FEATURES, *BILLING_FEATURES, *NETWORK_FEATURES[:2], *NETWORK_FEATURES[2:],
    "complaint_frequency", "complaint_trend", "network_complaint_ratio", "billing_complaint_ratio",
    "avg_resolution_time_min", "avg_waiting_time_min", "csat_avg", "csat_trend", "escalation_frequency",
    "package_upgrade_count", "package_downgrade_count", "promotion_response_rate", "recharge_frequency",
    "data_quota_utilization", "days_since_last_complaint", "days_since_last_campaign", "is_heavy_user", "is_premium",
]


def customer_feature_rows(wh: Warehouse, as_of, window_days: int = DEFAULT_WINDOW_DAYS,
                          bill_months: int = DEFAULT_BILL_MONTHS, version: str | None = None) -> DataFrame:
    """The 44 registered features per customer, stamped with ``feature_version``."""
    base = profile_features(wh, as_of)
    usage = usage_branch(wh, as_of, window_days)
    billing = billing_branch(wh, as_of, bill_months)
    parts = [usage, billing, network_branch(wh, as_of, window_days), service_branch(wh, as_of, window_days),
             campaign_branch(wh, as_of, window_days)]
    moves = package_changes(wh).select(
        "customer_id", F.col("upgrades").alias("package_upgrade_count"),
        F.col("downgrades").alias("package_downgrade_count"),
        F.col("avg_days_between_bills").alias("recharge_frequency"),
    )
    pk = wh.dim_package().select(
        "package_id", "package_type",
        F.regexp_extract("package_name", r"(\d+)\s*GB", 1).try_cast("double").alias("_quota_gb"),
    )
    out = base
    for p in parts:
        out = out.join(p, "customer_id", "left")
    out = out.join(moves, "customer_id", "left").join(pk, "package_id", "left")
    # thresholds from the two branches alone, not from the joined feature table
    thresholds = exact_percentiles(usage, "avg_daily_data_mb", [0.8], ["_p80_data"]).crossJoin(
        exact_percentiles(billing, "arpu", [0.8], ["_p80_arpu"])
    )
    out = out.crossJoin(F.broadcast(thresholds))
    out = out.withColumns({
        "package_upgrade_count": F.coalesce("package_upgrade_count", F.lit(0)),
        "package_downgrade_count": F.coalesce("package_downgrade_count", F.lit(0)),
        "recharge_frequency": F.coalesce("recharge_frequency", F.lit(0.0)),
        "data_quota_utilization": F.coalesce(
            ratio(F.col("avg_daily_data_mb") * 30, F.col("_quota_gb") * 1024), F.lit(0.0)),
        "is_heavy_user": F.coalesce(F.col("avg_daily_data_mb") > F.col("_p80_data"), F.lit(False)),
        "is_premium": F.coalesce(F.col("package_type") == "premium", F.lit(False))
        | F.coalesce(F.col("arpu") > F.col("_p80_arpu"), F.lit(False)),
    })
    return out.select(
        "customer_id", *CUSTOMER_FEATURES,
        F.lit(version or f"v{as_of}").alias("feature_version"), as_date(as_of).alias("as_of"),
    )


def churn_feature_rows(wh: Warehouse, as_of, window_days: int = DEFAULT_WINDOW_DAYS, bill_months: int = DEFAULT_BILL_MONTHS) -> DataFrame:
    svc = service_branch(wh, as_of, window_days).select("customer_id", "complaint_frequency")
    bil = billing_branch(wh, as_of, bill_months).select("customer_id", "payment_delay_avg")
    use = usage_branch(wh, as_of, window_days).select("customer_id", "avg_daily_data_mb")
    cmp_ = campaign_branch(wh, as_of, window_days).select("customer_id", "days_since_last_campaign")
    d = wh.dim_customer().select("customer_id", "status")
    for p in (svc, bil, use, cmp_):
        d = d.join(p, "customer_id", "left")
    return d.select(
        "customer_id",
        F.coalesce(F.col("status") == "churned", F.lit(False)).alias("is_churn"),
        as_date(as_of).alias("churn_window_end"),
        (F.col("complaint_frequency") > 0.05).alias("complaint_spike_indicator"),
        F.when(F.col("payment_delay_avg") > 10, 1.0).otherwise(0.0).alias("payment_risk_score"),
        F.when(F.col("avg_daily_data_mb") == 0, 1.0).otherwise(0.0).alias("inactivity_risk"),
        (F.col("days_since_last_campaign") > 30).alias("retention_campaign_eligible"),
    )


# ---- drift --------------------------------------------------------------------------------

DRIFT_FEATURES = ("avg_daily_data_mb", "avg_daily_voice_min", "drop_rate_avg", "latency_avg_ms")


def _drift_values(wh: Warehouse, as_of, window_days: int) -> DataFrame:
    u = usage_aggregates(wh.fact("usage"), as_of, window_days).select("customer_id", "avg_daily_data_mb", "avg_daily_voice_min")
    n = network_aggregates(wh.fact("network"), as_of, window_days).select("customer_id", "drop_rate_avg", "latency_avg_ms")
    long_u = u.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in DRIFT_FEATURES[:2]])))
    long_n = n.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in DRIFT_FEATURES[2:]])))
    return long_u.unionByName(long_n)


def drift(baseline: DataFrame, current: DataFrame, threshold: float = 0.2, floor: float = 0.0001) -> DataFrame:
    """PSI over baseline decile bins and the Kolmogorov-Smirnov distance per feature.

    ``baseline`` and ``current`` are long frames (feature, value); null values
    are ignored.
    """
    base = baseline.where(F.col("value").isNotNull())
    cur = current.where(F.col("value").isNotNull())
    probs = [i / 10 for i in range(1, 10)]
    edges = exact_percentiles_by(base, "value", probs, ["feature"], [f"e{i}" for i in range(1, 10)]).select(
        "feature", F.array(*[F.col(f"e{i}") for i in range(1, 10)]).alias("_edges")
    )

    def shares(df: DataFrame, name: str) -> DataFrame:
        b = df.join(edges, "feature").withColumn("bin", F.size(F.filter("_edges", lambda e: e < F.col("value"))))
        counts = b.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("_c"))
        totals = df.groupBy("feature").agg(F.count(F.lit(1)).alias(f"{name}_n"))
        grid = edges.select("feature", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
        return grid.join(counts, ["feature", "bin"], "left").join(totals, "feature").select(
            "feature", "bin", f"{name}_n",
            F.greatest(F.coalesce(F.col("_c"), F.lit(0)) / F.col(f"{name}_n"), F.lit(floor)).alias(name),
        )

    s = shares(base, "b").join(shares(cur, "c"), ["feature", "bin"])
    psi = s.groupBy("feature").agg(
        F.first("b_n").alias("baseline_n"), F.first("c_n").alias("current_n"),
        F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"),
    )
    # KS: largest gap between the two empirical CDFs, over all observed values
    tagged = base.select("feature", "value", F.lit(1).alias("_ib"), F.lit(0).alias("_ic")).unionByName(
        cur.select("feature", "value", F.lit(0).alias("_ib"), F.lit(1).alias("_ic"))
    )
    per_value = tagged.groupBy("feature", "value").agg(F.sum("_ib").alias("_nb"), F.sum("_ic").alias("_nc"))
    cdf = running_sums(per_value, ["feature"], "value", {"_cb": F.col("_nb"), "_cc": F.col("_nc")})
    ks = cdf.join(psi.select("feature", "baseline_n", "current_n"), "feature").groupBy("feature").agg(
        F.max(F.abs(F.col("_cb") / F.col("baseline_n") - F.col("_cc") / F.col("current_n"))).alias("ks")
    )
    out = psi.join(ks, "feature")
    return out.select(
        "feature", F.col("baseline_n").cast("bigint"), F.col("current_n").cast("bigint"), "psi", "ks",
        (F.col("psi") > threshold).alias("drifted"),
    )


# ---- store refresh ----------------------------------------------------------------------------

def refresh_store(wh: Warehouse, store_dir: str, as_of, feature_version: str, retention_days: int = 90,
                  window_days: int = DEFAULT_WINDOW_DAYS, bill_months: int = DEFAULT_BILL_MONTHS) -> DataFrame:
    """Write a new feature version, drop versions past retention, and list those kept.

    The store has a table for each branch, ``customer_features`` and ``churn_features``
    (with the signals of decline), each with a part for every feature version. New and
    dropped versions show in all tables at once.
    """
    spark = wh.spark
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    stored = {
        "usage_features": usage_branch(wh, as_of, window_days),
        "billing_features": billing_branch(wh, as_of, bill_months),
        "network_features": network_branch(wh, as_of, window_days),
        "service_features": service_branch(wh, as_of, window_days),
        "campaign_features": campaign_branch(wh, as_of, window_days),
        "customer_features": customer_feature_rows(wh, as_of, window_days, bill_months, feature_version),
        "churn_features": churn_feature_rows(wh, as_of, window_days, bill_months).join(decline_signals(wh, as_of), "customer_id", "left"),
    }
    tables = VersionedTables(spark, store_dir)
    change, held = tables.change(), tables.read("versions")
    for name, rows in stored.items():
        change.write(rows.withColumns({TABLE: F.lit(name), PART: F.lit(feature_version)}), [name])
    customers = change.read("customer_features", {feature_version}).count()
    versions = {feature_version: (day, customers)}
    if held is not None:  # one row for each version
        versions = {r.feature_version: (r.created_on, r.customers) for r in held.collect()} | versions
    newest = max(versions, key=lambda v: (versions[v][0], v))
    retired = {v for v, (created, _) in versions.items() if created < day - dt.timedelta(retention_days) and v != newest}
    for name in stored:
        change.drop_parts(name, retired)
    kept = [(v, *row) for v, row in sorted(versions.items()) if v not in retired]
    change.write_table("versions", spark.createDataFrame(kept, "feature_version string, created_on date, customers bigint").coalesce(1))
    change.publish()
    return tables.read("versions")


# ---- query entry points -------------------------------------------------------------------------

def usage_feature_branch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Usage features over the trailing window: averages, trends and usage shares."""
    return usage_branch(Warehouse(spark, base_dir, as_of), as_of, window_days)


def billing_feature_branch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, bill_months: int = DEFAULT_BILL_MONTHS) -> DataFrame:
    """Billing features over the last bill months: ARPU, revenue trend, discounts, delays."""
    return billing_branch(Warehouse(spark, base_dir, as_of), as_of, bill_months)


def network_feature_branch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Network features over the trailing window: drop rate, latency, coverage, stability, quality index."""
    return network_branch(Warehouse(spark, base_dir, as_of), as_of, window_days)


def service_feature_branch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Service features over the trailing window: complaint frequency and mix, times, satisfaction, recency."""
    return service_branch(Warehouse(spark, base_dir, as_of), as_of, window_days)


def campaign_feature_branch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Campaign features: touches and response rate in the window, days since the last campaign."""
    return campaign_branch(Warehouse(spark, base_dir, as_of), as_of, window_days)


def customer_features(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, version: str | None = None) -> DataFrame:
    """The versioned 44-feature customer table."""
    return customer_feature_rows(Warehouse(spark, base_dir, as_of), as_of, version=version)


def churn_features(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn label and rule-based risk indicators per customer."""
    return churn_feature_rows(Warehouse(spark, base_dir, as_of), as_of)


def feature_drift_psi(spark: SparkSession, base_dir: str, as_of_baseline=dt.date(2025, 1, 1),
                      as_of_current=DEFAULT_AS_OF, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """PSI and KS drift of four customer features between two as-of dates."""
    wh = Warehouse(spark, base_dir)
    return drift(_drift_values(wh, as_of_baseline, window_days), _drift_values(wh, as_of_current, window_days))


def median_age_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing customer ages filled with the median of known ages, flagged."""
    dim = Warehouse(spark, base_dir).dim_customer()
    med = exact_percentiles(dim, "age", [0.5], ["_median"])
    return dim.crossJoin(F.broadcast(med)).select(
        "customer_id", F.coalesce(F.col("age").cast("double"), F.col("_median")).alias("age"),
        F.col("age").isNull().alias("imputed"),
    )


def clv_estimate(spark: SparkSession, base_dir: str, margin: float = 0.3, lifetime_months: float = 24.0,
                 as_of=DEFAULT_AS_OF, bill_months: int = DEFAULT_BILL_MONTHS) -> DataFrame:
    """Customer lifetime value = ARPU x gross margin x expected lifetime in months."""
    b = billing_branch(Warehouse(spark, base_dir, as_of), as_of, bill_months)
    return b.select("customer_id", "arpu", (F.col("arpu") * F.lit(margin) * F.lit(lifetime_months)).alias("clv"))


def feature_store_refresh(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, feature_version: str | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """Rebuild customer and churn features under a new version; list the versions kept."""
    store = store_dir or run_dir(spark, "feature_store")
    version = feature_version or f"v{as_of}"
    return refresh_store(Warehouse(spark, base_dir, as_of, materialize=True), store, as_of, version)


def decline_signals(wh: Warehouse, as_of) -> DataFrame:
    """Signs of decline per customer: falling use and revenue, a worse network and a recent downgrade.

    The network score is the share of measures whose mean over the last 30 days is worse than
    over the 60 days before; a downgrade is a bill of the last 60 days at a lower package price.
    """
    ao = as_date(as_of)
    use, money = usage_branch(wh, as_of), billing_branch(wh, as_of)
    recent, before = _in_window("measurement_date", as_of, 30), _in_window("measurement_date", F.date_sub(ao, 30), 60)
    worse_if_higher = {"latency_ms": 1, "drop_rate": 1, "packet_loss": 1, "signal_strength": -1, "coverage_score": -1}
    change = [
        ((F.avg(F.when(recent, F.col(c))) - F.avg(F.when(before, F.col(c)))) * sign).alias(c) for c, sign in worse_if_higher.items()
    ]
    network = wh.fact("network").groupBy("customer_id").agg(*change)
    worse = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in worse_if_higher), F.lit(0))
    measured = sum((F.col(c).isNotNull().cast("int") for c in worse_if_higher), F.lit(0))
    network = network.select("customer_id", ratio(worse, measured).alias("worse"))
    last_price = F.lag("package_price").over(Window.partitionBy("customer_id").orderBy("billing_month"))
    bills = wh.fact("billing").where("package_price is not null").withColumn("last_price", last_price)
    down = bills.where(_in_window("billing_month", as_of, 60) & (F.col("package_price") < F.col("last_price")))
    down = down.select("customer_id", F.lit(True).alias("down")).distinct()
    out = wh.dim_customer().select("customer_id")
    for part in (use, money, network, down):
        out = out.join(part, "customer_id", "left")
    zero = F.lit(0.0)
    return out.select(
        "customer_id",
        F.coalesce(-ratio(F.col("data_usage_trend"), F.col("avg_daily_data_mb")), zero).alias("usage_decline_velocity"),
        F.coalesce(-ratio(F.col("revenue_trend"), F.col("arpu")), zero).alias("revenue_decline_velocity"),
        F.coalesce("worse", zero).alias("network_degradation_score"), F.coalesce("down", F.lit(False)).alias("downgrade_recent"),
    )


def churn_decline_signals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage and revenue decline, network degradation and recent downgrades of every customer."""
    return decline_signals(Warehouse(spark, base_dir, as_of), as_of)


# ---- reference SQL (DuckDB), defaults as_of 2025-07-01, 90-day window, 6 bill months --------------------

def _refs():
    from telcoforge.plans.warehouse import (
        DIM_CUSTOMER_SQL, FACT_BILLING_SQL, FACT_CAMPAIGN_SQL, FACT_NETWORK_SQL, FACT_SERVICE_SQL, FACT_USAGE_SQL,
    )
    return DIM_CUSTOMER_SQL, FACT_USAGE_SQL, FACT_BILLING_SQL, FACT_NETWORK_SQL, FACT_SERVICE_SQL, FACT_CAMPAIGN_SQL


_DIMC, _FU, _FB, _FN, _FS, _FC = _refs()
_WIN = "{d} > date '2025-07-01' - 90 and {d} <= date '2025-07-01'"


def _zero(cols, ints=()):
    return ", ".join(f"cast(coalesce(g.{c}, 0) as {'int' if c in ints else 'double'}) as {c}" for c in cols)


USAGE_FEATURE_BRANCH_SQL = f"""
with g as (
  select customer_id, avg(data_usage_mb) as avg_daily_data_mb, avg(voice_minutes) as avg_daily_voice_min,
         coalesce(nullif(regr_slope(data_usage_mb, epoch(usage_date) / 86400), 'NaN'::double), 0) as data_usage_trend,
         coalesce(nullif(regr_slope(voice_minutes, epoch(usage_date) / 86400), 'NaN'::double), 0) as voice_usage_trend,
         sum(data_usage_mb) filter (where dayofweek(usage_date) in (0, 6)) / nullif(sum(data_usage_mb), 0) as weekend_usage_ratio,
         sum(data_usage_mb - peak_usage_mb) filter (where data_usage_mb is not null and peak_usage_mb is not null)
           / nullif(sum(data_usage_mb) filter (where data_usage_mb is not null and peak_usage_mb is not null), 0) as night_usage_ratio,
         avg(case when data_usage_mb > 0 then peak_usage_mb / data_usage_mb end) as peak_usage_ratio,
         avg(case when data_usage_mb > 0 then roaming_usage_mb / data_usage_mb end) as roaming_ratio,
         avg(case when voice_minutes > 0 then international_minutes / voice_minutes end) as international_ratio
  from ({_FU}) u where {_WIN.format(d="usage_date")} group by customer_id)
select d.customer_id, {_zero(USAGE_FEATURES)} from ({_DIMC}) d left join g on d.customer_id = g.customer_id
"""

BILLING_FEATURE_BRANCH_SQL = f"""
with g as (
  select customer_id, avg(net_revenue) as arpu,
         coalesce(nullif(regr_slope(net_revenue, year(billing_month) * 12 + month(billing_month)), 'NaN'::double), 0) as revenue_trend,
         avg(case when discount_amount is not null and package_price > 0 then discount_amount / package_price end) as discount_ratio,
         avg(overdue_days) as payment_delay_avg, count(*) filter (where payment_status = 'overdue') as overdue_count
  from ({_FB}) b where billing_month >= date '2025-01-01' and billing_month < date '2025-07-01' group by customer_id)
select d.customer_id, {_zero(BILLING_FEATURES, ["overdue_count"])} from ({_DIMC}) d left join g on d.customer_id = g.customer_id
"""

NETWORK_FEATURE_BRANCH_SQL = f"""
with g as (
  select customer_id, avg(drop_rate) as drop_rate_avg,
         coalesce(nullif(regr_slope(drop_rate, epoch(measurement_date) / 86400), 'NaN'::double), 0) as drop_rate_trend,
         avg(latency_ms) as latency_avg_ms, coalesce(nullif(regr_slope(latency_ms, epoch(measurement_date) / 86400), 'NaN'::double), 0) as latency_trend,
         avg(coverage_score) as coverage_score_avg,
         coalesce(1 - stddev_samp(signal_strength) / nullif(avg(signal_strength), 0), 0) as signal_stability
  from ({_FN}) n where {_WIN.format(d="measurement_date")} group by customer_id),
z as (select d.customer_id, {_zero(NETWORK_FEATURES[:-1])} from ({_DIMC}) d left join g on d.customer_id = g.customer_id)
select *, coverage_score_avg - drop_rate_avg * 100 - latency_avg_ms / 50 as network_quality_index from z
"""

SERVICE_FEATURE_BRANCH_SQL = f"""
with g as (
  select customer_id, sum(ticket_count) / 90.0 as complaint_frequency,
         coalesce(nullif(regr_slope(ticket_count, epoch(ticket_date) / 86400), 'NaN'::double), 0) as complaint_trend,
         count(*) filter (where complaint_type = 'network') / count(*) as network_complaint_ratio,
         count(*) filter (where complaint_type = 'billing') / count(*) as billing_complaint_ratio,
         avg(resolution_time_min) as avg_resolution_time_min, avg(waiting_time_min) as avg_waiting_time_min,
         avg(csat_score) as csat_avg, coalesce(nullif(regr_slope(csat_score, epoch(ticket_date) / 86400), 'NaN'::double), 0) as csat_trend,
         sum(escalation_count) / 90.0 as escalation_frequency
  from ({_FS}) s where {_WIN.format(d="ticket_date")} group by customer_id),
r as (select customer_id, date '2025-07-01' - max(ticket_date) as days_since_last_complaint
      from ({_FS}) s where ticket_date <= date '2025-07-01' group by customer_id)
select d.customer_id, {_zero(SERVICE_FEATURES[:-1])},
       cast(coalesce(r.days_since_last_complaint, 999) as int) as days_since_last_complaint
from ({_DIMC}) d left join g on d.customer_id = g.customer_id left join r on d.customer_id = r.customer_id
"""

CAMPAIGN_FEATURE_BRANCH_SQL = f"""
with g as (
  select customer_id, count(*) as touches, count(*) filter (where coalesce(converted, false)) / count(*) as promotion_response_rate
  from ({_FC}) c where {_WIN.format(d="campaign_date")} group by customer_id),
r as (select customer_id, date '2025-07-01' - max(campaign_date) as days_since_last_campaign
      from ({_FC}) c where campaign_date <= date '2025-07-01' group by customer_id)
select d.customer_id, {_zero(["touches", "promotion_response_rate"], ["touches"])},
       cast(coalesce(r.days_since_last_campaign, 999) as int) as days_since_last_campaign
from ({_DIMC}) d left join g on d.customer_id = g.customer_id left join r on d.customer_id = r.customer_id
"""

MEDIAN_AGE_IMPUTATION_SQL = f"""
with d as ({_DIMC}), m as (select median(age) as med from d)
select customer_id, coalesce(cast(age as double), m.med) as age, age is null as imputed from d, m
"""

CHURN_FEATURES_SQL = f"""
with s as ({SERVICE_FEATURE_BRANCH_SQL}), b as ({BILLING_FEATURE_BRANCH_SQL}), u as ({USAGE_FEATURE_BRANCH_SQL}),
c as ({CAMPAIGN_FEATURE_BRANCH_SQL})
select d.customer_id, coalesce(d.status = 'churned', false) as is_churn, date '2025-07-01' as churn_window_end,
       s.complaint_frequency > 0.05 as complaint_spike_indicator,
       case when b.payment_delay_avg > 10 then 1.0 else 0.0 end as payment_risk_score,
       case when u.avg_daily_data_mb = 0 then 1.0 else 0.0 end as inactivity_risk,
       c.days_since_last_campaign > 30 as retention_campaign_eligible
from ({_DIMC}) d join s on d.customer_id = s.customer_id join b on d.customer_id = b.customer_id
join u on d.customer_id = u.customer_id join c on d.customer_id = c.customer_id
"""

CLV_ESTIMATE_SQL = f"select customer_id, arpu, arpu * 0.3 * 24.0 as clv from ({BILLING_FEATURE_BRANCH_SQL}) b"
