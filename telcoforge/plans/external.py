"""External churn file: profiling, quality scoring, canonical tables and the
governed ingest that gates the load on the quality score.

Profiles are computed in long form (one row per column and value) so that any
number of columns is one grouped aggregate; percentiles use the distributed
exact method and top values the salted top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, ratio, yes_no
from telcoforge.operators.quantiles import exact_percentiles_by
from telcoforge.operators.topk import top_k_per_group
from telcoforge.plans.warehouse import DEFAULT_AS_OF
from telcoforge.session import run_dir
from telcoforge.sources.external import (
    NUMERIC_COLUMNS,
    SERVICE_FLAGS,
    TEXT_COLUMNS,
    latest_per_customer,
    read_external,
)
from telcoforge.sources.feeds import read_if_present

DEFAULT_DATASET_ID = "telco_churn"
DEFAULT_LOAD_MONTH = dt.date(2025, 7, 1)
DEFAULT_MIN_SCORE = 90.0


def _long(df: DataFrame, columns, dtype: str) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value")) for c in columns
    ])
    return df.select("_src_file", "_src_row", F.inline(pairs))


# ---- profiles ----------------------------------------------------------------------

def numeric_profile(df: DataFrame) -> DataFrame:
    long = _long(df, NUMERIC_COLUMNS, "double")
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    base = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.countDistinct("value").alias("distinct_values"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
    )
    q = exact_percentiles_by(long, "value", [0.25, 0.5, 0.75], ["column_name"], ["p25", "p50", "p75"])
    out = base.join(q, "column_name", "left").crossJoin(F.broadcast(rows))
    return out.select(
        "column_name", F.col("count").cast("bigint"), F.col("missing").cast("bigint"),
        F.coalesce(ratio(F.col("missing"), F.col("_rows")), F.lit(0.0)).alias("missing_ratio"),
        F.col("distinct_values").cast("bigint"), "min", "max", "mean", "std", "p25", "p50", "p75",
    )


def histograms(df: DataFrame, bins: int = 10) -> DataFrame:
    long = _long(df, NUMERIC_COLUMNS, "double").where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    ).where(F.col("_n") >= 2)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    idx = F.least(F.floor((F.col("value") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
    counts = long.join(stats, "column_name").where(F.col("_hi") > F.col("_lo")).groupBy(
        "column_name", idx.alias("bin")
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.where(F.col("_hi") > F.col("_lo")).select(
        "column_name", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    spread = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"),
        F.round(F.col("_lo") + F.col("bin") * w, 4).alias("bin_min"),
        F.round(F.col("_lo") + (F.col("bin") + 1) * w, 4).alias("bin_max"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    constant = stats.where(F.col("_hi") == F.col("_lo")).select(
        "column_name", F.lit(0).alias("bin"), F.round("_lo", 4).alias("bin_min"), F.round("_hi", 4).alias("bin_max"),
        F.col("_n").cast("bigint").alias("count"),
    )
    return spread.unionByName(constant)


def categorical_profile(df: DataFrame, k: int = 10) -> DataFrame:
    long = _long(df, TEXT_COLUMNS, "string")
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    base = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("missing"), F.countDistinct("value").alias("distinct_values")
    )
    freq = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(freq, ["column_name"], [F.col("count").desc(), F.col("value").asc()], k)
    out = base.join(top, "column_name", "left").crossJoin(F.broadcast(rows))
    return out.select(
        "column_name", F.col("missing").cast("bigint"), F.col("distinct_values").cast("bigint"),
        F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
        F.round(ratio(F.col("count"), F.col("_rows")), 4).alias("ratio"),
    )


# ---- quality ---------------------------------------------------------------------------

def _quality_flags(df: DataFrame) -> DataFrame:
    """Per-row rule outcomes of the six quality dimensions (true = failed)."""
    id_count = df.groupBy(F.col("customerID").alias("_id")).agg(F.count(F.lit(1)).alias("_id_rows"))
    d = df.join(id_count, df["customerID"].eqNullSafe(id_count["_id"]), "left").drop("_id")

    def neg(c: str) -> Column:
        return F.coalesce(F.col(c) < 0, F.lit(False))

    def not_in(c: str, values) -> Column:
        return F.coalesce(~F.col(c).isin(list(values)), F.lit(True))

    return d.select(
        "*",
        F.col("customerID").isNull().alias("_f_completeness"),
        not_in("gender", ["Male", "Female"]).alias("_f_gender"),
        not_in("Churn", ["Yes", "No"]).alias("_f_churn"),
        neg("tenure").alias("_f_tenure"),
        neg("MonthlyCharges").alias("_f_monthly"),
        neg("TotalCharges").alias("_f_total"),
        (F.col("_id_rows") > 1).alias("_f_unique"),
        (~F.coalesce(F.col("TotalCharges") >= F.col("MonthlyCharges"), F.lit(False))).alias("_f_total_gte_monthly"),
        (~F.coalesce((F.col("tenure") > 0) | (F.col("TotalCharges") == 0), F.lit(False))).alias("_f_tenure_zero"),
    )


def quality_report(df: DataFrame) -> DataFrame:
    f = _quality_flags(df)
    invalid = F.col("_f_gender") | F.col("_f_churn") | F.col("_f_tenure") | F.col("_f_monthly") | F.col("_f_total")
    inconsistent = F.col("_f_total_gte_monthly") | F.col("_f_tenure_zero")
    a = f.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(~F.col("_f_completeness")).alias("_c"),
        F.count_if(~invalid).alias("_v"),
        F.count_if(~F.col("_f_unique")).alias("_u"),
        F.count_if(~inconsistent).alias("_k"),
        F.count_if(~(F.col("_f_completeness") | invalid | inconsistent)).alias("rows_valid"),
    )

    def pct(c: str) -> Column:
        return F.when(F.col("rows_total") == 0, F.lit(100.0)).otherwise(F.round(F.col(c) / F.col("rows_total") * 100, 2))

    a = a.select(
        F.col("rows_total").cast("bigint"), F.col("rows_valid").cast("bigint"),
        pct("_c").alias("completeness"), pct("_v").alias("validity"), pct("_u").alias("uniqueness"),
        pct("_k").alias("consistency"), F.lit(100.0).alias("referential_integrity"),
    )
    overall = (0.25 * F.col("completeness") + 0.25 * F.col("validity") + 0.20 * F.col("uniqueness")
               + 0.20 * F.col("consistency") + 0.10 * F.col("referential_integrity"))
    return a.withColumn("overall_score", F.round(overall, 2))


def quality_issues(df: DataFrame, samples: int = 5) -> DataFrame:
    f = _quality_flags(df)
    n = f.agg(F.count(F.lit(1)).alias("_rows"))
    specs = [
        ("customerID", "completeness", "_f_completeness", "customerID"),
        ("gender", "validity", "_f_gender", "gender"),
        ("Churn", "validity", "_f_churn", "Churn"),
        ("tenure", "validity", "_f_tenure", "tenure"),
        ("MonthlyCharges", "validity", "_f_monthly", "MonthlyCharges"),
        ("TotalCharges", "validity", "_f_total", "TotalCharges"),
        ("customerID", "uniqueness", "_f_unique", "customerID"),
        ("total_gte_monthly", "consistency", "_f_total_gte_monthly", "customerID"),
        ("tenure_zero_implies_no_charges", "consistency", "_f_tenure_zero", "customerID"),
    ]
    pairs = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(flag).alias("failed"),
                 F.col(sample).cast("string").alias("sample"))
        for col, rule, flag, sample in specs
    ])
    long = f.select("_src_file", "_src_row", F.inline(pairs)).where(F.col("failed"))
    counts = long.groupBy("column_name", "rule").agg(F.count(F.lit(1)).alias("failed_count"))
    first = top_k_per_group(long, ["column_name", "rule"], [F.col("_src_file"), F.col("_src_row")], samples, "_k")
    sample_lists = first.groupBy("column_name", "rule").agg(
        F.sort_array(F.collect_list(F.struct("_k", "sample"))).alias("_s")
    ).select("column_name", "rule", F.transform("_s", lambda e: e["sample"]).alias("samples"))
    out = counts.join(sample_lists, ["column_name", "rule"]).crossJoin(F.broadcast(n))
    severity = (
        F.when(F.col("rule") == "completeness",
               F.when(F.col("failed_count") / F.col("_rows") < 0.05, "MEDIUM").otherwise("HIGH"))
        .when(F.col("rule") == "consistency", "MEDIUM")
        .otherwise("HIGH")
    )
    return out.select("column_name", "rule", F.col("failed_count").cast("bigint"), severity.alias("severity"), "samples")


# ---- canonical tables -----------------------------------------------------------------------

def canonical_customer_rows(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = latest_per_customer(df)
    status = F.when(F.col("Churn") == "Yes", "churned").otherwise("active")
    return d.select(
        F.col("customerID").alias("source_customer_id"), "gender",
        (F.col("SeniorCitizen") == 1).alias("is_senior"),
        yes_no(F.col("Partner")).alias("has_partner"), yes_no(F.col("Dependents")).alias("has_dependents"),
        status.alias("status"), status.alias("lifecycle_stage"),
        F.date_sub(as_date(as_of), (F.coalesce(F.col("tenure"), F.lit(0)) * 30).cast("int")).alias("join_date"),
        F.col("Contract").alias("contract_type"),
    )


def canonical_subscription_rows(df: DataFrame, dataset_id: str = DEFAULT_DATASET_ID) -> DataFrame:
    d = latest_per_customer(df)
    return d.select(
        F.col("customerID").alias("source_customer_id"), F.lit(dataset_id).alias("dataset_id"),
        F.col("tenure").cast("bigint").alias("tenure_months"), F.col("Contract").alias("contract_type"),
        F.col("PaymentMethod").alias("payment_method"), F.col("InternetService").alias("internet_service"),
        *[yes_no(F.col(src)).alias(name) for name, src in SERVICE_FLAGS.items()],
    )


def canonical_billing_rows(df: DataFrame, dataset_id: str = DEFAULT_DATASET_ID, month=DEFAULT_LOAD_MONTH) -> DataFrame:
    d = latest_per_customer(df)
    fee = F.col("MonthlyCharges").cast("double")
    return d.select(
        F.col("customerID").alias("source_customer_id"), as_date(month).alias("billing_month"),
        F.lit(f"SRC-{dataset_id}").alias("package_id"), F.lit("external").alias("package_type"),
        fee.alias("monthly_fee"), fee.alias("package_price"), F.lit(0.0).alias("discount_amount"),
        fee.alias("net_revenue"), F.col("TotalCharges").alias("total_charges"), F.lit("paid").alias("payment_status"),
    )


def analytical_rows(customers: DataFrame, subscriptions: DataFrame, bills: DataFrame, month=None) -> DataFrame:
    """The 21-column wide table; with ``month`` only that month's bill joins (inner)."""
    b = bills if month is None else bills.where(F.col("billing_month") == as_date(month))
    subs = subscriptions.drop("dataset_id")
    base = customers.join(subs, "source_customer_id", "left_semi").join(subs.drop("contract_type"), "source_customer_id", "left")
    how = "left" if month is None else "inner"
    base = base.join(b.select("source_customer_id", "billing_month", "monthly_fee", "total_charges"), "source_customer_id", how)
    return base.select(
        "source_customer_id", "gender", "status", "lifecycle_stage", "join_date", "tenure_months",
        "contract_type", "payment_method", "is_paperless_billing", "phone_service", "multiple_lines",
        "internet_service", "online_security", "online_backup", "device_protection", "tech_support",
        "streaming_tv", "streaming_movies", F.col("monthly_fee").alias("monthly_charges"), "total_charges",
        F.when(F.col("status") == "churned", 1).otherwise(0).alias("is_churn"),
    )


def churn_summary(df: DataFrame) -> DataFrame:
    d = latest_per_customer(df)
    rows = d.select(
        "Churn", "MonthlyCharges", "TotalCharges",
        F.inline(F.array(
            F.struct(F.col("Contract").alias("contract"), F.lit(False).alias("is_total")),
            F.struct(F.lit(None).cast("string").alias("contract"), F.lit(True).alias("is_total")),
        )),
    )
    g = rows.groupBy("contract", "is_total").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Churn") == "Yes").alias("churned"),
        F.avg("MonthlyCharges").alias("avg_monthly_charges"), F.avg("TotalCharges").alias("avg_total_charges"),
    )
    return g.select(
        "contract", "is_total", F.col("customers").cast("bigint"), F.col("churned").cast("bigint"),
        F.round(ratio(F.col("churned"), F.col("customers")), 4).alias("churn_rate"),
        "avg_monthly_charges", "avg_total_charges",
    )


# ---- query entry points ------------------------------------------------------------------------

def external_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns of the external file: counts, missing, distinct, extremes, mean, std, quartiles."""
    return numeric_profile(read_external(spark, base_dir))


def external_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-bin equal-width histogram of each numeric column of the external file."""
    return histograms(read_external(spark, base_dir))


def external_categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text columns of the external file: missing, distinct, ten most frequent values and shares."""
    return categorical_profile(read_external(spark, base_dir))


def external_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-dimension quality score of the external file and its valid-row count."""
    return quality_report(read_external(spark, base_dir))


def external_quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each failed quality rule of the external file with count, severity and samples."""
    return quality_issues(read_external(spark, base_dir))


def canonical_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """External customers as customer-dimension rows (status from churn, join date from tenure)."""
    return canonical_customer_rows(read_external(spark, base_dir), as_of)


def canonical_subscriptions(spark: SparkSession, base_dir: str, dataset_id: str = DEFAULT_DATASET_ID) -> DataFrame:
    """External contract and service columns as subscription rows with three-valued flags."""
    return canonical_subscription_rows(read_external(spark, base_dir), dataset_id)


def canonical_billing(spark: SparkSession, base_dir: str, dataset_id: str = DEFAULT_DATASET_ID, month=DEFAULT_LOAD_MONTH) -> DataFrame:
    """External charges as one bill per customer for the load month."""
    return canonical_billing_rows(read_external(spark, base_dir), dataset_id, month)


def external_analytical_table(spark: SparkSession, base_dir: str, dataset_id: str = DEFAULT_DATASET_ID, month=None, as_of=DEFAULT_AS_OF,
                              load_month=DEFAULT_LOAD_MONTH) -> DataFrame:
    """The 21-column BI wide table of the external dataset, optionally for one bill month.

    The file's charges are the bills of ``load_month``; a month without bills has no rows.
    """
    df = read_external(spark, base_dir)
    return analytical_rows(
        canonical_customer_rows(df, as_of), canonical_subscription_rows(df, dataset_id),
        canonical_billing_rows(df, dataset_id, load_month), month,
    )


def external_churn_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, churn rate and mean charges of the external file by contract and overall."""
    return churn_summary(read_external(spark, base_dir))


def _merge_into(spark: SparkSession, warehouse_dir: str, customers: DataFrame, subs: DataFrame, bills: DataFrame):
    from telcoforge.operators.upsert import replace_slice, upsert

    def existing(name: str) -> DataFrame | None:
        return read_if_present(spark, f"{warehouse_dir}/{name}")  # None: the new rows are the table

    old_c, old_s, old_b = existing("dim_customer"), existing("dim_subscription"), existing("fact_billing")
    if old_c is not None:
        customers = upsert(old_c, customers, ["source_customer_id"], overwrite=["gender", "status", "lifecycle_stage"],
                           keep_if_null=["contract_type", "join_date"])
    if old_s is not None:
        subs = upsert(old_s, subs, ["source_customer_id", "dataset_id"], overwrite=[c for c in subs.columns
                                                                                    if c not in ("source_customer_id", "dataset_id")])
    if old_b is not None:
        bills = replace_slice(old_b, bills, ["source_customer_id", "billing_month"])
    return customers, subs, bills


def governed_external_ingest(
    spark: SparkSession,
    base_dir: str,
    dataset_id: str = DEFAULT_DATASET_ID,
    month=DEFAULT_LOAD_MONTH,
    min_score: float = DEFAULT_MIN_SCORE,
    out_dir: str | None = None,
    as_of=DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Profile, score and gate the external file, then load the canonical tables.

    With ``warehouse_dir`` (a folder holding earlier canonical tables) the new
    rows are merged into them: customers upserted (gender and status
    overwritten, contract type and join date kept when the new value is null),
    subscriptions upserted by (customer, dataset), the month's bills replaced
    (delete then insert per customer and month); the merged tables are written
    under ``out_dir``.

    Profiles, report and issues are written under ``out_dir`` (a new folder in
    the shared folder by default) for every run; the canonical tables are
    written only when the overall score reaches ``min_score``.
    """
    out = out_dir or run_dir(spark, f"governed_ingest/{dataset_id}")
    df = read_external(spark, base_dir)
    report = quality_report(df).persist()
    row = report.select("rows_total", "overall_score").first()
    passed = row is not None and row["overall_score"] is not None and row["overall_score"] >= min_score
    report.withColumn("dataset_id", F.lit(dataset_id)).write.mode("overwrite").parquet(f"{out}/quality_report")
    quality_issues(df).withColumn("dataset_id", F.lit(dataset_id)).write.mode("overwrite").parquet(f"{out}/quality_issues")
    numeric_profile(df).write.mode("overwrite").parquet(f"{out}/numeric_profile")
    categorical_profile(df).write.mode("overwrite").parquet(f"{out}/categorical_profile")
    loaded = 0
    if passed:
        customers = canonical_customer_rows(df, as_of)
        subs = canonical_subscription_rows(df, dataset_id)
        bills = canonical_billing_rows(df, dataset_id, month)
        if warehouse_dir:
            customers, subs, bills = _merge_into(spark, warehouse_dir, customers, subs, bills)
        customers.write.mode("overwrite").parquet(f"{out}/dim_customer")
        subs.write.mode("overwrite").parquet(f"{out}/dim_subscription")
        bills.write.mode("overwrite").parquet(f"{out}/fact_billing")
        loaded = canonical_customer_rows(df, as_of).count()
    status = spark.createDataFrame(
        [(dataset_id, row["rows_total"] if row else 0, row["overall_score"] if row else None, bool(passed), int(loaded))],
        "dataset_id string, rows_total bigint, overall_score double, loaded boolean, customers_loaded bigint",
    )
    status.withColumn("status", F.lit("loaded" if passed else "rejected")).write.mode("overwrite").parquet(f"{out}/dataset_registry")
    report.unpersist()
    return status


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

_PARSED = "(select * replace (try_cast(trim(TotalCharges) as double) as TotalCharges) from telco_churn)"

EXTERNAL_QUALITY_REPORT_SQL = f"""
with t as {_PARSED},
ids as (select customerID, count(*) as k from t group by customerID),
f as (
  select t.customerID is null as f_c,
         (coalesce(gender not in ('Male', 'Female'), true) or coalesce(Churn not in ('Yes', 'No'), true)
          or coalesce(tenure < 0, false) or coalesce(MonthlyCharges < 0, false) or coalesce(TotalCharges < 0, false)) as f_v,
         ids.k > 1 as f_u,
         (not coalesce(TotalCharges >= MonthlyCharges, false)) or (not coalesce(tenure > 0 or TotalCharges = 0, false)) as f_k
  from t left join ids on t.customerID is not distinct from ids.customerID),
a as (select count(*) as n, count(*) filter (where not f_c) as c, count(*) filter (where not f_v) as v,
             count(*) filter (where not f_u) as u, count(*) filter (where not f_k) as k,
             count(*) filter (where not (f_c or f_v or f_k)) as ok from f),
p as (select n, ok,
             case when n = 0 then 100.0 else round(c * 100.0 / n, 2) end as completeness,
             case when n = 0 then 100.0 else round(v * 100.0 / n, 2) end as validity,
             case when n = 0 then 100.0 else round(u * 100.0 / n, 2) end as uniqueness,
             case when n = 0 then 100.0 else round(k * 100.0 / n, 2) end as consistency from a)
select n as rows_total, ok as rows_valid, completeness, validity, uniqueness, consistency, 100.0 as referential_integrity,
       round(0.25 * completeness + 0.25 * validity + 0.20 * uniqueness + 0.20 * consistency + 0.10 * 100.0, 2) as overall_score
from p
"""

_LAST_PER_ID = f"""(select * from (select *, row_number() over (partition by customerID order by _pos desc) as _rn
   from (select *, row_number() over () as _pos from {_PARSED} s) x) y where _rn = 1)"""

EXTERNAL_CHURN_SUMMARY_SQL = f"""
with d as {_LAST_PER_ID}
select Contract as contract, false as is_total, count(*) as customers, count(*) filter (where Churn = 'Yes') as churned,
       round(count(*) filter (where Churn = 'Yes') / count(*), 4) as churn_rate,
       avg(MonthlyCharges) as avg_monthly_charges, avg(TotalCharges) as avg_total_charges
from d group by Contract
union all
select null, true, count(*), count(*) filter (where Churn = 'Yes'), round(count(*) filter (where Churn = 'Yes') / count(*), 4),
       avg(MonthlyCharges), avg(TotalCharges) from d
"""

CANONICAL_CUSTOMERS_SQL = f"""
select customerID as source_customer_id, gender, SeniorCitizen = 1 as is_senior,
       case Partner when 'Yes' then true when 'No' then false end as has_partner,
       case Dependents when 'Yes' then true when 'No' then false end as has_dependents,
       case when Churn = 'Yes' then 'churned' else 'active' end as status,
       case when Churn = 'Yes' then 'churned' else 'active' end as lifecycle_stage,
       (date '2025-07-01' - cast(30 * coalesce(tenure, 0) as integer)) as join_date, Contract as contract_type
from {_LAST_PER_ID} d
"""

EXTERNAL_NUMERIC_PROFILE_SQL = f"""
with t as {_PARSED},
w as (select cast(SeniorCitizen as double) as SeniorCitizen, cast(tenure as double) as tenure,
             cast(MonthlyCharges as double) as MonthlyCharges, TotalCharges from t),
l as (select * from w unpivot include nulls (value for column_name in (SeniorCitizen, tenure, MonthlyCharges, TotalCharges)))
select column_name, count(value) as count, count(*) - count(value) as missing,
       coalesce((count(*) - count(value)) / nullif(count(*), 0), 0) as missing_ratio,
       count(distinct value) as distinct_values, min(value) as min, max(value) as max, avg(value) as mean,
       stddev_samp(value) as std, quantile_cont(value, 0.25) as p25, quantile_cont(value, 0.5) as p50,
       quantile_cont(value, 0.75) as p75
from l group by column_name
"""

CANONICAL_SUBSCRIPTIONS_SQL = f"""
select customerID as source_customer_id, 'telco_churn' as dataset_id, tenure as tenure_months, Contract as contract_type,
       PaymentMethod as payment_method, InternetService as internet_service,
       {", ".join(f"case {src} when 'Yes' then true when 'No' then false end as {name}" for name, src in SERVICE_FLAGS.items())}
from {_LAST_PER_ID} d
"""

CANONICAL_BILLING_SQL = f"""
select customerID as source_customer_id, date '2025-07-01' as billing_month, 'SRC-telco_churn' as package_id,
       'external' as package_type, MonthlyCharges as monthly_fee, MonthlyCharges as package_price, 0.0 as discount_amount,
       MonthlyCharges as net_revenue, TotalCharges as total_charges, 'paid' as payment_status
from {_LAST_PER_ID} d
"""

EXTERNAL_HISTOGRAMS_SQL = f"""
with t as {_PARSED},
w as (select cast(SeniorCitizen as double) as SeniorCitizen, cast(tenure as double) as tenure,
             cast(MonthlyCharges as double) as MonthlyCharges, TotalCharges from t),
l as (select * from w unpivot (value for column_name in (SeniorCitizen, tenure, MonthlyCharges, TotalCharges))),
s as (select column_name, count(*) as n, min(value) as lo, max(value) as hi from l group by column_name having count(*) >= 2),
c as (select l.column_name, least(floor((value - lo) / ((hi - lo) / 10)), 9) as bin, count(*) as k
      from l join s on l.column_name = s.column_name where hi > lo group by all)
select s.column_name, cast(b.bin as int) as bin, round(lo + b.bin * (hi - lo) / 10, 4) as bin_min,
       round(lo + (b.bin + 1) * (hi - lo) / 10, 4) as bin_max, coalesce(c.k, 0) as count
from s cross join range(0, 10) b(bin) left join c on c.column_name = s.column_name and c.bin = b.bin where s.hi > s.lo
union all
select column_name, 0, round(lo, 4), round(hi, 4), n from s where hi = lo
"""

EXTERNAL_CATEGORICAL_PROFILE_SQL = f"""
with t as (select * from telco_churn),
l as (select * from (select {", ".join(TEXT_COLUMNS)} from t)
      unpivot include nulls (value for column_name in ({", ".join(TEXT_COLUMNS)}))),
n as (select count(*) as rows from t),
b as (select column_name, count(*) - count(value) as missing, count(distinct value) as distinct_values from l group by column_name),
f0 as (select column_name, value, count(*) as k from l where value is not null group by column_name, value),
f as (select *, row_number() over (partition by column_name order by k desc, value) as rk from f0)
select b.column_name, b.missing, b.distinct_values, cast(f.rk as int) as rank, f.value, f.k as count,
       round(f.k / n.rows, 4) as ratio
from b cross join n left join f on b.column_name = f.column_name and f.rk <= 10
"""

GOVERNED_EXTERNAL_INGEST_SQL = f"""
with r as ({EXTERNAL_QUALITY_REPORT_SQL})
select 'telco_churn' as dataset_id, rows_total, overall_score, overall_score >= 90.0 as loaded,
       case when overall_score >= 90.0 then (select count(distinct customerID) from telco_churn) else 0 end as customers_loaded
from r
"""
