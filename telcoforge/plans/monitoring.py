"""Feed monitoring: load reports, quarantine, schema checks, freshness,
warning flags, duplicate keys, orphans, temporal violations and the raw file
registry.

Every report is an aggregate over the classified rows of all deliveries; no
row list ever goes to the driver. Counts per delivery come from the same
classification the bronze load uses.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, month_start, ratio, utc_date
from telcoforge.operators.validation import DUPLICATE, SCHEMA_VIOLATION, record_json, rejection_reason
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse
from telcoforge.sources.contracts import CONTRACTS, FACT_FEEDS
from telcoforge.sources.feeds import extra_columns, missing_required, project_contract, read_feed, read_table

FEEDS = tuple(CONTRACTS)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- load report and quarantine ------------------------------------------------------

def load_report(classified: DataFrame, feed: str) -> DataFrame:
    """Totals per delivery (reason null) and rejected counts per reason."""
    counts = classified.groupBy("import_batch_id", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("import_batch_id").agg(
        F.sum("n").alias("rows_total"), F.sum(F.when(F.col("reason").isNull(), F.col("n"))).alias("rows_accepted")
    ).withColumn("rows_accepted", F.coalesce(F.col("rows_accepted"), F.lit(0)))
    per_reason = counts.where(F.col("reason").isNotNull()).join(totals, "import_batch_id").select(
        "import_batch_id", "reason", "rows_total", "rows_accepted", F.col("n").alias("rows_rejected")
    )
    total_rows = totals.select(
        "import_batch_id", F.lit(None).cast("string").alias("reason"), "rows_total", "rows_accepted",
        (F.col("rows_total") - F.col("rows_accepted")).alias("rows_rejected"),
    )
    return per_reason.unionByName(total_rows).select(
        F.lit(feed).alias("feed"), "import_batch_id", "reason",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows_total", "rows_accepted", "rows_rejected")],
    )


def load_report_counts(raw: DataFrame, feed: str) -> DataFrame:
    """The load report from counts alone, without flagging each row.

    Rule failures are counted per delivery and reason; duplicates are, per
    delivery, the rule-valid rows beyond the first of each key (group count
    minus one). Both are grouped aggregates combined map-side, so the report
    costs no join of the feed with itself.
    """
    contract = CONTRACTS[feed]
    rows = project_contract(raw, contract)
    if missing_required(raw, contract):
        rows = rows.withColumn("_reason", F.lit(SCHEMA_VIOLATION))
    else:
        rows = rows.withColumn("_reason", rejection_reason(contract))
    by_reason = rows.groupBy("import_batch_id", "_reason").agg(F.count(F.lit(1)).alias("n"))
    dups = (
        rows.where(F.col("_reason").isNull())
        .groupBy("import_batch_id", *contract.key).agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("import_batch_id").agg(F.sum(F.col("_k") - 1).alias("n"))
        .where(F.col("n") > 0)
        .select("import_batch_id", F.lit(DUPLICATE).alias("_reason"), "n")
    )
    totals = by_reason.groupBy("import_batch_id").agg(
        F.sum("n").alias("rows_total"), F.sum(F.when(F.col("_reason").isNull(), F.col("n"))).alias("_valid")
    ).join(dups.select("import_batch_id", F.col("n").alias("_dups")), "import_batch_id", "left").select(
        "import_batch_id", "rows_total",
        (F.coalesce(F.col("_valid"), F.lit(0)) - F.coalesce(F.col("_dups"), F.lit(0))).alias("rows_accepted"),
    )
    per_reason = by_reason.where(F.col("_reason").isNotNull()).unionByName(dups).join(totals, "import_batch_id").select(
        "import_batch_id", F.col("_reason").alias("reason"), "rows_total", "rows_accepted", F.col("n").alias("rows_rejected")
    )
    total_rows = totals.select(
        "import_batch_id", F.lit(None).cast("string").alias("reason"), "rows_total", "rows_accepted",
        (F.col("rows_total") - F.col("rows_accepted")).alias("rows_rejected"),
    )
    return per_reason.unionByName(total_rows).select(
        F.lit(feed).alias("feed"), "import_batch_id", "reason",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows_total", "rows_accepted", "rows_rejected")],
    )


def feed_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and delivery: input, accepted and rejected rows, and rejected rows per reason."""
    return _union([load_report_counts(read_table(spark, base_dir, CONTRACTS[f].table), f) for f in FEEDS])


def quarantine(classified: DataFrame, feed: str) -> DataFrame:
    contract = CONTRACTS[feed]
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "reason", "customer_id", "import_batch_id", "source_filename",
        record_json(contract).alias("record"),
    )


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected feed row with its reason and the delivered row as JSON."""
    wh = Warehouse(spark, base_dir)
    return _union([quarantine(wh.classified(f), f) for f in FEEDS])


# ---- schema check and freshness -------------------------------------------------------------

def schema_check(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    contract = CONTRACTS[feed]
    raw = read_table(spark, base_dir, contract.table)
    missing = missing_required(raw, contract)
    extra = extra_columns(raw, contract)
    status = "schema_violation" if missing else "ok"
    return raw.groupBy("source_filename").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"),
        "source_filename",
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
        F.lit(status).alias("status"),
        F.col("rows").cast("bigint"),
    )


def feed_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: contract columns missing, undeclared columns, status and rows."""
    return _union([schema_check(spark, base_dir, f) for f in FEEDS])


def freshness(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    contract = CONTRACTS[feed]
    rows = read_feed(spark, base_dir, contract)
    per = rows.groupBy("import_batch_id").agg(
        F.max("imported_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max(contract.date_column).alias("max_event_date"),
    )
    # one row per delivery of one feed: a few hundred rows per year
    w = Window.orderBy("delivered_at", "import_batch_id")
    per = per.withColumn("prev_rows", F.lag("rows").over(w))
    return per.select(
        F.lit(feed).alias("feed"), "import_batch_id", "delivered_at", F.col("rows").cast("bigint"),
        F.col("prev_rows").cast("bigint"),
        F.round(ratio(F.col("rows") - F.col("prev_rows"), F.col("prev_rows")) * 100, 2).alias("change_pct"),
        "max_event_date",
        F.datediff(utc_date(F.col("delivered_at")), F.col("max_event_date")).cast("int").alias("lag_days"),
    )


def feed_freshness_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery: rows, change against the previous delivery, newest event date and its lag."""
    return _union([freshness(spark, base_dir, f) for f in FEEDS])


# ---- warnings ---------------------------------------------------------------------------------

def _warnings(conds: list[tuple[Column, str]]) -> Column:
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for c, name in conds]
    return F.array_sort(F.array_compact(F.array(*flags)))


def billing_warnings(accepted_bills: DataFrame, as_of) -> DataFrame:
    st, od = F.col("payment_status"), F.col("overdue_days")
    fee, price, month = F.col("monthly_fee"), F.col("package_price"), F.col("billing_month")
    w = _warnings([
        ((st == "paid") & (od > 0), "paid_with_overdue_days"),
        ((st == "overdue") & (od.isNull() | (od == 0)), "overdue_without_days"),
        (F.abs(fee - price) > F.lit(0.05) * price, "fee_differs_from_price"),
        (F.dayofmonth(month) != 1, "month_not_first_day"),
        (month > as_date(as_of), "future_date"),
    ])
    return accepted_bills.select(
        F.lit("billing").alias("feed"), "customer_id", month.alias("event_date"), "import_batch_id", w.alias("warnings")
    ).where(F.size("warnings") > 0)


def service_warnings(accepted_tickets: DataFrame, as_of) -> DataFrame:
    w = _warnings([
        (F.col("resolution_time_min") < F.col("waiting_time_min"), "resolution_before_waiting"),
        (F.col("ticket_date") > as_date(as_of), "future_date"),
    ])
    return accepted_tickets.select(
        F.lit("service").alias("feed"), "customer_id", F.col("ticket_date").alias("event_date"), "import_batch_id",
        w.alias("warnings"),
    ).where(F.size("warnings") > 0)


def feed_warning_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accepted billing and service rows that break warning-level rules, with their warnings."""
    wh = Warehouse(spark, base_dir, as_of)
    return billing_warnings(wh.accepted("billing"), as_of).unionByName(service_warnings(wh.accepted("service"), as_of))


# ---- duplicate keys, orphans, temporal violations --------------------------------------------------

def duplicate_keys(accepted: DataFrame, feed: str) -> DataFrame:
    contract = CONTRACTS[feed]
    values = [c for c in contract.names if c not in contract.key]
    extra = {"service": "complaint_type", "campaign": "campaign_id"}.get(feed)
    # Most keys occur once: only the others are dealt again for the distinct counts.
    repeated = accepted.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*contract.key))).where(F.col("_n") > 1)
    g = repeated.groupBy(*contract.key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("import_batch_id").alias("deliveries"),
        F.countDistinct(F.struct(*values)).alias("variants"),
    )
    return g.select(
        F.lit(feed).alias("feed"), "customer_id", F.col(contract.date_column).alias("key_date"),
        (F.col(extra) if extra else F.lit(None).cast("string")).alias("key_extra"),
        F.col("rows").cast("bigint"), F.col("deliveries").cast("bigint"), F.col("variants").cast("bigint"),
    )


def duplicate_key_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed keys accepted more than once across deliveries, with rows, deliveries and variants."""
    wh = Warehouse(spark, base_dir)
    return _union([duplicate_keys(wh.accepted(f), f) for f in FACT_FEEDS])


def orphans(wh: Warehouse, feed: str) -> DataFrame:
    contract = CONTRACTS[feed]
    known = wh.accepted("customer").select("customer_id").distinct()
    rows = wh.accepted(feed).join(known, "customer_id", "left_anti")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(contract.date_column).alias("first_date"),
        F.max(contract.date_column).alias("last_date"),
    ).select(F.lit(feed).alias("feed"), "customer_id", "rows", "first_date", "last_date")


def orphan_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted fact rows whose customer_id has no accepted CRM record, per feed and id."""
    wh = Warehouse(spark, base_dir)
    return _union([orphans(wh, f) for f in FACT_FEEDS])


def temporal(wh: Warehouse, as_of) -> DataFrame:
    joins = wh.dim_customer().select("customer_id", "join_date")
    ao = as_date(as_of)

    def check(fact: DataFrame, feed: str, date_col: str, before: Column) -> DataFrame:
        rows = fact.select("customer_id", F.col(date_col).alias("event_date")).join(joins, "customer_id")
        kinds = F.array_compact(F.array(
            F.when(F.col("join_date").isNotNull() & before, F.lit("before_join")),
            F.when(F.col("event_date") > ao, F.lit("future_date")),
        ))
        return rows.select(
            F.lit(feed).alias("feed"), "customer_id", "event_date", "join_date", F.explode(kinds).alias("violation")
        )

    usage = check(wh.fact("usage"), "usage", "usage_date", F.col("event_date") < F.col("join_date"))
    bills = check(wh.fact("billing"), "billing", "billing_month",
                  month_start(F.col("event_date")) < month_start(F.col("join_date")))
    return usage.unionByName(bills)


def temporal_violations(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current usage and billing rows dated before the customer joined or after the as-of date."""
    return temporal(Warehouse(spark, base_dir, as_of), as_of)


# ---- raw file registry ------------------------------------------------------------------------------

def delivered_files(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """One row per delivered source file with an order-independent content checksum.

    The checksum is the exact (decimal) sum of a 64-bit hash of every row's
    delivered record, so it is computed with partial sums across the cluster.
    """
    contract = CONTRACTS[feed]
    rows = read_feed(spark, base_dir, contract)
    rec = record_json(contract)
    g = rows.groupBy("source_filename").agg(
        F.first("import_batch_id").alias("import_batch_id"),
        F.max("imported_at").alias("imported_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.length(rec) + 1).cast("bigint").alias("content_bytes"),
        F.sum(F.xxhash64(rec).cast("decimal(38,0)")).alias("_h"),
    )
    return g.select(
        F.lit(feed).alias("feed"), "source_filename", "import_batch_id", "imported_at", "rows", "content_bytes",
        F.sha2(F.col("_h").cast("string"), 256).alias("checksum"),
    )


def register_files(candidates: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Candidates not yet registered (by feed and file name): insert-if-absent."""
    if registry is None:
        return candidates
    return candidates.join(registry.select("feed", "source_filename"), ["feed", "source_filename"], "left_anti")


def physical_file_registry(spark: SparkSession, paths: list[str], registry: DataFrame | None = None) -> DataFrame:
    """Stored files under ``paths``: path, size, modification time and SHA-256 of the bytes.

    Each file is read and hashed by one task (``binaryFile`` source, files up
    to 2 GB); files whose path is already in ``registry`` are skipped.
    """
    files = spark.read.format("binaryFile").load(paths).select(
        "path", "length", "modificationTime", F.sha2(F.col("content"), 256).alias("sha256")
    )
    if registry is None:
        return files
    return files.join(registry.select("path"), "path", "left_anti")


def raw_file_registry(spark: SparkSession, base_dir: str, registry: DataFrame | None = None) -> DataFrame:
    """Every delivered raw file once: name, size, checksum, rows; files already registered are skipped."""
    files = _union([delivered_files(spark, base_dir, f) for f in FEEDS])
    return register_files(files, registry)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

def _load_report_sql() -> str:
    from telcoforge.sources.contract_sql import classified_sql

    parts = []
    for feed in FEEDS:
        c = classified_sql(feed)
        parts.append(f"""
select '{feed}' as feed, import_batch_id, reason, rows_total, rows_accepted,
       case when reason is null then rows_total - rows_accepted else n end as rows_rejected
from (select k.import_batch_id, k.reason, k.n, t.rows_total, t.rows_accepted
      from (select import_batch_id, reason, count(*) as n from {c} x group by all) k
      join (select import_batch_id, count(*) as rows_total, count(*) filter (where reason is null) as rows_accepted
            from {c} y group by all) t on k.import_batch_id = t.import_batch_id
      where k.reason is not null
      union all
      select import_batch_id, null, null, count(*), count(*) filter (where reason is null) from {c} z group by all) r""")
    return " union all ".join(parts)


FEED_LOAD_REPORT_SQL = _load_report_sql()


def _orphans_sql() -> str:
    from telcoforge.sources.contract_sql import accepted_sql

    parts = []
    for feed in FACT_FEEDS:
        d = CONTRACTS[feed].date_column
        parts.append(f"""
select '{feed}' as feed, customer_id, count(*) as rows, min({d}) as first_date, max({d}) as last_date
from {accepted_sql(feed)} a
where customer_id not in (select customer_id from {accepted_sql("customer")} c)
group by customer_id""")
    return " union all ".join(parts)


ORPHAN_FACT_ROWS_SQL = _orphans_sql()


def _temporal_sql() -> str:
    from telcoforge.plans.warehouse import DIM_CUSTOMER_SQL, FACT_BILLING_SQL, FACT_USAGE_SQL

    return f"""
with d as ({DIM_CUSTOMER_SQL}),
u as (select 'usage' as feed, f.customer_id, f.usage_date as event_date, d.join_date,
             f.usage_date < d.join_date as before, f.usage_date > date '2025-07-01' as future
      from ({FACT_USAGE_SQL}) f join d on f.customer_id = d.customer_id),
b as (select 'billing' as feed, f.customer_id, f.billing_month as event_date, d.join_date,
             date_trunc('month', f.billing_month) < date_trunc('month', d.join_date) as before,
             f.billing_month > date '2025-07-01' as future
      from ({FACT_BILLING_SQL}) f join d on f.customer_id = d.customer_id),
a as (select * from u union all select * from b)
select feed, customer_id, event_date, join_date, 'before_join' as violation from a where join_date is not null and before
union all
select feed, customer_id, event_date, join_date, 'future_date' from a where future
"""


TEMPORAL_VIOLATIONS_SQL = _temporal_sql()


def _duplicates_sql() -> str:
    from telcoforge.sources.contract_sql import accepted_sql

    parts = []
    for feed in FACT_FEEDS:
        c = CONTRACTS[feed]
        values = [x for x in c.names if x not in c.key]
        extra = {"service": "complaint_type", "campaign": "campaign_id"}.get(feed, "cast(null as varchar)")
        parts.append(f"""
select '{feed}' as feed, customer_id, {c.date_column} as key_date, {extra} as key_extra, count(*) as rows,
       count(distinct import_batch_id) as deliveries, count(distinct ({', '.join(values)},)) as variants
from {accepted_sql(feed)} a group by {', '.join(c.key)} having count(*) > 1""")
    return " union all ".join(parts)


DUPLICATE_KEY_GROUPS_SQL = _duplicates_sql()


def _freshness_sql() -> str:
    parts = []
    for feed in FEEDS:
        c = CONTRACTS[feed]
        parts.append(f"""
select '{feed}' as feed, import_batch_id, delivered_at, rows, prev_rows,
       round((rows - prev_rows) * 100.0 / prev_rows, 2) as change_pct, max_event_date,
       cast(cast(timezone('UTC', delivered_at) as date) - max_event_date as int) as lag_days
from (select import_batch_id, max(imported_at) as delivered_at, count(*) as rows, max({c.date_column}) as max_event_date,
             lag(count(*)) over (order by max(imported_at), import_batch_id) as prev_rows
      from {c.table} group by import_batch_id) g""")
    return " union all ".join(parts)


FEED_FRESHNESS_MONITOR_SQL = _freshness_sql()


def _warnings_sql() -> str:
    from telcoforge.sources.contract_sql import accepted_sql

    def arr(items):
        parts = ", ".join(f"case when coalesce({cond}, false) then '{name}' end" for cond, name in items)
        return f"list_sort(list_filter([{parts}], lambda x: x is not null))"

    bill = arr([
        ("payment_status = 'paid' and overdue_days > 0", "paid_with_overdue_days"),
        ("payment_status = 'overdue' and (overdue_days is null or overdue_days = 0)", "overdue_without_days"),
        ("abs(monthly_fee - package_price) > 0.05 * package_price", "fee_differs_from_price"),
        ("day(billing_month) <> 1", "month_not_first_day"),
        ("billing_month > date '2025-07-01'", "future_date"),
    ])
    svc = arr([
        ("resolution_time_min < waiting_time_min", "resolution_before_waiting"),
        ("ticket_date > date '2025-07-01'", "future_date"),
    ])
    return f"""
select * from (select 'billing' as feed, customer_id, billing_month as event_date, import_batch_id, {bill} as warnings
               from {accepted_sql("billing")} a) b where len(warnings) > 0
union all
select * from (select 'service' as feed, customer_id, ticket_date as event_date, import_batch_id, {svc} as warnings
               from {accepted_sql("service")} a) s
where len(warnings) > 0
"""


FEED_WARNING_FLAGS_SQL = _warnings_sql()

