"""Bronze -> Silver: accepted feed rows, the dimensions and the five facts.

``Warehouse`` defines every table lazily from the delivered feeds under one
base folder, so a job reads exactly the columns and rows it needs and Catalyst
prunes the rest. Rules:

* accepted rows: contract validation and keep-first dedup inside a delivery;
* current rows: per feed key the row of the latest delivery wins (re-issued
  bills and corrected usage replace earlier ones);
* dim_customer: SCD-1 -- profile columns from the customer's earliest
  delivery, gender / package / status from the latest one;
* facts: current rows of known customers dated inside the warehouse calendar,
  with the customer's package and region attached.

Joins to ``dim_customer`` are plain equi-joins: AQE broadcasts the dimension
when its measured size is under the broadcast threshold and falls back to a
sort-merge join when it is not (customer counts grow with the business).
"""

from __future__ import annotations

import copy
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import (
    WAREHOUSE_FIRST_DAY,
    WAREHOUSE_LAST_DAY,
    as_date,
    empty_to_null,
    lifecycle_stage,
    package_type,
    region_of,
)
from telcoforge.operators.dedup import latest_per_key
from telcoforge.operators.validation import CUSTOMER_TASKS, accepted_frame, accepted_rows, classify, dealt_by
from telcoforge.sources.contract_sql import accepted_sql
from telcoforge.sources.contracts import ALL_CONTRACTS, FACT_FEEDS
from telcoforge.session import run_dir
from telcoforge.sources.feeds import read_table
from telcoforge.sources.versions import VersionedTables

DEFAULT_AS_OF = dt.date(2025, 7, 1)

FACT_COLUMNS = {
    "usage": [
        "customer_id", "usage_date", "voice_minutes", "sms_count", "data_usage_mb",
        "roaming_usage_mb", "peak_usage_mb", "international_minutes",
    ],
    "billing": [
        "customer_id", "billing_month", "monthly_fee", "discount_amount", "net_revenue",
        "payment_status", "overdue_days", "package_price",
    ],
    "network": [
        "customer_id", "measurement_date", "latency_ms", "signal_strength", "drop_rate",
        "packet_loss", "coverage_score",
    ],
    "service": [
        "customer_id", "ticket_date", "complaint_type", "ticket_count", "waiting_time_min",
        "resolution_time_min", "csat_score", "escalation_count",
    ],
    "campaign": [
        "customer_id", "campaign_id", "campaign_date", "promotion_type", "channel",
        "coupon_used", "converted", "campaign_cost",
    ],
    "cost": ["customer_id", "cost_month", "cost_type", "campaign_id", "cost_amount"],
}

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "gender", "age", "city", "province", "region_name", "join_date",
    "contract_type", "package_id", "status", "lifecycle_stage",
]

DELIVERY_ORDER = ("imported_at", "import_batch_id")


def delivery_order(*extra: str):
    return F.struct(*[F.col(c) for c in (*DELIVERY_ORDER, *extra)])


def customer_dimension(profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """The customer dimension from each customer's first (``f``) and latest (``l``) accepted CRM row."""
    city = empty_to_null(F.col("f.city"))
    province = empty_to_null(F.col("f.province"))
    return profiles.select(
        "customer_id",
        empty_to_null(F.col("l.gender")).alias("gender"),
        F.col("f.age").alias("age"),
        city.alias("city"),
        province.alias("province"),
        F.when(city.isNull() | province.isNull(), F.lit(None).cast("string"))
        .otherwise(region_of(province))
        .alias("region_name"),
        F.col("f.join_date").alias("join_date"),
        F.col("f.contract_type").alias("contract_type"),
        F.col("l.package_id").alias("package_id"),
        F.col("l.status").alias("status"),
        lifecycle_stage(F.col("l.status"), F.col("f.join_date"), as_of).alias("lifecycle_stage"),
    )


def with_customers(rows: DataFrame, feed: str, customers: DataFrame) -> DataFrame:
    """Join current rows of a feed with columns of their customers; rows of unknown customers go.

    The rows stay where the choice among deliveries left them, and each share of a
    customer's rows gets the customer.
    """
    columns = [c for c in customers.columns if c != "customer_id"]
    shares = F.sequence(F.lit(0), F.lit(CUSTOMER_TASKS - 1)).cast("array<bigint>")
    customers = customers.select(F.col("customer_id").alias("_customer"), *columns, F.explode(shares).alias("_share"))
    customer, share = dealt_by(ALL_CONTRACTS[feed])
    joined = rows.join(customers.hint("shuffle_hash"), (customer == F.col("_customer")) & (share == F.col("_share")))
    return joined.drop("_customer", "_share")


class Warehouse:
    """Lazily defined warehouse tables over one folder of delivered feeds."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 classified_dir: str | None = None, materialize: bool | str = False, written: VersionedTables | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.classified_dir = classified_dir
        self.materialize = materialize
        self.written = written
        self.as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        self._memo: dict[tuple, DataFrame] = {}

    @classmethod
    def from_etl(cls, spark: SparkSession, warehouse_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> "Warehouse":
        """Tables that the last finished ETL run wrote: jobs read dimensions and
        month-partitioned facts instead of re-deriving them, and prune months through
        the partition column. A run that finishes meanwhile doesn't change them."""
        return cls(spark, "", as_of, written=VersionedTables(spark, warehouse_dir))

    def _written(self, name: str, columns: list[str]) -> DataFrame:
        return self.written.read(name).select(*columns)

    def _cached(self, key: tuple, build, shared: bool = False) -> DataFrame:
        """Build a table once per instance.

        With ``materialize`` the dimensions and facts (``shared``) are written
        once to the shared folder (``"dimensions"``: only those): jobs that combine many of them then plan and
        run against the columns that they need of the written tables instead of
        re-deriving each from the raw feeds, and a lost executor does not
        recompute them.
        """
        if key not in self._memo:
            df = build()
            if shared and self.materialize:
                path = run_dir(self.spark, "warehouse_tables")
                df.write.parquet(path)
                df = self.spark.read.parquet(path)
            self._memo[key] = df
        return self._memo[key]

    # ---- bronze -------------------------------------------------------
    def classified(self, feed: str) -> DataFrame:
        """Every delivered row with its rejection reason (null = accepted).

        With ``classified_dir`` the classification written by an earlier step
        of the same run is read back instead of being recomputed.
        """
        if self.written:
            return self._cached(("classified", feed), lambda: self.written.read(f"classified_{feed}"))
        if self.classified_dir:
            return self._cached(("classified", feed), lambda: self.spark.read.parquet(f"{self.classified_dir}/{feed}"))
        return self._cached(("classified", feed), lambda: classify(self.spark, self.base_dir, ALL_CONTRACTS[feed]))

    def accepted(self, feed: str, keep_order: bool = False) -> DataFrame:
        """Rows accepted by the feed's ingest rules, all deliveries."""
        if self.classified_dir or self.written:
            return self._cached(
                ("accepted", feed, keep_order),
                lambda: accepted_rows(self.classified(feed), ALL_CONTRACTS[feed], keep_order),
            )
        return self._cached(
            ("accepted", feed, keep_order),
            lambda: accepted_frame(read_table(self.spark, self.base_dir, ALL_CONTRACTS[feed].table), ALL_CONTRACTS[feed], keep_order),
        )

    def current(self, feed: str) -> DataFrame:
        """Per feed key the accepted row of the latest delivery (before joins)."""

        def build():
            contract = ALL_CONTRACTS[feed]
            rows = self.accepted(feed)
            date_col = F.col(contract.date_column)
            rows = rows.where(date_col.between(as_date(WAREHOUSE_FIRST_DAY), as_date(WAREHOUSE_LAST_DAY)))
            deal = dealt_by(contract)
            if self.classified_dir or self.written:  # else the ingest rules have dealt them so
                rows = rows.repartition(*deal)
            return latest_per_key(rows, list(contract.key), DELIVERY_ORDER, deal[1:])

        return self._cached(("current", feed), build)

    # ---- dimensions -----------------------------------------------------
    def dim_customer(self) -> DataFrame:
        if self.written:
            return self._cached(("dim_customer",), lambda: self._written("dim_customer", DIM_CUSTOMER_COLUMNS))

        def build():
            rows = self.accepted("customer")
            first = F.struct("age", "city", "province", "join_date", "contract_type")
            last = F.struct("gender", "package_id", "status")
            g = rows.groupBy("customer_id").agg(
                F.min_by(first, delivery_order()).alias("f"),
                F.max_by(last, delivery_order()).alias("l"),
            )
            return customer_dimension(g, self.as_of)

        return self._cached(("dim_customer",), build, shared=True)

    def dim_region(self) -> DataFrame:
        def build():
            rows = self.accepted("customer").select(
                empty_to_null(F.col("city")).alias("city"), empty_to_null(F.col("province")).alias("province")
            )
            pairs = rows.where(F.col("city").isNotNull() & F.col("province").isNotNull()).distinct()
            return pairs.withColumn("region_name", region_of(F.col("province")))

        return self._cached(("dim_region",), build)

    def dim_package(self) -> DataFrame:
        if self.written:
            return self._cached(("dim_package",), lambda: self._written(
                "dim_package", ["package_id", "package_name", "package_type", "monthly_price"]))

        def build():
            rows = self.accepted("customer", keep_order=True)
            names = rows.groupBy("package_id").agg(
                F.min_by("package_name", delivery_order("_src_file", "_src_row")).alias("package_name")
            )
            bills = self.accepted("billing").select("customer_id", "package_price")
            holders = self.dim_customer().select("customer_id", "package_id")
            prices = (
                bills.join(holders, "customer_id")
                .groupBy("package_id")
                .agg(F.max("package_price").alias("monthly_price"))
            )
            return names.join(prices, "package_id", "left").select(
                "package_id",
                "package_name",
                package_type(F.col("package_name")).alias("package_type"),
                F.coalesce(F.col("monthly_price"), F.lit(0.0)).cast("double").alias("monthly_price"),
            )

        return self._cached(("dim_package",), build, shared=True)

    # ---- facts ------------------------------------------------------------
    def fact(self, feed: str) -> DataFrame:
        if self.written:
            return self._cached(("fact", feed), lambda: self._written(
                f"fact_{feed}", [*FACT_COLUMNS[feed], "package_id", "region_name"]))

        def build():
            rows = self.current(feed)
            if feed == "billing":
                rows = rows.withColumn(
                    "net_revenue", F.col("monthly_fee") - F.coalesce(F.col("discount_amount"), F.lit(0.0))
                )
            customers = self.dim_customer().select("customer_id", "package_id", "region_name")
            joined = with_customers(rows, feed, customers)
            return joined.select(*FACT_COLUMNS[feed], "package_id", "region_name")

        return self._cached(("fact", feed), build, shared=self.materialize != "dimensions")

    def in_region(self, region_name: str) -> "Warehouse":
        """The same tables with only the customers and fact rows of one region."""
        part = copy.copy(self)
        here = F.col("region_name") == region_name
        part._memo = self._memo | {("dim_package",): self.dim_package(), ("dim_customer",): self.dim_customer().where(here)}
        part._memo |= {("fact", feed): self.fact(feed).where(here) for feed in FACT_FEEDS}
        return part

    def customers_joined(self) -> DataFrame:
        """dim_customer with its package's name and type."""
        pk = self.dim_package().select("package_id", "package_name", "package_type")
        return self.dim_customer().join(pk, "package_id", "left")


# ---- query entry points: (spark, base_dir) -> DataFrame -------------------

def _ingest(feed: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return Warehouse(spark, base_dir).accepted(feed)

    run.__name__ = f"ingest_{feed}_feed"
    run.__doc__ = f"Accepted rows of the {feed} feed: validated, deduplicated inside each delivery, with lineage."
    return run


ingest_customer_feed = _ingest("customer")
ingest_usage_feed = _ingest("usage")
ingest_billing_feed = _ingest("billing")
ingest_network_feed = _ingest("network")
ingest_service_feed = _ingest("service")
ingest_campaign_feed = _ingest("campaign")


def build_dim_customer(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension: one SCD-1 row per customer with region and lifecycle stage."""
    return Warehouse(spark, base_dir, as_of).dim_customer()


def build_dim_package(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package dimension: first-seen name, type from the name, price backfilled from bills."""
    return Warehouse(spark, base_dir).dim_package()


def build_dim_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region dimension: distinct (city, province) pairs mapped to sales regions."""
    return Warehouse(spark, base_dir).dim_region()


def _fact(feed: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return Warehouse(spark, base_dir).fact(feed)

    run.__doc__ = f"The {feed} fact: latest delivery per feed key, known customers only, with package and region."
    return run


build_fact_usage = _fact("usage")
build_fact_billing = _fact("billing")
build_fact_network = _fact("network")
build_fact_service = _fact("service")
build_fact_campaign = _fact("campaign")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------------

def _ingest_sql(feed: str) -> str:
    c = ALL_CONTRACTS[feed]
    return f"select {', '.join(c.names)}, source_filename, import_batch_id, imported_at from {accepted_sql(feed)} a"


INGEST_CUSTOMER_FEED_SQL = _ingest_sql("customer")
INGEST_USAGE_FEED_SQL = _ingest_sql("usage")
INGEST_BILLING_FEED_SQL = _ingest_sql("billing")
INGEST_NETWORK_FEED_SQL = _ingest_sql("network")
INGEST_SERVICE_FEED_SQL = _ingest_sql("service")
INGEST_CAMPAIGN_FEED_SQL = _ingest_sql("campaign")

_REGION_SQL = (
    "case when nullif(f.city, '') is null or nullif(f.province, '') is null then null "
    "when f.province in ('Shanghai', 'Jiangsu', 'Zhejiang') then 'East' when f.province = 'Guangdong' then 'South' "
    "when f.province in ('Beijing', 'Hebei') then 'North' when f.province in ('Sichuan', 'Chongqing', 'Yunnan') then 'West' "
    "else 'Central' end"
)

DIM_CUSTOMER_SQL = f"""
select f.customer_id, nullif(l.gender, '') as gender, f.age, nullif(f.city, '') as city,
       nullif(f.province, '') as province, {_REGION_SQL} as region_name, f.join_date, f.contract_type,
       l.package_id, l.status,
       case when l.status = 'churned' then 'churned' when date '2025-07-01' - f.join_date <= 90 then 'new'
            else 'active' end as lifecycle_stage
from (select *, row_number() over (partition by customer_id order by imported_at, import_batch_id) as rn
      from {accepted_sql("customer")} a) f
join (select *, row_number() over (partition by customer_id order by imported_at desc, import_batch_id desc) as rn
      from {accepted_sql("customer")} a) l on f.customer_id = l.customer_id and f.rn = 1 and l.rn = 1
"""


def _fact_sql(feed: str) -> str:
    c = ALL_CONTRACTS[feed]
    cols = [f"c.{x}" for x in FACT_COLUMNS[feed] if x != "net_revenue"]
    if feed == "billing":
        cols.insert(FACT_COLUMNS[feed].index("net_revenue"), "c.monthly_fee - coalesce(c.discount_amount, 0) as net_revenue")
    return (
        f"select {', '.join(cols)}, d.package_id, d.region_name "
        f"from (select *, row_number() over (partition by {', '.join(c.key)} order by imported_at desc, import_batch_id desc) as rn "
        f"from {accepted_sql(feed)} a where {c.date_column} between date '2020-01-01' and date '2030-12-31') c "
        f"join ({DIM_CUSTOMER_SQL}) d on c.customer_id = d.customer_id where c.rn = 1"
    )


FACT_USAGE_SQL = _fact_sql("usage")
FACT_BILLING_SQL = _fact_sql("billing")
FACT_NETWORK_SQL = _fact_sql("network")
FACT_SERVICE_SQL = _fact_sql("service")
FACT_CAMPAIGN_SQL = _fact_sql("campaign")

DIM_REGION_SQL = f"""
select distinct nullif(city, '') as city, nullif(province, '') as province,
       {_REGION_SQL.replace("f.", "")} as region_name
from {accepted_sql("customer")} a
where nullif(city, '') is not null and nullif(province, '') is not null
"""

DIM_PACKAGE_SQL = f"""
with names as (
  select package_id, package_name,
         row_number() over (partition by package_id order by imported_at, import_batch_id, _pos) as rn
  from {accepted_sql("customer")} a),
prices as (
  select d.package_id, max(b.package_price) as p
  from {accepted_sql("billing")} b join ({DIM_CUSTOMER_SQL}) d on b.customer_id = d.customer_id
  group by d.package_id)
select n.package_id, n.package_name,
       case when n.package_name like '%Premium%' or n.package_name like '%Pro%' then 'premium'
            when n.package_name like '%Family%' then 'family' when n.package_name like '%Bundle%' then 'bundle'
            when n.package_name like '%Data%' then 'data_only' else 'voice_only' end as package_type,
       cast(coalesce(p.p, 0) as double) as monthly_price
from names n left join prices p on n.package_id = p.package_id where n.rn = 1
"""
