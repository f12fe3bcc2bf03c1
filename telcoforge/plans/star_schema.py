"""The star schema with lasting surrogate keys: members keep their numbers, and new ones get the numbers behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.operators.ranking import running_sums
from telcoforge.plans.warehouse import (
    DIM_CUSTOMER_SQL,
    FACT_BILLING_SQL,
    FACT_CAMPAIGN_SQL,
    FACT_COLUMNS,
    FACT_NETWORK_SQL,
    FACT_SERVICE_SQL,
    FACT_USAGE_SQL,
    Warehouse,
    with_customers,
)
from telcoforge.session import run_dir
from telcoforge.sources.contract_sql import accepted_sql
from telcoforge.sources.contracts import FACT_FEEDS
from telcoforge.sources.versions import PART, TABLE, VersionedTables

_MEMBER = ["dimension", "natural_key", "province"]


def members(accepted: DataFrame) -> DataFrame:
    """All customers, packages and regions of the accepted CRM rows, with the time of their first delivery."""
    city, none = F.nullif("city", F.lit("")), F.lit(None).cast("string")
    kinds = [("customer", F.col("customer_id"), none), ("package", F.col("package_id"), none), ("region", city, F.nullif("province", F.lit("")))]
    rows = accepted.select("imported_at", F.inline(F.array(*[F.struct(F.lit(k).alias("dimension"), n.alias("natural_key"), p.alias("province")) for k, n, p in kinds])))
    complete = F.col("natural_key").isNotNull() & ((F.col("dimension") != "region") | F.col("province").isNotNull())
    return rows.where(complete).groupBy(*_MEMBER).agg(F.min("imported_at").alias("first_loaded"))


def with_keys(found: DataFrame, held: DataFrame | None) -> DataFrame:
    """Members with their ``surrogate_key``: the held one, or for new members the next numbers of their dimension.

    New members are numbered by delivery. Those of one delivery are ranked in value
    ranges, so no task numbers a whole dimension.
    """
    new = found.withColumn("highest", F.lit(0).cast("bigint"))
    if held is not None:
        same = reduce(lambda a, b: a & b, [found[c].eqNullSafe(held[c]) for c in _MEMBER])
        # One row for each dimension.
        highest = held.groupBy("dimension").agg(F.max("surrogate_key").alias("highest"))
        new = found.join(held, same, "left_anti").join(F.broadcast(highest), "dimension", "left").fillna(0, ["highest"])
    delivery = ["dimension", "first_loaded"]
    ranked = running_sums(new.withColumn("place", F.xxhash64("natural_key", "province")), delivery, "place", {"nth": F.lit(1)},
                          inclusive_ties=False, tie_breakers=["natural_key", "province"])
    earlier = Window.partitionBy("dimension").orderBy("first_loaded").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each dimension and delivery.
    before = new.groupBy(*delivery).agg(F.count("*").alias("n")).select(*delivery, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = ranked.join(before, delivery).select(*_MEMBER, "first_loaded", (F.col("highest") + F.col("before") + F.col("nth")).alias("surrogate_key"))
    return numbered if held is None else held.select(*numbered.columns).unionByName(numbered)


def build_star_schema(wh: Warehouse, root: str) -> VersionedTables:
    """Write the dimension members with their keys, and the five facts with the keys of customer, package and region.

    Running it again under the same ``root`` keeps all keys. A customer without city
    or province has no region key. All tables change at once.
    """
    tables = VersionedTables(wh.spark, root)
    change = tables.change()
    change.write_table("members", with_keys(members(wh.accepted("customer")), tables.read("members")))

    def keys(dimension: str, key: str, *names: str) -> DataFrame:
        columns = [F.col(c).alias(n) for c, n in zip(("natural_key", "province"), names)]
        return change.read("members").where(F.col("dimension") == dimension).select(*columns, F.col("surrogate_key").alias(key))

    customers = wh.dim_customer().select("customer_id", "city", "province").join(keys("customer", "customer_key", "customer_id"), "customer_id")
    customers = customers.join(keys("region", "region_key", "city", "province"), ["city", "province"], "left")
    for feed in FACT_FEEDS:
        rows = with_customers(wh.fact(feed), feed, customers.select("customer_id", "customer_key", "region_key"))
        rows = rows.join(keys("package", "package_key", "package_id"), "package_id", "left")
        rows = rows.select("customer_key", "package_key", "region_key", *[c for c in FACT_COLUMNS[feed] if c != "customer_id"])
        change.write_table(f"fact_{feed}", rows)
    change.publish()
    return tables


def star_schema_keys(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the star schema and list every dimension member with its key, first delivery and number of fact rows."""
    tables = build_star_schema(Warehouse(spark, base_dir, materialize="dimensions"), root or run_dir(spark, "star_schema"))
    pointers = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("surrogate_key")) for d in ("customer", "package", "region")]))
    counts = [tables.read(f"fact_{feed}").select(pointers).groupBy("dimension", "surrogate_key").count() for feed in FACT_FEEDS]
    totals = reduce(DataFrame.unionByName, counts).groupBy("dimension", "surrogate_key").agg(F.sum("count").alias("fact_rows"))
    return tables.read("members").join(totals, ["dimension", "surrogate_key"], "left").select(
        *_MEMBER, "surrogate_key", "first_loaded", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


_FACTS = (FACT_USAGE_SQL, FACT_BILLING_SQL, FACT_NETWORK_SQL, FACT_SERVICE_SQL, FACT_CAMPAIGN_SQL)

#: All columns but the surrogate keys, whose order within a delivery is open (DuckDB, tables as views).
STAR_SCHEMA_MEMBERS_SQL = f"""
with crm as (select * from {accepted_sql("customer")} a), dim as ({DIM_CUSTOMER_SQL}),
facts as ({' union all '.join(f'select customer_id, package_id from ({fact}) f' for fact in _FACTS)}),
counts as (
  select 'customer' as dimension, customer_id as natural_key, cast(null as varchar) as province, count(*) as n from facts group by all
  union all select 'package', package_id, null, count(*) from facts group by all
  union all select 'region', d.city, d.province, count(*) from facts f join dim d using (customer_id) group by all),
found as (
  select 'customer' as dimension, customer_id as natural_key, cast(null as varchar) as province, min(imported_at) as first_loaded from crm group by all
  union all select 'package', package_id, null, min(imported_at) from crm group by all
  union all select 'region', city, province, min(imported_at) from crm where nullif(city, '') is not null and nullif(province, '') is not null group by all)
select f.*, coalesce(c.n, 0) as fact_rows
from found f left join counts c on c.dimension = f.dimension and c.natural_key = f.natural_key and c.province is not distinct from f.province
"""
