"""Churn training panel without knowledge of the future.

A model that is to score customers today must be trained on what was known on earlier days. So
every accepted feed row has a span in which it was the current one for its key: from its own
delivery to the next delivery of that key. Each CRM snapshot takes the rows whose span holds its
moment, and the outcome comes from the snapshot after it. A later delivery only ends spans after
its own arrival, so it adds snapshots but never changes the rows of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import utc_date
from telcoforge.plans.warehouse import DELIVERY_ORDER, Warehouse
from telcoforge.sources.contract_sql import accepted_sql
from telcoforge.sources.contracts import ALL_CONTRACTS, CUSTOMER, FACT_FEEDS
from telcoforge.sources.feeds import read_table

#: Days before a snapshot that its features look at.
PANEL_DAYS = 90

#: What a fact row adds to its customer's features; the other columns are null for rows of that feed.
MEASURES = {
    "usage": {"is_usage": "1", "data_usage_mb": "data_usage_mb"},
    "billing": {"net_revenue": "monthly_fee - coalesce(discount_amount, 0)", "is_overdue": "int(payment_status = 'overdue')"},
    "network": {"drop_rate": "drop_rate"},
    "service": {"ticket_count": "ticket_count"},
    "campaign": {"is_touch": "1"},
}
PANEL_FEATURES = [
    "tenure_days", "usage_days", "avg_daily_data_mb", "arpu", "overdue_bills", "complaints", "drop_rate_avg", "touches",
]


def known_rows(accepted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Accepted rows with the span in which each was its key's current row.

    ``known_from`` is the row's own delivery and belongs to the span; ``known_to``,
    the next delivery of the key, doesn't, and is null for rows that still are current.
    """
    by_key = Window.partitionBy(*keys).orderBy(*DELIVERY_ORDER)
    return accepted.withColumns({"known_from": F.col("imported_at"), "known_to": F.lead("imported_at").over(by_key)})


def snapshots(wh: Warehouse) -> DataFrame:
    """The CRM deliveries in order: import_batch_id, taken_at, snapshot_date and number (from 1)."""
    deliveries = read_table(wh.spark, wh.base_dir, CUSTOMER.table).groupBy("import_batch_id").agg(F.max("imported_at").alias("taken_at"))
    # One row for each CRM delivery.
    return deliveries.select(
        "import_batch_id", "taken_at", utc_date(F.col("taken_at")).alias("snapshot_date"),
        F.row_number().over(Window.orderBy("taken_at", "import_batch_id")).alias("number"),
    )


def snapshot_features(wh: Warehouse, taken: DataFrame, days: int = PANEL_DAYS) -> DataFrame:
    """Features of all customers at each snapshot, from the facts of the ``days`` days before it as known then.

    All snapshots come from one pass over the feeds. Facts and snapshots meet by
    the ``days``-day period that a fact's date falls into, of which a snapshot's
    window touches two at most.
    """
    day = F.unix_date("snapshot_date")
    periods = F.array_distinct(F.array(F.floor((day - days) / days), F.floor((day - 1) / days)))
    # Two rows for each CRM delivery at most.
    windows = F.broadcast(taken.select("number", "taken_at", "snapshot_date", F.explode(periods).alias("period")))
    columns = [name for measures in MEASURES.values() for name in measures]
    rows = None
    for feed in FACT_FEEDS:
        contract = ALL_CONTRACTS[feed]
        date = F.col(contract.date_column)
        facts = known_rows(wh.accepted(feed), contract.key).withColumn("period", F.floor(F.unix_date(date) / days))
        seen = facts.join(windows, "period").where(
            (date < F.col("snapshot_date")) & (date >= F.date_sub("snapshot_date", days))
            & (F.col("known_from") <= F.col("taken_at"))
            & (F.col("known_to").isNull() | (F.col("known_to") > F.col("taken_at")))
        )
        seen = seen.select("number", "customer_id", *[F.expr(MEASURES[feed].get(name, "null")).alias(name) for name in columns])
        rows = seen if rows is None else rows.unionByName(seen)
    return rows.groupBy("number", "customer_id").agg(
        F.count("is_usage").alias("usage_days"),
        F.avg("data_usage_mb").alias("avg_daily_data_mb"),
        F.avg("net_revenue").alias("arpu"),
        F.coalesce(F.sum("is_overdue"), F.lit(0)).alias("overdue_bills"),
        F.coalesce(F.sum("ticket_count"), F.lit(0)).alias("complaints"),
        F.avg("drop_rate").alias("drop_rate_avg"),
        F.count("is_touch").alias("touches"),
    )


def churn_panel(wh: Warehouse) -> DataFrame:
    """A row for each snapshot and customer active in it: number and date of the snapshot, outcome, and features as known then.

    ``is_churn`` says whether the next snapshot shows the customer churned. It is null
    where that snapshot hasn't come yet or has no accepted row of the customer. Means
    are null without rows, counts and sums 0.
    """
    taken = snapshots(wh)
    rows = wh.accepted("customer").select("import_batch_id", "customer_id", "status", "join_date")
    # One row for each CRM delivery.
    rows = rows.join(F.broadcast(taken), "import_batch_id")
    in_order = Window.partitionBy("customer_id").orderBy("number")
    rows = rows.withColumns({"next_number": F.lead("number").over(in_order), "next_status": F.lead("status").over(in_order)})
    base = rows.where(F.col("status") == "active").select(
        "number", "snapshot_date", "customer_id",
        F.when(F.col("next_number") == F.col("number") + 1, (F.col("next_status") == "churned").cast("int")).alias("is_churn"),
        F.datediff("snapshot_date", "join_date").alias("tenure_days"),
    )
    joined = base.join(snapshot_features(wh, taken), ["number", "customer_id"], "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("usage_days", "overdue_bills", "complaints", "touches")}
    return joined.select("number", "snapshot_date", "customer_id", "is_churn", *[counts.get(c, F.col(c)) for c in PANEL_FEATURES])


def point_in_time_churn_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CRM snapshot each active customer's features as known then, and whether the next snapshot shows them churned."""
    return churn_panel(Warehouse(spark, base_dir)).where("is_churn is not null").drop("number")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------------

def _known_sql(feed: str, columns: str) -> str:
    """Per snapshot and customer, aggregates over the rows of a feed that were current then."""
    c = ALL_CONTRACTS[feed]
    return f"""select number, customer_id, {columns} from (
      select s.number, s.snapshot_date, a.*, row_number() over (
          partition by s.number, {', '.join(f'a.{k}' for k in c.key)} order by a.imported_at desc, a.import_batch_id desc) as newest
      from {accepted_sql(feed)} a join taken s on a.imported_at <= s.taken_at) r
    where newest = 1 and {c.date_column} < snapshot_date and {c.date_column} >= snapshot_date - {PANEL_DAYS} group by all"""


POINT_IN_TIME_CHURN_SET_SQL = f"""
with taken as (
  select *, cast(timezone('UTC', taken_at) as date) as snapshot_date, row_number() over (order by taken_at, import_batch_id) as number
  from (select import_batch_id, max(imported_at) as taken_at from subscribers group by all) d),
crm as (select s.number, s.snapshot_date, a.customer_id, a.status, a.join_date
        from {accepted_sql("customer")} a join taken s on a.import_batch_id = s.import_batch_id),
usage as ({_known_sql("usage", "count(*) as usage_days, avg(data_usage_mb) as data_mb")}),
billing as ({_known_sql("billing", "avg(monthly_fee - coalesce(discount_amount, 0)) as arpu, count(*) filter (payment_status = 'overdue') as overdue")}),
network as ({_known_sql("network", "avg(drop_rate) as drop_rate")}),
service as ({_known_sql("service", "sum(ticket_count) as tickets")}),
campaign as ({_known_sql("campaign", "count(*) as touches")})
select snapshot_date, customer_id, case when next_status = 'churned' then 1 else 0 end as is_churn,
       snapshot_date - join_date as tenure_days, coalesce(usage_days, 0) as usage_days, data_mb as avg_daily_data_mb, arpu,
       coalesce(overdue, 0) as overdue_bills, cast(coalesce(tickets, 0) as bigint) as complaints, drop_rate as drop_rate_avg,
       coalesce(touches, 0) as touches
from (select c.*, n.status as next_status from crm c join crm n on n.customer_id = c.customer_id and n.number = c.number + 1) c
left join usage using (number, customer_id) left join billing using (number, customer_id) left join network using (number, customer_id)
left join service using (number, customer_id) left join campaign using (number, customer_id)
where status = 'active'
"""
