"""The daily warehouse ETL: feeds -> bronze -> dimensions -> facts -> views.

Every step writes a table under one warehouse folder and records a marker
with the input fingerprint when it finishes, so a stopped run resumes after
the last finished step and a second run on the same input changes nothing:

* classification of each feed is written once (partitioned by delivery) and
  bronze, quarantine and the load report are derived from it;
* bronze and quarantine use dynamic partition overwrite keyed by delivery,
  facts keyed by month: re-loading a delivery replaces it, never doubles it;
* dimensions are built before facts, the package price after customers;
* semantic views are recomputed and overwritten.

Each written table cuts the lineage of the next step, so a lost executor
costs at most the step in progress.

Each input has a build folder of its own. Readers see its tables all at once when
the run has finished, and those of the run before until then.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import as_date, month_start
from telcoforge.operators.validation import accepted_columns, classify_frame
from telcoforge.plans.monitoring import load_report, quarantine
from telcoforge.plans.ml import _exists, input_fingerprint
from telcoforge.plans.semantic import arpu_view, churn_rate_view, revenue_view
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse
from telcoforge.session import shared_dir
from telcoforge.sources.contracts import CONTRACTS
from telcoforge.sources.feeds import read_if_present, read_table, table_path
from telcoforge.sources.versions import VersionedTables

FEEDS = tuple(CONTRACTS)
REPORT_SCHEMA = ("feed string, import_batch_id string, reason string, rows_total bigint, rows_accepted bigint, "
                 "rows_rejected bigint")


class Step:
    def __init__(self, spark: SparkSession, root: str, fingerprint: str):
        self.spark, self.root, self.fingerprint = spark, root, fingerprint

    def done(self, name: str) -> bool:
        path = f"{self.root}/_steps/{name}"
        if not _exists(self.spark, path):
            return False
        return self.spark.read.text(path).first()[0] == self.fingerprint

    def mark(self, name: str) -> None:
        self.spark.createDataFrame([(self.fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.root}/_steps/{name}")


def _dim_time(spark: SparkSession) -> DataFrame:
    days = spark.range(1).select(F.explode(F.sequence(as_date("2020-01-01"), as_date("2030-12-31"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"), "full_date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day"),
        F.extract(F.lit("DOW_ISO"), d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def run_etl(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    fp = input_fingerprint(spark, base_dir, as_of, "etl-v1")
    home = out_dir or f"{shared_dir(spark)}/telcoforge/warehouse"
    root = f"{home}/builds/{fp}"
    step = Step(spark, root, fp)
    present = []
    for feed in FEEDS:
        delivered = read_if_present(spark, table_path(base_dir, CONTRACTS[feed].table))
        if delivered is not None and not delivered.isEmpty():
            present.append(feed)

    # 1. bronze: classify once, then bronze / quarantine / report from it
    for feed in present:
        name = f"bronze_{feed}"
        if step.done(name):
            continue
        contract = CONTRACTS[feed]
        classified = classify_frame(read_table(spark, base_dir, contract.table), contract, by_delivery=True)
        # Every table is rebuilt from all deliveries, so partitions that no longer have rows must go.
        (classified.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("import_batch_id").parquet(f"{root}/_classified/{feed}"))
        # Each file holds one delivery, so what is written from them by delivery needs no further shuffle.
        c = spark.read.parquet(f"{root}/_classified/{feed}")
        (c.where(F.col("reason").isNull()).select(*accepted_columns(contract)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("import_batch_id").parquet(f"{root}/bronze/{feed}"))
        (quarantine(c, feed).drop("feed").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("import_batch_id").parquet(f"{root}/quarantine/feed={feed}"))
        load_report(c, feed).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(
            f"{root}/load_report/{feed}")
        step.mark(name)

    wh = Warehouse(spark, base_dir, as_of, classified_dir=f"{root}/_classified")

    # 2. dimensions: customers first, packages (price backfill) after them
    if "customer" in present:
        if not step.done("dim_customer"):
            wh.dim_customer().withColumn("customer_key", F.xxhash64("customer_id")).write.mode("overwrite").parquet(
                f"{root}/dim_customer")
            step.mark("dim_customer")
        if not step.done("dim_region"):
            wh.dim_region().write.mode("overwrite").parquet(f"{root}/dim_region")
            step.mark("dim_region")
        if not step.done("dim_package") and "billing" in present:
            wh.dim_package().write.mode("overwrite").parquet(f"{root}/dim_package")
            step.mark("dim_package")
    if not step.done("dim_time"):
        _dim_time(spark).write.mode("overwrite").parquet(f"{root}/dim_time")
        step.mark("dim_time")

    # 3. facts, partitioned by month and replaced month by month
    date_cols = {"usage": "usage_date", "billing": "billing_month", "network": "measurement_date",
                 "service": "ticket_date", "campaign": "campaign_date"}
    if "customer" in present:
        for feed, dcol in date_cols.items():
            if feed not in present or step.done(f"fact_{feed}"):
                continue
            (wh.fact(feed).withColumn("month", month_start(F.col(dcol))).hint("rebalance", "month").write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{root}/fact_{feed}"))
            step.mark(f"fact_{feed}")

    # 4. semantic views over the written tables
    views = {}
    if "customer" in present and "billing" in present:
        dim = spark.read.parquet(f"{root}/dim_customer")
        bills = spark.read.schema(wh.fact("billing").schema).parquet(f"{root}/fact_billing")
        pk = spark.read.parquet(f"{root}/dim_package")
        views = {"kpi_arpu": arpu_view(bills, dim, pk), "kpi_revenue": revenue_view(bills), "kpi_churn_rate": churn_rate_view(spark, dim)}
        if not step.done("semantic"):
            for name, view in views.items():
                view.write.mode("overwrite").parquet(f"{root}/semantic/{name}")
            step.mark("semantic")

    # 5. all tables become visible at once
    finished: dict[str, tuple[str, DataFrame]] = {"dim_time": ("dim_time", _dim_time(spark))}
    for feed in present:
        classified = wh.classified(feed)
        finished[f"classified_{feed}"] = f"_classified/{feed}", classified
        finished[f"bronze_{feed}"] = f"bronze/{feed}", classified.select(*accepted_columns(CONTRACTS[feed]))
        finished[f"quarantine_{feed}"] = f"quarantine/feed={feed}", quarantine(classified, feed).drop("feed")
    if "customer" in present:
        finished["dim_customer"] = "dim_customer", wh.dim_customer().withColumn("customer_key", F.xxhash64("customer_id"))
        finished["dim_region"] = "dim_region", wh.dim_region()
        for feed, dcol in date_cols.items():
            if feed in present:
                finished[f"fact_{feed}"] = f"fact_{feed}", wh.fact(feed).withColumn("month", month_start(F.col(dcol)))
        if "billing" in present:
            finished["dim_package"] = "dim_package", wh.dim_package()
            finished |= {name: (f"semantic/{name}", view) for name, view in views.items()}
    tables = VersionedTables(spark, home)
    if {t["parts"]["all"][0] for t in tables.tables.values()} != {f"builds/{fp}/{folder}" for folder, _ in finished.values()}:
        change = tables.change()
        change.tables.clear()
        for name, (folder, rows) in finished.items():
            change.adopt(name, f"builds/{fp}/{folder}", rows.schema)
        change.publish()

    # 6. run summary
    rows = []
    for feed in FEEDS:
        if feed not in present:
            rows.append((feed, 0, 0, 0, 0))
            continue
        rep = spark.read.schema(REPORT_SCHEMA).json(f"{root}/load_report/{feed}").where(F.col("reason").isNull()).agg(
            F.sum("rows_total").alias("t"), F.sum("rows_accepted").alias("a"), F.sum("rows_rejected").alias("r")).first()
        table = "dim_customer" if feed == "customer" else f"fact_{feed}"
        wrows = spark.read.parquet(f"{root}/{table}").count() if _exists(spark, f"{root}/{table}") else 0
        rows.append((feed, int(rep["t"] or 0), int(rep["a"] or 0), int(rep["r"] or 0), int(wrows)))
    summary = spark.createDataFrame(rows, "feed string, rows_total bigint, rows_accepted bigint, rows_rejected bigint, warehouse_rows bigint")
    report = {"fingerprint": fp, "as_of": str(as_of), "feeds": [dict(zip(summary.columns, r)) for r in rows]}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/run_report")
    return summary


def warehouse_etl_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole ETL (bronze, dimensions, facts, semantic views) and return the run summary."""
    return run_etl(spark, base_dir, out_dir)
