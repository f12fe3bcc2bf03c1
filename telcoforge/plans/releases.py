"""The churn model's releases: trained anew with each CRM snapshot, promoted if better, and judged by the churn that followed.

At a snapshot, the outcomes of the snapshot before it have just become known. They test the
candidate, which is trained on earlier snapshots only, and the model in production on the same
customers. The better one scores the snapshot's customers, and its scores are logged. Nothing is
ever scored again later: every figure follows from the stored scores.

Models, test scores and the prediction log are versioned tables, and each release is one version.
So there is one production model at any time, and a stopped replay goes on behind its last release.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.operators.ranking import roc_auc
from telcoforge.plans.churn_panel import PANEL_FEATURES, churn_panel
from telcoforge.plans.warehouse import Warehouse
from telcoforge.session import run_dir
from telcoforge.sources.versions import PART, TABLE, VersionedTables

#: The first snapshot with a candidate: two to train on and one to test with lie before it.
FIRST_RELEASE = 4
#: Features that are null without rows. The model sees 0 then, and that they were missing.
MAY_LACK = ("avg_daily_data_mb", "arpu", "drop_rate_avg")
#: Loss in ROC-AUC, from a model's test to what its logged scores achieved, that counts as drift.
DRIFT_LOSS = 0.05

_MODELS = (
    "model_version string, number int, snapshot_date date, algorithm string, path string, constant_score double, training_rows bigint, "
    "roc_auc double, production_version string, production_roc_auc double, promoted boolean, status string, archived_on date"
)


def _inputs(panel: DataFrame) -> DataFrame:
    lacks = {f"no_{c}": F.col(c).isNull().cast("double") for c in MAY_LACK}
    return panel.withColumns(lacks | {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in PANEL_FEATURES})


def _train(panel: DataFrame, root: str) -> dict:
    """Fit a candidate and save it in a new folder under ``root``. Rows of a single class, or none, give a constant score instead."""
    known = panel.agg(F.count("*").alias("n"), F.avg("is_churn").alias("rate")).first()
    if not known.n or known.rate in (0.0, 1.0):
        return {"algorithm": "constant", "path": None, "constant_score": known.rate or 0.0, "training_rows": known.n}
    path = f"model_files/{uuid.uuid4().hex}"
    columns = [*PANEL_FEATURES, *[f"no_{c}" for c in MAY_LACK]]
    steps = [VectorAssembler(inputCols=columns, outputCol="features"), LogisticRegression(labelCol="is_churn", regParam=0.01)]
    Pipeline(stages=steps).fit(_inputs(panel)).write().save(f"{root}/{path}")
    return {"algorithm": "logistic_regression", "path": path, "constant_score": None, "training_rows": known.n}


def _scores(model: dict, root: str, panel: DataFrame) -> DataFrame:
    """number, customer_id, is_churn, score and model_version."""
    if model["path"] is None:
        scored = panel.withColumn("score", F.lit(model["constant_score"]))
    else:
        scored = PipelineModel.load(f"{root}/{model['path']}").transform(_inputs(panel)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("number", "customer_id", "is_churn", "score", F.lit(model["model_version"]).alias("model_version"))


def _place(rows: DataFrame, table: str, part: str) -> DataFrame:
    return rows.withColumns({TABLE: F.lit(table), PART: F.lit(part)})


def replay_releases(panel: DataFrame, root: str) -> VersionedTables:
    """Make all releases that the tables under ``root`` lack, from a written churn panel.

    ``models`` has every candidate with its metrics and status (production, archived or
    rejected), ``test_scores`` what candidate and production model gave the same
    customers, and ``predictions`` the log of scores with version and time.
    """
    spark = panel.sparkSession
    tables = VersionedTables(spark, root)
    held = tables.read("models")
    models = [row.asDict() for row in held.orderBy("number").collect()] if held is not None else []  # one row for each CRM delivery
    taken = panel.where(F.col("number") >= FIRST_RELEASE).groupBy("number").agg(F.first("snapshot_date").alias("day")).orderBy("number").collect()
    for number, day in taken:
        if any(m["number"] == number for m in models):
            continue
        version = f"churn-{day}-{number}"
        candidate = {"model_version": version, "number": number, "snapshot_date": day}
        candidate |= _train(panel.where((F.col("number") <= number - 2) & F.col("is_churn").isNotNull()), root)
        production = next((m for m in models if m["status"] == "production"), None)
        change, part = tables.change(), f"snapshot-{number}"
        test = panel.where((F.col("number") == number - 1) & F.col("is_churn").isNotNull())
        scores = _scores(candidate, root, test)
        if production:
            scores = scores.unionByName(_scores(production, root, test))
        change.write(_place(scores, "test_scores", part), ["test_scores"])
        found = {r.model_version: r.roc_auc for r in roc_auc(change.read("test_scores", {part}), ["model_version"], "is_churn").collect()}
        own, other = found.get(version), found.get(production["model_version"]) if production else None
        promoted = production is None or (own is not None and (other is None or own > other))
        if promoted and production:
            production |= {"status": "archived", "archived_on": day}
        candidate |= {
            "roc_auc": own, "production_version": production and production["model_version"], "production_roc_auc": other,
            "promoted": promoted, "status": "production" if promoted else "rejected", "archived_on": None,
        }
        models.append(candidate)
        logged = _scores(candidate if promoted else production, root, panel.where(F.col("number") == number)).drop("is_churn")
        logged = logged.withColumns({"snapshot_date": F.lit(day), "scored_at": F.lit(dt.datetime.now(dt.timezone.utc))})
        change.write(_place(logged, "predictions", part), ["predictions"])
        names = [c.split()[0] for c in _MODELS.split(", ")]
        change.write_table("models", spark.createDataFrame([tuple(m[c] for c in names) for m in models], _MODELS).coalesce(1))
        change.publish()
    return tables


def release_report(tables: VersionedTables, panel: DataFrame) -> DataFrame:
    """A row for each release: the two test results, what was decided, who was scored, and how right the logged scores were."""
    log = tables.read("predictions")
    if log is None:
        return panel.sparkSession.createDataFrame([], (
            "snapshot_date date, roc_auc double, production_roc_auc double, promoted boolean, model_version string, scored bigint, realised_roc_auc double"))
    outcomes = log.join(panel.select("number", "customer_id", "is_churn"), ["number", "customer_id"])
    scored = log.groupBy("number").agg(F.first("model_version").alias("scoring_version"), F.count("*").alias("scored"))
    realised = roc_auc(outcomes, ["number"], "is_churn").withColumnRenamed("roc_auc", "realised_roc_auc")
    report = tables.read("models").join(scored, "number").join(realised, "number", "left")
    return report.select("snapshot_date", "roc_auc", "production_roc_auc", "promoted", F.col("scoring_version").alias("model_version"), "scored", "realised_roc_auc")


def _replayed(spark: SparkSession, base_dir: str, root: str | None) -> tuple[VersionedTables, DataFrame]:
    path = run_dir(spark, "churn_panel")
    churn_panel(Warehouse(spark, base_dir)).write.partitionBy("number").parquet(path)
    panel = spark.read.parquet(path)
    return replay_releases(panel, root or run_dir(spark, "churn_releases")), panel


def churn_model_releases(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replay the churn model's releases over the CRM snapshots, or continue those kept under ``root``, and report them."""
    return release_report(*_replayed(spark, base_dir, root))


def champion_challenger_drift(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Production model and challenger at each release, and whether the scores logged then lost much against the test.

    Returns snapshot_date, production_version, production_roc_auc and
    challenger_roc_auc (both on the customers whose outcomes had just become known),
    realised_roc_auc of the scores logged at the release, and drift.
    """
    tables, panel = _replayed(spark, base_dir, root)
    tested = F.when(F.col("promoted"), F.col("roc_auc")).otherwise(F.col("production_roc_auc"))
    return release_report(tables, panel).select(
        "snapshot_date", F.col("model_version").alias("production_version"), "production_roc_auc", F.col("roc_auc").alias("challenger_roc_auc"),
        "realised_roc_auc", (tested - F.col("realised_roc_auc") > DRIFT_LOSS).alias("drift"),
    )
