"""How customers move between segments from month to month, and how stable the segments are.

One Gaussian mixture is fitted to all months together, so a segment means the
same in each of them and a move is a change of the customer, not of the model.
"""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.functions.columns import ratio
from telcoforge.plans.history import monthly_history
from telcoforge.plans.ml import DEFAULT_SEED
from telcoforge.plans.warehouse import DEFAULT_AS_OF, Warehouse
from telcoforge.session import run_dir

FEATURES = ["net_revenue", "data_usage_mb", "voice_minutes"]
SCALED = [f"z_{c}" for c in FEATURES]
#: Noise on the fitted values, in standard deviations. Months without any use are all alike; without
#: noise a component that holds only such rows has no spread, and its density no value.
NOISE = 0.002


def scaled_features(history: DataFrame) -> DataFrame:
    """customer_id, month, net_revenue and each feature as ln(1 + x), standardised over all rows; sums below 0 count as 0."""
    logs = history.select("customer_id", "month", "net_revenue",
                          *[F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))).alias(f"z_{c}") for c in FEATURES])
    stats = logs.agg(*[f(c).alias(f"{name}_{c}") for c in SCALED for name, f in (("mean", F.avg), ("std", F.stddev_samp))])
    return logs.crossJoin(F.broadcast(stats)).select(  # one row of statistics
        "customer_id", "month", "net_revenue",
        *[F.coalesce(ratio(F.col(c) - F.col(f"mean_{c}"), F.col(f"std_{c}")), F.lit(0.0)).alias(c) for c in SCALED])


def mixture_segments(history: DataFrame, work: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """The most probable segment of every customer's month, numbered by ascending mean net revenue.

    ``work`` gets the scaled features, the assignments (returned) and, as ``segments``, every segment's size, mean
    revenue and the ratio of the largest size to the smallest.
    """
    spark = history.sparkSession
    scaled_features(history).write.parquet(f"{work}/scaled")
    scaled = spark.read.parquet(f"{work}/scaled")
    vectors = VectorAssembler(inputCols=SCALED, outputCol="features")
    noise = [(F.col(c) + F.xxhash64("customer_id", "month", F.lit(c)) * F.lit(NOISE / 2**63)).alias(c) for c in SCALED]
    model = GaussianMixture(k=k, seed=seed, featuresCol="features", predictionCol="component").fit(vectors.transform(scaled.select(*noise)))
    found = model.transform(vectors.transform(scaled)).select("customer_id", "month", "net_revenue", *SCALED, "component")
    found.write.parquet(f"{work}/components")
    found = spark.read.parquet(f"{work}/components")
    sizes = found.groupBy("component").agg(F.avg("net_revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("size"))
    every = Window.partitionBy(F.lit(0))  # one row per segment
    sizes = sizes.select("component", "mean_revenue", "size", (F.max("size").over(every) / F.min("size").over(every)).alias("size_ratio"),
                         (F.row_number().over(every.orderBy("mean_revenue", "component")) - 1).alias("segment"))
    sizes.write.parquet(f"{work}/segments")
    numbers = spark.read.parquet(f"{work}/segments").select("component", "segment")
    found.join(F.broadcast(numbers), "component").drop("component").write.parquet(f"{work}/assignments")
    return spark.read.parquet(f"{work}/assignments")


def davies_bouldin(assigned: DataFrame, features: list[str], segment: str = "segment") -> DataFrame:
    """One row with the Davies-Bouldin index: the mean, over segments, of the worst ratio of two segments' spread
    to the distance of their centres. Null with fewer than two segments."""
    def distance(x, y):
        return F.sqrt(sum((F.col(x.format(c)) - F.col(y.format(c))) ** 2 for c in features))

    centres = assigned.groupBy(segment).agg(*[F.avg(c).alias(f"mid_{c}") for c in features])
    spread = assigned.join(F.broadcast(centres), segment).groupBy(segment).agg(
        F.avg(distance("{}", "mid_{}")).alias("spread"), *[F.first(f"mid_{c}").alias(f"mid_{c}") for c in features])
    other = spread.select(*[F.col(c).alias(f"other_{c}") for c in spread.columns])
    pairs = spread.join(F.broadcast(other), F.col(segment) != F.col(f"other_{segment}"))  # k rows each
    worst = pairs.groupBy(segment).agg(F.max(F.try_divide(F.col("spread") + F.col("other_spread"), distance("mid_{}", "other_mid_{}"))).alias("worst"))
    return worst.agg(F.avg("worst").alias("davies_bouldin"))


def moves(assigned: DataFrame) -> DataFrame:
    """Customers per month and move from last month's segment, their share of that segment, and the month's stability."""
    own = Window.partitionBy("customer_id").orderBy("month")
    before = F.when(F.lag("month").over(own) == F.add_months("month", -1), F.lag("segment").over(own))
    compared = assigned.select("month", before.alias("from_segment"), F.col("segment").alias("to_segment")).where("from_segment is not null")
    counts = compared.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    month = Window.partitionBy("month")  # at most k * k rows
    stayed = F.sum(F.when(F.col("from_segment") == F.col("to_segment"), F.col("customers")).otherwise(0)).over(month)
    return counts.select("*", (F.col("customers") / F.sum("customers").over(Window.partitionBy("month", "from_segment"))).alias("share"),
                         (stayed / F.sum("customers").over(month)).alias("stability"))


def segment_moves(spark: SparkSession, base_dir: str, k: int = 5, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly moves between value segments with their stability; at least 0.85 and an index of at most 1.5 are good."""
    work = run_dir(spark, "segment_moves")
    monthly_history(Warehouse(spark, base_dir, as_of)).select("customer_id", "month", *FEATURES).write.parquet(f"{work}/history")
    history = spark.read.parquet(f"{work}/history")
    assigned = mixture_segments(history, work, k, seed)
    return moves(assigned).crossJoin(F.broadcast(davies_bouldin(assigned, SCALED)))  # one row
