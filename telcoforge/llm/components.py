"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoforge.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of the edges (a, b).

    Each round gives a node the smallest label among its neighbours, then that
    label's own label, so long chains take few rounds. Labels are a table between rounds.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        ahead = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        step = written(lower.join(ahead, "to").select("node", "old", F.least("to", "next").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
