"""A training mixture: tokens drawn from domains, languages and sources in given proportions.

The budget goes down a tree of domains, their languages and their sources by weight. No node
gets more than its documents give in the allowed epochs; what it can't use goes to its
siblings first, and only what a whole family can't use goes to the parent's siblings. Each
source then gives whole epochs and, of one more, the documents that come first in an order
drawn by a seed, up to its tokens; the last of them gives only as many tokens as are still due.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.llm.tables import written

LEVELS = ("domain", "language", "origin")
#: Documents of a source that are put in order by one task.
SLICE_ROWS = 20_000

#: The mixture of document_mixture: weights by domain and language; sources of a family weigh the same.
DOMAINS = {"src0": "crawl"} | {f"src{i}": "reference" if i < 10 else "community" for i in range(1, 20)}
DOMAIN_WEIGHTS = {"crawl": 0.4, "reference": 0.35, "community": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}


def count_words(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")).cast("bigint"), F.lit(0))


def _looked_up(table: Mapping[str, object], key: str, default: object) -> Column:
    return reduce(lambda c, kv: c.when(F.col(key) == kv[0], F.lit(kv[1])), table.items(), F.when(F.lit(False), F.lit(default))).otherwise(F.lit(default))


def share_out(nodes: DataFrame, parents: list[str], order: str) -> DataFrame:
    """Divide each family's ``budget`` among its nodes by ``weight``, none above its ``capacity``.

    nodes has one row for each node, with the budget of its parent; the budget in the
    result is the node's own. Sorted by capacity for each unit of weight, the nodes
    that fill up come first, and the others share the rest by weight. A node of
    weight 0 gets nothing.
    """
    family = Window.partitionBy(*parents).orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), order)
    before, on = family.rowsBetween(Window.unboundedPreceding, -1), family.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*parents)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    full = (F.col("weight") > 0) & (F.col("capacity") * F.sum("weight").over(on) <= F.col("weight") * left)
    marked = nodes.withColumn("full", full)
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(whole)
    weights = F.nullif(F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole), F.lit(0.0))
    own = F.when(F.col("full"), F.col("capacity")).otherwise(F.coalesce(F.greatest(rest, F.lit(0.0)) * F.col("weight") / weights, F.lit(0.0)))
    return marked.withColumn("own", own).withColumn("budget", F.col("own")).drop("full", "own")


def leaf_budgets(leaves: DataFrame, budget: Column, epochs: int, weights: Mapping[str, Column]) -> DataFrame:
    """Tokens that each leaf (domain, language, origin, tokens) is to give; budget is an aggregate of the leaves.

    weights has an expression over the level's column for each level, 1 for those it leaves out.
    """
    total = leaves.agg(budget.cast("double").alias("budget"))
    given = None
    for i, level in enumerate(LEVELS):
        parents = list(LEVELS[:i])
        nodes = leaves.groupBy(*parents, level).agg((F.sum("tokens") * epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", weights.get(level, F.lit(1.0)).cast("double"))
        # One row holds the whole budget; further down, each family has its parent's.
        nodes = nodes.crossJoin(F.broadcast(total)) if given is None else nodes.join(given, parents)
        given = share_out(nodes, parents or [F.lit(0)], level).select(*parents, level, "budget")
    return given


def mixture(docs: DataFrame, domain: Column, weights: Mapping[str, Column], budget_share: float = 1.0, epochs: int = 4, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """How often each document (doc_id, lang, source, text) belongs in the mixture.

    The mixture has ``budget_share`` of all tokens (words, unless ``tokens`` counts
    them otherwise), as far as ``epochs`` passes over every source allow. Returns
    doc_id, domain, language, origin, tokens, copies (whole ones) and part_tokens for
    the rows that are used: the document that would exceed its source's tokens gives
    its first part_tokens besides its copies, all others have 0 there. A null language or source is
    one of its own, named by an empty text. Repeated rows are drawn one by one.
    """
    counted = docs.select(
        "doc_id", F.coalesce(domain, F.lit("")).alias("domain"), F.coalesce("lang", F.lit("")).alias("language"),
        F.coalesce("source", F.lit("")).alias("origin"), (count_words(F.col("text")) if tokens is None else tokens).alias("tokens"),
    )
    counted = written(counted, "counted_documents")
    leaves = written(counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")), "leaves")
    budgets = leaf_budgets(leaves, F.sum("tokens") * budget_share, epochs, weights)
    plan = leaves.join(budgets, list(LEVELS)).where("tokens > 0 and budget > 0").select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-12).alias("whole"), F.col("budget"), F.col("tokens").alias("supply"),
        F.ceil(F.col("n") / SLICE_ROWS).alias("slices"),
    )
    plan = written(plan.withColumn("part", F.col("budget") - F.col("whole") * F.col("supply")), "leaf_plan")
    # The last epoch's order, cut into slices whose token sums show which of them belong to the prefix.
    drawn = F.xxhash64(F.lit(seed), "whole", "doc_id")
    place = F.shiftrightunsigned(drawn, 11) / float(1 << 53)
    placed = counted.join(plan, list(LEVELS)).withColumn("place", place).withColumn("slice", F.floor(F.col("place") * F.col("slices")))
    sums = placed.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("sum"))
    before = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    known = placed.join(sums, [*LEVELS, "slice"])
    inside, cut = F.col("before") + F.col("sum") <= F.col("part"), F.col("before") < F.col("part")
    running = Window.partitionBy(*LEVELS, "slice").orderBy("place", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    bordering = known.where(~inside & cut).withColumn("to", F.col("before") + F.sum("tokens").over(running))
    # A budget may miss a whole number by rounding alone.
    due = F.floor(F.col("part") + 1e-6) - (F.col("to") - F.col("tokens"))
    whole, part = due >= F.col("tokens"), F.greatest(due, F.lit(0)).cast("bigint")
    names = ["doc_id", *LEVELS, "tokens"]
    none = F.lit(0).cast("bigint")
    chosen = known.where(inside | ~cut).select(*names, (F.col("whole") + inside.cast("int")).alias("copies"), none.alias("part_tokens"))
    chosen = chosen.unionAll(bordering.select(*names, (F.col("whole") + whole.cast("int")).alias("copies"), F.when(whole, none).otherwise(part).alias("part_tokens")))
    return chosen.where("copies > 0 or part_tokens > 0")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its word number n."""
    return F.array_join(F.slice(F.split(text, r"(?<=\S)(?=\s)"), F.lit(1), n.cast("int")), "")


def standard_mixture(docs: DataFrame) -> DataFrame:
    """The mixture of DOMAINS with DOMAIN_WEIGHTS and LANGUAGE_WEIGHTS, as large as docs; other sources weigh 0.1 together."""
    weights = {"domain": _looked_up(DOMAIN_WEIGHTS, "domain", 0.1), "language": _looked_up(LANGUAGE_WEIGHTS, "language", 0.02)}
    return mixture(docs, _looked_up(DOMAINS, "source", "other"), weights)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the standard mixture with the columns of docs, a row for each copy, a partial one included.

    Rows that share a doc_id are drawn together as often as the one drawn most.
    """
    most = F.max(F.struct("copies", "part_tokens"))
    drawn = standard_mixture(docs).groupBy(F.col("doc_id").alias("drawn_id")).agg(most.alias("drawn")).select("drawn_id", "drawn.*")
    joined = docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]))
    lengths = F.array_repeat(F.lit(None).cast("bigint"), F.col("copies").cast("int"))
    lengths = F.when(F.col("part_tokens") > 0, F.concat(lengths, F.array("part_tokens"))).otherwise(lengths)
    text = F.when(F.col("cut_to").isNull(), docs["text"]).otherwise(first_words(docs["text"], F.col("cut_to"))).alias("text")
    return joined.withColumn("cut_to", F.explode(lengths)).select(*[text if c == "text" else docs[c] for c in docs.columns])


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document belongs in the standard mixture."""
    return standard_mixture(spark.read.parquet(f"{base_dir}/documents.parquet"))
