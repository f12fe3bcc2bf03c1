"""Near duplicates: documents whose sets of five-word shingles are at least 75 % alike.

MinHash bands find candidates: two documents at 75 % share one of the 32 bands of 4 minima
but for 5 cases in a million. The two low bits of each of 512 minima are packed into sixteen
64-bit numbers; counting their differing bits estimates a pair's likeness, less what equal
bits come about by chance. Full sets decide on every remaining pair, and on all pairs of small sets,
whose few shingles make the estimate less sure.

Documents with the same set are one node. In each bucket of a band all nodes are compared
with the one that shares most buckets with others, which joins even a very large group of
copies by as many comparisons as it has members. Links between components that remain are
found by what sets their documents apart from that common node: linked documents share some of
their rarest differences from it, so that no link is left out and no bucket is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.blocks import IS_SPACE, LOWER, Block, blocks, mix
from telcoforge.llm.components import components
from telcoforge.llm.tables import written

SHINGLE_WORDS = 5
#: Least size of two sets' intersection, in hundredths of their union.
LEAST_PERCENT = 75
BANDS, ROWS = 32, 4
#: Minima whose low bits estimate the likeness of two sets; the first of them make the bands.
_MINIMA = 512
#: Estimates below this are not compared in full: 4.3 standard deviations under 0.75.
LEAST_ESTIMATE = 0.65
#: Pairs with a set of at most so many shingles are compared in full whatever the estimate.
SMALL_SET = 16

_random = np.random.default_rng(75)
_FACTORS = _random.integers(0, 2**31, _MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, _MINIMA, dtype=np.uint32)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each document's shingles in order, the first of each document, and whether it is new in its document.

    A document with fewer than five words has one shingle of all its words.
    """
    data = LOWER[block.data]
    starts, ends = block.pieces(~IS_SPACE[data])
    words, first = block.hashes(data, starts, ends), block.first(starts)
    n = np.diff(first)
    last = np.repeat(first[1:], n)
    place = np.arange(len(words))
    begin = np.flatnonzero((place + SHINGLE_WORDS <= last) | ((np.repeat(n, n) < SHINGLE_WORDS) & (place == np.repeat(first[:-1], n))))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    keys = np.zeros(len(begin), np.uint64)
    for k in range(SHINGLE_WORDS):
        keys = (keys + np.where(begin + k < last[begin], padded[begin + k], np.uint64(k + 1))) * np.uint64(0x9E3779B97F4A7C15)
    keys = mix(keys)
    of_doc = np.searchsorted(begin, first)
    doc = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(of_doc))
    salted = keys ^ mix(doc + np.uint64(1))
    order = np.argsort(salted)
    new = np.zeros(len(keys), bool)
    new[order[np.concatenate([[True], np.diff(salted[order]) != 0])[: len(order)]]] = True
    return keys, of_doc, new


_SIGNED = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, low array<bigint>"


def signatures(docs: DataFrame) -> DataFrame:
    """Size, 128-bit key of the set, band keys and packed low bits for every row of docs (doc_id, text)."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, first, new = shingles(block)
            filled = np.flatnonzero(np.diff(first))
            minima = np.zeros((len(filled), _MINIMA), np.uint32)
            short = (keys >> np.uint64(32)).astype(np.uint32)
            for k in range(_MINIMA if len(filled) else 0):
                minima[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first[filled])
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS)).copy()
            for k in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, k : BANDS * ROWS : ROWS])
            # Mixed with its number: the low bits of factor * shingle + shift alone are equal for all minima or for none.
            bits = np.zeros((len(filled), _MINIMA), np.uint8)
            for k in range(_MINIMA):
                bits[:, k] = mix(minima[:, k].astype(np.uint64) << np.uint64(16) | np.uint64(k)) & np.uint64(3)
            low = np.concatenate([np.packbits(bits & 1, axis=1), np.packbits(bits >> 1, axis=1)], axis=1).view(np.int64)
            sets = []
            for seed in (1, 2):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(new, mix(keys + np.uint64(seed)), np.uint64(0)))])
                sets.append(pa.array(np.diff(sums[first]).view(np.int64)))
            has = np.zeros(len(block), np.int64)
            has[filled] = 1
            to = np.concatenate([[0], np.cumsum(has)])
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(np.concatenate([[0], np.cumsum(new)])[first])),
                    *sets,
                    pa.ListArray.from_arrays(pa.array((to * BANDS).astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
                    pa.ListArray.from_arrays(pa.array((to * low.shape[1]).astype(np.int32)), pa.array(low.ravel())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "low"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, _SIGNED)


def estimated_likeness(x: Column, y: Column) -> Column:
    """Likeness of two sets by the packed two low bits of their minima, corrected for bits that are equal by chance."""
    half = _MINIMA // 64
    differ = sum((F.bit_count(x[i].bitwiseXOR(y[i]).bitwiseOR(x[i + half].bitwiseXOR(y[i + half]))) for i in range(half)), F.lit(0))
    return (1 - differ / _MINIMA - 0.25) / 0.75


def may_be_alike(low_a: Column, n_a: Column, low_b: Column, n_b: Column) -> Column:
    """Whether two sets, by their low bits and sizes, need the full comparison."""
    fewer, more = F.least(n_a, n_b), F.greatest(n_a, n_b)
    return (100 * fewer >= LEAST_PERCENT * more) & ((fewer <= SMALL_SET) | (estimated_likeness(low_a, low_b) >= LEAST_ESTIMATE))


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    first, second = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")


def _sets_of_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray, np.ndarray]]:
    """For a few pairs at a time: the pairs, the sizes of both sets, and every shingle of either with its pair's row."""
    for batch in batches:
        size, at = max(1, int(len(batch) * (2 << 20) / max(1, batch.nbytes))), 0
        while at < len(batch):
            rows = batch.slice(at, size)
            at += size
            keys, row = [], []
            for name in ("text_a", "text_b"):
                before = 0
                for block in blocks([rows.select([name])], name, 1 << 62):
                    own, first, new = shingles(block)
                    keys.append(own[new])
                    row.append(np.repeat(np.arange(before, before + len(block)), np.diff(first))[new])
                    before += len(block)
            yield rows, [np.bincount(r, minlength=len(rows)) for r in row], np.concatenate(row), np.concatenate(keys)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose full shingle sets are alike enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, row, keys in _sets_of_pairs(batches):
            salted = keys ^ mix(row.astype(np.uint64) + np.uint64(1))
            order = np.argsort(salted)
            shared = np.bincount(row[order[1:][np.diff(salted[order]) == 0]], minlength=len(rows))
            yield rows.select(["a", "b"]).filter(pa.array(100 * shared >= LEAST_PERCENT * (sizes[0] + sizes[1] - shared)))

    return _with_texts(pairs, docs).mapInArrow(compare, "a bigint, b bigint")


def differences(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """For each pair (a, b) of doc_ids the sizes of both sets and the shingles that only one of them has."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, row, keys in _sets_of_pairs(batches):
            order = np.lexsort((keys, row))
            row, keys = row[order], keys[order]
            same = (np.diff(keys) == 0) & (np.diff(row) == 0)
            alone = ~(np.concatenate([[False], same]) | np.concatenate([same, [False]]))[: len(keys)]
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[alone], minlength=len(rows)))])
            apart = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[alone].view(np.int64)))
            columns = [rows.column("a"), rows.column("b"), pa.array(sizes[0]), pa.array(sizes[1]), apart]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n_a", "n_b", "apart"])

    return _with_texts(pairs, docs).mapInArrow(compare, "a bigint, b bigint, n_a bigint, n_b bigint, apart array<bigint>")


def _hubs(shared: DataFrame) -> DataFrame:
    """Each node a with the hub b of every bucket that it shares: the node there that shares most buckets."""
    sizes = shared.groupBy("bucket").agg(F.count("*").alias("size"))
    reach = shared.join(sizes, "bucket").groupBy("a").agg(F.sum("size").alias("reach"))
    known = shared.join(reach, "a")
    hubs = known.groupBy("bucket").agg(F.max_by("a", F.struct("reach", -F.col("a"))).alias("b"))
    return shared.join(hubs, "bucket").where("a <> b").select("a", "b").distinct()


def _estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    x, y = (nodes.select(F.col("node").alias(c), F.col("low").alias(f"low_{c}"), F.col("n_shingles").alias(f"n_{c}")) for c in "ab")
    alike = may_be_alike(F.col("low_a"), F.col("n_a"), F.col("low_b"), F.col("n_b"))
    return pairs.join(x, "a").join(y, "b").where(alike).select("a", "b")


def pairs_around_hubs(docs: DataFrame, to_hub: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of nodes around one hub that may be linked but do not share a component yet.

    Let d be the number of shingles in which a set of n shingles differs from its hub of h.
    Linked sets differ from each other in at most (n + n') / 7 shingles, so they have at least
    (s + s') / 2 of their differences from the hub in common, where s = d - n / 7. Of any
    ordering of its differences, each set needs only so many of the first that fewer than
    these are left; the rarest come first, which few other sets have.

    A set is linked with its hub if s <= h / 7. Two such sets share the hub's component, so at
    least one of a pair lies outside. Numbers are kept whole by counting in sevenths.
    """
    label = F.coalesce("component", "a").alias("label")
    members = to_hub.join(labels.withColumnRenamed("node", "a"), "a", "left").select("a", "b", label)
    mixed = members.groupBy("b").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("b")
    members = written(members.join(mixed, "b"), "mixed_hubs")
    apart = written(differences(members.select("a", "b"), docs), "differences")
    single = apart.select("a", "b", F.explode("apart").alias("shingle"))
    common = single.groupBy("b", "shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    # Differences that no other set has come first and find nothing, so only their number is needed.
    ordered = single.join(common, ["b", "shingle"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("found"))
    sets = apart.select("a", "b", "n_a", F.expr("7 * size(apart) - n_a").alias("s"), F.col("n_b").alias("h"))
    placed = (
        sets.join(ordered, ["a", "b"])
        .join(members, ["a", "b"])
        .select("*", F.posexplode("found").alias("place", "one"))
        .select("b", "a", "label", "n_a", "s", "h", F.expr("size(found) - place").alias("left"), "one.shingle", (F.col("s") > F.col("h")).alias("outside"))
    )
    # `left` counts the differences from this one on; a look-up needs those with at least as many left as must be shared.
    placed = written(placed, "placed_differences")
    first = placed.where("not outside and 14 * left >= s + h or outside and 7 * left >= s").withColumnRenamed("outside", "kind")
    kinds = F.expr("filter(array(if(14 * left >= s + h, true, null), if(8 * left >= s - h, false, null)), x -> x is not null)")
    second = placed.where("outside").select(
        "b", "shingle", F.explode(kinds).alias("kind"), *(F.col(c).alias(f"{c}_2") for c in ("a", "label", "n_a", "s", "left"))
    )
    able = F.expr(
        f"""label <> label_2 and (not kind or s < s_2 or s = s_2 and a < a_2)
        and 14 * least(left, left_2) >= s + s_2 and 100 * least(n_a, n_a_2) >= {LEAST_PERCENT} * greatest(n_a, n_a_2)"""
    )
    return first.join(second, ["b", "shingle", "kind"]).where(able).select("a", F.col("a_2").alias("b")).distinct()


def duplicate_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document's own
    included; kept marks the document with that id. Null, empty and blank texts have
    no shingles and no links; nor have rows without a doc_id, which keep a null
    component_id and stay. Rows that share an id are one document.
    """
    signed = written(signatures(docs), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    nodes = written(sets.agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("low").alias("low"), F.first("n_shingles").alias("n_shingles")), "nodes")
    buckets = nodes.select(F.explode("bands").alias("bucket"), F.col("node").alias("a"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    shared = written(buckets.join(crowded, "bucket"), "shared_buckets")
    to_hub = written(_hubs(shared), "hubs")
    links = written(confirmed(_estimated(to_hub, nodes), docs), "links")
    labels = components(links)
    more = written(confirmed(_estimated(pairs_around_hubs(docs, to_hub, labels), nodes), docs), "links")
    if not more.isEmpty():
        labels = components(links.union(more))
    of_set = nodes.join(labels, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    joined = signed.join(of_set, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs whose document is kept: one of each group of near duplicates."""
    gone = duplicate_components(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return duplicate_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
