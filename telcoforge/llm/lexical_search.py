"""The best documents for each of many search texts, by exact dense multiplication.

A document's score for an item adds up, over the item's terms, the term's weight times its
impact in the document, which grows with its occurrences and falls with the document's length.
So the scores of many documents for many items are one matrix product: item weights over a
compact vocabulary, times document impacts over the same vocabulary. Weights and impacts are
whole numbers, and the factors are cut into tiles whose sums stay below 2**53. There float64
holds every whole number, so the product is exact and equal scores are really equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.blocks import LOWER, Block, KeyTable, blocks
from telcoforge.llm.tables import written
from telcoforge.operators.topk import top_k_per_group

#: Terms of items (each once for each of its items) that are searched in one pass over the documents, about.
PASS_TERMS = 1 << 15
#: Items and terms in one tile of weights.
TILE_ITEMS, TILE_TERMS = 256, 2048
#: Numbers in one tile of document impacts.
TILE_IMPACTS = 1 << 22
#: No impact reaches this.
IMPACT_BOUND = 1_000_000

_BYTES = np.arange(256)
#: ASCII letters and digits, and all characters beyond ASCII.
_IN_TERM = ((_BYTES >= 48) & (_BYTES <= 57)) | (((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)) | (_BYTES >= 128)
_NO_ID = np.iinfo(np.int64).max


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all terms, and for each text the index of its first one (with the end)."""
    starts, ends = block.pieces(_IN_TERM[block.data])
    keys = block.hashes(LOWER[block.data], starts, ends)
    return np.maximum(keys, np.uint64(1)), block.first(starts)


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, term (a 64-bit key) and times: how often each item has each term."""
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, term bigint, times bigint"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, first = _terms(block)
            of = np.repeat(np.arange(len(block)), np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("item_id").take(pa.array(of)), pa.array(keys.view(np.int64)), pa.array(np.ones(len(of), np.int64))],
                ["item_id", "term", "times"],
            )

    found = items.select("item_id", "text").distinct().mapInArrow(count, schema)
    return found.groupBy("item_id", "term").agg(F.sum("times").alias("times"))


class Vocabulary:
    """The terms of some items, and how often documents have them."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.table = KeyTable(terms.view(np.uint64))

    def counts(self, block: Block) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Tiles of documents: which rows, the number of all their terms, and that of each term of the vocabulary."""
        keys, first = _terms(block)
        row, size = self.table.find(keys), len(self.terms)
        step = max(1, TILE_IMPACTS // size)
        for a in range(0, len(block), step):
            b = min(a + step, len(block))
            n = np.diff(first[a : b + 1])
            found = row[first[a] : first[b]]
            at = np.repeat(np.arange(b - a) * size, n)[found >= 0] + found[found >= 0]
            yield slice(a, b), n, np.bincount(at, minlength=(b - a) * size).reshape(b - a, size)


def term_statistics(docs: DataFrame, vocabulary: Vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each term of the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, terms, holding = 0, 0, np.zeros(len(vocabulary.terms), np.int64)
        for block in blocks(batches):
            for _, n, counts in vocabulary.counts(block):
                filled, terms = filled + np.count_nonzero(n), terms + int(n.sum())
                holding += np.count_nonzero(counts, axis=0)
        values = np.concatenate([[filled, terms], holding])
        some = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(values[some])], ["place", "n"])

    # One row for each term of the vocabulary, which one pass bounds.
    rows = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    values = np.zeros(len(vocabulary.terms) + 2, np.int64)
    for row in rows:
        values[row.place] = row.n
    return int(values[0]), int(values[1]), values[2:]


def weight_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a sparse matrix of weights into dense tiles whose products with impacts are exact.

    Each tile has the number of its first item, the terms of its columns and the
    weights. No row of a tile adds up to 2**53 / IMPACT_BOUND.
    """
    tiles = []

    def add(first: int, terms: np.ndarray, weights: np.ndarray) -> None:
        if weights.sum(axis=1).max() < 2**53 // IMPACT_BOUND:
            tiles.append((first, terms, weights.astype(np.float64)))
        elif len(terms) > 1:
            half = len(terms) // 2
            add(first, terms[:half], weights[:, :half])
            add(first, terms[half:], weights[:, half:])
        else:
            add(first, terms, weights // 2)
            add(first, terms, weights - weights // 2)

    for first in range(0, int(item.max()) + 1, TILE_ITEMS):
        here = (item >= first) & (item < first + TILE_ITEMS)
        terms = np.unique(term[here])
        for a in range(0, len(terms), TILE_TERMS):
            columns = terms[a : a + TILE_TERMS]
            inside = here & (term >= columns[0]) & (term <= columns[-1])
            weights = np.zeros((int(item[here].max()) - first + 1, len(columns)), np.int64)
            weights[item[inside] - first, np.searchsorted(columns, term[inside])] = weight[inside]
            add(first, columns, weights)
    return tiles


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of some scores, each item's k highest, equal ones by document id."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], score[order][kept], doc[order][kept]


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank all documents for each item and return its k best: item_id, rank (from 1), doc_id and score.

    docs needs ``doc_id`` and ``text``, items ``item_id`` and ``text``; other columns
    are not read. Terms are runs of letters, digits and characters beyond ASCII, with
    A-Z in lower case. Only scores above 0 count. Equal scores come by ascending
    doc_id, rows without one last. Every row of docs is a document of its own. Equal
    rows of items count once; different texts with one item_id are one item. Null texts
    have no terms.
    """
    spark = docs.sparkSession
    terms = written(item_terms(items), "search_terms")
    passes = -(-terms.count() // PASS_TERMS)
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        # About PASS_TERMS rows, since items are dealt by hash.
        some = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        if len(some):
            found = found.unionByName(_search(docs, some, schema, k))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return top_k_per_group(found, ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, some: pa.Table, schema: str, k: int) -> DataFrame:
    """The best documents of every task for the items whose terms are given."""
    coded = some["item_id"].combine_chunks().dictionary_encode("encode")
    names, item = coded.dictionary, coded.indices.to_numpy()
    terms, term = np.unique(some["term"].to_numpy(), return_inverse=True)
    vocabulary = Vocabulary(terms)
    filled, all_terms, holding = term_statistics(docs, vocabulary)
    weight = np.floor(1000 * np.log((2 * filled + 2) / (2 * holding + 1))).astype(np.int64)
    tiles = weight_tiles(item, term, weight[term] * some["times"].to_numpy())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in blocks(batches):
            ids = block.rows.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            for rows, n, counts in vocabulary.counts(block):
                length = 25 + 75 * n * filled // max(all_terms, 1)
                impact = (1_000_000_000 * counts // (1000 * counts + 8 * length[:, None])).astype(np.float64)
                scores = np.zeros((len(names), len(n)), np.int64)
                for first, columns, weights in tiles:
                    scores[first : first + len(weights)] += (weights @ impact[:, columns].T).astype(np.int64)
                least = np.ones(len(names), np.int64)
                if len(n) > k:  # ties with the k-th stay
                    least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
                item, doc = np.nonzero(scores >= least[:, None])
                new = item, scores[item, doc], ids[rows][doc]
                best = _best(*(np.concatenate(both) for both in zip(best, new)), k)
        item, score, doc = best
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(item)), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["item_id", "doc_id", "score"]
        )

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return ranked_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
