"""Benchmark passages found in documents by an FM-index for each shard of text.

A shard's words are numbered by the benchmark's vocabulary; every run of other words
becomes one separator. The index is the shard's Burrows-Wheeler transform in a wavelet
matrix, with every 16th text position sampled. Backward search runs over all phrases at
once; hits are walked to the next sample, and their words merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.blocks import LOWER, Block, blocks, spread
from telcoforge.llm.tables import written

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: Bytes of benchmark text that one pass searches for.
BENCHMARK_BYTES = 4 << 20

_B = np.arange(256)
#: Bytes of words in lower-cased text: digits, letters and everything outside ASCII.
_IN_WORD = ((_B >= 48) & (_B <= 57)) | ((_B >= 97) & (_B <= 122)) | (_B >= 128)


class ShardIndex:
    """FM-index of a sequence of numbers from 0 to ``top``; phrases don't hold 0."""

    SAMPLED = 16

    def __init__(self, text: np.ndarray, top: int):
        n = len(text) + 1
        # Suffixes sorted by their first 1, 2, 4 .. numbers, until no two are alike.
        rank = np.append(text.astype(np.int64) + 1, 0)
        order, width = np.argsort(rank, kind="stable"), 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[: n - width] = rank[width:] + 1
            key = rank * (int(ahead.max()) + 1) + ahead
            order = np.argsort(key)
            new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            width *= 2
        self.n = n
        # The row of the whole text has the end mark before it; no phrase asks for that mark.
        before = np.append(text.astype(np.int64) + 1, 0)[order - 1]
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(before, minlength=top + 2))])
        self.bits = max(1, int(top + 1).bit_length())
        self.zeros, self.ones = [], []
        level = before
        for b in reversed(range(self.bits)):
            bit = (level >> b) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(n - int(self.ones[-1][-1]))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.sampled = order % self.SAMPLED == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before the row."""
        start = np.zeros_like(row)
        for level, b in enumerate(reversed(range(self.bits))):
            one = ((symbol >> b) & 1) > 0
            ones = self.ones[level]
            start = np.where(one, self.zeros[level] + ones[start], start - ones[start])
            row = np.where(one, self.zeros[level] + ones[row], row - ones[row])
        return row - start

    def _before(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that is one number longer."""
        symbol, at = np.zeros_like(row), row
        for level in range(self.bits):
            ones = self.ones[level]
            one = ones[at + 1] > ones[at]
            symbol = symbol * 2 + one
            at = np.where(one, self.zeros[level] + ones[at], at - ones[at])
        return self.begin[symbol] + self._rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each phrase; phrases[i, :lengths[i]] are its numbers."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        left = np.arange(len(phrases))
        for k in reversed(range(phrases.shape[1])):
            now = left[lengths[left] > k]
            symbol = phrases[now, k].astype(np.int64) + 1
            low[now] = self.begin[symbol] + self._rank(symbol, low[now])
            high[now] = self.begin[symbol] + self._rank(symbol, high[now])
            left = left[high[left] > low[left]]
        return low, np.maximum(high - low, 0)

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: steps back to a sampled position, and that position."""
        rows, steps = rows.copy(), np.zeros_like(rows)
        left = np.flatnonzero(~self.sampled[rows])
        while len(left):
            rows[left] = self._before(rows[left])
            steps[left] += 1
            left = left[~self.sampled[rows[left]]]
        return self.samples[self.sample_rank[rows]] + steps


class Phrases:
    """The distinct windows of benchmark items, as numbers of the benchmark's words."""

    def __init__(self, item_ids: list[str], texts: list[str | None]):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["i", "text"])
        keys, item = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for block in blocks([batch]):
            _, _, words, first = words_of(block)
            keys.append(words)
            item.append(np.repeat(block.rows.column("i").to_numpy(), np.diff(first)))
        self.item_ids = item_ids
        words, item = np.concatenate(keys), np.concatenate(item)
        self.words, number = np.unique(words, return_inverse=True)
        n = np.bincount(item, minlength=len(texts))
        ends = np.cumsum(n)
        begin = np.flatnonzero(np.arange(len(words)) + np.minimum(WINDOW, n[item]) <= ends[item])
        length = np.minimum(WINDOW, n[item[begin]])
        table = np.zeros((len(begin), WINDOW), np.int32)
        for k in range(WINDOW):
            some = length > k
            table[some, k] = number[begin[some] + k] + 1
        self.table, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.table > 0).sum(1)
        # The items of each window.
        pairs = np.unique(np.stack([which.ravel(), item[begin]]), axis=1)
        self.items = pairs[1]
        self.items_to = np.searchsorted(pairs[0], np.arange(len(self.table) + 1))
        self.shortest = int(self.lengths.min()) if len(self.table) else 0


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the lower-cased words, and the first word of each document."""
    data = LOWER[block.data]
    starts, ends = block.pieces(_IN_WORD[data])
    return starts, ends, block.hashes(data, starts, ends), block.first(starts)


def find_phrases(words: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin in a shard (word numbers) and which phrases those are."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words) or not phrases.shortest:
        return none
    at = np.minimum(np.searchsorted(phrases.words, words), len(phrases.words) - 1)
    number = np.where(phrases.words[at] == words, at + 1, 0)
    # Runs of benchmark words inside a document, as long as the shortest phrase.
    edge = np.concatenate([[True], (number[1:] > 0) != (number[:-1] > 0), [True]])
    edge[first] = True
    bounds = np.flatnonzero(edge)
    begins, sizes = bounds[:-1], np.diff(bounds)
    fit = (number[begins] > 0) & (sizes >= phrases.shortest)
    begins, sizes = begins[fit], sizes[fit]
    if not len(begins):
        return none
    source = spread(begins, sizes + 1)  # each run and one place for the separator behind it
    text = number[np.minimum(source, len(number) - 1)]
    text[np.cumsum(sizes + 1) - 1] = 0
    index = ShardIndex(text, len(phrases.words))
    rows, counts = index.search(phrases.table, phrases.lengths)
    found = np.flatnonzero(counts)
    places = index.places(spread(rows[found], counts[found]))
    return source[places], np.repeat(found, counts[found])


@dataclass
class Leaks:
    """Runs of leaked words in a block (word numbers, and the document of each), and the items found in each document."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    runs: np.ndarray
    run_ends: np.ndarray
    doc: np.ndarray
    item: np.ndarray
    item_doc: np.ndarray


def find_leaks(block: Block, phrases: Phrases) -> Leaks:
    starts, ends, words, first = words_of(block)
    at, phrase = find_phrases(words, first, phrases)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + phrases.lengths[phrase], -1)
    hit = np.cumsum(covered) > 0  # the place behind the last word is never hit
    edge = np.diff(hit, prepend=False)
    edge[first] = True
    bounds = np.flatnonzero(edge)
    inside = np.flatnonzero(hit[bounds])
    runs, run_ends = bounds[inside], bounds[inside + 1] if len(inside) else inside
    doc = np.searchsorted(first, at, "right") - 1
    pairs = np.unique(doc << 32 | phrase)
    doc, phrase = pairs >> 32, pairs & (1 << 32) - 1
    n = np.diff(phrases.items_to)[phrase]
    pairs = np.unique(np.repeat(doc, n) << 32 | phrases.items[spread(phrases.items_to[phrase], n)])
    of_run = np.searchsorted(first, runs, "right") - 1
    return Leaks(starts, ends, first, runs, run_ends, of_run, pairs & (1 << 32) - 1, pairs >> 32)


def phrase_sets(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark (item_id, text) in parts of bounded size, so that each can be sent to all tasks."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size and size + len(row.text or "") > BENCHMARK_BYTES:
            yield Phrases(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
    if ids:
        yield Phrases(ids, texts)


_FOUND = "row bigint, doc_id bigint, n_words bigint, items array<string>, spans array<struct<begin: int, end: int, word: int, word_end: int>>"


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = find_leaks(block, shared.value)
            chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            from_doc = chars[block.offsets[found.doc]]
            fields = {
                "begin": chars[found.starts[found.runs]] - from_doc,
                "end": chars[found.ends[found.run_ends - 1]] - from_doc,
                "word": found.runs - found.first[found.doc],
                "word_end": found.run_ends - found.first[found.doc],
            }
            spans = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in fields.values()], list(fields))
            items = pa.array([shared.value.item_ids[i] for i in found.item.tolist()], pa.string())
            each = np.arange(len(block) + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("row"),
                    block.rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(found.first)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(found.item_doc, each).astype(np.int32)), items),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(found.doc, each).astype(np.int32)), spans),
                ],
                ["row", "doc_id", "n_words", "items", "spans"],
            )

    return docs.select("row", "doc_id", "text").mapInArrow(search, _FOUND)


#: Spans in order, those that touch or overlap joined.
_MERGED = """aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<begin: int, end: int, word: int, word_end: int>>),
  (done, s) -> if(size(done) > 0 and element_at(done, -1).word_end >= s.word,
    concat(slice(done, 1, size(done) - 1), array(named_struct('begin', element_at(done, -1).begin, 'end', greatest(element_at(done, -1).end, s.end),
      'word', element_at(done, -1).word, 'word_end', greatest(element_at(done, -1).word_end, s.word_end)))),
    concat(done, array(s))))"""


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every row of docs (doc_id, text): windows of 10 words of benchmark items (item_id, text).

    An item of fewer words is one window; texts that are null or have no words
    match nothing. Returns doc_id, n_words, n_hit (words inside an occurrence),
    items (ids of the items found, each once) and spans (characters from begin to
    end, words from word to word_end, in order). Items that share an id count as one.
    """
    sets = list(phrase_sets(benchmark)) or [Phrases([], [])]
    if len(sets) == 1:
        found = _search(docs.select(F.lit(0).cast("bigint").alias("row"), "doc_id", "text"), sets[0])
    else:  # a large benchmark: one pass for each part over numbered rows, then a document's spans together
        rows = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered_documents")
        found = reduce(DataFrame.unionAll, [_search(rows, part) for part in sets])
        found = found.groupBy("row", "doc_id", "n_words").agg(F.flatten(F.collect_list("items")).alias("items"), F.expr(_MERGED).alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["word_end"] - s["word"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.array_distinct("items").alias("items"), "spans")


def cut_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs with its columns, without the benchmark passages in ``text``: a line feed stands for each.

    Texts without a passage, and null texts, stay as they are; n_chars, where docs has it, follows the text.
    """
    order, schema = docs.columns, docs.schema
    for phrases in phrase_sets(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def cut(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for block in blocks([batch]):
                    rows = batch.slice(at, len(block))
                    at += len(block)
                    found = find_leaks(block, shared.value)
                    if len(found.runs):
                        texts = rows.column("text").to_pylist()
                        for doc in np.unique(found.doc).tolist():
                            own, raw, begin, kept = found.doc == doc, texts[doc].encode(), 0, []
                            base = block.offsets[doc]
                            for a, b in zip(found.starts[found.runs[own]] - base, found.ends[found.run_ends[own] - 1] - base):
                                kept.append(raw[begin:a])
                                begin = b
                            texts[doc] = b"\n".join([*kept, raw[begin:]]).decode()
                        rows = rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, rows.schema.field("text").type))
                    yield rows

        docs = docs.mapInArrow(cut, schema)
    return docs.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in order else docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many words lie in benchmark passages, and a digest of the items found."""
    found = leaked_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
