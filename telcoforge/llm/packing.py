"""Documents packed into training sequences of equal length with hardly any padding.

Only the lengths matter for packing, and there are few different ones. So the histogram of
lengths is packed instead of the documents: from the longest length to the shortest, all documents
of a length go into the shortest packs that have room, a whole pattern of equal packs at once. The
patterns say which pack takes the document of a given length and rank, and every document finds
its place by its rank among those of its length.

A document longer than a sequence first gives whole sequences, and its rest is packed. The
emptiest packs are dissolved in the end: their documents are cut to fill the gaps of the others.
What then remains goes into sequences whose lengths are powers of two, so that none needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.llm.blocks import blocks, spread
from telcoforge.llm.tables import written
from telcoforge.llm.vocabularies import tokenizer_file, word_cuts, word_ids

SEQUENCE_TOKENS = 4096

_PIECES = (
    "doc_id bigint, start bigint, length bigint, ids array<int>, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class Packs:
    """Where each document of a histogram of lengths goes.

    From the longest length to the shortest, the shortest pack takes documents
    as long as they fit; new packs are opened only when no pack has room. Packs
    with equal contents are one pattern and are handled together, so the work and
    the size of the result depend on the number of lengths, not of documents.

    The fullest packs become sequences of ``capacity`` tokens. The others are
    dissolved: their tokens, one after another, fill the gaps of the fullest ones,
    and the rest fills sequences whose lengths are powers of two.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        slots: list[tuple[int, int, int, int, int]] = []  # length, first rank, documents in a pack, first pack, offset
        packs, patterns, full = 0, [], []  # patterns: used tokens, first pack, number of packs
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                if patterns and patterns[0][0] + length <= capacity:
                    used, first, many = heappop(patterns)
                else:
                    used, first, many = 0, packs, -(-left // (capacity // length))
                    packs += many
                if left < many:
                    heappush(patterns, (used, first + left, many - left))
                    many = left
                each = min((capacity - used) // length, left // many)
                slots.append((length, rank, each, first, used))
                rank, left, used = rank + each * many, left - each * many, used + each * length
                if used < capacity:
                    heappush(patterns, (used, first, many))
                else:
                    full.append((used, first, many))
        slot = np.array(sorted(slots), np.int64).reshape(-1, 5)
        self.slot_key, self.slot_rank, self.slot_each = slot[:, 0] << 44 | slot[:, 1], slot[:, 1], slot[:, 2]
        self.slot_pack, self.slot_offset = slot[:, 3], slot[:, 4]

        tokens = sum(length * many for length, many in counts.items())
        kept, rest = divmod(tokens, capacity)
        runs, gaps, sequence, stream = [], [], 0, 0
        for used, first, many in sorted([*full, *patterns], key=lambda p: (-p[0], p[1])):
            whole = min(many, kept - sequence)
            if whole:
                runs.append((first, sequence, -1, used))
                if used < capacity:
                    gaps.append((capacity - used, whole, sequence, used))
                sequence += whole
            if many > whole:
                runs.append((first + whole, -1, stream, used))
                stream += (many - whole) * used
        for power in range(rest.bit_length() - 1, -1, -1):
            if rest >> power & 1:
                gaps.append((1 << power, 1, sequence, 0))
                sequence += 1
        self.sequences = sequence
        run = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.run_pack, self.run_sequence, self.run_stream, self.run_used = run.T
        gap = np.array(gaps, np.int64).reshape(-1, 4)
        self.gap_size, self.gap_sequence, self.gap_offset = gap[:, 0], gap[:, 2], gap[:, 3]
        self.gap_stream = np.concatenate([[0], np.cumsum(gap[:, 0] * gap[:, 1])])

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of documents with these lengths and ranks: which document, length, sequence and offset there.

        Pieces come in the order of the documents, and those of a document in the order of its tokens.
        """
        slot = np.searchsorted(self.slot_key, length << 44 | rank, "right") - 1
        pack, nth = np.divmod(rank - self.slot_rank[slot], self.slot_each[slot])
        pack, offset = pack + self.slot_pack[slot], nth * length + self.slot_offset[slot]
        run = np.searchsorted(self.run_pack, pack, "right") - 1
        sequence = self.run_sequence[run] + pack - self.run_pack[run]
        of = np.arange(len(length))
        cut = np.flatnonzero(self.run_sequence[run] < 0)
        if not len(cut):
            return of, length, sequence, offset
        # The stream of the dissolved packs' tokens, and the gap where each piece of it goes.
        at = self.run_stream[run[cut]] + (pack[cut] - self.run_pack[run[cut]]) * self.run_used[run[cut]] + offset[cut]
        end, pieces = at + length[cut], []
        while len(cut):
            gap = np.searchsorted(self.gap_stream, at, "right") - 1
            nth, within = np.divmod(at - self.gap_stream[gap], self.gap_size[gap])
            size = np.minimum(end - at, self.gap_size[gap] - within)
            pieces.append((cut, size, self.gap_sequence[gap] + nth, self.gap_offset[gap] + within))
            at = at + size
            more = at < end
            cut, at, end = cut[more], at[more], end[more]
        whole = self.run_sequence[run] >= 0
        pieces.insert(0, (of[whole], length[whole], sequence[whole], offset[whole]))
        of, size, sequence, offset = (np.concatenate(x) for x in zip(*pieces))
        order = np.argsort(of, kind="stable")
        return of[order], size[order], sequence[order], offset[order]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Ids of every whole text and ``end_id`` behind them, with what ranks them.

    Returns doc_id, part (number of the task), ids, rest (tokens behind the last
    whole sequence), whole_before (whole sequences before the document in its part)
    and rest_before (documents with the same rest before it in its part).
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, part = word_ids(tokenizer), TaskContext.get().partitionId()
        wholes, seen = 0, np.zeros(capacity, np.int64)
        for block in blocks(batches):
            starts, ends = word_cuts(block)
            offsets, lengths = values.find(block, block.data, starts, ends)
            places = np.concatenate([[0], np.cumsum(lengths)])[block.first(starts)] + np.arange(len(block) + 1)
            flat = np.full(int(places[-1]), end_id, np.int32)
            own = np.ones(len(flat), bool)
            own[places[1:] - 1] = False
            flat[own] = values.values[spread(offsets, lengths)]
            whole, rest = np.divmod(np.diff(places), capacity)
            order = np.argsort(rest, kind="stable")
            alike = rest[order]
            before = np.empty(len(rest), np.int64)
            before[order] = np.arange(len(rest)) - np.searchsorted(alike, alike) + seen[alike]
            seen += np.bincount(rest, minlength=capacity)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.full(len(block), part, np.int32)),
                    pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(flat)),
                    pa.array(rest.astype(np.int32)),
                    pa.array(wholes + np.cumsum(whole) - whole),
                    pa.array(before),
                ],
                ["doc_id", "part", "ids", "rest", "whole_before", "rest_before"],
            )
            wholes += int(whole.sum())

    schema = "doc_id bigint, part int, ids array<int>, rest int, whole_before bigint, rest_before bigint"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens, a power of two.

    docs needs ``doc_id`` and ``text``; other columns are not read. Each row is a
    document of its own, repeated and null ids included; a null or empty text has
    the end id alone. Returns a row for each piece of a document: doc_id, start
    (the document's ids before it), length, ids and their CRC-32 as little-endian
    32-bit integers, doc_tokens, sequence_id and offset in the sequence. Sequences
    are full, but for at most one of each smaller power of two.
    """
    tokens = written(token_ids(docs, tokenizer, end_id, capacity), "packing_tokens")
    parts = tokens.groupBy("part").agg(F.sum(F.size("ids").cast("bigint") - F.col("rest")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part.
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier) / capacity, F.lit(0)).cast("bigint").alias("whole_from"))
    per_part = tokens.groupBy("rest", "part").agg(F.count("*").alias("n"))
    ranks = written(
        per_part.select("rest", "part", "n", F.coalesce(F.sum("n").over(earlier.partitionBy("rest")), F.lit(0)).alias("rest_from")),
        "packing_ranks",
    )
    # At most one row for each length below a sequence's.
    histogram = ranks.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).collect()
    packs = Packs({row.rest: row.n for row in histogram}, capacity)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            ids = column["ids"]
            to = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1].astype(np.int64)
            n, rest = np.diff(to), column["rest"].to_numpy().astype(np.int64)
            whole, tails = n // capacity, np.flatnonzero(rest)
            first = packs.sequences + column["whole_from"].to_numpy() + column["whole_before"].to_numpy()
            of, size, sequence, offset = packs.places(rest[tails], (column["rest_from"].to_numpy() + column["rest_before"].to_numpy())[tails])
            of = np.concatenate([np.repeat(np.arange(len(n)), whole), tails[of]])
            order = np.argsort(of, kind="stable")
            n_whole = int(whole.sum())
            size = np.concatenate([np.full(n_whole, capacity), size])[order]
            sequence = np.concatenate([spread(first, whole), sequence])[order]
            offset = np.concatenate([np.zeros(n_whole, np.int64), offset])[order]
            of, cuts = of[order], np.concatenate([[0], np.cumsum(size)])
            flat = ids.values.to_numpy()[to[0] : to[-1]].astype("<u4", copy=False)
            raw = memoryview(flat).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    column["doc_id"].take(pa.array(of)),
                    pa.array(cuts[:-1] - (to[:-1] - to[0])[of]),
                    pa.array(size),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(flat.view(np.int32))),
                    pa.array(sums, pa.int64()),
                    pa.array(n[of]),
                    pa.array(sequence),
                    pa.array(offset),
                ],
                [x.split()[0] for x in _PIECES.split(", ")],
            )

    placed = tokens.join(F.broadcast(parts), "part").join(ranks.drop("n"), ["rest", "part"])
    return placed.mapInArrow(place, _PIECES)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences that the pieces make: sequence_id, ids, and doc_starts (offsets where another document begins)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.offset").alias("doc_starts")
    )


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens of the 49k word vocabulary: where each piece lies, and its checksum."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return packed_pieces(docs, tokenizer_file("word_bpe_49k.json")).drop("ids")
