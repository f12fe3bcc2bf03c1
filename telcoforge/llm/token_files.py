"""Token ids of a corpus as ORC files that are read stripe by stripe.

Documents lie in ascending id order. ORC stores the ids run-length encoded and
keeps row indexes and a Bloom filter on ``doc_id``, so that a reader takes stripes
in parallel and skips those that a filter on ``doc_id`` rules out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.llm.blocks import blocks, spread
from telcoforge.llm.vocabularies import byte_level_cuts, byte_level_ids, tokenizer_file
from telcoforge.session import run_dir

_IDS = "doc_id bigint, part int, part_start bigint, ids array<int>"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Ids of every whole text and ``end_id`` behind them, in ascending doc_id order.

    docs needs ``doc_id`` and ``text``; other columns are not read. A null or empty
    text has the end id alone. Rows with the same doc_id all stay, ordered by
    text; rows without a doc_id come first. Returns doc_id, part (number of the
    range of ids), part_start (ids before the document in its part) and ids.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, before = byte_level_ids(tokenizer), TaskContext.get().partitionId(), 0
        for block in blocks(batches):
            starts, ends = byte_level_cuts(block)
            offsets, lengths = ids.find(block, block.data, starts, ends)
            first = block.first(starts)
            ids_to = np.concatenate([[0], np.cumsum(lengths)])[first]
            places = ids_to + np.arange(len(ids_to))
            flat = np.full(int(places[-1]), end_id, np.int32)
            own = np.ones(len(flat), bool)
            own[places[1:] - 1] = False
            flat[own] = ids.values[spread(offsets, lengths)]
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.full(len(block), part, np.int32)),
                    pa.array(before + places[:-1]),
                    pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(flat)),
                ],
                ["doc_id", "part", "part_start", "ids"],
            )
            before += len(flat)

    rows = docs.select("doc_id", "text")
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, _IDS)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all documents (see encode_documents) to the new folder ``path``."""
    writer = encode_documents(docs, tokenizer, end_id).write
    writer = writer.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
    writer.option("orc.row.index.stride", 1000).option("compression", "lz4").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it) and ids."""
    files = spark.read.schema(_IDS).orc(path)
    # One row for each part.
    totals = files.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids"
    )


def id_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            to = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
            raw = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            found = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(to[:-1].tolist(), to[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(to).astype(np.int64)), pa.array(found, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(sums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def write_and_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files to a new shared folder, read them back, and return their index with checksums."""
    spark = docs.sparkSession
    path = run_dir(spark, "token_files")
    write_token_files(docs, path, tokenizer)
    return id_checksums(read_token_files(spark, path))


def corpus_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents with the 50k byte-level vocabulary: where each lies, and its checksum."""
    return write_and_index(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
