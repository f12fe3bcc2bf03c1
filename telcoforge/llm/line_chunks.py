"""Passages that documents repeat: two or more lines in a row, or one line of over 50 words.

Every line is a chunk, so an insertion moves no other chunk's limits. Each two neighbouring lines
and each long line are looked up in all documents. Of equal ones, the occurrence in the document
with the smallest id stays, and the others go once their bytes prove equal; those that overlap
are one passage. So a passage is found from its first to its last line, however short it is, and
each line that goes still stands where it came first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoforge.llm.blocks import IS_SPACE, Block, blocks
from telcoforge.llm.tables import written

#: A line of more words is a passage by itself.
LONG_LINE_WORDS = 50


def line_chunks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each two neighbouring lines and each long line: start and end byte, hash, first line and number of lines. Blank lines don't count."""
    starts, ends = block.pieces(block.data != 10)
    words = block.pieces(~IS_SPACE[block.data])[0]
    n_words = np.searchsorted(words, ends) - np.searchsorted(words, starts)
    starts, ends, n_words = (x[n_words > 0] for x in (starts, ends, n_words))
    first = block.first(starts)
    line = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    two, long = np.flatnonzero(line[1:] > 0), np.flatnonzero(n_words > LONG_LINE_WORDS)
    at, to = np.concatenate([two, long]), np.concatenate([two + 1, long])
    return starts[at], ends[to], block.hashes(block.data, starts[at], ends[to]), line[at], to - at + 1


_CHUNKS = "doc_id bigint, text_key bigint, chunk bigint, begin int, end int, line int, lines int"


def _chunks(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            starts, ends, keys, line, lines = line_chunks(block)
            doc = np.searchsorted(block.offsets, starts, "right") - 1
            own = block.rows.take(pa.array(doc))
            places = [pa.array((x - block.offsets[doc]).astype(np.int32)) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("text_key"), pa.array(keys.view(np.int64)), *places, pa.array(line.astype(np.int32)), pa.array(lines.astype(np.int32))],
                [x.split()[0] for x in _CHUNKS.split(", ")],
            )

    return docs.mapInArrow(cut, _CHUNKS)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """The passages to remove from docs (doc_id, text): doc_id, text_key, begin, end (bytes) and lines.

    text_key tells rows apart that share an id; rows with the same id and text are
    one document, whose first occurrence of a chunk stays in all of them. Null
    and empty texts have no chunks.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")
    chunks = written(_chunks(rows), "line_chunks")
    again = chunks.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk")
    wanted = chunks.join(again, "chunk").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("chunk", "begin", "end", "line", "lines")).alias("chunks"))
    wanted = wanted.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "chunks")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    raw = F.encode("text", "utf-8")
    found = rows.join(wanted, same).select("doc_id", "text_key", raw.alias("raw"), F.explode("chunks").alias("c"))
    found = found.select("doc_id", "text_key", "c.*", F.substring("raw", F.col("c.begin") + 1, F.col("c.end") - F.col("c.begin")).alias("raw")).distinct()
    found = written(found, "chunk_bytes")
    place = F.struct("doc_id", "text_key", "begin")
    firsts = found.groupBy("chunk", "raw").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = found.join(firsts, ["chunk", "raw"]).where(~place.eqNullSafe(F.col("first"))).drop("chunk", "raw", "first")
    # Chunks that share a line are one passage.
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("begin", "end")
    apart = F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("begin"), F.lit(True))
    passages = gone.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    passages = passages.groupBy("doc_id", "text_key", "passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), (F.max(F.col("line") + F.col("lines")) - F.min("line")).alias("lines")
    )
    return passages.drop("passage")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """docs with its columns, without repeated passages in ``text``; the line feeds around them stay."""
    gone = repeated_chunks(docs).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("gone"))
    gone = gone.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "gone")
    same = docs["doc_id"].eqNullSafe(F.col("own_id")) & (F.xxhash64(docs["text"]) == F.col("own_key"))
    raw = F.encode("text", "utf-8")
    kept = F.aggregate(
        "gone", F.struct(F.lit(0).alias("at"), F.expr("cast('' as binary)").alias("out")),
        lambda a, g: F.struct(g["end"].alias("at"), F.concat(a["out"], F.substring(raw, a["at"] + 1, g["begin"] - a["at"])).alias("out")),
        lambda a: F.decode(F.concat(a["out"], F.substring(raw, a["at"] + 1, F.length(raw))), "utf-8"),
    )
    return docs.join(gone, same, "left").withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repeated passage to remove from the documents: where it stands, in bytes, and its lines."""
    return repeated_chunks(spark.read.parquet(f"{base_dir}/documents.parquet")).select("doc_id", "begin", "end", "lines")
