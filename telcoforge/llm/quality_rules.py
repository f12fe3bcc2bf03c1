"""Quality rules for documents: repetition and length, then how well a public vocabulary fits the text.

The measures of fit are characters per token, the share of tokens that stand for
single bytes, and the entropy of the tokens. Each language has its own band for
each measure, set around the median of all its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.blocks import IS_SPACE, Block, blocks, mix, spread
from telcoforge.llm.tables import written
from telcoforge.llm.vocabularies import piece_ids, piece_model, tokenizer_file, with_leading_blanks

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Words in a window that must not come twice.
WINDOW = 8
#: Tokens in a window whose entropy is measured.
ENTROPY_TOKENS = 64


def _by_doc(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def _earlier_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one stands before it, and whether one stands anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def word_measures(block: Block) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each document."""
    data, n_docs = block.data, len(block)
    solid = ~IS_SPACE[data]
    starts, ends = block.pieces(solid)
    first = block.first(starts)
    doc = np.repeat(np.arange(n_docs), np.diff(first)).astype(np.uint64)
    words = block.hashes(data, starts, ends)
    # A window belongs to its first word and ends in the same document.
    last = np.repeat(first[1:], np.diff(first))
    window = np.flatnonzero(np.arange(len(words)) + WINDOW <= last)
    keys = mix(doc[window])
    for k in range(WINDOW):
        keys = (keys + words[window + k]) * np.uint64(0x9E3779B97F4A7C15)
    repeated = window[_earlier_equal(mix(keys))[1]]
    covered = np.zeros(len(words) + 1, np.int64)
    covered[repeated] += 1
    covered[repeated + WINDOW] -= 1  # no two repeated windows begin with the same word
    lines, line_ends = block.pieces(data != 10)
    line_doc = np.searchsorted(block.offsets, lines, "right") - 1
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(ends, lines, "right")
    lines, line_ends, line_doc = lines[filled], line_ends[filled], line_doc[filled]
    again = _earlier_equal(mix(block.hashes(data, lines, line_ends) + mix(line_doc.astype(np.uint64))))[0]
    return {
        "n_words": np.diff(first),
        "word_chars": _by_doc(solid & ((data & 0xC0) != 0x80), block.offsets),
        "n_symbols": _by_doc(_IS_SYMBOL[data], block.offsets),
        "n_dup_lines": np.bincount(line_doc[again], minlength=n_docs).astype(np.int64),
        "n_repeat_words": _by_doc(np.cumsum(covered[:-1]) > 0, first),
    }


def fit_measures(plain: Block, model: str) -> dict[str, np.ndarray]:
    """n_tokens, chars_per_token, byte_share and token_entropy of each document; 0 without tokens.

    The entropy (bits) is the mean over windows of 64 tokens, so that it does not
    grow with the text; the last window ends with the text.
    """
    block, ids = with_leading_blanks(plain), piece_ids(model)
    starts, ends = piece_model(model).cuts(block)
    offsets, lengths = ids.find(block, block.data, starts, ends)
    tokens = ids.values[spread(offsets, lengths)]
    places = np.concatenate([[0], np.cumsum(lengths)])[block.first(starts)]
    n = np.diff(places)
    windows = -(-n // ENTROPY_TOKENS)
    doc = np.repeat(np.arange(len(block)), windows)
    begins = np.minimum(places[doc] + spread(np.zeros_like(windows), windows) * ENTROPY_TOKENS, np.maximum(places[doc], places[doc + 1] - ENTROPY_TOKENS))
    sizes = np.minimum(ENTROPY_TOKENS, n[doc])
    keys = np.sort(np.repeat(np.arange(len(doc)), sizes) << 32 | tokens[spread(begins, sizes)])
    at = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(at, len(keys))).astype(np.float64)
    entropy = np.log2(np.maximum(sizes, 1)) - np.bincount(keys[at] >> 32, counts * np.log2(counts), len(doc)) / np.maximum(sizes, 1)
    some = np.maximum(n, 1)
    return {
        "n_tokens": n,
        "chars_per_token": _by_doc((plain.data & 0xC0) != 0x80, plain.offsets) / some,
        "byte_share": _by_doc(piece_model(model).is_byte[tokens], places) / some,
        "token_entropy": np.bincount(doc, entropy, len(block)) / np.maximum(windows, 1),
    }


_MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)


def measure_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, lang and all measures of every whole text; a null text has 0 everywhere."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = word_measures(block) | fit_measures(block, model)
            names = ["doc_id", "lang", *found]
            columns = [block.rows.column("doc_id").cast(pa.int64()), block.rows.column("lang").cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found.values())], names)

    return docs.select("doc_id", "lang", "text").mapInArrow(measure, f"doc_id bigint, lang string, {_MEASURES}")


def language_bands(measures: DataFrame, entropy_width: float = 3.5, chars_width: float = 8.0) -> DataFrame:
    """For each language, what entropy and characters per token its documents may have.

    A band reaches so many times the distance between the quartiles from the median;
    entropy has a lower bound only. The quartiles cover every document with a token.
    """
    quartiles = measures.where("n_tokens > 0").groupBy("lang").agg(
        *[F.percentile_approx(c, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10000).alias(c) for c in ("token_entropy", "chars_per_token")]
    )

    def reach(name: str, width: float, least: float) -> Column:
        return width * F.greatest(F.col(name)[2] - F.col(name)[0], F.lit(least))

    chars = F.col("chars_per_token")[1]
    return quartiles.select(
        F.col("lang").alias("band_lang"),
        (F.col("token_entropy")[1] - reach("token_entropy", entropy_width, 0.05)).alias("least_entropy"),
        (chars - reach("chars_per_token", chars_width, 0.05)).alias("least_chars"),
        (chars + reach("chars_per_token", chars_width, 0.05)).alias("most_chars"),
    )


def judge_documents(docs: DataFrame, model: str, most_byte_share: float = 0.5) -> DataFrame:
    """doc_id, the measures, base_failed and kept for every row of docs (doc_id, lang, text).

    base_failed: fewer than 20 words, or more than 30 % of the words in repeated
    windows of 8. kept: not that, and the text fits the vocabulary as the bands of
    its language ask (rows without a language share a band). Texts with more than
    ``most_byte_share`` byte tokens are rejected in any language.
    """
    measures = written(measure_documents(docs, model), "quality_measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fits = (
        (F.col("token_entropy") >= F.col("least_entropy"))
        & F.col("chars_per_token").between(F.col("least_chars"), F.col("most_chars"))
        & (F.col("byte_share") <= most_byte_share)
    )
    bands = language_bands(measures)
    return measures.join(bands, measures["lang"].eqNullSafe(bands["band_lang"]), "left").select(
        *[c for c in measures.columns if c != "lang"], failed.alias("base_failed"), (~failed & F.coalesce(fits, F.lit(False))).alias("kept")
    )


def keep_good_documents(docs: DataFrame, model: str) -> DataFrame:
    """The rows of docs that judge_documents keeps; rows that share an id stay if one of them is kept."""
    kept = judge_documents(docs, model).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return judge_documents(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "chars_per_token", "byte_share", "token_entropy",
    )
