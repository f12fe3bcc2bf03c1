"""Token counts of every prefix of a text, so that limits and budgets need no second encoding.

A text's encoding is a chain of tokens in which each pair of neighbours stands as if
encoded alone, and every prefix has one such chain. So the count of a prefix is one more
than that of the prefix before its last token. The counts are found once for each distinct
piece of text and added up along the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.blocks import PieceValues, blocks, once_per_process, spread
from telcoforge.llm.vocabularies import piece_model, tokenizer_file, with_leading_blanks

#: Tokens that a model reads at once.
TOKEN_LIMIT = 4096


class _Prefixes:
    """Token counts of all prefixes of pieces of text, by their last tokens."""

    def __init__(self, path: str):
        model = piece_model(path)
        self.words, self.library = model.words, model.library
        #: Characters of the longest word with these last two characters.
        self.longest: dict[str, int] = {}
        for word in self.words:
            self.longest[word[-2:]] = max(len(word), self.longest.get(word[-2:], 1))
        self.stands: dict[tuple[str, str], bool] = {}

    def _pair_stands(self, left: str, right: str) -> bool:
        """Whether the library encodes the two tokens, written together, as these two."""
        if len(self.stands) > 1_000_000:
            self.stands.clear()
        known = self.library.encode(left + right, out_type=str) == ([left, right] if left else [right])
        self.stands[left, right] = known
        return known

    def counts(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, the counts of its prefixes by length in characters."""
        found: list[list[int]] = [[]] * len(pieces)
        before, last, count = "", [""], [0]  # of the previous piece in sorted order, by prefix length
        words, longest, stands = self.words, self.longest.get, self.stands
        for k in sorted(range(len(pieces)), key=pieces.__getitem__):
            text = pieces[k].replace(" ", "▁")
            same, most = 0, min(len(text), len(before))
            while same < most and text[same] == before[same]:
                same += 1
            del last[same + 1 :], count[same + 1 :]
            for end in range(same + 1, len(text) + 1):
                # Only one last token stands; most often it is the one before, grown or left as it is.
                grown = end - 1 - len(last[-1])
                places = range(end - 1, end - 1 - longest(text[end - 2 : end], 1) if end > 1 else -1, -1)
                for begin in (grown, *places) if grown < end - 1 else places:
                    token = text[begin:end]
                    if begin >= 0 and token in words:
                        key = last[begin], token
                        if stands[key] if key in stands else self._pair_stands(*key):
                            last.append(token)
                            count.append(count[begin] + 1)
                            break
                else:  # no word of the vocabulary: the character's bytes, which join with nothing
                    last.append("")
                    count.append(count[end - 1] + len(text[end - 1].encode()))
            found[k] = count[1:]
            before = text
        lengths = np.array([len(x) for x in found], np.int64)
        return np.array([x for one in found for x in one], np.int32), lengths


def prefix_token_counts(docs: DataFrame, model: str, budget: int = TOKEN_LIMIT, steps: bool = True) -> DataFrame:
    """Count the tokens of every prefix of every whole text with a SentencePiece BPE model.

    docs needs ``doc_id`` and ``text``; other columns are not read. One row comes
    back for each row, repeated ids included: doc_id, n_bytes (UTF-8), n_chars,
    n_tokens, fit_chars (characters of the longest prefix with at most ``budget``
    tokens) and, with ``steps``, the table of all prefixes: a byte for each character,
    the signed change of the count, for ``tokens_of_prefix`` and ``longest_prefix``.
    A null or empty text has 0 everywhere and an empty table.
    """
    schema = "doc_id bigint, n_bytes bigint, n_chars bigint, n_tokens bigint, fit_chars bigint" + ", steps binary" * steps

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = once_per_process(f"prefixes of {model}", lambda: PieceValues(_Prefixes(model).counts, 1_500_000))
        for plain in blocks(batches):
            block = with_leading_blanks(plain)
            starts, ends = piece_model(model).cuts(block)
            offsets, lengths = table.find(block, block.data, starts, ends)
            totals = table.values[offsets + lengths - 1].astype(np.int64)
            before = np.cumsum(totals) - totals
            first, to = block.first(starts), np.concatenate([[0], np.cumsum(lengths)])
            chars_to = to[first]
            from_doc = np.concatenate([before, [totals.sum()]])[first]
            # The count of each prefix of each text, the leading blank among them.
            counts = table.values[spread(offsets, lengths)] + np.repeat(before, lengths)
            filled = np.diff(chars_to) > 0
            counts -= np.repeat(from_doc[:-1], np.diff(chars_to))
            fits = np.concatenate([[0], np.flatnonzero(counts <= budget) + 1])
            last_fit = fits[np.searchsorted(fits, chars_to[1:], "right") - 1]
            n_chars = np.diff(chars_to) - filled
            columns = [
                block.rows.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(plain.offsets)),
                pa.array(n_chars),
                pa.array(np.diff(from_doc)),
                pa.array(np.clip(last_fit - chars_to[:-1] - filled, 0, n_chars)),
            ]
            if steps:
                change = np.diff(counts, prepend=0)
                begins = chars_to[:-1][filled]
                own = np.ones(len(counts), bool)
                own[begins] = False
                change[begins + 1] = counts[begins + 1]
                places = np.concatenate([[0], np.cumsum(n_chars)]).astype(np.int32)
                columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(places), pa.py_buffer(change[own].astype(np.int8))]))
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def tokens_of_prefix(steps: Column, n_chars: Column) -> Column:
    """Tokens of a text's first ``n_chars`` characters, from its table."""

    @F.pandas_udf("bigint")
    def look_up(tables: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(t, np.int8)[: max(0, int(n))].sum(dtype=np.int64)) for t, n in zip(tables, chars)])

    return look_up(steps, n_chars)


def longest_prefix(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from the text's table."""

    @F.pandas_udf("bigint")
    def look_up(tables: pd.Series, budgets: pd.Series) -> pd.Series:
        counts = (np.cumsum(np.frombuffer(t, np.int8), dtype=np.int64) for t in tables)
        return pd.Series([int(max(np.flatnonzero(c <= b) + 1, default=0)) for c, b in zip(counts, budgets)])

    return look_up(steps, budget)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds 4,096 tokens, and how many characters fit."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    counts = prefix_token_counts(docs, tokenizer_file("piece_bpe_32k.model"), steps=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")
