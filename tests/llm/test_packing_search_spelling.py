"""Packing, ranked search and spelling variants against plain versions on small rows, odd rows among them."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcoforge.llm import lexical_search, packing, spelling

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SENTENCE = "The quick brown fox jumps over the lazy dog while nine old owls watch from a dead tree. "
# Made-up rows: nulls, blanks, copies, signs, a very long text, a very long word, and ids that come twice or are missing.
TEXTS = [
    None, "", " \n ", "one", "Two words", "naïve CAFÉ — 日本語 🙂 a1b2", "<|endoftext|> don't I'LL x.y,z!?", "x" * 3000,
    SENTENCE, SENTENCE, SENTENCE * 3, SENTENCE * 400, "fox " * 700, "Dog fox; dog-fox", "tree", "tree", "tree",
]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "a fox with an id that comes twice"), (None, "tree")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns named as results are.
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    return rows.withColumns({c: F.lit("x") for c in ("part", "rest", "score", "word", "n", "item_id")}).repartition(3)


@pytest.mark.parametrize("lengths", [[], [1], [7, 7, 7, 1], [15] * 5, [9] * 40 + [1] * 3, [random.Random(5).randint(1, 15) for _ in range(3000)]])
def test_histogram_packing_fills_every_sequence(lengths):
    counts = Counter(lengths)
    packs = packing.Packs(dict(counts), 16)
    seen, ranks = Counter(), []
    for x in lengths:
        ranks.append(seen[x])
        seen[x] += 1
    of, size, sequence, offset = packs.places(np.array(lengths, np.int64), np.array(ranks, np.int64))
    assert np.bincount(of, size, len(lengths)).tolist() == lengths
    taken = sorted((s, o + k) for s, o, n in zip(sequence.tolist(), offset.tolist(), size.tolist()) for k in range(n))
    filled = Counter(s for s, _ in taken)
    assert taken == [(s, k) for s in range(packs.sequences) for k in range(filled[s])]
    below = [n for n in filled.values() if n < 16]
    assert len(set(below)) == len(below) and all(n & (n - 1) == 0 for n in below)


def test_pieces_hold_the_library_s_ids_once(docs):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(WORDS).encode
    want = Counter((i, tuple([*encode(t or "", add_special_tokens=False).ids, 2])) for i, t in ROWS)
    pieces = packing.packed_pieces(docs, WORDS, capacity=64)
    rows = pieces.collect()
    for row in rows:
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *row.ids))
        assert any(i == row.doc_id and len(ids) == row.doc_tokens and list(ids[row.start : row.start + row.length]) == row.ids for i, ids in want)
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    sequences = packing.packed_sequences(pieces).collect()
    for one in sequences:
        here = sorted((r.offset, r.ids) for r in rows if r.sequence_id == one.sequence_id)
        assert one.ids == [x for _, ids in here for x in ids] and one.doc_starts == [o for o, _ in here]
    short = [len(s.ids) for s in sequences if len(s.ids) != 64]
    assert len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)
    assert packing.packed_pieces(docs.where("false"), WORDS).count() == 0


def _plain_ranking(docs, items, k):
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    filled, total = sum(1 for _, c in found if c), sum(sum(c.values()) for _, c in found)
    holding, out = Counter(t for _, c in found for t in c), []
    for item, text in items:
        terms, scores = TERM.findall((text or "").translate(LOWER)), []
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) for t in terms}
        for i, c in found:
            m = 25 + 75 * sum(c.values()) * filled // total if c else 25
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranking_is_exact_with_ties_and_several_passes(spark, docs, monkeypatch):
    items = [(1, "Fox, dog"), (2, "TREE tree nothing"), (3, None), (4, "unseen"), (5, SENTENCE), (6, "日本語 café 🙂"), (None, "one words")]
    table = spark.createDataFrame(items + items[:2], "item_id bigint, text string").withColumn("doc_id", F.lit("x"))
    want = _plain_ranking(ROWS, items, 4)
    assert Counter(map(tuple, lexical_search.ranked_documents(docs, table, 4).collect())) == Counter(want)
    # Small tiles and passes give the same.
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 6)
    monkeypatch.setattr(lexical_search, "TILE_IMPACTS", 20)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    assert Counter(map(tuple, lexical_search.ranked_documents(docs, table, 4).collect())) == Counter(want)
    assert lexical_search.ranked_documents(docs.where("false"), table).count() == 0
    assert lexical_search.ranked_documents(docs, table.where("false")).count() == 0


def test_weight_tiles_keep_products_exact():
    item, term = np.array([0, 0, 1, 300]), np.array([0, 2, 2, 1])
    weight = np.array([2**36, 5, 2**33, 7])
    total = np.zeros((301, 3), object)
    for first, columns, weights in lexical_search.weight_tiles(item, term, weight):
        assert (weights.sum(axis=1) * lexical_search.IMPACT_BOUND < 2**53).all()
        for i, j in zip(*np.nonzero(weights)):
            total[first + i, columns[j]] += int(weights[i, j])
    assert {(i, j): total[i, j] for i, j in zip(*np.nonzero(total))} == {(0, 0): 2**36, (0, 2): 5, (1, 2): 2**33, (300, 1): 7}


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def _plain_variants(texts, least_letters, least_count):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_letters and k >= least_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n[w], form[w], root(w), len(near[w]), n.get(form[w])) for w in n}


def test_spelling_variants_equal_a_plain_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    words = {"".join(rng.choice("abéÜ") for _ in range(rng.randint(4, 6))) for _ in range(400)}
    long = "Ab" * 60
    texts = [" ".join([w] * rng.choice([1, 2, 3, 8, 20])) for w in words] + [f"{long} {long[:-1]} {long}, {long}x-{long[1:]}", None, "", "no", "12"]
    rows = spark.createDataFrame([(t, 1) for t in texts + texts[:3]], "text string, n int").withColumn("word", F.lit("x")).repartition(3)
    want = _plain_variants(texts + texts[:3], 4, 1)
    assert sum(1 for row in want if row[2]) > 50
    assert set(map(tuple, spelling.spelling_variants(rows, 4, 1).collect())) == want
    # The same when branches are small and dealt to many tasks.
    monkeypatch.setattr(spelling, "BRANCH_WORDS", 2)
    assert set(map(tuple, spelling.spelling_variants(rows, 4, 1).collect())) == want
    assert spelling.spelling_variants(rows.where("false")).count() == 0


def test_a_search_in_several_batches_finds_the_same(spark, monkeypatch):
    import pyarrow as pa

    words = [a + b + c for a in "abcde" for b in "abcde" for c in "abcde"]
    rows = [(w, i + 1, "b", False) for i, w in enumerate(words)] + [(w, 1, "b", True) for w in words]
    table = pa.table(dict(zip(("word", "n", "branch", "searched"), map(list, zip(*rows)))))
    whole = pa.concat_tables(pa.Table.from_batches([x]) for x in spelling._search(iter(table.to_batches()))).sort_by("word")
    monkeypatch.setattr(spelling, "SEARCH_ROWS", 40)
    found = pa.Table.from_batches(list(spelling._search(iter(table.to_batches(max_chunksize=30)))))
    assert found.sort_by("word").to_pylist() == whole.to_pylist() and len(found) == len(words)
    assert set(whole["n_near"].to_pylist()) == {12}
