"""The operations on language-model text against plain versions on small rows, odd rows among them."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcoforge.llm import (
    decontamination,
    licenses,
    line_chunks,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    token_counts,
    token_files,
)

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "The quick brown fox jumps over the lazy dog while nine old owls watch from a dead tree "
# Made-up rows: nulls, blanks, copies, white space of many kinds, a long word, and an id that comes twice.
TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", "  lead and trail  ", "tab\tand\r\nlines\n\nend", "naïve café  — 日本語 🙂 a  b", "<|endoftext|> <s> don't I'll 12,000.5!!",
    "x" * 3000, SENTENCE * 3, SENTENCE * 3, SENTENCE * 2 + "and something else entirely new here", (SENTENCE + "\n") * 6, "a b c d e " * 30, "▁under▁ ▁ score",
]
ROWS = [(i, t, "en" if i % 3 else None, f"src{i % 4}") for i, t in enumerate(TEXTS)] + [(3, "an id that comes twice", "de", None)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns, one of them named as a result column is.
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    return rows.withColumn("n_words", F.lit(7)).withColumn("component", F.lit("x")).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_token_files_hold_the_library_s_ids(docs, none):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(BYTES).encode
    start, want = 0, []
    for i, text in sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0], r[1] is not None, r[1])):
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.write_and_index(docs, BYTES).collect())) == sorted(want)
    assert token_files.write_and_index(none, BYTES).count() == 0


def test_every_prefix_has_the_library_s_token_count(docs):
    import sentencepiece

    encode = sentencepiece.SentencePieceProcessor(model_file=PIECES).encode
    short = docs.where("text is null or length(text) < 400")
    found = token_counts.prefix_token_counts(short, PIECES, budget=6).withColumn("again", token_counts.longest_prefix(F.col("steps"), F.lit(6))).collect()
    by_text = {(i, len((t or "").encode())): t or "" for i, t, *_ in ROWS}
    for row in found:
        text = by_text[row.doc_id, row.n_bytes]
        want = [len(encode(text[:k])) for k in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(row.steps, np.int8)).tolist() == want
        assert row.fit_chars == row.again == max((k for k, n in enumerate(want, 1) if n <= 6), default=0)


def test_quality_measures_and_bands(docs, none):
    for row in quality_rules.judge_documents(docs, PIECES).where("doc_id <> 3").collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.keep_good_documents(none, PIECES).count() == 0


def test_benchmark_windows_are_found_and_cut(spark, docs, none):
    items = spark.createDataFrame([(1, SENTENCE), (2, "two, WORDS"), (3, None), (4, "?"), (5, "no such passage in any of the texts above at all")], "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.leaked_passages(docs, items).where("doc_id <> 3").collect()}
    assert found[5]["items"] == ["2"] and found[5].n_hit == 2
    assert found[11].n_hit == found[11].n_words == 54 and found[11]["items"] == ["1"]
    assert found[0].n_words == found[4].n_hit == 0
    cut = decontamination.cut_leaks(docs, items)
    assert cut.columns == docs.columns and cut.count() == len(ROWS)
    assert decontamination.leaked_passages(cut, items).where("n_hit > 0").count() == 0
    assert decontamination.leaked_passages(docs, items.where("false")).where("n_hit > 0").count() == 0
    assert decontamination.leaked_passages(none, items).count() == 0


def test_a_large_benchmark_is_searched_in_parts(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(SENTENCE.split()[i : i + 10])) for i in range(8)], "item_id int, text string")
    whole = sorted(decontamination.leaked_passages(docs, items).select("doc_id", "n_words", "n_hit", F.array_sort("items")).collect(), key=str)
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 60)
    assert sorted(decontamination.leaked_passages(docs, items).select("doc_id", "n_words", "n_hit", F.array_sort("items")).collect(), key=str) == whole


def test_near_duplicates_link_through_others(spark, docs, none):
    words = [f"w{i}" for i in range(200)]
    # A chain: neighbours are alike, its ends are not.
    chain = [(100 + k, " ".join(words[8 * k : 8 * k + 100])) for k in range(6)]
    more = spark.createDataFrame([*chain, (200, TEXTS[11].upper())], "doc_id bigint, text string")
    found = {r.doc_id: r for r in near_duplicates.duplicate_components(docs.select("doc_id", "text").where("doc_id <> 3").union(more)).collect()}
    assert {found[100 + k].component_id for k in range(6)} == {100}
    assert found[11].component_id == found[12].component_id == found[200].component_id == 11
    assert found[0].kept and found[1].kept and found[2].n_shingles == 0
    assert found[4].n_shingles == found[5].n_shingles == 1
    assert near_duplicates.drop_near_duplicates(none).count() == 0


# Made-up personal data.
PERSONAL = "Call 212-555-0147 or +1 (212) 555-0147, mail a.b@example.com; card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.25. Dear Mr. John Smith, phone: 415-555-2671."


def test_personal_data_spans(spark, docs, none):
    found = personal_data.personal_data(spark.createDataFrame([(1, PERSONAL), (2, None), (3, "nothing here")], "doc_id bigint, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    values = {k: [PERSONAL[s.begin : s.end] for s in rows[1][k]] for k in personal_data.PATTERNS}
    assert values == {"email": ["a.b@example.com"], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (212) 555-0147"]}
    assert all(PERSONAL[s.begin : s.end] == s.value for s in rows[1].others)
    assert not any(rows[i][k] for i in (2, 3) for k in (*personal_data.PATTERNS, "others"))
    assert personal_data.personal_data(none).count() == 0


def test_labelers_that_agree_are_trusted():
    votes = [((1, 1, 0, 0), 50), ((1, 0, 1, 0), 50), ((-1, 0, 0, -1), 80), ((-1, 1, 0, -1), 5)]
    share, right = personal_data.fit_reliabilities(votes)
    assert 0.45 < share < 0.65 and right[0] > 0.9
    assert personal_data.probability((1, 1, 1, 0), share, right) > 0.95 > 0.5 > personal_data.probability((-1, 0, 0, -1), share, right)


def test_mixture_shares_out_shortages_among_siblings_first(spark, none):
    leaves = spark.createDataFrame([("a", "x", "1", 10, 1), ("a", "x", "2", 1000, 1), ("a", "y", "1", 1000, 1), ("b", "x", "1", 1000, 1)], "domain string, language string, origin string, tokens bigint, n bigint")
    found = {tuple(r)[:3]: r.budget for r in mixing.leaf_budgets(leaves, F.lit(400), 1, {}).collect()}
    assert found == {("a", "x", "1"): 10, ("a", "x", "2"): 90, ("a", "y", "1"): 100, ("b", "x", "1"): 200}
    assert mixing.standard_mixture(none).count() == 0


def test_mixture_repeats_and_cuts_epochs(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("w w w w w").alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") < 100, "s").otherwise("t").alias("source"))
    found = mixing.mixture(rows, F.lit("d"), {}, budget_share=0.625, epochs=4).groupBy("origin").agg(F.sum(F.col("copies") * F.col("tokens")).alias("n"), F.max("copies").alias("most")).collect()
    assert {r.origin: (r.n, r.most) for r in found} == {"s": (625, 2), "t": (625, 1)}


def test_licence_notices_with_small_changes(spark):
    texts = ["Intro text. released under the MIT license! More.", "Licensed under the Apache License, Version 2.0.", "This licence text names no notice at all, under the sun", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.license_notices(rows).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: []}


def test_repeated_chunks_leave_one_occurrence(spark, none):
    passage = "\n".join(f"line {hashlib.md5(bytes([i])).hexdigest()}" for i in range(40))
    rows = spark.createDataFrame([(1, passage), (2, f"own start\n{passage}\nown end"), (3, None), (4, "one line")], "doc_id bigint, text string")
    found = dict(line_chunks.without_repeated_chunks(rows).collect())
    assert found[1] == passage and found[3] is None and found[4] == "one line"
    assert found[2].startswith("own start") and found[2].endswith("own end") and len(found[2]) < len(passage) / 3
    assert line_chunks.repeated_chunks(none).count() == 0


def test_short_repeated_passages_go_from_first_to_last_line(spark):
    def lines(name, n):
        return [f"{name} {hashlib.md5(f'{name}{i}'.encode()).hexdigest()}" for i in range(n)]

    shared = {n: "\n".join(lines(f"shared{n}", n)) for n in range(2, 7)} | {1: " ".join(f"w{i}" for i in range(51))}
    rows, want = [], {}
    for n, passage in shared.items():
        for doc in (10 * n, 10 * n + 1):
            before, after = "\n".join(lines(f"before{doc}", 3)), "\n".join(lines(f"after{doc}", 3))
            rows.append((doc, f"{before}\n{passage}\n{after}"))
            want[doc] = rows[-1][1] if doc % 10 == 0 else f"{before}\n\n{after}"
    rows += [(100, "a short line\nits own"), (101, "a short line\nanother")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert dict(line_chunks.without_repeated_chunks(docs).collect()) == want | dict(rows[-2:])
    assert sorted((r.doc_id, r.lines) for r in line_chunks.repeated_chunks(docs).collect()) == [(10 * n + 1, n) for n in range(1, 7)]


def test_every_common_notice_is_found_by_its_own_name(spark):
    notices = [
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."), ("All rights reserved", "All rights reserved."),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        *((name.split("#")[0], text) for name, text in licenses.TEMPLATES.items()),
    ]
    # Every number of words before the notice, so that it begins at odd and even words.
    rows = [(4 * i + k, f"{SENTENCE * 2}{'word ' * k}\n{text}\n{SENTENCE}") for i, (_, text) in enumerate(notices) for k in range(4)]
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: [notices[i // 4][0]] for i, _ in rows}


def test_short_texts_with_one_more_word_are_near_duplicates(spark):
    # Three and four shingles: exactly 75 % alike.
    texts = [" ".join(f"w{i}x{k}" for k in range(7)) for i in range(300)]
    rows = [row for i, text in enumerate(texts) for row in ((2 * i, text), (2 * i + 1, f"{text} more{i}"))]
    found = near_duplicates.duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in rows}


def test_a_long_document_costs_its_source_no_tokens(spark):
    rows = [(i, " w" * (1000 if i % 10 == 0 else 7), "en", f"s{i % 10 // 5}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    for seed in range(3):
        found = mixing.mixture(docs, F.lit("d"), {}, budget_share=0.3, seed=seed).groupBy("origin").agg(F.sum(F.col("copies") * F.col("tokens") + F.col("part_tokens")).alias("n")).collect()
        assert {r.origin: r.n for r in found} == {"s0": 3189 - 1400, "s1": 1400}
    mixed = mixing.mixed_documents(docs)
    used = mixing.standard_mixture(docs).agg(F.sum(F.col("copies") * F.col("tokens") + F.col("part_tokens"))).first()[0]
    assert mixed.columns == docs.columns and mixed.agg(F.sum(mixing.count_words(F.col("text")))).first()[0] == used
    cut = spark.createDataFrame([("  a b\n\nc  d ",)], "t string").select(*[mixing.first_words(F.col("t"), F.lit(n)) for n in (1, 3, 4)]).first()
    assert tuple(cut) == ("  a", "  a b\n\nc", "  a b\n\nc  d")


def test_near_duplicates_equal_brute_force_where_copies_lie_around_the_limit(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(90)]
    texts = [base]
    for i in range(260):
        # Most copies start from the base and some from an earlier copy; 2 to 7 changed words lie on both sides of 75 %.
        words = list(texts[0] if i % 4 else texts[random.integers(len(texts))])
        for at in random.choice(len(words), random.integers(2, 8), replace=False):
            words[at] = f"v{random.integers(400)}"
        texts.append(words)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 20 < len(set(root)) < 200
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = near_duplicates.duplicate_components(rows.repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    # All sets around the base: what the base doesn't join must come from the differences from it.
    alike = [[100 * len(x & y) >= 75 * len(x | y) for y in sets] for x in sets]
    label = [0 if alike[0][i] else i for i in range(len(sets))]
    around = spark.createDataFrame([(i, 0) for i in range(1, len(sets))], "a bigint, b bigint")
    labels = spark.createDataFrame([(i, 0) for i in range(len(sets)) if label[i] == 0], "node bigint, component bigint")
    pairs = {tuple(sorted(p)) for p in near_duplicates.pairs_around_hubs(rows, around, labels).collect()}
    want = {(a, b) for b in range(1, len(sets)) for a in range(1, b) if alike[a][b] and label[a] != label[b]}
    assert len(want) > 10 and want <= pairs and len(pairs) < 3 * len(want)
