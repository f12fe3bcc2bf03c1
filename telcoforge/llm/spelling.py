"""Words grouped with the spelling they are probably a variant of.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such a
change adds at most one letter and takes away at most one. So words are arranged in a trie by how
often they have each letter, one letter after another; a search for a word's neighbours walks
down all branches within a surplus of one letter and a deficit of one, and compares only the
words at the leaves it reaches. The upper branches are dealt to tasks, each of which builds and
searches the tries below its branches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoforge.llm.blocks import LOWER, blocks, spread
from telcoforge.llm.tables import written

#: The letters that the trie counts level by level, frequent ones first; all others together are its last level.
LEVELS = "etaonirshldcumwfgypbvk"
#: Most words that one task should hold below a branch.
BRANCH_WORDS = 1 << 16
#: Rows that a task searches at once.
SEARCH_ROWS = 1 << 18
#: A node with this many words or fewer isn't parted further.
LEAF_WORDS = 8
#: Counts from here on are taken as equal. Near words stay within their budget all the same.
COUNT_LIMIT = 15
#: Longer words are compared one by one.
SHORT_BYTES = 40

_LEVEL = np.full(256, len(LEVELS), np.int64)
_LEVEL[np.frombuffer(LEVELS.encode(), np.uint8)] = np.arange(len(LEVELS))


def letters(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes belong to A-Z, a-z or one of the characters U+00C0 to U+00FF."""
    inside = ((data | 32) >= 97) & ((data | 32) <= 122) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return inside


def word_counts(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """word and n: how often each run of at least ``least_letters`` letters occurs in all texts, with A-Z in lower case."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data = LOWER[block.data]
            starts, ends = block.pieces(letters(block.data))
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = points[ends] - points[starts] >= least_letters
            starts, ends = starts[long], ends[long]
            _, where, n = np.unique(block.hashes(data, starts, ends), return_index=True, return_counts=True)
            size = (ends - starts)[where]
            places = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(where), pa.py_buffer(places), pa.py_buffer(data[spread(starts[where], size)]))
            yield pa.RecordBatch.from_arrays([words, pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class LetterTrie:
    """Words by their branch and then by their letter counts, level by level."""

    def __init__(self, branch: np.ndarray, counts: np.ndarray):
        packed = np.zeros((2, len(branch)), np.uint64)
        for level in range(counts.shape[1]):
            packed[level // 16] |= counts[:, level].astype(np.uint64) << np.uint64(60 - level % 16 * 4)
        self.order = np.lexsort((packed[1], packed[0], branch))
        branch, counts = branch[self.order], counts[self.order]
        #: The first level at which each word differs from the one before it; -1 for another branch.
        changes = np.column_stack([branch[1:] != branch[:-1], counts[1:] != counts[:-1], np.ones(max(len(branch) - 1, 0), bool)])
        differs = np.concatenate([[-1], changes.argmax(axis=1) - 1])
        starts = np.flatnonzero(differs < 0)
        self.branches = branch[starts]
        #: By level, where its nodes begin and end, and for the nodes that are parted a number, under which the next level finds its children.
        self.first, self.last, self.number, self.child = [starts], [np.append(starts[1:], len(branch))], [], []
        for level in range(counts.shape[1]):
            parted = self.last[-1] - self.first[-1] > LEAF_WORDS
            self.number.append(np.where(parted, np.cumsum(parted) - 1, -1))
            parent_starts = self.first[-1]
            starts = np.flatnonzero(differs <= level)
            parent = self.number[-1][np.searchsorted(parent_starts, starts, "right") - 1]
            child = np.full((int(parted.sum()), COUNT_LIMIT + 3), -1, np.int32)
            inside = np.flatnonzero(parent >= 0)
            child[parent[inside], counts[starts[inside], level] + 1] = inside
            self.child.append(child)
            self.first.append(starts)
            self.last.append(np.append(starts[1:], len(branch)))

    def search(self, branch: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched word and a word at a leaf within the budget, as their numbers."""
        node = np.searchsorted(self.branches, branch)
        known = node < len(self.branches)
        known[known] = self.branches[node[known]] == branch[known]
        word = np.flatnonzero(known)
        node, surplus, deficit = node[word], np.zeros(len(word), bool), np.zeros(len(word), bool)
        found = []
        for level in range(counts.shape[1] + 1):
            number = self.number[level][node] if level < counts.shape[1] else np.full(len(node), -1)
            leaf = number < 0
            if leaf.any():
                first, size = self.first[level][node[leaf]], (self.last[level] - self.first[level])[node[leaf]]
                found.append((np.repeat(word[leaf], size), self.order[spread(first, size)]))
            if level == counts.shape[1] or leaf.all():
                break
            inner = ~leaf
            word, number, surplus, deficit = word[inner], number[inner], surplus[inner], deficit[inner]
            count, steps = counts[word, level] + 1, []
            for more, free in ((0, slice(None)), (1, np.flatnonzero(~surplus)), (-1, np.flatnonzero(~deficit))):
                to = self.child[level][number[free], count[free] + more]
                there = to >= 0
                steps.append((word[free][there], to[there], surplus[free][there] | (more > 0), deficit[free][there] | (more < 0)))
            word, node, surplus, deficit = (np.concatenate(x) for x in zip(*steps))
        if not found:
            return word[:0], word[:0]
        return tuple(np.concatenate(x) for x in zip(*found))


class _Words:
    """Words as bytes of one letter each."""

    def __init__(self, words: pa.Array):
        self.words = words
        self.raw = [w.encode("latin-1") for w in words.to_pylist()]
        self.length = np.fromiter(map(len, self.raw), np.int64, len(self.raw))
        data = np.frombuffer(b"".join(self.raw), np.uint8)
        of = np.repeat(np.arange(len(self.raw)), self.length)
        levels = len(LEVELS) + 1
        counts = np.bincount(of * levels + _LEVEL[data], minlength=levels * len(self.raw)).reshape(-1, levels)
        self.counts = np.minimum(counts, COUNT_LIMIT)
        short = self.length <= SHORT_BYTES
        self.letters = np.zeros((len(self.raw), SHORT_BYTES + 1), np.uint8)
        inside = short[of]
        place = np.arange(len(of)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        self.letters[of[inside], place[inside]] = data[inside]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether exactly one inserted, deleted or replaced letter turns a word into the other, for pairs of words."""
        gap = self.length[b] - self.length[a]
        a, b = np.where(gap < 0, b, a), np.where(gap < 0, a, b)  # the longer one second
        result = np.abs(gap) <= 1
        short = np.flatnonzero(result & (self.length[b] <= SHORT_BYTES))
        for i in range(0, len(short), 1 << 17):
            some = short[i : i + (1 << 17)]
            width = int(self.length[b[some]].max()) + 1
            x, y = self.letters[a[some], :width], self.letters[b[some], :width]
            other = x != y
            one = np.count_nonzero(other, axis=1) == 1
            # Behind the first difference, the longer word has the letters of the shorter one a place later.
            moved = x[:, :-1] != y[:, 1:]
            behind = moved & (np.arange(width - 1) >= other.argmax(axis=1)[:, None])
            result[some] = np.where(gap[some] == 0, one, ~behind.any(axis=1))
        for i in np.flatnonzero(result & (self.length[b] > SHORT_BYTES)).tolist():
            x, y = self.raw[a[i]], self.raw[b[i]]
            same = next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
            result[i] = x != y and x[same + (gap[i] == 0) :] == y[same + 1 :]
        return result


_NEAR = "word string, n_near bigint, near_n bigint, near string"


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of the searched words, from rows sorted by branch, each branch's own words first."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        words, n = _Words(rows["word"].combine_chunks()), rows["n"].to_numpy()
        branch = rows["branch"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        searched = rows["searched"].to_numpy()
        own, asked = np.flatnonzero(~searched), np.flatnonzero(searched)
        trie, parts = LetterTrie(branch[own], words.counts[own]), [(own[:0], own[:0])]
        for i in range(0, len(asked), 1 << 14):
            some = asked[i : i + (1 << 14)]
            a, b = trie.search(branch[some], words.counts[some])
            a, b = some[a], own[b]
            near = words.near(a, b)
            parts.append((a[near], b[near]))
        a, b = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((pc.rank(words.words, tiebreaker="dense").to_numpy()[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [words.words.take(pa.array(a[first])), pa.array(np.diff(np.append(first, len(a)))), pa.array(n[b[first]]), words.words.take(pa.array(b[first]))],
            [x.split()[0] for x in _NEAR.split(", ")],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SEARCH_ROWS:
            rows = pa.Table.from_batches(held)
            yield search(rows)
            # The last branch may go on: keep its own words. All of them are here if a searched word is.
            last = rows["branch"][-1]
            on = rows.filter(pc.and_(pc.equal(rows["branch"], last), pc.invert(rows["searched"]))).combine_chunks()
            held = on.to_batches()
    if held:
        yield search(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """For each of some distinct words that has near ones: n_near, and of those with the largest n the first (near, near_n)."""
    levels = 2
    while True:
        held = F.array(*[F.length("word") - F.length(F.translate("word", x, "")) for x in LEVELS[:levels]])
        counted = words.select("word", "n", held.alias("branch"))
        sizes = counted.groupBy("branch").agg(F.count("*").alias("n_words"))
        if levels == 12 or (sizes.agg(F.max("n_words")).first()[0] or 0) <= BRANCH_WORDS:
            break
        levels += 1
    # A branch that is too large even so is dealt to several tasks, each of which searches its part for all words.
    sizes = sizes.select("branch", F.ceil(F.col("n_words") / BRANCH_WORDS).cast("int").alias("parts"))
    steps = [(up, down) for up in range(-1, levels) for down in range(-1, levels) if up != down] + [(-1, -1)]
    changes = F.lit([[(k == up) - (k == down) for k in range(levels)] for up, down in steps])
    reached = F.transform(changes, lambda change: F.zip_with("branch", change, lambda held, more: held + more))
    own = counted.join(sizes, "branch").select(
        "word", "n", "branch", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(False).alias("searched")
    )
    asked = counted.select("word", "n", F.explode(reached).alias("branch")).join(sizes, "branch").select(
        "word", "n", "branch", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("searched")
    )
    place = F.concat_ws(",", F.col("branch").cast("array<string>"), F.col("part").cast("string"))
    rows = own.unionByName(asked).select("word", "n", place.alias("branch"), "searched").repartition("branch").sortWithinPartitions("branch", "searched")
    found = rows.mapInArrow(_search, _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms lead, for all words that have a form.

    Each step doubles the way, and n at least doubles from a word to its form, so few steps are needed.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Find for each word of all texts the more frequent word that it is a variant of.

    docs needs ``text``; other columns are not read, and each row counts, repeated ones
    too. Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at
    least ``least_letters`` letters, that occur ``least_count`` times or more. A word's
    form is its near word with the largest count (of equal ones the first in code-point
    order), if that count is ``ratio`` times its own or more; ratio must be 2 or more.
    Returns word, n, form, root (where forms lead in the end; the word itself without
    one), n_near (near words) and form_n. Null and empty texts have no words.
    """
    words = written(word_counts(docs, least_letters).where(F.col("n") >= least_count), "spelling_words")
    near = words.join(near_words(words), "word", "left")
    better = F.col("near_n") >= ratio * F.col("n")
    forms = written(
        near.select(
            "word", "n", F.when(better, F.col("near")).alias("form"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("near_n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"
    )
