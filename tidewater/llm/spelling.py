"""Spelling variants: rare words one letter away from a much more frequent one."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored

WORD = r"([A-Za-zÀ-ÿ]++)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word's frequency vector counts its letters by these groups, and all other characters together.
LETTER_GROUPS = ("e", "n", "i", "t", "a", "r", "s", "h", "o", "d", "l", "u", "cmé", "gbw", "fpv")
# Words of one subtree, which a task holds at once, and words at a leaf.
SUBTREE_WORDS = 20_000
LEAF_WORDS = 32


def words_in_texts(docs: DataFrame) -> DataFrame:
    """Every word of every text with its ``doc_id``: letters of Western European languages, A to Z in lower case.

    NULL and empty texts have none.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD))).alias("word"))
    lower = F.translate("word", CAPITALS, CAPITALS.lower())
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def frequent_words(words: DataFrame, length: int, times: int) -> DataFrame:
    """Each distinct ``word`` of at least ``length`` letters that occurs at least ``times`` times, with its count ``n``."""
    return words.filter(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= times)


def letter_counts(words: list[str]) -> np.ndarray:
    """The frequency vector of each word, one row each."""
    groups = np.full(0x250, len(LETTER_GROUPS))
    for at, letters in enumerate(LETTER_GROUPS):
        groups[[ord(letter) for letter in letters]] = at
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    width = len(LETTER_GROUPS) + 1
    rows = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    cells = rows * width + groups[np.minimum(letters, 0x24F)]
    return np.bincount(cells, minlength=len(words) * width).reshape(-1, width)


def half_codes(words: list[str]) -> np.ndarray:
    """Hashes of the first and last half of each word, and of the halves it has with one letter less."""
    halves = [(len(word) // 2, (len(word) - 1) // 2) for word in words]
    return np.array([
        (hash(word[:a]), hash(word[len(word) - a:]), hash(word[:b]), hash(word[len(word) - b:]))
        for word, (a, b) in zip(words, halves)], np.int64).reshape(-1, 4)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


class FrequencyTrie:
    """Words arranged by their letter counts, one group of letters after the other.

    The words are sorted by their frequency vectors, so a node, the words that agree in the first counts,
    is a run of them.
    """

    def __init__(self, words: list[str]) -> None:
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts = counts[order]
        self.words = [words[i] for i in order]
        self.lengths = self.counts.sum(axis=1)
        self.halves = half_codes(self.words)
        self.order = order

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of the given words and one of the trie's that are one edit apart, by position."""
        found = [(v, t) for visitors, leaf in self._leaf_pairs(words) for v, t in zip(visitors.tolist(), leaf.tolist())
                 if one_edit_apart(words[v], self.words[t])]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pairs[:, 0], self.order[pairs[:, 1]]

    def _leaf_pairs(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search depth first. One edit adds at most one letter to one group and takes one from another,
        so each word may meet one count too high and one too low on its way."""
        counts, halves = letter_counts(words), half_codes(words)
        lengths, unspent = counts.sum(axis=1), np.ones(len(words), bool)
        nodes = [(0, len(self.words), 0, np.arange(len(words)), unspent, unspent)]
        while nodes:
            first, last, level, visitors, surplus, deficit = nodes.pop()
            if last - first <= LEAF_WORDS or level == counts.shape[1]:
                for start in range(first, last, LEAF_WORDS):
                    yield self._with_a_common_half(slice(start, min(start + LEAF_WORDS, last)), visitors, lengths, halves)
                continue
            column, wanted = self.counts[first:last, level], counts[visitors, level]
            for low, high in pairwise([0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), last - first]):
                over = column[low] - wanted
                fits = np.flatnonzero((over == 0) | ((over == 1) & surplus) | ((over == -1) & deficit))
                if len(fits):
                    nodes.append((first + low, first + high, level + 1, visitors[fits],
                                  surplus[fits] & (over[fits] != 1), deficit[fits] & (over[fits] != -1)))

    def _with_a_common_half(
        self, leaf: slice, visitors: np.ndarray, lengths: np.ndarray, halves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs worth comparing letter by letter: an edit leaves the first or the last half of a word as it was."""
        longer = lengths[visitors][:, None] - self.lengths[leaf]
        theirs, ours = halves[visitors][:, None, :], self.halves[leaf]
        alike = (longer == 0) & (theirs[..., :2] == ours[:, :2]).any(axis=-1)
        alike |= (longer == 1) & (theirs[..., 2:] == ours[:, :2]).any(axis=-1)
        alike |= (longer == -1) & (theirs[..., :2] == ours[:, 2:]).any(axis=-1)
        at, inside = np.nonzero(alike)
        return visitors[at], inside + leaf.start


def search_subtree(rows: pa.Table) -> pa.Table:
    """For each visiting word, how many words of the subtree are near it and which is the most frequent."""
    visits = np.array(rows.column("visits"))
    words, n = rows.column("word").to_pylist(), np.array(rows.column("n"))
    residents, visitors = np.flatnonzero(~visits), np.flatnonzero(visits)
    residents = np.array(sorted(residents.tolist(), key=lambda i: (-n[i], words[i])), np.int64)
    trie = FrequencyTrie([words[i] for i in residents])
    found, near, best = [], [], []
    for start in range(0, len(visitors), SUBTREE_WORDS):
        here = visitors[start:start + SUBTREE_WORDS]
        who, whom = trie.near([words[i] for i in here])
        first = np.full(len(here), len(residents))
        np.minimum.at(first, who, whom)
        some = np.flatnonzero(first < len(residents))
        found += [words[i] for i in here[some]]
        near.append(np.bincount(who, minlength=len(here))[some])
        best += residents[first[some]].tolist()
    return pa.table({
        "word": pa.array(found, pa.string()), "n_near": pa.array(np.concatenate([*near, []]).astype(np.int64)),
        "form": pa.array([words[i] for i in best], pa.string()), "form_n": pa.array(n[best] if best else [], pa.int64())})


def group_counts(depth: int) -> list[Column]:
    """The first ``depth`` counts of a word's frequency vector, then all its other letters."""
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS[:depth]]
    return [*counts, sum((-count for count in counts), F.length("word"))]


def depth_of_subtrees(words: DataFrame) -> tuple[int, int]:
    """How many groups of letters split the words into subtrees that fit a task, and the parts a subtree is cut into.

    A rollup over the frequency vector counts the words below every node. More than one part is needed
    only if too many words agree in all their counts.
    """
    names = [f"count_{i}" for i in range(len(LETTER_GROUPS))]
    vectors = words.select(F.length("word").alias("length"), *[c.alias(n) for c, n in zip(group_counts(len(names)), names)])
    largest = (
        vectors.rollup("length", *names).agg(F.count("*").alias("words"), F.bit_count(F.grouping_id()).alias("open"))
        .groupBy("open").agg(F.max("words").alias("words")).collect()
    )
    by_depth = {len(names) - row["open"]: row["words"] for row in largest}
    for depth in range(len(names) + 1):
        if by_depth.get(depth, 0) <= SUBTREE_WORDS:
            return depth, 1
    return len(names), -(-by_depth[len(names)] // SUBTREE_WORDS)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with a near one: their number ``n_near``, and the most frequent as ``form`` with its count ``form_n``.

    The trie's upper levels are spread over the cluster: a word lives in the subtree that its first counts
    lead to, and visits each one that a single edit could lead to. Every task searches one subtree.
    """
    depth, parts = depth_of_subtrees(words)
    changes = [[(at == up) - (at == down) for at in range(depth + 1)]
               for up in range(-1, depth + 1) for down in range(-1, depth + 1) if up != down or up == -1]
    part = F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int")
    residents = words.select("word", "n", F.array(*group_counts(depth)).alias("node"), part.alias("part"), F.lit(False).alias("visits"))
    changed = F.zip_with("node", "change", lambda count, change: count + change)
    visitors = (
        residents.select("word", "n", "node", F.explode(F.lit(changes)).alias("change"))
        .select("word", "n", changed.alias("node"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                F.lit(True).alias("visits"))
        .join(residents.select("node", "part").distinct(), ["node", "part"], "left_semi")
    )
    found = residents.unionByName(visitors).groupBy("node", "part").applyInArrow(
        search_subtree, "word string, n_near bigint, form string, form_n bigint")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"),
    ).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the last form, its ``root``. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_roots")
    while not roots.filter("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
    return roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Tie each word to the usual spelling it may be a slip of.

    ``words`` has distinct words and their counts ``n``. Words are near if they differ by exactly one
    inserted, deleted or replaced letter. A word's ``form`` is its most frequent near word (of equals, the
    first in code-point order) if that is at least ``ratio`` times as frequent, with its count ``form_n``; else
    both are NULL. ``root`` is the form of its form and so on, or the word itself. ``n_near`` is the number
    of near words. An empty table gives an empty result; other columns are not kept.
    """
    words = stored(words.select("word", "n"), "spelling_words")
    usual = F.col("form_n") >= ratio * F.col("n")
    tied = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "spelling_forms")
    roots = last_forms(tied.filter("form IS NOT NULL"))
    return tied.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
