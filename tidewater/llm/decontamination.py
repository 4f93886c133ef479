"""Find benchmark items inside documents, also with some words changed, added or left out.

The random walk of Chakraborty, Goldenberg and Koucky turns edit distance between word sequences into
Hamming distance. Windows as long as an item are embedded by several such walks and looked up by a few
sampled positions of each; what is found is checked by exact edit distance.

Only windows that share a run of words with an item are embedded. An item with few enough edits always
keeps such a run, so that this step loses nothing.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import read_documents
from tidewater.llm.storing import in_slices, stored
from tidewater.operators.joins import broadcast_if_small
from tidewater.sources.tables import read_table

MAX_EDITS = 0.2
TARGET_RECALL = 0.99
BLOCK_ITEMS = 20_000
WORD = re.compile(r"[^\W_]+")
SAMPLED = 3
# Share of positions that agree in the embeddings of two sequences ``MAX_EDITS`` apart, at the least.
AGREEMENT = 0.5

MATCH_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, edits int"


def edits_within(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest words to change, add or leave out to turn ``item`` into some part of ``region``."""
    at = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, int)
    for word in item:
        following = np.empty_like(row)
        following[0] = row[0] + 1
        following[1:] = np.minimum(row[1:] + 1, row[:-1] + (region != word))
        row = np.minimum.accumulate(following - at) + at
    return int(row.min())


class ItemIndex:
    """Items by the word runs they keep under edits and by sampled positions of their embeddings.

    Words are numbered from 1; 0 stands for any word that no item has.
    """

    def __init__(self, items: list[tuple[int, str]], max_edits: float, recall: float, seed: int = 11):
        self.words: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = [self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall((text or "").lower())]
            if words:
                self.items.append((item_id, np.array(words), int(max_edits * len(words))))
        self.longest = max((len(words) for _, words, _ in self.items), default=0)
        self.gap = 2 * self.longest + 1
        repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT ** SAMPLED))
        random = np.random.default_rng(seed)
        # For each walk and step: whether a word moves the walk on.
        self.moves = random.integers(0, 2, (repeats, 2 * self.longest, len(self.words) + 2), "i1")
        self.samples = random.random((repeats, SAMPLED))
        self._index_runs()
        self._index_embeddings()

    def _index_runs(self) -> None:
        places: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for _, words, edits in self.items:
            run = min(4, -(-(len(words) - edits) // (edits + 1)))
            for at in range(len(words) - run + 1):
                places[run][self.run_keys(words, np.array([at]), run)[0]].add((at, len(words)))
        self.runs = {}
        for run, by_key in places.items():
            keys = np.array(sorted(by_key), "u8")
            found = [sorted(by_key[k]) for k in keys]
            firsts = np.cumsum([0, *map(len, found)])
            self.runs[run] = keys, firsts, np.array([x for each in found for x in each])

    @staticmethod
    def run_keys(words: np.ndarray, at: np.ndarray, run: int) -> np.ndarray:
        keys = np.zeros(len(at), "u8")
        for i in range(run):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[at + i].astype("u8")
        return keys

    def _index_embeddings(self) -> None:
        if not self.items:
            return
        stream = np.concatenate([np.append(words, np.zeros(self.gap, int)) for _, words, _ in self.items])
        lengths = np.array([len(words) for _, words, _ in self.items])
        starts = np.cumsum(lengths + self.gap) - lengths - self.gap
        self.keys = []
        for walk in range(len(self.moves)):
            keys = self.embed(stream, starts, lengths, walk)
            order = np.argsort(keys, kind="stable")
            self.keys.append((keys[order], order))

    def embed(self, stream: np.ndarray, starts: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
        """Sampled positions of the windows' embeddings in one walk, and their lengths, as one number.

        In each step the walk writes the word it stands on and then moves on or not, as the word and the
        step decide. Past the window's end it writes an end mark.
        """
        steps = 2 * int(lengths.max())
        written = np.empty((steps, len(starts)), "i8")
        at = np.zeros(len(starts), int)
        for step in range(steps):
            word = np.where(at < lengths, stream[starts + np.minimum(at, lengths - 1)], len(self.words) + 1)
            written[step] = word
            at += self.moves[walk, step][word]
        keys = lengths.astype("u8")
        for share in self.samples[walk]:
            sampled = written[(share * 2 * lengths).astype(int), np.arange(len(starts))]
            keys = keys * np.uint64(0xBF58476D1CE4E5B9) + sampled.astype("u8")
        return keys

    def windows(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of item-sized windows that share a run with an item of that length."""
        found = []
        for run, (keys, firsts, places) in self.runs.items():
            full = stream[:len(stream) - run + 1] > 0
            for i in range(1, run):
                full &= stream[i:len(stream) - run + 1 + i] > 0
            at = np.flatnonzero(full)
            mine = self.run_keys(stream, at, run)
            slot = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
            hit = keys[slot] == mine
            at, slot = at[hit], slot[hit]
            times = firsts[slot + 1] - firsts[slot]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            offset, length = places[np.repeat(firsts[slot], times) + nth].T
            found.append(np.stack([np.repeat(at, times) - offset, length]))
        starts, lengths = np.unique(np.concatenate(found, axis=1), axis=1)
        return starts, lengths

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """Matches as (text's place in the list, item's id, first word, edits), one per text and item."""
        if not self.items:
            return []
        gap, known = [0] * self.gap, self.words
        parts, firsts, size = [gap], [], self.gap
        for text in texts:
            words = [known.get(w, 0) for w in WORD.findall((text or "").lower())]
            firsts.append(size)
            parts += [words, gap]
            size += len(words) + self.gap
        stream = np.fromiter((w for part in parts for w in part), "i8", size)
        starts, lengths = self.windows(stream)
        pairs: set[tuple[int, int]] = set()
        for walk, (keys, order) in enumerate(self.keys if len(starts) else []):
            mine = self.embed(stream, starts, lengths, walk)
            low, high = np.searchsorted(keys, mine, "left"), np.searchsorted(keys, mine, "right")
            for i in np.flatnonzero(high > low):
                pairs.update((int(starts[i]), int(item)) for item in order[low[i]:high[i]])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for start, item in pairs:
            item_id, words, most = self.items[item]
            owner = int(np.searchsorted(firsts, start + len(words), "right")) - 1
            edits = edits_within(words, stream[max(0, start - most):start + len(words) + most])
            if edits <= most:
                found = (edits, max(0, start - firsts[owner]))
                best[owner, item_id] = min(found, best.get((owner, item_id), found))
        return [(owner, item_id, first, edits) for (owner, item_id), (edits, first) in sorted(best.items())]


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS, recall: float = TARGET_RECALL
) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the item, with at most ``max_edits``
    edits per word of it; also the place of the best match (``first_word``) and its ``edits``.

    Words are runs of letters and digits, without case. Items are sent to the tasks in blocks of
    ``BLOCK_ITEMS``; each block reads the documents once. An item with that many edits is found with a
    probability of at least ``recall``; an unchanged one always.

    NULL and empty texts hold nothing, and items without a word are found nowhere. Equal documents each
    get their rows. With either table empty the result is empty. Other columns are not kept.
    """
    spark = docs.sparkSession
    blocks = 1 + items.count() // BLOCK_ITEMS
    numbered = items.select(F.col("item_id").cast("long"), "text",
                            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for block in range(blocks):
        chosen = numbered.filter(F.col("block") == block).select("item_id", "text").distinct()
        index = ItemIndex([tuple(r) for r in chosen.orderBy("item_id", "text").collect()], max_edits, recall)
        sent = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, 1024):
                matches = sent.value.search(batch.column("text").to_pylist())
                owners, ids, firsts, edits = zip(*matches) if matches else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(ids, pa.int64()),
                     pa.array(firsts, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "first_word", "edits"])

        found.append(rows.mapInArrow(search, MATCH_SCHEMA))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    row = F.xxhash64("doc_id", "text")
    found = find_benchmark_items(docs.select(row.alias("doc_id"), "text"), items)
    found = stored(found.select(F.col("doc_id").alias("__row")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), row == F.col("__row"), "left_anti")


def find_all_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
