"""Classes of near-duplicate documents by BagMinHash signatures of their word shingles.

Texts are bags of five-word shingles, and their similarity is the weighted Jaccard index: shared
occurrences over all occurrences. A signature has many registers, and two texts agree in each of them
with a probability equal to their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.documents import read_documents, text_or_empty
from tidewater.llm.storing import in_slices, stored
from tidewater.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares one of 24 bands of 6 registers with a probability of 0.9993.
BANDS, ROWS = 24, 6
# Texts of a bucket that all others in it are compared with first.
HUBS = 4
# Hashed bits of registers that tell texts apart which share a bucket but are not similar enough.
SKETCH_REGISTERS, SKETCH_BITS = 1024, 4
# Shingles of compared texts that a task keeps for its next pairs.
REMEMBERED_SHINGLES = 5_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_bag(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and their counts; a text under five words is one shingle."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, "u8"), np.zeros(0, int)
    codes = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - width + 1, width, "u8")
    for i in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(shingles)]
    return np.unique(mixed(shingles), return_counts=True)


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """BagMinHash signature of each non-empty bag, one row of ``registers`` numbers each.

    The axis of weights is cut into levels [0, 1), [1, 2), [2, 4), [4, 8) and so on. Every element has
    an independent Poisson process on each level, seeded by the element and the level, with a rate that
    is the level's width. A point falls in one unit cell of its level and counts if the element's
    weight covers the cell, so that two bags share exactly the points below the smaller weight. Each
    point goes to one register, which keeps its earliest. Processes run only until a time by which all
    registers are likely full; bags for which they are not run again with more time.
    """
    signatures = np.full((len(bags), registers), np.inf)
    sizes = np.array([weights.sum() for _, weights in bags], float)
    todo, margin = np.arange(len(bags)), 4.0
    while len(todo):
        elements = np.concatenate([bags[i][0] for i in todo])
        weights = np.concatenate([bags[i][1] for i in todo])
        owner = np.repeat(todo, [len(bags[i][0]) for i in todo])
        until = (np.log(registers) + margin) / sizes
        order_by: list[np.ndarray] = []
        low, width = 0, 1
        while len(elements):
            state = mixed(elements + np.uint64(low * 0xD6E8FEB86659FD93 % 2**64))
            cover, of, time = weights, owner, np.zeros(len(elements))
            while len(state):
                state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
                gap = -np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
                time = time + gap / (registers * width)
                live = time <= until[of]
                state, cover, of, time = state[live], cover[live], of[live], time[live]
                place = mixed(state ^ np.uint64(0xA0761D6478BD642F))
                inside = low + (place >> np.uint64(32)) % np.uint64(width) < cover
                register = (place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
                order_by.append(np.stack([time[inside], of[inside] * registers + register[inside].astype(int)]))
            low, width = max(1, 2 * low), max(1, 2 * low)
            more = weights > low
            elements, weights, owner = elements[more], weights[more], owner[more]
        time, register = np.concatenate(order_by, axis=1)
        latest_first = np.argsort(-time, kind="stable")
        # Of several values for one register the last stays, which is the earliest point.
        signatures.reshape(-1)[register[latest_first].astype(int)] = time[latest_first]
        todo = todo[np.isinf(signatures[todo]).any(axis=1)]
        margin *= 2
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One number per band of a signature; the band itself is part of it."""
    registers = np.ascontiguousarray(signatures).view("u8").reshape(
        len(signatures), bands, signatures.shape[1] // bands)
    keys = np.tile(np.arange(bands, dtype="u8"), (len(signatures), 1))
    for i in range(registers.shape[2]):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
    return keys.view("i8")


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Four hashed bits of each register as 64-bit numbers: the first bits of all, then the second bits and so on."""
    hashed = mixed(np.ascontiguousarray(signatures).view("u8"))
    bits = [np.packbits((hashed >> np.uint64(i) & np.uint64(1)).astype(bool), axis=1) for i in range(SKETCH_BITS)]
    return np.ascontiguousarray(np.concatenate(bits, axis=1)).view("i8")


def may_be_similar(a: str, b: str, least: float) -> Column:
    """False where two sketches differ in so many registers that their texts can hardly be similar.

    The limit lies four standard deviations above what a similarity of ``least`` leads to.
    """
    words = SKETCH_REGISTERS // 64
    differ = [
        F.bit_count(reduce(Column.bitwiseOR, [
            F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(word, words * SKETCH_BITS, words)]))
        for word in range(words)
    ]
    chance = (1 - least) * (1 - 2 ** -SKETCH_BITS)
    spread = (SKETCH_REGISTERS * chance * (1 - chance)) ** 0.5
    return reduce(Column.__add__, differ) <= SKETCH_REGISTERS * chance + 4 * spread


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard index of two bags."""
    _, mine, others = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][mine], b[1][others]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def sign_texts(rows: DataFrame) -> DataFrame:
    """The band keys of each ``node``'s ``text``; none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            if len(hashes) > 500_000:
                hashes.clear()
            bags = [shingle_bag(x, hashes) for x in batch.column("text").to_pylist()]
            full = np.array([i for i, (elements, _) in enumerate(bags) if len(elements)], "i8")
            signatures = bag_signatures([bags[i] for i in full], BANDS * ROWS)
            keys = pa.array(list(band_keys(signatures, BANDS)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(full)), keys], ["node", "keys"])

    return rows.select("node", "text").mapInArrow(sign, "node binary, keys array<bigint>")


def sketch_texts(texts: DataFrame) -> DataFrame:
    """Number of shingles and sketch of each ``node``'s ``text``, which must have words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches, 64):
            if len(hashes) > 500_000:
                hashes.clear()
            bags = [shingle_bag(x, hashes) for x in batch.column("text").to_pylist()]
            found = sketches(bag_signatures(bags, SKETCH_REGISTERS))
            sizes = pa.array([int(counts.sum()) for _, counts in bags], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), sizes, pa.array(list(found), pa.list_(pa.int64()))], ["node", "size", "sketch"])

    return texts.select("node", "text").mapInArrow(sketch, "node binary, size bigint, sketch array<bigint>")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """Each node with every bucket, ``key``, that it shares with another one."""
    members = signed.select("node", F.explode("keys").alias("key")).distinct()
    sizes = members.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    return members.join(sizes, "key")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of nodes to compare first: every member of a bucket with the bucket's hubs.

    Hubs are the members that share the most buckets with others, which in a group of edited copies are
    the ones nearest to their source. There are at most ``HUBS`` of them, so that the pairs grow with
    the members and not with their square.
    """
    central = shared.groupBy("node").agg(F.sum("members").alias("central"))
    hubs = (
        shared.join(central, "node").groupBy("key", F.pmod(F.xxhash64("node"), F.lit(HUBS)).alias("slot"))
        .agg(F.max(F.struct("central", "node")).alias("hub")).select("key", F.col("hub.node").alias("hub"))
    )
    return shared.join(hubs, "key").filter("node <> hub").select(
        F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()


def remaining_pairs(
    shared: DataFrame, texts: DataFrame, roots: DataFrame, compared: DataFrame, least: float) -> DataFrame:
    """Pairs that share a bucket but were neither ``compared`` nor brought into one component.

    In each bucket the members outside its largest component meet all members of other components, so
    that no possible link is left out. Pairs whose sizes or sketches rule out a link are not made. The
    sketches are made for these texts alone. They are long enough to tell a similarity of 0.75 from
    0.8, as a large group of texts may be that much alike without any links.
    """
    placed = shared.filter("members > 2").join(roots, "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("root"))
    largest = (
        placed.groupBy("key", "root").agg(F.count("*").alias("members"))
        .groupBy("key").agg(F.max(F.struct("members", "root")).alias("largest"), F.count("*").alias("components"))
        .filter("components > 1").select("key", F.col("largest.root").alias("largest"))
    )
    apart = stored(
        placed.join(largest, "key").withColumn("outside", F.col("root") != F.col("largest")).drop("largest"), "unsettled_buckets")
    known = stored(sketch_texts(texts.join(apart.select("node").distinct(), "node", "left_semi")), "sketches")
    unsettled = apart.join(known, "node")
    x, y = unsettled.filter("outside").alias("x"), unsettled.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root"))
                   & (~F.col("y.outside") | (F.col("x.node") > F.col("y.node")))
                   & (F.least("x.size", "y.size") >= least * F.greatest("x.size", "y.size"))
                   & may_be_similar("x.sketch", "y.sketch", least))
    return pairs.select(
        F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"),
    ).distinct().join(compared, ["a", "b"], "left_anti")


def verified_links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs whose texts have a similarity of at least ``least``."""
    both = (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bags, held = WordHashes(), {}, 0
        for batch in in_slices(batches):
            if len(hashes) > 500_000:
                hashes.clear()
            sides = []
            for side in "ab":
                nodes, texts = batch.column(side).to_pylist(), batch.column(f"text_{side}")
                for i, node in enumerate(nodes):
                    if node not in bags:
                        bags[node] = shingle_bag(texts[i].as_py(), hashes)
                        held += len(bags[node][0])
                sides.append([bags[node] for node in nodes])
            if held > REMEMBERED_SHINGLES:
                bags, held = {}, 0
            close = [similarity(a, b) >= least for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a binary, b binary")


def merged_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components ``roots`` of ``node`` after further ``links`` between nodes, which may be new ones."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = stored(roots.unionByName(
        ends.join(roots, "node", "left_anti").withColumn("root", F.col("node"))), "components")
    between = (
        links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
        .join(roots.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    )
    merged = connected_components(between).select(F.col("node").alias("root"), F.col("root").alias("merged"))
    return roots.join(merged, "root", "left").select("node", F.coalesce("merged", "root").alias("root"))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Give each document its class: ``class_id`` is the smallest ``doc_id`` in the class.

    Two documents are in one class if their texts are equal or if a chain of texts leads from one to the
    other, each similar to the next by at least ``least``. Links are sought through the hubs of each bucket
    first, then among the texts that these left apart. Equal texts are one node of that graph, however
    many there are. ``node`` is the digest of the text and ``copies`` counts the documents of
    the class. All rows of a class share a ``root``, the smallest digest in it.

    NULL counts as empty text; texts without words are alike only if equal. Rows without ``doc_id`` get
    a class too, whose ``class_id`` is NULL if no row in it has an id. An empty table gives an empty
    result; other columns are not kept.
    """
    node = F.unhex(F.md5(text_or_empty()))
    keyed = docs.select("doc_id", node.alias("node"))
    signed = stored(sign_texts(docs.select(node.alias("node"), text_or_empty().alias("text"))), "signatures")
    shared = stored(shared_buckets(signed), "shared_buckets")
    pairs = stored(hub_pairs(shared), "hub_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    holders = stored(
        keyed.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("holder")), "pair_texts")
    texts = stored(docs.select("doc_id", node.alias("node"), text_or_empty().alias("text")).alias("d").join(
        broadcast_if_small(holders).alias("h"),
        (F.col("d.node") == F.col("h.node")) & F.col("d.doc_id").eqNullSafe(F.col("h.holder")), "left_semi",
    ).select("node", "text").dropDuplicates(["node"]), "compared_texts")
    roots = connected_components(stored(verified_links(pairs, texts, least), "links"))
    missed = stored(remaining_pairs(shared, texts, roots, pairs, least), "remaining_pairs")
    links = stored(verified_links(missed, texts, least), "further_links")
    if not links.isEmpty():
        roots = merged_components(roots, links)
    placed = keyed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    return placed.join(classes, "root").select("doc_id", "class_id", "copies", "node", "root")


def keep_one_per_class(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the one with the smallest ``doc_id``.

    A row without ``doc_id`` stays only if its class has no other. Of rows equal in ``doc_id`` and
    ``text`` one stays. Columns are those of ``docs``.
    """
    rows = near_duplicate_classes(docs, least).groupBy("root", "doc_id", "node").agg(F.count("*").alias("rows"))
    first = rows.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node", "rows")).alias("first"))
    first = stored(first.select(
        F.col("first.doc_id").alias("__doc_id"), F.col("first.node").alias("__node"),
        F.col("first.rows").alias("__rows")), "class_firsts")
    same = docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (F.unhex(F.md5(text_or_empty())) == F.col("__node"))
    kept = docs.join(broadcast_if_small(first), same)
    repeated = kept.filter("__rows > 1").dropDuplicates(["__doc_id", "__node"])
    return kept.filter("__rows = 1").unionByName(repeated).select(*docs.columns)


def classify_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select("doc_id", "class_id", "copies")
