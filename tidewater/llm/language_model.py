"""A hidden Markov language model trained on the corpus and the exact likelihood of every text under it.

The vocabulary is never held in one place, and words are told apart by 64-bit hashes. Documents are coded in blocks of about a million tokens, each
with a word list of its own; word counts over the whole corpus are joined to those lists. The latent
states emit word classes, of which there is a fixed number. Within its class a word has its share of the
class's training tokens. Baum-Welch counts are added up in the tasks and summed by Spark, so that the
driver reads one number per state and class in each pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewater.llm.documents import fold_of, read_documents
from tidewater.llm.storing import in_slices, stored

BLOCK_TOKENS = 1_000_000
CLASSES = 4096
STRETCH = 128
# The token that ends every text. No word is empty, so it needs no other mark.
END = b""

BLOCK_SCHEMA = """block bigint, doc_ids array<bigint>, held_out array<boolean>, ends array<int>, tokens binary,
    words array<bigint>, trained array<int>"""


def packed(tokens: np.ndarray) -> bytes:
    """Token numbers in little space: most are small, so that their higher bytes, put side by side, shrink away."""
    return pa.compress(tokens.view("u1").reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Buffer, tokens: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * tokens, "zstd"), "u1").reshape(4, -1).T.copy().view("i4").ravel()


def code_blocks(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Texts as numbers: blocks of documents with their word list and its counts in training texts.

    Words are listed by a 64-bit hash, 0 for the end of a text.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        index, ids, held, ends, tokens = defaultdict(int), [], [], [], []
        index.default_factory = index.__len__

        def block() -> pa.RecordBatch:
            nonlocal index, ids, held, ends, tokens, done
            coded = np.concatenate(tokens)
            lengths = np.diff([0, *ends])
            trained = np.bincount(coded[np.repeat(~np.array(held), lengths)], minlength=len(index))
            words = np.fromiter((xxh3_64_intdigest(w) if w else 0 for w in index), "u8", len(index)).view("i8")
            row = [(TaskContext.get().partitionId() << 32) + done, ids, held, ends, packed(coded), words,
                   trained.astype("i4")]
            done += 1
            index, ids, held, ends, tokens = defaultdict(int), [], [], [], []
            index.default_factory = index.__len__
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names)

        names = ["block", "doc_ids", "held_out", "ends", "tokens", "words", "trained"]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(),
                 pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in in_slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "held_out")))
            for doc_id, text, out in rows:
                words = (text or b"").lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(index.__getitem__, words), "i4", len(words)))
                ids.append(doc_id)
                held.append(out)
                ends.append((ends[-1] if ends else 0) + len(words))
                if ends[-1] >= block_tokens:
                    yield block()
        if ids:
            yield block()

    held_out = F.coalesce("held_out", F.lit(False)).alias("held_out")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), held_out)
    return rows.mapInArrow(code, BLOCK_SCHEMA)


@dataclass
class Vocabulary:
    """What the driver knows of the training tokens: totals, and the tokens of each class."""

    tokens: int
    words: int
    once: int
    twice: int
    per_class: np.ndarray

    def word_shares(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Probability of each word within its class.

        The last class holds words met once and, as one event, all unknown words. They share it as
        words met twice and once suggest (Good and Turing).
        """
        rare = counts <= 1
        unknown = (self.once + 1) / (self.once + 2 * self.twice + 2)
        each = (1 - unknown) / max(1, self.once)
        return np.where(rare, np.where(counts == 0, unknown, each), counts / np.maximum(1, self.per_class[classes]))


@dataclass
class HiddenMarkovModel:
    """``start`` by state, ``moves`` from state to state, ``emits`` by state and class."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def untrained(cls, states: int, per_class: np.ndarray, seed: int = 7) -> HiddenMarkovModel:
        """States that stay likely and emit the classes by frequency, each with other random weights."""
        noise = np.random.default_rng(seed).gamma(1.0, size=(states, len(per_class)))
        emits = (per_class + 1) * noise
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int) -> HiddenMarkovModel:
        """The most likely model for the expected ``counts`` of one pass, lightly smoothed."""
        start, moves, emits = np.split(counts, [states, states + states * states])
        share = lambda x: x / x.sum(axis=-1, keepdims=True)
        emits = emits.reshape(states, -1)
        usual = share(emits.sum(axis=0) + 0.1)
        return cls(share(start + 1), share(moves.reshape(states, states) + 1), share(emits + 5 * usual))

    def expected_counts(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Forward-backward over stretches of ``classes``: expected starts, moves and emissions."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        live = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths[0]))]
        by_class, states = np.ascontiguousarray(self.emits.T), len(self.start)
        ahead, likely, scales = [], [], []
        for t, n in enumerate(live):
            likely.append(by_class[classes[starts[:n] + t]])
            now = (ahead[-1][:n] @ self.moves if t else self.start) * likely[-1]
            scales.append(now.sum(axis=1, keepdims=True))
            ahead.append(now / scales[-1])
        moves, shares, seen = np.zeros((states, states)), [], []
        behind = np.ones((live[-1], states), self.emits.dtype)
        for t in range(len(live) - 1, -1, -1):
            n = live[t]
            if t + 1 < len(live):
                m = live[t + 1]
                weighted = likely[t + 1] * behind / scales[t + 1]
                moves += ahead[t][:m].T @ weighted
                behind = np.ones((n, states), self.emits.dtype)
                behind[:m] = weighted @ self.moves.T
            shares.append(ahead[t] * behind)
            seen.append(classes[starts[:n] + t])
        shares_all, seen_all = np.concatenate(shares), np.concatenate(seen)
        emits = [np.bincount(seen_all, shares_all[:, k], self.emits.shape[1]) for k in range(states)]
        return np.concatenate([shares[-1].sum(axis=0), (moves * self.moves).ravel(), *emits])

    def log10_likelihoods(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scaled forward recursion over whole texts, many at a time."""
        order = np.argsort(-lengths, kind="stable")
        at, sizes = starts[order], lengths[order]
        live = np.searchsorted(-sizes, -np.arange(int(sizes[0])), "left")
        by_class, total = np.ascontiguousarray(self.emits.T), np.zeros(len(order))
        now = None
        for t, n in enumerate(live):
            now = (now[:n] @ self.moves if t else self.start) * by_class[classes[at[:n] + t]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        found = np.empty(len(order))
        found[order] = total
        return found


def training_stretches(ends: np.ndarray, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training texts cut into stretches of at most ``STRETCH`` tokens: their starts and lengths."""
    firsts = np.concatenate([[0], ends[:-1]])[~held_out]
    lasts = ends[~held_out]
    pieces = -(-(lasts - firsts) // STRETCH)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(firsts, pieces) + nth * STRETCH
    return starts, np.minimum(STRETCH, np.repeat(lasts, pieces) - starts)


def score_texts(docs: DataFrame, states: int = 8, passes: int = 6, classes: int = CLASSES) -> DataFrame:
    """Train on the rows of ``docs`` whose ``held_out`` is false or NULL, then score every whole text.

    Texts are lower-cased (A-Z) and split at white space, and each closes with an end token. ``score`` is
    the log10 probability of a text under the model, with all unknown words as one event. ``base_score``
    is that of single words, one added to each count. ``n_known`` counts tokens met in training.

    NULL counts as empty text, which has only the end token. Equal rows are counted and scored as often
    as they occur. Without training texts every token is unknown. Columns other than ``doc_id``,
    ``text`` and ``held_out`` are not kept; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    blocks = stored(code_blocks(docs), "coded_texts")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("at", "entry"))
    entries = entries.select("block", "at", F.col("entry.words").alias("word"), "entry.trained")
    counts = stored(entries.groupBy("word").agg(F.sum("trained").alias("count")), "word_counts")
    # Class 0 is the end of a text, the last one holds rare and unknown words, the hash deals out the rest:
    # by its remainder as an unsigned number.
    high, low, parts = F.shiftrightunsigned("word", 32), F.col("word").bitwiseAND(0xFFFFFFFF), classes - 2
    dealt = 1 + (high % parts * (2**32 % parts) + low) % parts
    per_class = np.zeros(classes)
    totals = dict.fromkeys(("tokens", "words", "once", "twice"), 0)
    for row in counts.groupBy(F.when(F.col("word") == 0, 0).otherwise(dealt).cast("int").alias("class")).agg(
        F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("words"),
        F.count_if((F.col("count") == 1) & (F.col("word") != 0)).alias("once"),
        F.count_if((F.col("count") == 2) & (F.col("word") != 0)).alias("twice"),
    ).collect():
        per_class[row["class"]] = row["tokens"] - row["once"]
        for name in totals:
            totals[name] += row[name]
    vocabulary = Vocabulary(**totals, per_class=per_class)
    its_class = F.when(F.col("word") == 0, 0).when(F.col("count") <= 1, classes - 1).otherwise(dealt).cast("int")
    known = (
        entries.select("block", "at", "word").join(counts, "word")
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "count", its_class.alias("class")))).alias("known"))
        .select("block", F.col("known.count").alias("counts"), F.col("known.class").alias("classes"))
    )
    coded = stored(blocks.drop("words", "trained").join(known, "block"), "counted_texts")

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                numbers = {c: row[c].values.to_numpy(zero_copy_only=False) for c in ("held_out", "ends", "counts", "classes")}
                yield row, numbers, unpacked(row["tokens"].as_buffer(), int(numbers["ends"][-1]))

    weights = np.append(per_class[:-1], totals["once"])
    model = HiddenMarkovModel.untrained(states, weights)
    for _ in range(passes if totals["tokens"] else 0):
        # Counts do not need more than single precision, which halves the time of a pass.
        quick = HiddenMarkovModel(model.start.astype("f4"), model.moves.astype("f4"), model.emits.astype("f4"))

        def expect(batches: Iterator[pa.RecordBatch], model=quick) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * classes)
            for _, numbers, tokens in read(batches):
                seen = numbers["classes"][tokens]
                starts, lengths = training_stretches(numbers["ends"], numbers["held_out"])
                for i in range(0, len(starts), 512):
                    total += model.expected_counts(seen, starts[i:i + 512], lengths[i:i + 512])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["at", "value"])

        sums = np.zeros(states + states * states + states * classes)
        expected = coded.drop("doc_ids").mapInArrow(expect, "at int, value double")
        for row in expected.groupBy("at").agg(F.sum("value").alias("value")).collect():
            sums[row["at"]] = row["value"]
        model = HiddenMarkovModel.from_counts(sums, states)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, v = vocabulary.tokens, vocabulary.words
        for row, numbers, tokens in read(batches):
            starts = np.concatenate([[0], numbers["ends"][:-1]])
            lengths = numbers["ends"] - starts
            seen = numbers["counts"]
            shares = vocabulary.word_shares(seen, numbers["classes"])
            shares[numbers["classes"] == 0] = 1.0
            add = lambda per_word: np.add.reduceat(per_word[tokens], starts)
            scores = model.log10_likelihoods(numbers["classes"][tokens], starts, lengths) + add(np.log10(shares))
            columns = [row["doc_ids"].values, row["held_out"].values, lengths, add((seen > 0).astype("i8")),
                       np.full(len(starts), n), add(np.log10((seen + 1) / (n + v + 1))), scores]
            yield pa.RecordBatch.from_arrays([
                x if isinstance(x, pa.Array) else pa.array(x, pa.float64() if i > 4 else pa.int64())
                for i, x in enumerate(columns)
            ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.mapInArrow(score, """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double""")


def score_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model of six sevenths of them by id."""
    docs = read_documents(spark, data_dir)
    return score_texts(docs.select("doc_id", "text", (fold_of("doc_id", 7) == 2).alias("held_out")))
