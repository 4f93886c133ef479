"""Toxicity of texts by a linear classifier over character runs, scaled by naive Bayes ratios.

A feature is a run of three to six characters inside a word, hashed to a fixed number of buckets. Its
value is how often it occurs in a hundred words, times the log ratio of that rate in toxic and in other
texts; a logistic regression over these values then weighs them. Rates and not mere presence tell a text
that insults throughout from a long one in which a rare run turns up by chance. Repeats of one word count
less and less, so that a text of few words said over and over is not judged by a single one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import fold_of, read_documents
from tidewater.llm.storing import in_slices, stored
from tidewater.sources.tables import read_table

BUCKETS = 1 << 20
MAX_LABELLED = 20_000
MAX_FEATURES = 5_000
# Lengths of the shortest and the longest run.
RUNS = (3, 6)
DAMPING_WORDS = 20
# A task remembers the scores of words that have so many letters together.
REMEMBERED_LETTERS = 1_000_000
LETTERS = re.compile(r"[^\W\d_]+")


def character_runs(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words, and for each the place of its word; runs may take in a word's edges."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype("u8")
    edges = np.cumsum(codes == 32)
    features, places = [], []
    hashed = codes
    for n in range(2, RUNS[1] + 1):
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        if n >= RUNS[0] and len(hashed):
            # No edge between the first and the last character.
            inside = np.flatnonzero(edges[n - 2:len(edges) - 1] == edges[:len(hashed)])
            mixed = hashed[inside] * np.uint64(0xBF58476D1CE4E5B9)
            features.append(((mixed >> np.uint64(32)) % np.uint64(buckets)).astype("i4"))
            places.append(edges[inside + 1] - 1)
    return np.concatenate(features), np.concatenate(places)


def word_rates(text: str | None) -> dict[str, float]:
    """What each word of a text adds to the rates of its features.

    Texts of a few words are damped, as one word says little about them.
    """
    words = Counter(LETTERS.findall((text or "").lower()))
    each = 100 / (words.total() + DAMPING_WORDS)
    return {word: each * (1 + math.log(n)) for word, n in words.items()}


def feature_rates(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text, ascending, and their rates."""
    rates = word_rates(text)
    if not rates:
        return np.zeros(0, "i4"), np.zeros(0, "f4")
    features, places = character_runs(list(rates), buckets)
    distinct, at = np.unique(features, return_inverse=True)
    return distinct, np.bincount(at, np.fromiter(rates.values(), float, len(rates))[places]).astype("f4")


class ToxicityModel:
    """Weight of each bucket, and the intercept."""

    def __init__(self, weights: dict[int, float], intercept: float, buckets: int):
        self.intercept, self.buckets = intercept, buckets
        self.weights = np.zeros(buckets)
        self.weights[list(weights)] = list(weights.values())
        self.memo: dict[str, float] = {}
        self.held = 0

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability of each text; what a word adds is remembered."""
        rates = [word_rates(text) for text in texts]
        if self.held > REMEMBERED_LETTERS:
            self.memo, self.held = {}, 0
        if new := list(set().union(*rates).difference(self.memo)):
            features, places = character_runs(new, self.buckets)
            self.memo.update(zip(new, np.bincount(places, self.weights[features], len(new)).tolist()))
            self.held += sum(map(len, new))
        totals = (self.intercept + math.fsum(rate * self.memo[word] for word, rate in x.items()) for x in rates)
        return [1 / (1 + math.exp(-max(-500.0, min(500.0, total)))) for total in totals]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED, features: int = MAX_FEATURES, buckets: int = BUCKETS
) -> ToxicityModel:
    """Fit the classifier on documents that ``labels`` marks toxic (1) or not (0).

    Of more than ``most`` labelled documents about ``most`` are used, chosen by a hash of their id. The
    model keeps the ``features`` buckets that tell the two classes apart best. If a class has no
    document, every text gets the share of toxic ones.
    """
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(1, marked.count()))
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    rows = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text"),
        "toxicity_sample")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        toxic = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
        return ToxicityModel({}, math.log(toxic / (1 - toxic)), buckets)
    in_toxic, in_other = (F.col("toxic") + 1) / (sizes[1] + 1), (F.col("other") + 1) / (sizes[0] + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, buckets))
        for batch in in_slices(batches):
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found, rates = feature_rates(text, buckets)
                sums[toxic, found] += rates
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype("i4")), pa.array(sums[1, used]), pa.array(sums[0, used])], ["feature", "toxic", "other"])

    ratios = (
        rows.mapInArrow(add_up, "feature int, toxic double, other double")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .withColumn("ratio", F.log(in_toxic / in_other))
        .orderBy(F.desc(F.abs(F.col("ratio") * (in_toxic - in_other))), "feature").limit(features)
        .select("feature", "ratio").collect()
    )
    ratios.sort(key=lambda r: r["feature"])
    known, scale = np.array([r["feature"] for r in ratios], "i4"), np.array([r["ratio"] for r in ratios])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            places, values = [], []
            for text in batch.column("text").to_pylist():
                found, rates = feature_rates(text, buckets)
                _, mine, place = np.intersect1d(found, known, assume_unique=True, return_indices=True)
                places.append(place.astype("i4"))
                values.append(rates[mine] * scale[place])
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))],
                ["toxic", "places", "scaled"])

    @F.udf(VectorUDT())
    def vector(places, scaled):
        return SparseVector(len(known), places, scaled)

    chosen_features = rows.mapInArrow(select, "toxic int, places array<int>, scaled array<double>")
    # The sample is small, and with few partitions each step of the fit is a single stage.
    examples = stored(chosen_features, "toxicity_examples").coalesce(4)
    fitted = LogisticRegression(
        featuresCol="scaled", labelCol="toxic", regParam=3e-4, maxIter=40, standardization=False,
    ).fit(examples.select(F.col("toxic").cast("double"), vector("places", "scaled").alias("scaled")))
    weights = {r["feature"]: w * r["ratio"] for r, w in zip(ratios, fitted.coefficients.toArray().tolist()) if w}
    return ToxicityModel(weights, float(fitted.intercept), buckets)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic, as ``score``, and ``predicted`` (1 from a score of 0.5).

    Only ``text`` is read; NULL counts as empty and gets the score of a text without features. Other
    columns than ``doc_id`` are not kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = sent.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_all_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them by id."""
    docs, labels = read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.filter(fold_of("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
