"""Quality rules: base limits, then likeness to trusted text against the raw corpus.

Two multinomials over hashed one- and two-word runs are counted, one from trusted documents and one
from the whole corpus. A document's score is the log-likelihood ratio of the two per run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import bind, read_documents, words_of
from tidewater.sources.tables import read_table

BUCKETS = 16_384
MAX_TRUSTED = 200_000
PRIOR = 5
# Plain prose in the languages of the trusted text scores about 0; symbol-ridden text, lists and boilerplate
# score well below.
MIN_SCORE = -0.06


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def hashed_runs(hashes: Column, buckets: int) -> Column:
    """Buckets of each word and of each two words in a row."""
    return bind(hashes, lambda h: F.concat(
        F.transform(h, lambda x: F.pmod(x, F.lit(buckets)).cast("int")),
        F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))),
                    lambda x, i: F.pmod(F.xxhash64(F.get(h, i), x), F.lit(buckets)).cast("int")),
    ))


def count_repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twice = bind(placed, lambda p: F.filter(
            p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    windows = bind(hashes, lambda h: F.transform(
        F.slice(h, 3, F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), x)))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def count_repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def trusted_ids(labels: DataFrame, most: int) -> DataFrame:
    """Ids of documents labelled good; if there are more than ``most``, about that many, by hash."""
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    share = min(1.0, most / max(1, good.count()))
    return good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def learn_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> list[float]:
    """Log ratio of the trusted to the raw probability of each bucket, counted over all documents.

    The trusted count is compared with the count expected if trusted text were like the corpus. Both are
    raised by ``PRIOR``, so that buckets too rare to tell stay near 0 however little text is trusted.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    runs = marked.select("trusted", F.explode(hashed_runs(word_hashes(words_of(F.col("text"))), buckets)).alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")).collect()
    share = sum(r["trusted"] for r in counts) / max(1, sum(r["raw"] for r in counts))
    ratios = [0.0] * buckets
    for r in counts:
        ratios[r["run"]] = math.log((r["trusted"] + PRIOR) / (r["raw"] * share + PRIOR))
    return ratios


def judge_quality(docs: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Add word counts, the base verdict, the score and ``kept`` to every document.

    ``base_failed`` marks texts under 50 words or with over half of their words in repeated
    three-word windows. Others are kept if their score is at least ``min_score``. NULL and empty
    texts have no words and fail. Equal texts always get the same verdict. Columns of ``docs`` stay
    as they are unless one of the added columns has their name; then the added one replaces it.
    """
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    words = words_of(F.col("text"))
    added = bind(words, lambda w: bind(word_hashes(w), lambda h: bind(F.array_join(w, ""), lambda joined: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        count_repeated_words(h).cast("long").alias("n_repeat_words"),
        F.aggregate(hashed_runs(h, len(ratios)), F.lit(0.0), lambda total, b: total + F.get(table, b)).alias("ratio"),
    ))))
    found = docs.withColumn("__found", added)
    lines = count_repeated_lines(F.col("text")).cast("long")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_repeat_words"]
    return (
        found.withColumns({n: F.col("__found")[n] for n in names} | {"n_dup_lines": lines})
        .withColumn("score", F.col("__found")["ratio"] / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= min_score))
        .drop("__found")
    )


def learn_and_judge(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, most: int = MAX_TRUSTED) -> DataFrame:
    """Count both multinomials over ``docs`` and judge every document with them."""
    return judge_quality(docs, learn_ratios(docs, trusted_ids(labels, most), buckets))


def judge_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, with the counts it rests on."""
    judged = learn_and_judge(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
