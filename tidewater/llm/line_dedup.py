"""Remove passages of three or more lines, or of fewer long ones, that stand elsewhere in the corpus already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import bind, read_documents, text_or_empty, words_of
from tidewater.llm.storing import stored
from tidewater.operators.joins import broadcast_if_small


# A run of fewer lines than a window is a passage of its own if it holds more words than this.
SHORT_RUN_WORDS = 50


def line_windows(text: Column, width: int) -> Column:
    """Each run of ``width`` lines that hold a word, and each shorter one of more than 50 words.

    A run has a hash and the positions of its ends. Lines are compared without white space around them;
    blank lines between them do not count.
    """
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(F.regexp_replace(x, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")).alias("h"),
        F.size(words_of(x)).alias("words")))

    def runs(full: Column, n: int) -> Column:
        def run(last: Column, i: Column) -> Column:
            found = F.struct(
                F.xxhash64(*[F.get(full, i + k)["h"] for k in range(n)]).alias("window"),
                F.get(full, i)["at"].alias("first"),
                last["at"].alias("last"),
            )
            return found if n == width else F.when(
                sum((F.get(full, i + k)["words"] for k in range(1, n)), F.get(full, i)["words"]) > SHORT_RUN_WORDS, found)

        return F.array_compact(F.transform(F.slice(full, n, F.greatest(F.size(full) - (n - 1), F.lit(0))), run))

    return bind(F.filter(lines, lambda x: x["words"] > 0),
                lambda full: F.concat(*[runs(full, n) for n in range(1, width + 1)]))


def without_lines(text: Column, spans: Column) -> Column:
    """``text`` without the lines that any of the ``spans`` covers; spans may overlap."""
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    return bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered), lambda i: F.get(lines, i)), "\n"))


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Replace ``text`` by the text without repeated passages and add ``removed_lines``.

    Every window of ``width`` lines is hashed, and so is every run of fewer whole lines that holds more
    than 50 words. A window or run found more than once in the corpus stays at its first place, in the
    order of ``doc_id``, and all lines it covers elsewhere go, also within one document. A document
    whose lines all stand elsewhere keeps an empty text.

    Texts with fewer than ``width`` lines and at most 50 words stay as they are, as do NULL and empty
    texts. Rows that agree
    in both ``doc_id`` and ``text`` count as one document and get the same result. Other columns stay,
    unless one is named ``removed_lines``, which is replaced.
    """
    text_key = F.xxhash64(text_or_empty())
    windows = docs.select(
        "doc_id", text_key.alias("text_key"), F.inline(line_windows(text_or_empty(), width)))
    place = F.struct("doc_id", "text_key", "first")
    repeated = (
        windows.groupBy("window").agg(F.count("*").alias("times"), F.min(place).alias("origin"))
        .filter("times > 1").select("window", "origin")
    )
    spans = stored(
        windows.join(repeated, "window").filter(~place.eqNullSafe(F.col("origin")))
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"))
        .agg(F.collect_set(F.struct("first", "last")).alias("__spans")),
        "repeated_lines",
    )
    same = docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (text_key == F.col("__text_key"))
    joined = docs.join(broadcast_if_small(spans, 200_000), same, "left")
    kept = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("__spans")))
    removed = F.coalesce(F.size(F.array_distinct(F.flatten(F.transform(
        "__spans", lambda s: F.sequence(s["first"], s["last"]))))), F.lit(0))
    return joined.withColumns({"text": kept, "removed_lines": removed}).drop("__doc_id", "__text_key", "__spans")


def remove_repeated_lines_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of three lines, or of over 50 words, that stand elsewhere already."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select("doc_id", "text", "removed_lines")
