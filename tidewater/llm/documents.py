"""What the text operators share: reading documents, folds, words and numbering rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# One or more characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def fold_of(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` folds a document falls in, from its id alone (NULL ids: as empty text)."""
    as_text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.pmod(F.crc32(as_text), F.lit(folds))


def words_of(text: Column) -> Column:
    """The words of a text in order; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is worked out once per row.

    Inside a lambda an expression is evaluated again for each element; a bound value is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def number_within(df: DataFrame, group: str, order: list[str], rows: int, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    A group may hold most of the table, so each is dealt into slices by a hash of ``order``, rows are
    numbered within a slice, and the slices' counts give where each one starts. ``rows`` is the
    table's size and sets the number of slices. The result depends on the rows only.
    """
    slices = 1 + rows // 20_000
    dealt = df.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "__slice").agg(F.count("*").alias("__rows"))
        .select(group, "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    place = Window.partitionBy(group, "__slice").orderBy(*order)
    return (
        dealt.withColumn("__place", F.row_number().over(place) - 1)
        .join(starts, [group, "__slice"])
        .withColumn(name, F.col("__start") + F.col("__place"))
        .drop("__slice", "__start", "__place")
    )
