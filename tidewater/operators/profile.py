"""Column types and completeness of text tables, found from their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+([.][0-9]+)?$"


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per text column: position, name, the type that fits all values, missing and distinct ones.

    NULL and empty text are missing. Spaces around a value do not matter to its type: ``bigint`` if all are
    whole numbers of 64 bits, else ``double`` if all are plain decimal numbers, else ``string``, also for a
    column without values.

    All columns are profiled in one pass: cells are counted per column and value, which leaves a hot
    value one row per task, and the distinct values are then summed up per column.
    """
    cells = F.array(*[
        F.struct(F.lit(at).alias("position"), F.lit(name).alias("column_name"), F.nullif(F.col(f"`{name}`"), F.lit("")).alias("value"))
        for at, name in enumerate(table.columns, 1)])
    counted = table.select(F.inline(cells)).groupBy("position", "column_name", "value").agg(F.count("*").alias("n"))
    plain = F.trim("value")
    whole = F.when(plain.isNotNull(), plain.rlike(WHOLE_NUMBER) & plain.try_cast("bigint").isNotNull())
    return counted.groupBy("position", "column_name").agg(
        F.when(F.every(whole), "bigint").when(F.every(plain.rlike(DECIMAL_NUMBER)), "double").otherwise("string").alias("data_type"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    ).select("position", "column_name", "data_type", "missing", "distinct_values")


def with_types(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """The table with its text columns turned into ``types``; text columns stay as they are, missing numbers are NULL."""
    return table.select(*[
        F.col(f"`{name}`") if types[name] == "string" else F.nullif(F.trim(f"`{name}`"), F.lit("")).cast(types[name]).alias(name)
        for name in table.columns])
