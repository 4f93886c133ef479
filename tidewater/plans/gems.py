"""Gem prices: average price by clarity, and the clarity price table kept as versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_number
from tidewater.operators.profile import profile_columns, with_types
from tidewater.operators.versions import VersionedTable
from tidewater.sources.catalog import read_catalog_table, save_table
from tidewater.sources.storage import fresh_path
from tidewater.sources.tables import read_table

# The cut and the price a gem must beat to be counted.
IDEAL_CUT = "Ideal"
PRICE_THRESHOLD = 1000


def average_price_by_clarity(gems: DataFrame, cut: str = IDEAL_CUT, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Mean price per clarity of gems of ``cut`` priced above ``threshold``, highest first.

    The price text counts only when it is a plain number (spaces around it are ignored).
    """
    price = parse_number("price")
    return (
        gems.filter((F.col("cut") == cut) & (price > threshold))
        .groupBy("clarity")
        .agg(F.avg(price).alias("avg_price"))
        .orderBy(F.col("avg_price").desc())
    )


def avg_price_by_clarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price by clarity of Ideal gems above 1000, stored as a table and read back."""
    result = average_price_by_clarity(read_table(spark, data_dir, "gems"))
    save_table(result, "dev", "avg_price_by_clarity")
    return read_catalog_table(spark, "dev", "avg_price_by_clarity").orderBy(F.col("avg_price").desc())


def import_gems(landed: DataFrame) -> DataFrame:
    """Store landed gems as a table with the column types their values show; return the columns' profile.

    The profile has one row per column. It is stored and read for the types, so values are read once
    to find them and once to write the table.
    """
    spark = landed.sparkSession
    save_table(profile_columns(landed), "raw", "gem_columns")
    profile = read_catalog_table(spark, "raw", "gem_columns")
    types = {row.column_name: row.data_type for row in profile.collect()}
    save_table(with_types(landed, types), "raw", "gems_imported")
    return profile


def clarity_price_versions(spark: SparkSession, data_dir: str, through_update: bool = False) -> VersionedTable:
    """A new versioned clarity price table after write, append, update and restore.

    Version 0 writes the averages, 1 appends them again, 2 renames clarity ``SI2`` to
    ``SI2_old`` and 3 restores version 1. With ``through_update`` the restore is left out.
    """
    result = average_price_by_clarity(read_table(spark, data_dir, "gems"))
    table = VersionedTable(spark, fresh_path(spark, "clarity_prices"))
    table.write(result, "overwrite")
    table.write(result, "append")
    table.update({"clarity": F.lit("SI2_old")}, F.col("clarity") == "SI2")
    if not through_update:
        table.restore(1)
    return table


def gems_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history of the clarity price table, newest first."""
    return clarity_price_versions(spark, data_dir).history()


def gems_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clarity price table as it was at version 2 (after the update)."""
    return clarity_price_versions(spark, data_dir).as_of(2)


def gems_timestamp_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clarity price table as of the commit time of version 1."""
    table = clarity_price_versions(spark, data_dir)
    return table.as_of_timestamp(table.history().filter("version = 1").first().committed_at)


def gems_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore version 1 of the clarity price table and read the current rows."""
    table = clarity_price_versions(spark, data_dir, through_update=True)
    table.restore(1)
    return table.as_of()


# The same question in Spark SQL over the gems table registered as ``gems``.
AVG_PRICE_BY_CLARITY_SPARK_SQL = """
    SELECT clarity, avg(try_cast(trim(price) AS double)) AS avg_price
    FROM gems
    WHERE cut = 'Ideal'
      AND trim(price) RLIKE '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'
      AND try_cast(trim(price) AS double) > 1000
    GROUP BY clarity
    ORDER BY avg_price DESC
"""

AVG_PRICE_BY_CLARITY_SQL = """
    SELECT clarity, avg(TRY_CAST(trim(price) AS DOUBLE)) AS avg_price
    FROM gems
    WHERE cut = 'Ideal'
      AND regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      AND TRY_CAST(trim(price) AS DOUBLE) > 1000
    GROUP BY clarity ORDER BY avg_price DESC
"""

GEMS_VERSION_AS_OF_SQL = f"""
    WITH r AS ({AVG_PRICE_BY_CLARITY_SQL})
    SELECT CASE WHEN clarity = 'SI2' THEN 'SI2_old' ELSE clarity END AS clarity, avg_price FROM r
    UNION ALL
    SELECT CASE WHEN clarity = 'SI2' THEN 'SI2_old' ELSE clarity END AS clarity, avg_price FROM r
"""

GEMS_TWICE_SQL = f"""
    WITH r AS ({AVG_PRICE_BY_CLARITY_SQL})
    SELECT clarity, avg_price FROM r UNION ALL SELECT clarity, avg_price FROM r
"""


# The profile of the gems table as text, one SELECT per column.
GEM_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT {position}::INTEGER AS position, '{name}' AS column_name,
           CASE WHEN count(v) > 0 AND bool_and(regexp_full_match(trim(v), '-?[0-9]+') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN count(v) > 0 AND bool_and(regexp_full_match(trim(v), '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                ELSE 'string' END AS data_type,
           count(*) - count(v) AS missing, count(DISTINCT v) AS distinct_values
    FROM (SELECT nullif({name}::VARCHAR, '') AS v FROM gems)"""
    for position, name in enumerate(("gem_id", "carat", "cut", "color", "clarity", "depth", "price"), 1))
