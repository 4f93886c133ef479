"""Named tables in the session catalog, stored below the shared root.

The warehouse keeps its layers in separate namespaces: ``raw`` for loaded sources, ``dev`` for
models, ``failures`` for stored check violations and ``audit`` for the run log. Each namespace
is a database whose location is a folder below the shared root, so managed tables land on shared
storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.storage import lake_path


def ensure_namespace(spark: SparkSession, name: str) -> str:
    """Create the namespace if it is missing and return its name."""
    location = lake_path(spark, "catalog", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def qualified(spark: SparkSession, namespace: str, table: str) -> str:
    return f"`{ensure_namespace(spark, namespace)}`.`{table}`"


def save_table(
    df: DataFrame,
    namespace: str,
    table: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> str:
    """Write ``df`` as a table and return its qualified name.

    ``overwrite`` replaces the contents, ``append`` adds rows (keeping repeats), and
    ``errorifexists`` creates the table and fails if it exists. With ``location`` the table
    keeps its files there (an external table whose location can later be switched).
    """
    spark = df.sparkSession
    name = qualified(spark, namespace, table)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return name


def read_catalog_table(spark: SparkSession, namespace: str, table: str, refresh: bool = False) -> DataFrame:
    """Read a table by name.

    Spark refreshes its cached file listing after its own writes. ``refresh`` drops the cache
    for files changed behind Spark's back (another process, a location switch); on a table with
    thousands of partitions that costs a full re-listing, so it is off by default.
    """
    name = qualified(spark, namespace, table)
    if refresh:
        spark.catalog.refreshTable(name)
    return spark.table(name)


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{ensure_namespace(spark, namespace)}.{table}")


def drop_table(spark: SparkSession, namespace: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(spark, namespace, table)}")


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    """The folder a table keeps its files in."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(spark, namespace, table)}")
    found = rows.filter("col_name = 'Location'").select("data_type").collect()
    return found[0][0]


def set_table_location(spark: SparkSession, namespace: str, table: str, location: str) -> None:
    """Point a table at another folder of files with the same schema."""
    name = qualified(spark, namespace, table)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def materialize(df: DataFrame, namespace: str, name: str, kind: str = "table") -> DataFrame:
    """Make a model available under ``name`` the way its kind asks.

    ``ephemeral`` returns the lazy DataFrame for consumers to inline; ``view`` registers a view
    that is recomputed on every read; ``table`` stores the rows (replacing earlier ones) and
    returns them as read back.
    """
    if kind == "ephemeral":
        return df
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        save_table(df, namespace, name)
        return read_catalog_table(df.sparkSession, namespace, name)
    raise ValueError(f"unknown materialisation {kind}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in memory (spilling to disk) for repeated use inside the block, then release it."""
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()
