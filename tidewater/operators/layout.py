"""File layout of stored tables: inventories, partition pruning, clustering and compaction.

Without a table format's transaction log, file-level facts come from Spark's hidden
``_metadata`` columns (path, name, size, modification time of the file each row came from).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import wall_clock_micros
from tidewater.sources.catalog import qualified, read_catalog_table, save_table, set_table_location, table_location
from tidewater.sources.storage import fresh_path

# Size a rewritten file should approach.
TARGET_FILE_BYTES = 128 * 1024 * 1024


# ---------------------------------------------------------------- inventory

def file_inventory(df: DataFrame, value_cols: Sequence[str] = ()) -> DataFrame:
    """One row per data file a table read touches: path, name, size, modification time, row
    count and the min and max of ``value_cols`` in that file. Files without rows do not appear.
    """
    meta = [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]
    ranges = []
    for c in value_cols:
        ranges += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return (
        df.select(*meta, *value_cols)
        .groupBy("file_path", "file_name", "size_bytes", "modified_at")
        .agg(F.count(F.lit(1)).alias("num_rows"), *ranges)
    )


def table_detail(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Rows, partition columns, data files and bytes of a stored table, as one row."""
    name = qualified(spark, namespace, table)
    partition_cols = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    inventory = file_inventory(read_catalog_table(spark, namespace, table))
    return inventory.agg(
        F.sum("num_rows").cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).alias("num_files"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
    ).select(
        F.coalesce("num_rows", F.lit(0).cast("bigint")).alias("num_rows"),
        F.array(*[F.lit(c) for c in partition_cols]).cast("array<string>").alias("partition_columns"),
        "num_files",
        F.coalesce("size_bytes", F.lit(0).cast("bigint")).alias("size_bytes"),
    )


def input_bytes(df: DataFrame) -> tuple[int, int]:
    """Total bytes and number of the data files behind a file-based DataFrame."""
    row = (
        df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        .distinct()
        .agg(F.sum("s").alias("bytes"), F.count(F.lit(1)).alias("files"))
        .collect()[0]
    )
    return int(row["bytes"] or 0), int(row["files"] or 0)


def files_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


# ---------------------------------------------------------------- partitioning

def partitioned_write(df: DataFrame, namespace: str, table: str, cols: Sequence[str], location: str | None = None) -> str:
    """Store ``df`` with one folder per value of ``cols`` (NULL included).

    Rows are first hash-rebalanced on the partition columns so each task writes few folders
    and each folder gets few files; adaptive execution splits a value that holds too many rows.
    """
    balanced = df.hint("rebalance", *cols)
    return save_table(balanced, namespace, table, partition_by=cols, location=location)


# ---------------------------------------------------------------- clustering

def _sortable_number(c: Column, dtype: str) -> Column:
    """A number that orders like a numeric, date or time column."""
    if dtype.startswith("timestamp"):
        return wall_clock_micros(c).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def _range_bucket(df: DataFrame, col: str, dtype: str, buckets: int, relative_error: float) -> Column:
    """Range number of a column's value, spread over ``0 .. buckets - 1`` (NULL in 0).

    Values are first placed among up to ``buckets`` ranges holding about equally many rows;
    the range numbers are then stretched over the whole span, so a column with few distinct
    values still reaches the top bits of the Z value instead of only its lowest ones.

    Numbers and times get their edges from approximate quantiles. For text, the distinct values are
    range-partitioned and the smallest of each partition is an edge, so only the edges leave the
    cluster; they are compared with the whole text, never a prefix.
    """
    if dtype == "string":
        ranges = df.select(F.col(col).alias("v")).dropna().distinct().repartitionByRange(buckets, "v")
        smallest = ranges.groupBy(F.spark_partition_id()).agg(F.min("v").alias("v")).select("v").collect()
        edges = sorted(row.v for row in smallest)
        key = F.col(col)
        edge_array = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<string>")
    else:
        key = _sortable_number(F.col(col), dtype)
        probs = [i / buckets for i in range(1, buckets)]
        quantiles = df.select(key.alias("k")).approxQuantile("k", probs, relative_error)
        edges = sorted(set(quantiles))
        edge_array = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    ranges = len(edges) + 1
    bucket = F.size(F.filter(edge_array, lambda e: e < key)) + F.lit(1)
    stretched = F.floor(bucket * F.lit(buckets - 1) / F.lit(ranges))
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(stretched).cast("long")


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 8, relative_error: float = 0.001) -> Column:
    """A Z-order (Morton) value interleaving per-column range buckets of ``cols``.

    Each column is mapped to ``2**bits`` buckets of about equal row counts, so skewed columns
    still spread over all buckets; interleaving the bucket bits keeps rows close in every
    column close in the Z value.
    """
    dtypes = dict(df.dtypes)
    buckets = [_range_bucket(df, c, dtypes[c], 2**bits, relative_error) for c in cols]
    z = F.lit(0).cast("long")
    n = len(cols)
    for bit in range(bits):
        for i, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * n + i))
    return z


def zorder_rewrite(df: DataFrame, location: str, cols: Sequence[str], num_files: int) -> DataFrame:
    """Write ``df`` to ``location`` clustered on ``cols`` and record each file's value ranges.

    Rows are range-partitioned on their Z-order value into ``num_files`` tasks and sorted
    within each, so every file covers a narrow range of every clustering column. A hash of the
    whole row breaks ties, so even a Z value shared by a large share of the rows is spread over
    several files. The ranges are stored beside the data (``<location>_file_ranges``) so a
    reader can skip files. Returns the rows read back from the new location.
    """
    spark = df.sparkSession
    clustered = (
        df.withColumn("__z", zorder_key(df, cols))
        .withColumn("__tie", F.xxhash64(*df.columns))
        .repartitionByRange(num_files, "__z", "__tie")
        .sortWithinPartitions("__z")
        .drop("__z", "__tie")
    )
    clustered.write.mode("errorifexists").parquet(location)
    written = spark.read.schema(df.schema).parquet(location)
    file_inventory(written, cols).write.mode("errorifexists").parquet(f"{location}_file_ranges")
    return written


def files_overlapping(ranges: DataFrame, col: str, low, high) -> DataFrame:
    """Files whose recorded range of ``col`` meets ``[low, high]``; the others can be skipped."""
    return ranges.filter((F.col(f"max_{col}") >= F.lit(low)) & (F.col(f"min_{col}") <= F.lit(high)))


def read_skipping(spark: SparkSession, location: str, schema, col: str, low, high) -> DataFrame:
    """Read a clustered table, opening only files whose recorded ``col`` range meets
    ``[low, high]``; the caller still filters rows. Only the list of matching file paths (one
    per file, not per row) reaches the driver."""
    ranges = spark.read.parquet(f"{location}_file_ranges")
    files = [r.file_path for r in files_overlapping(ranges, col, low, high).select("file_path").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files)


# ---------------------------------------------------------------- compaction

def compact_table(spark: SparkSession, namespace: str, table: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a table's files into fewer files near ``target_bytes`` and switch the table to them.

    The copy goes to a new folder; reads still running on the old files are unaffected, and the
    table points at the new folder only once it is complete. ``coalesce`` merges read splits
    without a shuffle, so each output task streams about ``target_bytes`` of input into one file.
    """
    current = read_catalog_table(spark, namespace, table)
    total, files = input_bytes(current)
    n = min(files_for(total, target_bytes), max(files, 1))
    location = fresh_path(spark, f"{table}_compacted")
    current.coalesce(n).write.mode("errorifexists").parquet(location)
    set_table_location(spark, namespace, table, location)
    return read_catalog_table(spark, namespace, table)


__all__ = [
    "TARGET_FILE_BYTES",
    "compact_table",
    "file_inventory",
    "files_for",
    "files_overlapping",
    "input_bytes",
    "partitioned_write",
    "read_skipping",
    "table_detail",
    "table_location",
    "zorder_key",
    "zorder_rewrite",
]
