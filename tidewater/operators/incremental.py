"""Incremental tables: loads that add to a stored table instead of rebuilding it.

An ``IncrementalTable`` is a catalog table plus a record of its column names and types, taken
when the table is (re)built. Every later load is checked against that record first, so a batch
whose columns or types drifted is refused instead of silently widening or corrupting the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.columns import date_literal
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.quality import schema_changes, schema_differences
from tidewater.sources.catalog import qualified, read_catalog_table, save_table, table_exists
from tidewater.sources.storage import fresh_path


class SchemaChangeError(ValueError):
    """Raised when a batch's columns or types differ from the stored table's."""


class IncrementalTable:
    """A table in ``namespace`` that grows by guarded appends.

    With a ``watermark`` column the table also keeps its high-water mark (the largest value of
    that column and the row count) in a one-row side table, updated from metrics observed while
    each write runs. Incremental loads read the mark instead of scanning the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table: str,
        partition_by: Sequence[str] = (),
        watermark: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.table = table
        self.partition_by = tuple(partition_by)
        self.watermark = watermark
        self.columns_table = f"{table}__columns"
        self.mark_table = f"{table}__high_water"
        # What this object last wrote (one writer at a time), so it need not read it back.
        self._schema: StructType | None = None
        self._mark: tuple | None = None

    @property
    def name(self) -> str:
        return qualified(self.spark, self.namespace, self.table)

    # ------------------------------------------------------------ state

    def exists(self) -> bool:
        return table_exists(self.spark, self.namespace, self.table) and table_exists(
            self.spark, self.namespace, self.columns_table
        )

    def read(self) -> DataFrame:
        """The stored rows, columns in the order they were recorded (partition columns
        included)."""
        stored = read_catalog_table(self.spark, self.namespace, self.table)
        if not self.partition_by:
            return stored
        if table_exists(self.spark, self.namespace, self.columns_table):
            return stored.select(*[f.name for f in self.recorded_schema().fields])
        return stored

    def recorded_schema(self) -> StructType:
        """The column names and types recorded when the table was last built."""
        if self._schema is None:
            rows = read_catalog_table(self.spark, self.namespace, self.columns_table).orderBy("position").collect()
            self._schema = StructType.fromDDL(", ".join(f"`{r.column_name}` {r.data_type}" for r in rows))
        return self._schema

    def _record_schema(self, schema: StructType) -> None:
        rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
        record = self.spark.createDataFrame(rows, "position int, column_name string, data_type string")
        save_table(record, self.namespace, self.columns_table)
        self._schema = StructType.fromDDL(", ".join(f"`{n}` {t}" for _, n, t in rows))

    def _stored_mark(self) -> tuple | None:
        """(value, rows) of the recorded high-water mark, or None without one.

        The mark is written after the rows. If a job died in between or another one appended, the
        table holds more rows than the mark says and the mark is worked out anew. Counting rows reads
        only the files' footers.
        """
        if not self.watermark or not table_exists(self.spark, self.namespace, self.mark_table):
            return None
        if self._mark is None:
            row = read_catalog_table(self.spark, self.namespace, self.mark_table).collect()[0]
            self._mark = (row["value"], row["rows"])
        if self._mark[1] != read_catalog_table(self.spark, self.namespace, self.table).count():
            self.refresh_mark()
            row = read_catalog_table(self.spark, self.namespace, self.mark_table).collect()[0]
            self._mark = (row["value"], row["rows"])
        return self._mark

    def stored_max(self, col: str):
        """Largest stored value of ``col`` (NULL for an empty table), read before a load.

        The watermark column is answered from the recorded mark; any other column is scanned.
        """
        if col == self.watermark and self._stored_mark() is not None:
            return self._stored_mark()[0]
        return self.read().agg(F.max(col)).collect()[0][0]

    def stored_rows(self) -> int:
        """Rows in the table: from the recorded mark when there is one."""
        if self.watermark and self._stored_mark() is not None:
            return self._stored_mark()[1]
        return self.read().count()

    def refresh_mark(self) -> None:
        """Recompute the high-water mark from the stored rows.

        The mark is written right after each load; if a job dies between the two writes, this
        restores it (one pass over the watermark column).
        """
        if not self.watermark:
            return
        stats = self.read().agg(F.max(self.watermark).alias("value"), F.count(F.lit(1)).alias("rows"))
        save_table(stats, self.namespace, self.mark_table)
        self._mark = None

    def _write(self, df: DataFrame, mode: str, write_tasks: int | None = None) -> None:
        """Write ``df`` and, for a watermarked table, update the mark from the write's metrics."""
        if not self.watermark:
            save_table(self._balanced(df, write_tasks), self.namespace, self.table, mode=mode, partition_by=self.partition_by)
            return
        metrics = Observation(f"mark_{uuid.uuid4().hex}")
        # Observed after the shuffle, in the writing stage: a map stage run again after a lost
        # executor would count its rows twice, the final stage counts each partition once.
        observed = self._balanced(df, write_tasks).observe(
            metrics, F.max(self.watermark).alias("value"), F.count(F.lit(1)).alias("rows")
        )
        old = self._stored_mark() if mode == "append" else None
        save_table(observed, self.namespace, self.table, mode=mode, partition_by=self.partition_by)
        got = metrics.get
        value, rows = got["value"], got["rows"]
        if old is not None:
            value = old[0] if value is None else value if old[0] is None else max(value, old[0])
            rows += old[1]
        dtype = dict(df.dtypes)[self.watermark]
        mark = self.spark.createDataFrame([(value, rows)], f"value {dtype}, rows bigint")
        save_table(mark, self.namespace, self.mark_table)
        self._mark = (value, rows)

    # ------------------------------------------------------------ loads

    def rebuild(self, df: DataFrame, write_tasks: int = 1) -> DataFrame:
        """Replace the table with ``df`` and record its schema: a first build or a full refresh.

        A partitioned table is written by ``write_tasks`` tasks, or as many as the session shuffles into
        if that is more; let it follow the size of the input (see ``layout.files_for``).
        """
        self._write(df, "overwrite", max(write_tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))))
        self._record_schema(df.schema)
        return self.read()

    def schema_changes(self, batch: DataFrame) -> DataFrame:
        """Differences between ``batch`` and the recorded schema, one row per column."""
        return schema_changes(self.spark, batch, self.recorded_schema())

    def guard(self, batch: DataFrame) -> DataFrame:
        """Return ``batch`` if it fits the recorded schema, else raise ``SchemaChangeError``."""
        diffs = schema_differences(batch.schema, self.recorded_schema())
        if diffs:
            raise SchemaChangeError(f"batch does not match {self.name}: {diffs}")
        return batch

    def append(self, batch: DataFrame) -> DataFrame:
        """Append a guarded batch, keeping repeats. Returns the batch."""
        self.guard(batch)
        self._write(batch, "append")
        return batch

    def append_newer(self, batch: DataFrame, col: str) -> DataFrame:
        """First run loads the whole batch; later runs append rows whose ``col`` is strictly
        above the stored maximum (late rows at or below it, and NULLs, are never loaded).

        An existing but empty table counts as a first run. Returns the rows appended.
        """
        if not self.exists():
            self.rebuild(batch)
            return batch
        if self.stored_rows() == 0:
            return self.append(batch)
        high = self.stored_max(col)
        newer = batch.filter(F.col(col) > F.lit(high)) if high is not None else batch.limit(0)
        return self.append(newer)

    def append_range(self, batch: DataFrame, col: str, start: date | str | None, end: date | str | None) -> DataFrame:
        """Append the rows whose ``col`` lies in ``[start, end]`` (both inclusive).

        A first run loads everything; the range applies only when both bounds are given. There
        is no key, so loading a range twice appends it twice. Returns the rows appended.
        """
        if not self.exists():
            self.rebuild(batch)
            return batch
        if start is None or end is None:
            return self.append_newer(batch, col)
        return self.append(batch.filter(F.col(col).between(date_literal(start), date_literal(end))))

    def replace_days(self, batch: DataFrame, col: str, start: date, end: date) -> DataFrame:
        """Replace the day partitions ``[start, end)`` of a table partitioned by ``col``.

        Days that receive rows are overwritten in one dynamic-overwrite job; days of the window
        without rows are emptied with a static partition overwrite. Other days are untouched,
        so running the same window again gives the same table; a table that does not exist yet
        is created with the window's days only. Returns the window's rows as stored.
        """
        if self.partition_by != (col,):
            raise ValueError(f"{self.name} is not partitioned by {col}")
        window = batch.filter((F.col(col) >= date_literal(start)) & (F.col(col) < date_literal(end)))
        if not self.exists():
            self.rebuild(window)
        else:
            self.guard(window)
            physical = read_catalog_table(self.spark, self.namespace, self.table)
            table_cols = physical.columns
            conf = self.spark.conf
            previous = conf.get("spark.sql.sources.partitionOverwriteMode")
            conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            try:
                self._balanced(window).select(*table_cols).write.insertInto(self.name, overwrite=True)
            finally:
                conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            filled = {r[0] for r in window.select(col).distinct().collect()}
            days = [start + timedelta(days=i) for i in range((end - start).days)]
            empty = [d for d in days if d not in filled]
            if empty:
                data_fields = [f for f in physical.schema.fields if f.name != col]
                self.spark.createDataFrame([], StructType(data_fields)).createOrReplaceTempView("__empty_day")
                for d in empty:
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE {self.name} PARTITION ({col} = DATE'{d.isoformat()}') "
                        f"SELECT * FROM __empty_day"
                    )
        stored = self.read()
        return stored.filter((F.col(col) >= date_literal(start)) & (F.col(col) < date_literal(end)))

    def _balanced(self, df: DataFrame, write_tasks: int | None = None) -> DataFrame:
        """Arrange rows for a partitioned write so each partition value gets few files.

        A load of a few partition values is rebalanced on them and sized by adaptive execution.
        A full build is range-partitioned on (partition values, row hash) into ``write_tasks``
        tasks: each writes a contiguous run of values, so a value gets one file (a value holding
        many rows is split across tasks by the hash) and the write runs on every core.
        """
        if not self.partition_by:
            return df
        if write_tasks:
            return df.repartitionByRange(write_tasks, *self.partition_by, F.xxhash64(*df.columns))
        return df.hint("rebalance", *self.partition_by)


def replay_high_water(rows: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    """The rows that sequential high-water loads of every batch would have appended.

    Loading batches in ``batch_col`` order into an empty table, the first batch loads all its
    rows and each later batch loads rows with ``order_col`` strictly above the stored maximum.
    The stored maximum before a batch is the largest ``order_col`` of all earlier batches
    (a row either was loaded or was not above the maximum already), so one job computes what
    thousands of small loads would: a per-batch summary (one row per batch), a running maximum
    over it, and a join back. The summary is stored first, so that its size is known and the rows
    need not be shuffled to join it. If the first batch held only NULL values, nothing later loads.
    """
    per_batch = rows.groupBy(batch_col).agg(F.max(order_col).alias("__batch_max"))
    # One row per batch (a load day): small however large the batches are.
    ordered = Window.orderBy(batch_col)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        F.col(batch_col).alias("__batch"),
        F.max("__batch_max").over(earlier).alias("__stored_max"),
        (F.row_number().over(ordered) == 1).alias("__first"),
        F.first("__batch_max").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .isNotNull()
        .alias("__first_has_max"),
    )
    path = fresh_path(rows.sparkSession, "load_marks")
    marks.write.parquet(path)
    stored = broadcast_if_small(rows.sparkSession.read.schema(marks.schema).parquet(path))
    joined = rows.join(stored, rows[batch_col] == stored["__batch"])
    loaded = joined.filter(
        F.col("__first") | (F.col("__first_has_max") & (F.col(order_col) > F.col("__stored_max")))
    )
    return loaded.select(*rows.columns)
