"""Versioned tables: every write makes a new version, and old versions stay readable.

A version is the rows of some runs (see ``runs``), less the rows that its updates replaced:

- overwrite: the rows of its own run only;
- append: one run more than the version before;
- update: likewise, with the changed rows in the new run and their former selves in ``replaced``;
- restore: the runs of the older version again, so nothing is copied.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.runs import RunFolders

REPLACED_SCHEMA = StructType().add("of_run", "long").add("_row_id", "long")


class VersionError(ValueError):
    """Raised for a version or time the table cannot be read at."""


class VersionedTable:
    """A table kept as a sequence of versions below ``path``, which may hold none yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.runs = RunFolders(spark, path)

    def history(self) -> DataFrame:
        """One row per version, newest first: version, operation, num_rows, committed_at."""
        rows = [(at, c.operation, c.num_rows, c.committed_at) for at, c in enumerate(self.runs.log())]
        return self.spark.createDataFrame(
            rows[::-1], "version bigint, operation string, num_rows bigint, committed_at timestamp_ntz")

    def _commit_at(self, version: int | None) -> Row:
        log = self.runs.log()
        if not log or (version is not None and not 0 <= version < len(log)):
            raise VersionError(f"{self.runs.path} has no version {'yet' if version is None else version}")
        return log[-1 if version is None else version]

    def as_of(self, version: int | None = None) -> DataFrame:
        """The table's rows at ``version`` (the latest by default)."""
        return self._rows(self._commit_at(version)).drop("_run", "_row_id")

    def as_of_timestamp(self, at: datetime) -> DataFrame:
        """The rows of the last version committed at or before ``at`` (a UTC time without zone,
        like the recorded commit times)."""
        eligible = [version for version, c in enumerate(self.runs.log()) if c.committed_at <= at]
        if not eligible:
            raise VersionError(f"{self.runs.path} has no version committed at or before {at}")
        return self.as_of(eligible[-1])

    def _rows(self, commit: Row) -> DataFrame:
        rows = self.runs.read(commit.runs, StructType.fromJson(json.loads(commit.table_schema)).add("_row_id", "long"))
        updates = {c._run for c in self.runs.log() if c.operation == "update"}.intersection(commit.runs)
        if not updates:
            return rows
        replaced = self.runs.read(sorted(updates), REPLACED_SCHEMA, "replaced").select(F.col("of_run").alias("_run"), "_row_id")
        return rows.join(replaced, ["_run", "_row_id"], "left_anti")

    def write(self, df: DataFrame, mode: str = "overwrite") -> int:
        """Overwrite or append; returns the new version number."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unsupported mode {mode}")
        run, n = self.runs.write(df.withColumn("_row_id", F.monotonically_increasing_id()))
        before = self.runs.log()[-1] if mode == "append" and self.runs.log() else Row(num_rows=0, runs=[])
        self.runs.finish(run, mode, before.num_rows + n, [*before.runs, run], df.schema)
        return len(self.runs.log()) - 1

    def update(self, assignments: dict[str, Column], where: Column) -> int:
        """Set columns of rows matching ``where``; a NULL predicate does not match.

        Only matching rows are written: as they are now, and as the ids of those they replace.
        """
        last = self._commit_at(None)
        matching = self._rows(last).filter(where)
        run, _ = self.runs.write(matching.withColumns(assignments).drop("_run").withColumn("_row_id", F.monotonically_increasing_id()))
        self.runs.write(matching.select(F.col("_run").alias("of_run"), "_row_id"), "replaced", run=run)
        self.runs.finish(run, "update", last.num_rows, [*last.runs, run], StructType.fromJson(json.loads(last.table_schema)))
        return len(self.runs.log()) - 1

    def compact(self, target_files: int = 1) -> int:
        """Write the current rows as one run of ``target_files`` files, as a new version with the same rows.

        Earlier versions keep their own files. ``coalesce`` merges read splits without a shuffle.
        """
        rows = self.as_of().coalesce(max(1, target_files))
        run, n = self.runs.write(rows.withColumn("_row_id", F.monotonically_increasing_id()))
        self.runs.finish(run, "compact", n, [run], rows.schema)
        return len(self.runs.log()) - 1

    def restore(self, version: int) -> int:
        """Make ``version`` current again as a new version; later versions stay readable."""
        target = self._commit_at(version)
        number = self.runs.log()[-1]._run + 1
        self.runs.finish(number, "restore", target.num_rows, target.runs, StructType.fromJson(json.loads(target.table_schema)))
        return len(self.runs.log()) - 1
