"""Tables written run by run: every run adds a folder, and readers choose among runs by a column.

Layout below a table's folder::

    rows/_run=<n>/...     the rows of one run, never changed afterwards
    log/_run=<n>/...      one small row per finished run

The log row is written last, so a run that fails part way is never read; the next one takes the next
number. Only the log, one row per run, is read by the program; rows are found by partition filters.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "_run bigint, operation string, num_rows bigint, committed_at timestamp_ntz, runs array<bigint>, table_schema string"


class RunFolders:
    """The runs of one table. One writer at a time; two that race get different numbers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log: list[Row] | None = None

    def log(self) -> list[Row]:
        """One row per finished run, oldest first."""
        if self._log is None:
            # A table's first reader starts its log with an empty entry, so that there is one to read.
            start = self.spark.createDataFrame([], LOG_SCHEMA).drop("_run")
            start.write.mode("ignore").parquet(f"{self.path}/log/_run=-1")
            self._log = sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect(), key=lambda row: row._run)
        return self._log

    def write(self, df: DataFrame, folder: str = "rows", partition_by: Sequence[str] = (), run: int | None = None) -> tuple[int, int]:
        """Write ``df`` as the next run, or as a further folder of ``run``; returns the run and its rows."""
        first = self.log()[-1]._run + 1 if self.log() else 0
        for number in [run] if run is not None else itertools.count(first):
            # Counted while writing; a run left unfinished by a failure keeps its number.
            written = Observation()
            observed = df.observe(written, F.count(F.lit(1)).alias("rows"))
            try:
                observed.write.partitionBy(*partition_by).mode("errorifexists").parquet(f"{self.path}/{folder}/_run={number}")
            except AnalysisException as error:
                if run is not None or error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                continue
            return number, written.get["rows"]
        raise AssertionError("unreachable")

    def finish(self, run: int, operation: str, num_rows: int, runs: Sequence[int], schema: StructType) -> None:
        """Make a run count: from now on the table consists of the rows of ``runs``."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        if self.log():
            now = max(now, self.log()[-1].committed_at + timedelta(microseconds=1))
        row = Row(_run=run, operation=operation, num_rows=num_rows, committed_at=now, runs=list(runs), table_schema=schema.json())
        entry = self.spark.createDataFrame([tuple(row)], LOG_SCHEMA).drop("_run")
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/log/_run={run}")
        self._log = [*self.log(), row]

    def read(self, runs: Sequence[int], schema: StructType, folder: str = "rows") -> DataFrame:
        """The rows of some runs, with their ``_run``."""
        full = StructType([*schema.fields]).add("_run", "long")
        if not runs:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(f"{self.path}/{folder}").filter(F.col("_run").isin(list(runs)))
