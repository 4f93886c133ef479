"""Intermediate tables in the session's shared folder, and batches for tasks in Python."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.sources.storage import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that later steps and retries reuse it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut smaller, so that a task holds the words of few documents at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
