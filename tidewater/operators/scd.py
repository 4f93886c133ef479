"""Slowly changing dimensions.

A source snapshot (one extract run) is applied to a stored dimension or history:

- type 0 adds unseen keys and never changes a stored row;
- type 1 overwrites a key's values with the newest snapshot;
- type 2 keeps every version with a half-open validity interval ``[valid_from, valid_to)``,
  opening versions by ``updated_at`` (timestamp strategy) or by a change in watched columns
  (check strategy); ``valid_to`` NULL marks the open version;
- type 3 keeps a column's current and previous value.

Each step is one join of the snapshot with the stored rows on the key, so its cost follows the
size of the snapshot and of the dimension, not the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.columns import changed, ntz_literal, wall_clock_micros
from tidewater.operators.runs import RunFolders


def latest_per_key(
    snapshot: DataFrame, key: str | Sequence[str], updated_at: str, tie_columns: Sequence[str]
) -> DataFrame:
    """One row per key: the latest ``updated_at``, ties broken by ``tie_columns`` ascending with
    NULL last.

    The pick is a ``min_by`` aggregate over a sort key, so it combines partially inside each
    task: a key repeated millions of times never gathers in one place.
    """
    # Struct fields compare left to right; (is NULL, value) puts NULL last in ascending order.
    rank = F.struct(
        F.col(updated_at).isNull(),
        (-wall_clock_micros(updated_at)),
        *[F.struct(F.col(c).isNull(), F.col(c)) for c in tie_columns],
    )
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in snapshot.columns if c not in keys]
    picked = snapshot.groupBy(*keys).agg(F.min_by(F.struct(*columns), rank).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns]).select(*snapshot.columns)


# ---------------------------------------------------------------- type 2

def scd2_step(
    latest: DataFrame,
    snapshot: DataFrame,
    run_at: datetime,
    key: str,
    columns: Sequence[str],
    strategy: str = "timestamp",
    updated_at: str = "updated_at",
    watched: Sequence[str] = (),
    hard_deletes: bool = True,
) -> DataFrame:
    """Apply one deduplicated snapshot to the ``latest`` version of every key.

    ``latest`` holds one row per key ever seen: its open version, or its last one if it left the source.
    The result holds the versions that follow from each pair of latest and new row, none to two, with
    ``is_latest`` false for those that no later run can change. One join finds them all.

    - A new key opens a version; so does a returning one, no earlier than its last version closed.
    - A row that is newer than the open version, or differs in a watched column, closes it and opens another.
    - With ``hard_deletes``, a key missing from the snapshot closes at the run time, or when its version
      opened if that is later.
    """
    at = ntz_literal(run_at)
    old = latest.select(F.col(key).alias("__key"), F.struct(*columns, "valid_from", "valid_to").alias("old"))
    new = snapshot.select(F.col(key).alias("__new_key"), F.struct(*columns).alias("new"))
    pairs = old.join(new, F.col("__key") == F.col("__new_key"), "full")
    is_open = F.col("old.valid_to").isNull()
    if strategy == "timestamp":
        # A NULL time is not later: the open version stays.
        change_at = F.col(f"new.{updated_at}")
        newer = F.coalesce(change_at > F.col("old.valid_from"), F.lit(False))
    elif strategy == "check":
        change_at = at
        newer = F.lit(False)
        for c in watched:
            newer = newer | changed(F.col(f"old.{c}"), F.col(f"new.{c}"))
    else:
        raise ValueError(f"unknown strategy {strategy}")

    def version(row: str, valid_from: Column, valid_to: Column, is_latest: bool) -> Column:
        return F.struct(
            *[F.col(f"{row}.{c}").alias(c) for c in columns], valid_from.alias("valid_from"),
            valid_to.cast("timestamp_ntz").alias("valid_to"), F.lit(is_latest).alias("is_latest"))

    def kept(valid_to: Column, is_latest: bool = True) -> Column:
        return version("old", F.col("old.valid_from"), valid_to, is_latest)

    def opened(valid_from: Column) -> Column:
        return version("new", valid_from, F.lit(None), True)

    gone_at = F.greatest(at, F.col("old.valid_from")) if hard_deletes else F.lit(None)
    after = (
        F.when(F.col("old").isNull(), F.array(opened(change_at)))
        .when(F.col("new").isNull(), F.array(kept(F.coalesce("old.valid_to", gone_at))))
        .when(~is_open, F.array(kept(F.col("old.valid_to"), False), opened(F.greatest(change_at, F.col("old.valid_to")))))
        .when(newer, F.array(kept(change_at, False), opened(change_at)))
        .otherwise(F.array(kept(F.lit(None))))
    )
    return pairs.select(F.inline(after))


class Scd2History:
    """A type 2 history below ``path`` that snapshots are applied to one run at a time.

    Each run writes one folder: the latest version of every key, and the versions that it put behind one.
    The history is what all runs put behind and what the last one left as latest. A run reads the latest
    versions only, so its cost follows the size of the dimension, not the length of its history. A
    failed run is never read, and applying the same snapshot again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, columns: Sequence[str]):
        self.runs = RunFolders(spark, path)
        self.key = key
        self.columns = list(columns)

    def applied_runs(self) -> list[datetime]:
        """Run times already applied, oldest first."""
        return [datetime.fromisoformat(run.operation) for run in self.runs.log()]

    def _read(self, schema: StructType) -> DataFrame:
        stored = StructType([*schema.fields]).add("is_latest", "boolean")
        return self.runs.read([run._run for run in self.runs.log()], stored)

    def latest(self, schema: StructType) -> DataFrame:
        """The latest version of every key, open or not."""
        last = self.runs.log()[-1]._run if self.runs.log() else None
        return self._read(schema).filter(F.col("is_latest") & (F.col("_run") == F.lit(last))).select(*schema.names)

    def versions(self, schema: StructType) -> DataFrame:
        """Every version, closed and open."""
        last = self.runs.log()[-1]._run if self.runs.log() else None
        return self._read(schema).filter(~F.col("is_latest") | (F.col("_run") == F.lit(last))).select(*schema.names)

    def apply(self, snapshot: DataFrame, run_at: datetime, **options) -> None:
        """Apply one deduplicated snapshot taken at ``run_at`` and store the result."""
        schema = self.history_schema(snapshot)
        after = scd2_step(self.latest(schema), snapshot, run_at, self.key, self.columns, **options)
        run, rows = self.runs.write(after, partition_by=["is_latest"])
        self.runs.finish(run, run_at.isoformat(sep=" "), rows, [run], schema)

    def history_schema(self, snapshot: DataFrame) -> StructType:
        fields = [snapshot.schema[c] for c in self.columns]
        return StructType(fields).add("valid_from", "timestamp_ntz").add("valid_to", "timestamp_ntz")


def with_version_at(
    facts: DataFrame, history: DataFrame, key: str, day: str, columns: Sequence[str], version_from: str = "version_from"
) -> DataFrame:
    """Give each fact the ``columns`` that the version of its ``key`` had at the start of its ``day``.

    They and ``version_from``, that version's start, are NULL if no version was valid then. Every fact stays
    one row. ``facts`` must have none of these columns.

    Facts are first reduced to the days on which a key has any, which are few even for a key with most
    of the facts. A window over these days and the starts of the key's versions hands each day the last
    version started by then, so no fact is compared with several versions.
    """
    version = F.struct(*[F.col(c).alias(c) for c in columns], F.col("valid_from").alias(version_from), F.col("valid_to").alias("__to"))
    starts = (
        history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .select(F.col(key).alias("__key"), F.col("valid_from").alias("__at"), version.alias("__version"), F.lit(None).cast("date").alias("__day"))
    )
    days = (
        facts.select(F.col(key).alias("__key"), F.col(day).alias("__day")).dropna().distinct()
        .withColumn("__at", F.col("__day").cast("timestamp_ntz"))
    )
    # At equal times the version comes first, as it is valid from then on.
    in_time = Window.partitionBy("__key").orderBy("__at", F.col("__day").asc_nulls_first())
    dated = (
        starts.unionByName(days, allowMissingColumns=True)
        .withColumn("__version", F.last("__version", ignorenulls=True).over(in_time))
        .filter(F.col("__day").isNotNull() & (F.col("__version.__to").isNull() | (F.col("__version.__to") > F.col("__at"))))
        .select("__key", "__day", "__version.*")
    )
    matched = facts.join(dated, (F.col(key) == F.col("__key")) & (F.col(day) == F.col("__day")), "left")
    return matched.select(*facts.columns, *columns, version_from)


def as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Versions valid at ``at``: ``valid_from <= at < valid_to`` (open versions have no end)."""
    t = ntz_literal(at)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def current(history: DataFrame) -> DataFrame:
    """The open versions."""
    return history.filter(F.col("valid_to").isNull())


# ---------------------------------------------------------------- types 0, 1 and 3

def scd0_step(dim: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Rows of keys the dimension does not hold yet (to be appended)."""
    return snapshot.join(dim.select(key), key, "left_anti")


def scd1_step(dim: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """The dimension after overwriting every snapshot key with the snapshot's values."""
    return dim.join(snapshot.select(key), key, "left_anti").unionByName(snapshot.select(*dim.columns))


def scd3_step(dim: DataFrame, snapshot: DataFrame, run_at: datetime, key: str, col: str) -> DataFrame:
    """The dimension after a snapshot, keeping ``col``, ``previous_<col>`` and ``changed_at``.

    A change is a different value than the last one seen for the key (NULL equals only NULL);
    keys missing from the snapshot keep their values.
    """
    prev = f"previous_{col}"
    d = dim.select(
        F.col(key).alias("d_key"),
        F.col(col).alias("d_val"),
        F.col(prev).alias("d_prev"),
        F.col("changed_at").alias("d_at"),
    )
    s = snapshot.select(F.col(key).alias("s_key"), F.col(col).alias("s_val"))
    j = d.join(s, d["d_key"] == s["s_key"], "full")
    has_d, has_s = F.col("d_key").isNotNull(), F.col("s_key").isNotNull()
    moved = has_d & has_s & changed(F.col("d_val"), F.col("s_val"))
    return j.select(
        F.coalesce("d_key", "s_key").alias(key),
        F.when(has_s, F.col("s_val")).otherwise(F.col("d_val")).alias(col),
        F.when(moved, F.col("d_val")).when(has_d, F.col("d_prev")).alias(prev),
        F.when(moved, ntz_literal(run_at)).when(has_d, F.col("d_at")).alias("changed_at"),
    )

