"""Data quality checks.

A check is a DataFrame of violations: no rows means it passes. Checks are lazy, so a report can
run many of them, and each can be stored as a table for later inspection. Every check reads its
input once; checks that group or match rows shuffle only on the checked column, after partial
aggregation where there is one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.columns import ntz_literal, wall_clock_micros
from tidewater.sources.catalog import drop_table, ensure_namespace, read_catalog_table, save_table
from tidewater.sources.storage import fresh_path


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen in more than one row, with their row count ``n``."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent_col`` of the parent.

    Only distinct parent keys take part, so a parent key repeated many times is one row.
    """
    keys = parent.select(F.col(parent_col).alias("__parent_key")).filter(F.col("__parent_key").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Values of ``col`` outside ``values`` (compared exactly), with their row count ``n``.

    NULL passes and is not listed.
    """
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is zero or negative; NULL passes."""
    return df.filter(F.col(col) <= 0)


def check_min_row_count(df: DataFrame, minimum: int) -> DataFrame:
    """One row holding the row count ``n`` when it is below ``minimum``; otherwise none."""
    return df.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < minimum)


def check_predicate(df: DataFrame, violation, limit: int | None = 10) -> DataFrame:
    """Rows for which ``violation`` is true, at most ``limit`` of them (a sample to look at)."""
    bad = df.filter(violation)
    return bad.limit(limit) if limit is not None else bad


# ---------------------------------------------------------------- schema contracts

CONTRACT_DIFF_SCHEMA = "column_name string, expected_type string, actual_type string"
SCHEMA_CHANGE_SCHEMA = "column_name string, expected_type string, actual_type string, change string"


def schema_differences(actual: StructType, expected: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Differences between two schemas, names compared without regard to case.

    Each item is ``(column_name, expected_type, actual_type, change)`` where change is
    ``removed`` (only expected), ``added`` (only actual) or ``type_changed``.
    """
    exp = {f.name.lower(): f for f in expected.fields}
    act = {f.name.lower(): f for f in actual.fields}
    out: list[tuple[str, str | None, str | None, str]] = []
    for key, f in exp.items():
        if key not in act:
            out.append((f.name, f.dataType.simpleString(), None, "removed"))
        elif act[key].dataType != f.dataType:
            out.append((f.name, f.dataType.simpleString(), act[key].dataType.simpleString(), "type_changed"))
    for key, f in act.items():
        if key not in exp:
            out.append((f.name, None, f.dataType.simpleString(), "added"))
    return out


def check_contract(spark: SparkSession, df: DataFrame, declared: StructType | str) -> DataFrame:
    """One row per declared column that is missing or typed differently, and per extra column."""
    declared = _as_struct(declared)
    rows = [(n, e, a) for n, e, a, _ in schema_differences(df.schema, declared)]
    return spark.createDataFrame(rows, CONTRACT_DIFF_SCHEMA)


def schema_changes(spark: SparkSession, incoming: DataFrame, stored: StructType | str) -> DataFrame:
    """Column and type differences between an incoming batch and a stored table."""
    rows = schema_differences(incoming.schema, _as_struct(stored))
    return spark.createDataFrame(rows, SCHEMA_CHANGE_SCHEMA)


class ContractError(ValueError):
    """Raised when a DataFrame does not match the schema declared for its table."""


def enforce_contract(df: DataFrame, declared: StructType | str) -> DataFrame:
    """Return ``df`` unchanged if its columns match the declaration exactly, else raise.

    Order matters as well as names and types, because readers rely on the declared layout.
    """
    declared = _as_struct(declared)
    diffs = schema_differences(df.schema, declared)
    order_ok = [f.name.lower() for f in df.schema.fields] == [f.name.lower() for f in declared.fields]
    if diffs or not order_ok:
        raise ContractError(f"schema does not match its contract: {diffs or 'column order differs'}")
    return df


def _as_struct(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


# ---------------------------------------------------------------- reports

@dataclass(frozen=True)
class Check:
    """A named check: its violations and what a failure means (``error`` or ``warn``)."""

    name: str
    violations: DataFrame
    severity: str = "error"


REPORT_SCHEMA = "check_name string, failures bigint, status string"


def check_report(checks: Iterable[Check]) -> DataFrame:
    """One row per check with its failure count and ``pass``, ``warn`` or ``error``.

    Every check runs; none stops the others. Each count is a separate small aggregate, so the
    report costs one pass per check and never brings violation rows to the driver.
    """
    parts = []
    for check in checks:
        failures = check.violations.agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            failures.select(
                F.lit(check.name).alias("check_name"),
                F.col("failures"),
                F.when(F.col("failures") == 0, F.lit("pass"))
                .otherwise(F.lit(check.severity))
                .alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_failures(checks: Iterable[Check], namespace: str = "failures") -> DataFrame:
    """Save each check's violations as its own table, replacing earlier ones.

    Returns one row per check with ``stored_rows``, the row count of its table after the write.
    A passing check leaves an empty table behind.
    """
    parts = []
    spark = None
    for check in checks:
        spark = check.violations.sparkSession
        save_table(check.violations, namespace, check.name, mode="overwrite")
        stored = read_catalog_table(spark, namespace, check.name)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(
                F.lit(check.name).alias("check_name"), "stored_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_expected_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows that differ between two tables, on the expected table's columns only.

    ``side`` says whether a row is missing from ``actual`` or unexpected in it; repeats count.
    """
    cols = expected.columns
    a = actual.select(*cols)
    return (
        expected.exceptAll(a).withColumn("side", F.lit("missing"))
        .unionByName(a.exceptAll(expected).withColumn("side", F.lit("unexpected")))
    )


def differing_copies(first: DataFrame, second: DataFrame, first_copies: str, second_copies: str) -> DataFrame:
    """Distinct rows that two tables of the same columns hold in different numbers, with both numbers.

    Equal rows of both tables meet in one aggregation, which counts repeats within each task first.
    """
    sides = first.withColumns({first_copies: F.lit(1), second_copies: F.lit(0)}).unionByName(
        second.withColumns({first_copies: F.lit(0), second_copies: F.lit(1)}))
    return sides.groupBy(*first.columns).agg(
        F.sum(first_copies).alias(first_copies), F.sum(second_copies).alias(second_copies),
    ).filter(F.col(first_copies) != F.col(second_copies))


def set_aside(df: DataFrame, failed: Column, passed_table: str, failed_table: str) -> tuple[DataFrame, DataFrame]:
    """Store rows for which ``failed`` is true in the quarantine and the others as a clean table; return both.

    One job writes each row once, into a folder for its side, and the tables are then put on these
    folders: ``dev.<passed_table>`` and ``quarantine.<failed_table>``. An earlier pair is replaced.
    """
    spark = df.sparkSession
    path = fresh_path(spark, passed_table)
    df.withColumn("__failed", F.coalesce(failed, F.lit(False))).write.partitionBy("__failed").parquet(path)
    tables = []
    for namespace, table, side in (("dev", passed_table, "false"), ("quarantine", failed_table, "true")):
        drop_table(spark, namespace, table)
        spark.catalog.createTable(
            f"{ensure_namespace(spark, namespace)}.{table}", path=f"{path}/__failed={side}", source="parquet", schema=df.schema)
        tables.append(read_catalog_table(spark, namespace, table))
    return tables[0], tables[1]


# ---------------------------------------------------------------- freshness

FRESHNESS_SCHEMA = "source string, newest timestamp_ntz, age_hours double, status string, all_fresh boolean"


def check_freshness(
    sources: Mapping[str, tuple[DataFrame, str]],
    at: datetime,
    warn_after_hours: float,
    error_after_hours: float,
) -> DataFrame:
    """Age of the newest row of each source at time ``at`` and its status.

    ``sources`` maps a name to ``(frame, time column)``. ``status`` is ``error`` when the
    newest time is NULL or older than ``error_after_hours``, ``warn`` when older than
    ``warn_after_hours``, else ``pass``; ``all_fresh`` is true on every row only if every source
    passes.
    """
    at_lit = ntz_literal(at)
    parts = []
    for name, (frame, col) in sources.items():
        parts.append(frame.agg(F.max(col).cast("timestamp_ntz").alias("newest")).select(
            F.lit(name).alias("source"), "newest"))
    newest = parts[0]
    for p in parts[1:]:
        newest = newest.unionByName(p)
    # Wall-clock difference: the session time zone (and its daylight-saving shifts) plays no part.
    micros = wall_clock_micros(at_lit) - wall_clock_micros(F.col("newest"))
    aged = newest.withColumn("age_hours", micros / 3.6e9).withColumn(
        "status",
        F.when(F.col("newest").isNull() | (F.col("age_hours") > error_after_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
        .otherwise(F.lit("pass")),
    )
    # A handful of rows, one per source: a window over all of them is cheap.
    from pyspark.sql import Window

    everyone = Window.partitionBy(F.lit(0))
    return aged.withColumn(
        "all_fresh", F.min((F.col("status") == "pass").cast("int")).over(everyone) == 1
    ).select("source", "newest", "age_hours", "status", "all_fresh")
