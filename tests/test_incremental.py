"""Incremental loads: guarded appends, high-water loads, ranges and day backfills."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plans import plan_text
from tidewater.operators.incremental import IncrementalTable, SchemaChangeError, replay_high_water

SCHEMA = "k int, day date, load_day date"
D = dt.date


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_high_water_skips_late_rows(spark):
    table = IncrementalTable(spark, "dev", "hw_case")
    table.rebuild(_rows(spark, [(0, D(2024, 1, 10), None)]))
    appended = table.append_newer(_rows(spark, [(1, D(2024, 1, 9), None), (2, D(2024, 1, 10), None), (3, D(2024, 1, 11), None), (4, None, None)]), "day")
    assert [r.k for r in appended.collect()] == [3]
    assert sorted(r.k for r in table.read().collect()) == [0, 3]


def test_replay_equals_sequential_loads(spark):
    rows = [
        (1, None, D(2024, 1, 1)), (2, D(2024, 1, 5), D(2024, 1, 1)),
        (3, D(2024, 1, 5), D(2024, 1, 2)), (4, D(2024, 1, 6), D(2024, 1, 2)), (5, None, D(2024, 1, 2)),
        (6, D(2024, 1, 3), D(2024, 1, 3)), (7, D(2024, 1, 7), D(2024, 1, 4)), (8, D(2024, 1, 7), D(2024, 1, 4)),
    ]
    df = _rows(spark, rows)
    replay = replay_high_water(df, "load_day", "day")
    assert "BroadcastHashJoin" in plan_text(replay) and "Exchange hashpartitioning" not in plan_text(replay)
    replayed = sorted(r.k for r in replay.collect())
    table = IncrementalTable(spark, "dev", "hw_sequence")
    table.rebuild(df.limit(0))
    for day in sorted({r[2] for r in rows}):
        table.append_newer(df.filter(F.col("load_day") == F.lit(day)), "day")
    assert replayed == sorted(r.k for r in table.read().collect()) == [1, 2, 4, 7, 8]


def test_schema_guard_refuses_drift(spark):
    table = IncrementalTable(spark, "dev", "guard_case")
    table.rebuild(_rows(spark, [(1, D(2024, 1, 1), None)]))
    drifted = _rows(spark, [(2, D(2024, 1, 2), None)]).withColumn("k", F.col("k").cast("string")).withColumn("extra", F.lit(1))
    changes = {r.column_name: r.change for r in table.schema_changes(drifted).collect()}
    assert changes == {"k": "type_changed", "extra": "added"}
    with pytest.raises(SchemaChangeError):
        table.append(drifted)


def test_range_twice_duplicates(spark):
    table = IncrementalTable(spark, "dev", "range_case")
    df = _rows(spark, [(1, D(2024, 6, 1), None), (2, D(2024, 6, 30), None), (3, D(2024, 7, 1), None)])
    table.rebuild(df)
    table.append_range(df, "day", D(2024, 6, 1), D(2024, 6, 30))
    table.append_range(df, "day", D(2024, 6, 1), D(2024, 6, 30))
    assert sorted(r.k for r in table.read().collect()) == [1, 1, 1, 2, 2, 2, 3]


def test_backfill_replaces_days_and_empties_missing_ones(spark):
    table = IncrementalTable(spark, "dev", "daily_case", partition_by=("day",))
    first = spark.createDataFrame([(1, D(2024, 6, 1)), (2, D(2024, 6, 2)), (3, D(2024, 6, 3)), (4, D(2024, 6, 9))], "k int, day date")
    table.rebuild(first)
    again = spark.createDataFrame([(5, D(2024, 6, 1)), (6, D(2024, 6, 1))], "k int, day date")
    for _ in range(2):
        window = table.replace_days(again, "day", D(2024, 6, 1), D(2024, 6, 8))
        assert sorted(r.k for r in window.collect()) == [5, 6]
        assert sorted(r.k for r in table.read().collect()) == [4, 5, 6]


def test_high_water_mark_follows_the_writes(spark):
    table = IncrementalTable(spark, "dev", "mark_case", watermark="day")
    table.rebuild(_rows(spark, [(0, None, None)]))
    assert table.stored_max("day") is None and table.stored_rows() == 1
    table.append(_rows(spark, [(1, D(2024, 1, 3), None), (2, D(2024, 1, 1), None)]))
    assert table.stored_max("day") == D(2024, 1, 3) and table.stored_rows() == 3
    table.append(_rows(spark, [(3, D(2024, 1, 2), None)]))
    assert table.stored_max("day") == D(2024, 1, 3) == table.read().agg(F.max("day")).collect()[0][0]
    appended = table.append_newer(_rows(spark, [(4, D(2024, 1, 3), None), (5, D(2024, 1, 4), None)]), "day")
    assert [r.k for r in appended.collect()] == [5] and table.stored_max("day") == D(2024, 1, 4)


def sequential_high_water(rows):
    """Load batches in day order: the first loads all, later ones only rows above the stored max."""
    stored, loaded = [], []
    for day in sorted({r[2] for r in rows}):
        batch = [r for r in rows if r[2] == day]
        if not stored:
            keep = batch
        else:
            dates = [r[1] for r in stored if r[1] is not None]
            high = max(dates) if dates else None
            keep = [r for r in batch if high is not None and r[1] is not None and r[1] > high]
        stored += keep
        loaded += [r[0] for r in keep]
    return sorted(loaded)


# Made-up batches: a handful of load days and review dates, NULL dates included.
_days = [D(2024, 1, d) for d in range(1, 6)]
_batches = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(_days)), st.sampled_from(_days)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_batches)
def test_replay_matches_sequential_loads_on_generated_batches(spark, pairs):
    rows = [(i, day, load) for i, (day, load) in enumerate(pairs)]
    got = sorted(r.k for r in replay_high_water(_rows(spark, rows), "load_day", "day").collect())
    assert got == sequential_high_water(rows)


def test_lost_mark_is_rebuilt_from_the_data(spark):
    table = IncrementalTable(spark, "dev", "mark_repair", watermark="day")
    table.rebuild(_rows(spark, [(1, D(2024, 1, 1), None)]))
    # A load whose mark update was lost: rows appended without the mark.
    spark.createDataFrame([(2, D(2024, 1, 9), None)], SCHEMA).write.insertInto(table.name)
    assert table.stored_max("day") == D(2024, 1, 9) and table.stored_rows() == 2


def test_full_daily_build_uses_the_tasks_asked_for(spark):
    """A single hot day is spread over as many files as there are tasks."""
    table = IncrementalTable(spark, "dev", "one_hot_day", partition_by=("day",))
    rows = spark.range(2000).selectExpr("id AS k", "date'2024-01-01' AS day")
    files = table.rebuild(rows, write_tasks=20).select(F.input_file_name().alias("f")).distinct().count()
    assert files > 10 and table.read().count() == 2000
