"""Quarantine, column profiles, table drift, word scores and the mart's own test, on small made-up tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tidewater.operators.profile import profile_columns, with_types
from tidewater.operators.quality import check_report, differing_copies, set_aside
from tidewater.plans import mart_test
from tidewater.sources.catalog import read_catalog_table


def test_both_tables_hold_every_row_and_replace_earlier_ones(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (-3, "b"), (None, "c")], "n int, t string")
    for failed, counts in ((F.col("n") < 0, (4, 1)), (F.lit(False), (5, 0)), (F.lit(True), (0, 5))):
        passed, aside = set_aside(rows, failed, "numbers_ok", "numbers_failed")
        assert (passed.count(), aside.count()) == counts
        assert passed.unionByName(aside).exceptAll(rows).isEmpty()
    assert read_catalog_table(spark, "quarantine", "numbers_failed").count() == 5


def test_one_odd_value_makes_a_column_text(spark):
    columns = {
        "whole": ["1", " -22 ", "007", None], "large": ["9223372036854775807", "9223372036854775808", "1", "1"],
        "decimal": ["1.5", "-2", "", "0.10"], "dot": ["1.", "2", "3", "4"], "comma": ["1,250", "2", "3", "4"],
        "na": ["n/a", "2", "3", "4"], "blank": [" ", "2", "3", "4"], "none": [None, "", None, ""], "a.b": ["1", "1", "x", "X"],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), [f"`{c}`".strip("`") for c in columns])
    found = {r.column_name: tuple(r)[2:] for r in profile_columns(table).collect()}
    assert found == {
        "whole": ("bigint", 1, 3), "large": ("double", 0, 3), "decimal": ("double", 1, 3), "dot": ("string", 0, 4),
        "comma": ("string", 0, 4), "na": ("string", 0, 4), "blank": ("string", 0, 4), "none": ("string", 4, 0), "a.b": ("string", 0, 3),
    }
    typed = with_types(table, {name: kind for name, (kind, _, _) in found.items()})
    assert [r.whole for r in typed.collect()] == [1, -22, 7, None] and [r.decimal for r in typed.collect()] == [1.5, -2.0, None, 0.1]


def test_tables_drift_by_copies(spark):
    schema = "k int, t string"
    first = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b"), (3, "c")], schema)
    second = spark.createDataFrame([(1, "a"), (None, None), (2, "B"), (3, "c")], schema)
    found = {tuple(r) for r in differing_copies(first, second, "x", "y").collect()}
    assert found == {(1, "a", 2, 1), (2, "b", 1, 0), (2, "B", 0, 1)}
    assert differing_copies(first, first, "x", "y").isEmpty()


def test_the_mart_test_finds_a_wrong_offset(spark, monkeypatch):
    seed = spark.createDataFrame([(dt.date(2025, 1, 14),), (dt.date(2025, 1, 14),), (None,)], "full_moon_date date")
    rows = mart_test.flags_of_mock_reviews(seed).filter("review_date IS NOT NULL").orderBy("review_date").collect()
    assert [(r.review_date.day, r.expected, r.actual, r.passed) for r in rows] == [
        (13, "not full moon", "not full moon", True), (14, "not full moon", "not full moon", True), (15, "full moon", "full moon", True)]
    assert check_report([mart_test.mart_rules_check(seed)]).first().status == "pass"
    same_day = lambda dates: dates.select(F.col("full_moon_date").alias("day_after_full_moon")).distinct()  # the wrong rule
    monkeypatch.setattr(mart_test, "full_moon_calendar", same_day)
    report = check_report([mart_test.mart_rules_check(seed)]).first()
    assert (report.status, report.failures) == ("error", 2)
