"""Values that must survive reading, writing and loading unchanged."""

import pytest

from tidewater.functions.columns import parse_money, parse_number
from tidewater.operators.incremental import IncrementalTable
from tidewater.sources.catalog import save_table
from tidewater.sources.tables import SourceSchemaError, read_declared


def test_number_before_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("1250\n", "$1,250\n")], "a string, b string").select(
        parse_number("a"), parse_money("b"), parse_money("b", lenient=True)).first()
    assert tuple(row) == (None, None, None)


def test_undeclared_source_column_is_refused(spark, scratch_dir):
    spark.sql("SELECT DATE'2024-01-01' AS full_moon_date, 1 AS extra").write.parquet(f"{scratch_dir}/full_moon_dates.parquet")
    with pytest.raises(SourceSchemaError, match="extra: not declared"):
        read_declared(spark, scratch_dir, "full_moon_dates")


def test_stale_mark_loads_nothing_twice(spark):
    rows = lambda *days: spark.createDataFrame([(d, "x") for d in days], "day int, v string")
    table = IncrementalTable(spark, "dev", "stale_mark", watermark="day")
    table.rebuild(rows(1, 2))
    # Another job appends and dies before it writes the mark.
    save_table(rows(3, 4), "dev", "stale_mark", mode="append")
    table.append_newer(rows(3, 4, 5), "day")
    assert sorted(r["day"] for r in table.read().collect()) == [1, 2, 3, 4, 5]
