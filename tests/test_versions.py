"""Versioned tables: write, append, update and restore, with every version readable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators.versions import VersionError, VersionedTable
from tidewater.plans import gems
from tidewater.sources.storage import fresh_path


def test_sequence_keeps_every_version(spark):
    rows = spark.createDataFrame([("SI2", 1.0), ("VS1", 2.0), (None, 3.0)], "clarity string, avg_price double")
    table = VersionedTable(spark, fresh_path(spark, "versions"))
    assert table.write(rows, "overwrite") == 0
    assert table.write(rows, "append") == 1
    assert table.update({"clarity": F.lit("SI2_old")}, F.col("clarity") == "SI2") == 2
    v2 = sorted(map(tuple, table.as_of(2).collect()), key=str)
    assert table.restore(1) == 3
    hist = [(r.version, r.operation, r.num_rows) for r in table.history().collect()]
    assert hist == [(3, "restore", 6), (2, "update", 6), (1, "append", 6), (0, "overwrite", 3)]
    assert sorted(map(tuple, table.as_of(2).collect()), key=str) == v2
    assert sorted(map(tuple, table.as_of().collect()), key=str) == sorted(map(tuple, table.as_of(1).collect()), key=str)
    assert {r.clarity for r in table.as_of(2).collect()} == {"SI2_old", "VS1", None}
    times = [r.committed_at for r in table.history().orderBy("version").collect()]
    assert times == sorted(times)
    with pytest.raises(VersionError):
        table.as_of(7)
    with pytest.raises(VersionError):
        table.as_of_timestamp(times[0] - dt.timedelta(seconds=1))
    assert sorted(map(tuple, table.as_of_timestamp(times[1]).collect()), key=str) == sorted(map(tuple, table.as_of(1).collect()), key=str)


def test_reopened_table_sees_the_same_history(spark):
    path = fresh_path(spark, "reopen")
    table = VersionedTable(spark, path)
    table.write(spark.range(5), "overwrite")
    table.write(spark.range(3), "append")
    again = VersionedTable(spark, path)
    assert [r.version for r in again.history().collect()] == [1, 0]
    assert again.as_of().count() == 8


def test_gem_history_query(spark, small_dir):
    hist = gems.gems_table_history(spark, small_dir).collect()
    r = gems.avg_price_by_clarity(spark, small_dir).count()
    assert [(h.version, h.operation, h.num_rows) for h in hist] == [
        (3, "restore", 2 * r), (2, "update", 2 * r), (1, "append", 2 * r), (0, "overwrite", r)]


def test_compaction_is_a_new_version_with_the_same_rows(spark):
    table = VersionedTable(spark, fresh_path(spark, "compact_versions"))
    for i in range(3):
        table.write(spark.range(i * 10, i * 10 + 10).repartition(4), "append")
    assert table.as_of().select(F.input_file_name()).distinct().count() > 1
    v = table.compact()
    assert table.as_of(v).select(F.input_file_name()).distinct().count() == 1
    assert sorted(r.id for r in table.as_of(v).collect()) == sorted(r.id for r in table.as_of(v - 1).collect())
    assert table.history().first().operation == "compact"


def test_update_writes_only_matching_rows(spark):
    table = VersionedTable(spark, fresh_path(spark, "updates"))
    table.write(spark.createDataFrame([(i, "hot" if i < 10 else None) for i in range(40)], "id int, kind string"), "overwrite")
    table.update({"kind": F.lit("warm")}, (F.col("id") < 5) & (F.col("kind") == "hot"))
    assert spark.read.parquet(f"{table.runs.path}/rows/_run=1").count() == 5
    table.update({"kind": F.lit("cold")}, F.col("kind") == "warm")
    table.write(table.as_of(1).limit(1), "append")
    assert {r.kind: r["count"] for r in table.as_of(2).groupBy("kind").count().collect()} == {"cold": 5, "hot": 5, None: 30}
    assert table.as_of(1).filter(F.col("kind") == "warm").count() == 5
    assert (table.as_of(0).filter(F.col("kind") == "warm").count(), table.as_of().count()) == (0, 41)


def test_a_failed_write_leaves_no_version(spark):
    table = VersionedTable(spark, fresh_path(spark, "failed"))
    table.write(spark.range(3), "overwrite")
    # A run that wrote its rows but never its log entry.
    spark.range(100).selectExpr("id", "id AS _row_id").write.parquet(f"{table.runs.path}/rows/_run=1")
    assert table.as_of().count() == 3
    assert table.write(spark.range(2), "append") == 1
    again = VersionedTable(spark, table.runs.path)
    assert again.as_of().count() == 5 and again.as_of(0).count() == 3
    assert again.write(spark.range(0), "overwrite") == 2 and again.as_of().count() == 0
