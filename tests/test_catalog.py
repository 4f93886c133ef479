"""Catalog helpers: materialisation kinds, drops and caching."""

import pytest

from tidewater.sources.catalog import (
    cached,
    drop_table,
    materialize,
    read_catalog_table,
    save_table,
    table_exists,
)


def test_materialisations(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert materialize(df, "dev", "m_ephemeral", "ephemeral") is df
    view = materialize(df, "dev", "m_view", "view")
    assert spark.sql("SELECT count(*) FROM m_view").collect()[0][0] == 2 and view.count() == 2
    table = materialize(df, "dev", "m_table", "table")
    assert sorted(map(tuple, table.collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        materialize(df, "dev", "m_bad", "incremental")


def test_create_append_drop(spark):
    df = spark.createDataFrame([(1,)], "k int")
    drop_table(spark, "dev", "t_cycle")
    save_table(df, "dev", "t_cycle", mode="errorifexists")
    with pytest.raises(Exception):
        save_table(df, "dev", "t_cycle", mode="errorifexists")
    save_table(df, "dev", "t_cycle", mode="append")
    assert read_catalog_table(spark, "dev", "t_cycle").count() == 2
    drop_table(spark, "dev", "t_cycle")
    assert not table_exists(spark, "dev", "t_cycle")


def test_cached_copy_is_released(spark):
    df = spark.range(100)
    with cached(df) as kept:
        assert kept.is_cached and kept.count() == 100
    assert not df.is_cached
