"""Operational jobs: raw loads stop on bad keys, contracts block writes, the audit log grows
by one row per model, freshness is graded by age, and the seed keeps its repeats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.quality import ContractError, check_freshness, enforce_contract
from tidewater.plans import warehouse
from tidewater.sources.catalog import read_catalog_table


def test_contract_blocks_a_drifted_host_dimension(spark, small_dir):
    dim = warehouse.built_hosts_dimension(spark, small_dir)
    enforce_contract(dim, warehouse.HOSTS_DIMENSION_CONTRACT)
    with pytest.raises(ContractError):
        enforce_contract(dim.withColumn("is_superhost", F.col("is_superhost").cast("string")), warehouse.HOSTS_DIMENSION_CONTRACT)
    with pytest.raises(ContractError):
        enforce_contract(dim.select("host_name", "host_id", "is_superhost", "created_at", "updated_at"),
                         warehouse.HOSTS_DIMENSION_CONTRACT)


def test_freshness_grades_by_age(spark):
    at = dt.datetime(2025, 1, 3)
    frames = {
        "fresh": (spark.createDataFrame([(at - dt.timedelta(hours=2),)], "t timestamp_ntz"), "t"),
        "late": (spark.createDataFrame([(at - dt.timedelta(hours=30),)], "t timestamp_ntz"), "t"),
        "stale": (spark.createDataFrame([(at - dt.timedelta(hours=200),)], "t timestamp_ntz"), "t"),
        "future": (spark.createDataFrame([(at + dt.timedelta(hours=1),)], "t timestamp_ntz"), "t"),
        "empty": (spark.createDataFrame([(None,)], "t timestamp_ntz"), "t"),
    }
    got = {r.source: (r.status, r.age_hours, r.all_fresh) for r in check_freshness(frames, at, 24, 168).collect()}
    assert got["fresh"] == ("pass", 2.0, False) and got["late"][0] == "warn" and got["stale"][0] == "error"
    assert got["future"] == ("pass", -1.0, False) and got["empty"] == ("error", None, False)
    only_fresh = check_freshness({"fresh": frames["fresh"]}, at, 24, 168).collect()[0]
    assert only_fresh.all_fresh is True


def test_unparsed_prices_are_counted_while_writing(spark, odd_dir):
    warehouse.dim_listings_cleansed(spark, odd_dir)
    stats = read_catalog_table(spark, "dev", "dim_listings_cleansed__load_stats").collect()[0]
    listings = spark.read.parquet(os.path.join(odd_dir, "listings.parquet"))
    dim = warehouse.built_listings_dimension(spark, odd_dir)
    texts = listings.select(F.col("id").alias("listing_id"), F.col("price").alias("price_text"))
    expected = dim.join(texts, "listing_id").filter(F.col("price").isNull() & F.col("price_text").isNotNull())
    assert stats.rows == listings.count() and stats.unparsed_prices == expected.count() > 0


def test_freshness_age_ignores_the_session_time_zone(spark):
    # Made-up source times on both sides of a daylight-saving change in New York.
    at = dt.datetime(2024, 11, 4)
    frame = spark.createDataFrame([(dt.datetime(2024, 11, 2),)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = check_freshness({"s": (frame, "t")}, at, 24, 168).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.age_hours == 48.0


def test_declared_read_refuses_a_source_that_does_not_fit(spark, scratch_dir):
    from tidewater.sources.tables import SourceSchemaError, read_declared

    # A made-up hosts file that lacks the updated_at column.
    spark.createDataFrame([(1, "n", "t", dt.datetime(2024, 1, 1))],
                          "id bigint, name string, is_superhost string, created_at timestamp_ntz") \
        .write.parquet(os.path.join(scratch_dir, "hosts.parquet"))
    with pytest.raises(SourceSchemaError):
        read_declared(spark, scratch_dir, "hosts")
