"""Partitioned, clustered and compacted layouts keep the rows and let filters skip files."""

import os

from pyspark.sql import functions as F

from tidewater.operators.layout import compact_table, file_inventory, files_overlapping, partitioned_write, zorder_rewrite
from tidewater.sources.catalog import read_catalog_table, save_table
from tidewater.sources.storage import fresh_path


def _bag(df):
    return sorted(map(lambda r: tuple(map(str, r)), df.collect()))


def test_partition_values_keep_their_text(spark):
    df = spark.createDataFrame([("01", 1), ("02", 2), (None, 3), ("No Charge", 4)], "code string, v int")
    partitioned_write(df, "layout", "codes", ["code"])
    back = read_catalog_table(spark, "layout", "codes")
    assert dict(back.dtypes)["code"] == "string"
    assert sorted(back.select("code", "v").collect(), key=lambda r: r.v) == sorted(df.collect(), key=lambda r: r.v)


def test_zorder_keeps_rows_and_narrows_ranges(spark, odd_dir):
    trips = spark.read.parquet(os.path.join(odd_dir, "taxi_trips.parquet"))
    location = fresh_path(spark, "z")
    written = zorder_rewrite(trips, location, ["Payment_Type", "pickup_at"], 8)
    assert _bag(written) == _bag(trips)
    ranges = spark.read.parquet(f"{location}_file_ranges")
    assert ranges.count() == 8
    first_tenth = trips.orderBy("pickup_at").limit(max(1, trips.count() // 10)).agg(F.min("pickup_at"), F.max("pickup_at")).collect()[0]
    hit = files_overlapping(ranges, "pickup_at", first_tenth[0], first_tenth[1]).count()
    assert hit < 8
    # A payment type is a narrow range too, although the column has only a few values.
    assert files_overlapping(ranges, "Payment_Type", "Credit", "Credit").count() < 8


def test_compaction_keeps_rows_with_fewer_files(spark, odd_dir):
    trips = spark.read.parquet(os.path.join(odd_dir, "taxi_trips.parquet"))
    save_table(trips.repartition(16), "layout", "many_files", location=fresh_path(spark, "many_files"))
    before = file_inventory(read_catalog_table(spark, "layout", "many_files")).count()
    compacted = compact_table(spark, "layout", "many_files")
    after = file_inventory(compacted).count()
    assert after <= before and after == 1
    assert _bag(compacted) == _bag(trips)


def test_skipping_read_with_no_matching_file_is_empty(spark, small_dir):
    from tidewater.operators.layout import read_skipping

    trips = spark.read.parquet(os.path.join(small_dir, "taxi_trips.parquet"))
    location = fresh_path(spark, "skip_none")
    zorder_rewrite(trips, location, ["Payment_Type", "pickup_at"], 4)
    empty = read_skipping(spark, location, trips.schema, "Payment_Type", "zzz-none", "zzz-none")
    assert empty.count() == 0 and empty.schema == trips.schema
