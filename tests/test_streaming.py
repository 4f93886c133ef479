"""Streams equal the batch jobs, and a restart processes only files it has not seen."""

import os

from pyspark.sql import functions as F

from tidewater.plans.invoices import invoice_lines
from tidewater.plans.text_files import count_words
from tidewater.functions.text import words_of_text
from tidewater.streaming.jobs import (
    invoice_lines_stream,
    read_replaced_table,
    review_facts_stream,
    run_to_end,
    store_totals,
    store_totals_stream,
    word_count_stream,
)
from tidewater.plans.warehouse import review_facts, reviews_staging
from tidewater.streaming.sales import HOURLY_STORE_SALES_SQL, hourly_sales_stream
from tests.oracle import assert_same_rows


def _bag(df):
    return sorted(map(lambda r: tuple(map(str, r)), df.collect()))


def test_word_count_survives_a_restart(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    first = spark.createDataFrame([("Red fox.\nRed, fox 42.",)], "body string")
    second = spark.createDataFrame([("red FOX. Ünï.",), ("",)], "body string")
    first.write.option("lineSep", ".").text(landing)
    run_to_end(word_count_stream(spark, landing, table, ckpt))
    assert {r.word: r["count"] for r in read_replaced_table(spark, table).collect()} == {"red": 1, "fox": 2, "\nred,": 1}
    second.write.mode("append").option("lineSep", ".").option("maxRecordsPerFile", 1).text(landing)
    run_to_end(word_count_stream(spark, landing, table, ckpt))
    run_to_end(word_count_stream(spark, landing, table, ckpt))
    batch = count_words(words_of_text(first.unionByName(second), "body"))
    assert _bag(read_replaced_table(spark, table)) == _bag(batch)


def test_invoice_streams_equal_batch(spark, odd_dir, scratch_dir):
    invoices = spark.read.parquet(os.path.join(odd_dir, "invoices.parquet"))
    landing = os.path.join(scratch_dir, "in")
    lines_table, lines_ckpt = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "lines_ckpt")
    totals_table, totals_ckpt = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "totals_ckpt")
    a, b = invoices.randomSplit([0.5, 0.5], seed=7)
    for part in (a, b):
        part.write.mode("append").json(landing)
        run_to_end(invoice_lines_stream(spark, landing, lines_table, lines_ckpt))
        run_to_end(store_totals_stream(spark, landing, totals_table, totals_ckpt))
    assert _bag(spark.read.parquet(lines_table)) == _bag(invoice_lines(invoices))
    got = {r.StoreID: (r.invoices, round(r.total_amount or 0, 6)) for r in read_replaced_table(spark, totals_table).collect()}
    want = {r.StoreID: (r.invoices, round(r.total_amount or 0, 6)) for r in store_totals(invoices).collect()}
    assert got == want


def test_review_fact_stream_equals_batch(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5)).collect()[0][0]
    for part in (raw.filter(F.col("loaded_at") <= cut), raw.filter(F.col("loaded_at") > cut)):
        part.write.mode("append").parquet(landing)
        run_to_end(review_facts_stream(spark, landing, table, ckpt))
    assert _bag(spark.read.parquet(table)) == _bag(review_facts(reviews_staging(raw)))


def test_invoices_landed_again_change_nothing(spark, odd_dir, scratch_dir):
    """The second delivery comes in other files and another order, after a restart."""
    invoices = spark.read.parquet(os.path.join(odd_dir, "invoices.parquet"))
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    late, first = invoices.filter("CreatedTime % 3 = 0 OR CreatedTime IS NULL"), invoices.filter("CreatedTime % 3 <> 0")
    for part in (first, late):
        part.write.mode("append").json(landing)
        run_to_end(hourly_sales_stream(spark, landing, table, ckpt))
    assert_same_rows(read_replaced_table(spark, table), odd_dir, HOURLY_STORE_SALES_SQL)
    invoices.orderBy("TotalAmount").write.mode("append").json(landing)
    run_to_end(hourly_sales_stream(spark, landing, table, ckpt))
    assert_same_rows(read_replaced_table(spark, table), odd_dir, HOURLY_STORE_SALES_SQL)


def test_invoices_differing_in_a_nested_value_both_count(spark, scratch_dir):
    """Invoices made up for the test: equal but for an item's price, or for an empty against a missing list."""
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "out", "ckpt"))
    same = '{"InvoiceNumber": "1", "CreatedTime": -1, "TotalAmount": 1.5, "InvoiceLineItems": %s}'
    lists = ['[{"ItemPrice": 1.0}]', '[{"ItemPrice": 2.0}]', "[]", "null", "null", '[{"ItemPrice": 1.0}]']
    spark.createDataFrame([(same % items,) for items in lists], "value string").write.text(landing)
    run_to_end(hourly_sales_stream(spark, landing, table, ckpt))
    row = read_replaced_table(spark, table).first()
    assert (str(row.hour_start), row.StoreID, row.invoices, row.total_amount) == ("1969-12-31 23:00:00", None, 4, 6.0)
