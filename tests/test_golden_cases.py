"""Hand-worked cases for the rules that are easy to get wrong, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions.columns import parse_money, parse_number, surrogate_key, text_flag
from tidewater.functions.text import words_of_text
from tidewater.operators.quality import check_contract, check_expected_rows, check_positive
from tidewater.plans.gems import average_price_by_clarity
from tidewater.plans.shop import join_customers, sales_per_country
from tidewater.plans.text_files import count_words
from tidewater.plans.warehouse import (
    HOSTS_DIMENSION_CONTRACT,
    full_moon_calendar,
    full_moon_mart,
    hosts_dimension,
    listings_dimension,
    listings_with_hosts,
)

D = dt.date


def test_full_moon_flags_only_the_day_after(spark):
    calendar = full_moon_calendar(spark.createDataFrame([(D(2025, 1, 14),), (D(2025, 1, 14),)], "full_moon_date date"))
    facts = spark.createDataFrame(
        [("a", 1, D(2025, 1, 13), "r", "t", "positive"), ("b", 1, D(2025, 1, 14), "r", "t", "positive"),
         ("c", 1, D(2025, 1, 15), "r", "t", "positive"), ("d", 1, None, "r", "t", None)],
        "review_id string, listing_id bigint, review_date date, reviewer_name string, review_text string, "
        "review_sentiment string",
    )
    flags = {r.review_id: r.is_full_moon for r in full_moon_mart(facts, calendar).collect()}
    assert flags == {"a": "not full moon", "b": "not full moon", "c": "full moon", "d": "not full moon"}


def test_price_threshold_reads_numbers_only(spark):
    gems = spark.createDataFrame(
        [("Ideal", "SI1", "1000"), ("Ideal", "SI1", "1000.5"), ("Ideal", "SI1", "1001"), ("Ideal", "SI1", "x"),
         ("Ideal", "SI1", " 2000"), ("Ideal", "SI1", "1,500"), ("ideal", "SI1", "5000"), ("Ideal ", "SI1", "5000"),
         ("Ideal", None, "3000"), ("Ideal", "VS2", None), ("Ideal", "VS2", "n/a")],
        "cut string, clarity string, price string",
    )
    got = {r.clarity: r.avg_price for r in average_price_by_clarity(gems).collect()}
    assert got == {"SI1": (1000.5 + 1001 + 2000) / 3, None: 3000.0}


def test_join_types_on_null_and_repeated_keys(spark):
    customers = spark.createDataFrame([(1, "A", None), (2, "B", None), (None, "C", None)], "CustomerID bigint, Country string, SignupDate date")
    transactions = spark.createDataFrame(
        [(10, 2, 1.0, None), (11, 2, 2.0, None), (12, 3, 3.0, None), (13, None, 4.0, None)],
        "TransactionID bigint, CustomerID bigint, Amount double, TransactionTime timestamp_ntz",
    )
    counts = {how: join_customers(customers, transactions, how).count() for how in ("inner", "left", "right", "full", "left_semi", "left_anti")}
    assert counts == {"inner": 2, "left": 4, "right": 4, "full": 6, "left_semi": 1, "left_anti": 2}


def test_sales_count_a_repeated_customer_twice(spark):
    customers = spark.createDataFrame([(1, "X"), (1, "X"), (2, None), (3, "Y")], "CustomerID bigint, Country string")
    transactions = spark.createDataFrame([(1, 5.0), (1, None), (2, 1.0), (3, None), (None, 9.0)], "CustomerID bigint, Amount double")
    got = {r.Country: r.total_amount for r in sales_per_country(customers, transactions).collect()}
    assert got == {"X": 10.0, None: 1.0, "Y": None}


def test_listing_without_host_keeps_nulls_and_its_update_time(spark):
    listings = spark.createDataFrame(
        [(1, "l", "Private room", 2, 99, Decimal("1.00"), None, dt.datetime(2024, 1, 1))],
        "listing_id bigint, listing_name string, room_type string, minimum_nights int, host_id bigint, "
        "price decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    hosts = spark.createDataFrame([(5, "h", True, None, dt.datetime(2025, 1, 1))], HOSTS_DIMENSION_CONTRACT)
    row = listings_with_hosts(listings, hosts).collect()[0]
    assert (row.host_id, row.host_name, row.host_is_superhost, row.updated_at) == (None, None, None, dt.datetime(2024, 1, 1))


def test_minimum_nights_and_money_cleansing(spark):
    staged = spark.createDataFrame(
        [(1, 0, "$85.00"), (2, -1, "$1,200.00"), (3, None, "$ 85.00"), (4, 3, "TBD"), (5, 2, ""), (6, 2, None), (7, 2, "$$7")],
        "listing_id bigint, minimum_nights int, price_str string",
    ).select(
        "listing_id", F.lit("n").alias("listing_name"), F.lit("Hotel room").alias("room_type"), "minimum_nights",
        F.lit(1).cast("bigint").alias("host_id"), "price_str", F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    dim = listings_dimension(staged)
    got = {r.listing_id: (r.minimum_nights, r.price) for r in dim.collect()}
    assert got == {
        1: (1, Decimal("85.00")), 2: (-1, None), 3: (None, Decimal("85.00")), 4: (3, None),
        5: (2, None), 6: (2, None), 7: (2, Decimal("7.00")),
    }
    assert [r.listing_id for r in check_positive(dim, "minimum_nights").collect()] == [2]


def test_word_count_rules(spark):
    text = spark.createDataFrame([("Red fox.\nRed, fox 42.",), ("",), ("two  spaces. İzmir Ünïcode Ωmega",)], "body string")
    got = {r.word: r["count"] for r in count_words(words_of_text(text, "body")).collect()}
    assert got == {"red": 1, "fox": 2, "\nred,": 1, "two": 1, "spaces": 1, "i\u0307zmir": 1, "\u00fcn\u00efcode": 1, "\u03c9mega": 1}


def test_surrogate_key_separates_nulls_and_separators(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a-b", "c"), ("a", "b-c"), ("a", None)], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys[:4])) == 4 and keys[0] == keys[4]
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_superhost_flag_and_contract(spark):
    staged = spark.createDataFrame(
        [(1, None, "t", None, None), (2, " ", "f", None, None), (3, "x", "", None, None), (4, "y", None, None, None)],
        "host_id bigint, host_name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    dim = hosts_dimension(staged)
    got = {r.host_id: (r.host_name, r.is_superhost) for r in dim.collect()}
    assert got == {1: ("Anonymous", True), 2: (" ", False), 3: ("x", None), 4: ("y", None)}
    assert check_contract(spark, dim, HOSTS_DIMENSION_CONTRACT).count() == 0
    drifted = dim.withColumn("is_superhost", F.col("is_superhost").cast("string")).withColumn("extra", F.lit(1))
    rows = {r.column_name: (r.expected_type, r.actual_type) for r in check_contract(spark, drifted, HOSTS_DIMENSION_CONTRACT).collect()}
    assert rows == {"is_superhost": ("boolean", "string"), "extra": (None, "int")}


def test_text_flag_and_numbers(spark):
    df = spark.createDataFrame([("t", " 12 "), ("f", "1e3"), ("T", "-.5"), (None, "")], "f string, n string")
    got = [(r.flag, r.num) for r in df.select(text_flag("f").alias("flag"), parse_number("n").alias("num")).collect()]
    assert got == [(True, 12.0), (False, None), (None, -0.5), (None, None)]
    money = spark.createDataFrame([("$1250.50",)], "p string").select(parse_money("p")).collect()[0][0]
    assert money == Decimal("1250.50")


def test_expected_rows_difference(spark):
    actual = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    expected = spark.createDataFrame([(1, "a"), (3, "c")], "k int, v string")
    got = sorted((r.k, r.side) for r in check_expected_rows(actual, expected).collect())
    assert got == [(1, "unexpected"), (2, "unexpected"), (3, "missing")]


def test_clarity_question_same_in_dataframes_and_sql(spark, odd_dir):
    from tidewater.plans.gems import AVG_PRICE_BY_CLARITY_SPARK_SQL

    gems = spark.read.parquet(f"{odd_dir}/gems.parquet")
    gems.createOrReplaceTempView("gems")
    via_sql = [tuple(r) for r in spark.sql(AVG_PRICE_BY_CLARITY_SPARK_SQL).collect()]
    via_frames = [tuple(r) for r in average_price_by_clarity(gems).collect()]
    assert via_sql == via_frames and len(via_frames) > 0


def test_money_is_strict_by_default_and_lenient_on_request(spark):
    df = spark.createDataFrame([("$1,250.50",), ("$12,345,678.00",), ("1,25",), ("$85.00",), ("TBD",)], "p string")
    strict = [r[0] for r in df.select(parse_money("p")).collect()]
    lenient = [r[0] for r in df.select(parse_money("p", lenient=True)).collect()]
    assert strict == [None, None, None, Decimal("85.00"), None]
    assert lenient == [Decimal("1250.50"), Decimal("12345678.00"), None, Decimal("85.00"), None]


def test_generic_check_report_grades_each_check(spark):
    from tidewater.operators.quality import Check, check_not_null, check_report

    df = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "k int, v string")
    report = check_report([
        Check("v_not_null", check_not_null(df, "v")),
        Check("k_not_null", check_not_null(df, "k")),
        Check("v_not_null_warn", check_not_null(df, "v"), "warn"),
    ])
    got = {r.check_name: (r.failures, r.status) for r in report.collect()}
    assert got == {"v_not_null": (2, "error"), "k_not_null": (0, "pass"), "v_not_null_warn": (2, "warn")}
