"""A test of the full-moon mart's rules on mock reviews, run like any other check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import Check
from tidewater.plans.warehouse import FACT_COLUMNS, full_moon_calendar, full_moon_mart
from tidewater.sources.tables import read_table


def mock_reviews(seed: DataFrame) -> DataFrame:
    """One made-up review fact on every day from the eve of a full moon to the day after it."""
    full_moon = F.col("full_moon_date")
    days = seed.select(F.explode(F.array(F.date_sub(full_moon, 1), full_moon, F.date_add(full_moon, 1))).alias("review_date")).distinct()
    free = [c for c in FACT_COLUMNS if c not in ("review_date", "listing_id")]
    return days.select("*", F.lit(1).cast("bigint").alias("listing_id"), *[F.lit("mock").alias(c) for c in free]).select(*FACT_COLUMNS)


def flags_of_mock_reviews(seed: DataFrame) -> DataFrame:
    """Expected and actual flag of each mock review, the latter by the rules that build the real mart.

    A review is expected to be flagged if the day before it is in the seed. This is looked up in the seed
    itself and not in the calendar that the mart joins with.
    """
    flagged = full_moon_mart(mock_reviews(seed), full_moon_calendar(seed)).select("review_date", F.col("is_full_moon").alias("actual"))
    eves = seed.select(F.col("full_moon_date").alias("eve")).distinct()
    expected = F.when(F.col("eve").isNotNull(), "full moon").otherwise("not full moon")
    return flagged.join(eves, F.date_sub("review_date", 1) == F.col("eve"), "left").select(
        "review_date", expected.alias("expected"), "actual", (expected == F.col("actual")).alias("passed"))


def mart_rules_check(seed: DataFrame) -> Check:
    """The test as a check that fails if any mock review has another flag than expected."""
    return Check("full_moon_mart_rules", flags_of_mock_reviews(seed).filter(~F.col("passed")))


def full_moon_mart_unit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's rules tested around every full moon of the calendar; the job fails if a review does not pass."""
    return flags_of_mock_reviews(read_table(spark, data_dir, "full_moon_dates"))


FULL_MOON_MART_UNIT_TEST_SQL = """
    WITH days AS (SELECT DISTINCT full_moon_date + shift AS day FROM full_moon_dates, (VALUES (-1), (0), (1)) AS s(shift)),
    flags AS (SELECT day, CASE WHEN day - 1 IN (SELECT full_moon_date FROM full_moon_dates WHERE full_moon_date IS NOT NULL)
                               THEN 'full moon' ELSE 'not full moon' END AS flag FROM days WHERE day IS NOT NULL)
    SELECT day, flag, flag, true FROM flags
"""
