"""Loads of the review fact table: first build, incremental loads, backfills and refreshes.

``fct_reviews`` is the incremental fact table. ``fct_reviews_daily`` holds the same rows in
one partition per review date, which scheduled daily loads and backfills replace day by day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.incremental import IncrementalTable, replay_high_water
from tidewater.operators.layout import files_for, input_bytes
from tidewater.operators.quality import differing_copies
from tidewater.plans.warehouse import FACTS_SQL, built_review_facts, review_facts, reviews_staging
from tidewater.sources.tables import read_table

FACT_TABLE = "fct_reviews"
DAILY_FACT_TABLE = "fct_reviews_daily"

# The date range a range load appends, both ends included.
RANGE_START = date(2024, 6, 1)
RANGE_END = date(2024, 6, 30)
# The days a backfill rebuilds: start included, end excluded.
BACKFILL_START = date(2024, 6, 1)
BACKFILL_END = date(2024, 6, 8)


def fact_table(spark: SparkSession) -> IncrementalTable:
    """The incremental fact table, with its newest review date kept as a high-water mark."""
    return IncrementalTable(spark, "dev", FACT_TABLE, watermark="review_date")


def daily_fact_table(spark: SparkSession) -> IncrementalTable:
    return IncrementalTable(spark, "dev", DAILY_FACT_TABLE, partition_by=("review_date",))


def review_facts_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of the fact table, recording its schema for later loads."""
    return fact_table(spark).rebuild(built_review_facts(spark, data_dir))


def review_facts_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all reviews, dropping whatever it held."""
    return fact_table(spark).rebuild(built_review_facts(spark, data_dir))


def review_facts_date_range(
    spark: SparkSession, data_dir: str, start: date = RANGE_START, end: date = RANGE_END
) -> DataFrame:
    """Append the facts of one inclusive date range to the existing fact table."""
    table = fact_table(spark)
    facts = built_review_facts(spark, data_dir)
    if not table.exists():
        table.rebuild(facts)
    return table.append_range(facts, "review_date", start, end)


def review_facts_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after loading reviews day by day (by load day) into an empty table,
    each load appending only reviews dated after the newest date stored before it.

    The daily loads are replayed in one job (see ``replay_high_water``) and appended once
    through the schema guard.
    """
    raw = read_table(spark, data_dir, "reviews")
    facts = review_facts(reviews_staging(raw, with_load_day=True), carry=("load_day",))
    loaded = replay_high_water(facts, "load_day", "review_date").drop("load_day")
    table = IncrementalTable(spark, "dev", "fct_reviews_high_water", watermark="review_date")
    table.rebuild(loaded.limit(0))
    table.append(loaded)
    return table.read()


def review_facts_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that the day-by-day loads left out or hold too often, compared with a full rebuild.

    Daily loads skip reviews that land late; this tells when a full refresh is due, and for which rows.
    """
    incremental = review_facts_high_water(spark, data_dir)
    return differing_copies(incremental, review_facts_full_refresh(spark, data_dir), "incremental_copies", "full_copies")


def review_facts_schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between an incoming fact batch and the stored fact table; the load runs
    only when there are none."""
    table = fact_table(spark)
    incoming = built_review_facts(spark, data_dir)
    if not table.exists():
        table.rebuild(incoming)
    changes = table.schema_changes(incoming)
    if changes.limit(1).count() == 0:
        table.append_newer(incoming, "review_date")
    return changes


def review_facts_daily_backfill(
    spark: SparkSession, data_dir: str, start: date = BACKFILL_START, end: date = BACKFILL_END
) -> DataFrame:
    """Rebuild the day partitions ``[start, end)`` of the daily fact table; reruns are safe."""
    table = daily_fact_table(spark)
    return table.replace_days(built_review_facts(spark, data_dir), "review_date", start, end)


def daily_review_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per review-date partition of the daily fact table, built in full."""
    size, _ = input_bytes(read_table(spark, data_dir, "reviews"))
    stored = daily_fact_table(spark).rebuild(built_review_facts(spark, data_dir), write_tasks=files_for(size))
    return stored.groupBy("review_date").agg(F.count(F.lit(1)).alias("reviews"))


REVIEW_FACTS_SQL = FACTS_SQL
REVIEW_FACTS_DATE_RANGE_SQL = f"""
    SELECT * FROM ({FACTS_SQL}) WHERE review_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""
REVIEW_FACTS_DAILY_BACKFILL_SQL = f"""
    SELECT * FROM ({FACTS_SQL}) WHERE review_date >= DATE '2024-06-01' AND review_date < DATE '2024-06-08'
"""
DAILY_REVIEW_PARTITION_COUNTS_SQL = f"""
    SELECT review_date, count(*) AS reviews FROM ({FACTS_SQL}) GROUP BY review_date
"""
REVIEW_FACTS_HIGH_WATER_SQL = f"""
    WITH f AS (
        SELECT *, CAST(loaded_at AS DATE) AS load_day FROM (
            SELECT md5(concat_ws('|',
                       coalesce(CAST(length(CAST(listing_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(listing_id AS VARCHAR), '~'),
                       coalesce(CAST(length(CAST(date AS VARCHAR)) AS VARCHAR) || ':' || CAST(date AS VARCHAR), '~'),
                       coalesce(CAST(length(reviewer_name) AS VARCHAR) || ':' || reviewer_name, '~'),
                       coalesce(CAST(length(comments) AS VARCHAR) || ':' || comments, '~'))) AS review_id,
                   listing_id, date AS review_date, reviewer_name, comments AS review_text,
                   sentiment AS review_sentiment, loaded_at
            FROM reviews WHERE comments IS NOT NULL)),
    days AS (SELECT load_day, max(review_date) AS day_max FROM f GROUP BY load_day),
    marks AS (
        SELECT load_day,
               max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_max,
               row_number() OVER (ORDER BY load_day) = 1 AS is_first,
               first_value(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
                   IS NOT NULL AS first_has_max
        FROM days)
    SELECT f.review_id, f.listing_id, f.review_date, f.reviewer_name, f.review_text, f.review_sentiment
    FROM f JOIN marks m ON f.load_day = m.load_day
    WHERE m.is_first OR (m.first_has_max AND f.review_date > m.stored_max)
"""

# A correctly built batch differs from the stored table in nothing.
REVIEW_FACTS_SCHEMA_GUARD_SQL = """
    SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
           CAST(NULL AS VARCHAR) AS actual_type, CAST(NULL AS VARCHAR) AS change
    WHERE false
"""

REVIEW_FACTS_DRIFT_SQL = f"""
    SELECT review_id, listing_id, review_date, reviewer_name, review_text, review_sentiment,
           sum(incremental) AS incremental_copies, sum(complete) AS full_copies
    FROM (SELECT *, 1 AS incremental, 0 AS complete FROM ({REVIEW_FACTS_HIGH_WATER_SQL})
          UNION ALL BY NAME SELECT *, 0 AS incremental, 1 AS complete FROM ({FACTS_SQL}))
    GROUP BY ALL HAVING sum(incremental) <> sum(complete)
"""
