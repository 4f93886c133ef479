"""The rental warehouse: staging views, cleansed dimensions, the review fact table and the
full-moon mart.

Data flow::

    hosts    -> hosts_staging    -> hosts_dimension    --+--> listings_with_hosts
    listings -> listings_staging -> listings_dimension --+
    reviews  -> reviews_staging  -> review_facts --+--> full_moon_mart -> sentiment_by_full_moon
    full_moon_dates -> full_moon_calendar ---------+

The transforms are pure DataFrame functions shared by batch jobs, incremental loads and streams.
The jobs at the bottom (named after the warehouse models) read a data folder, build a model and,
where the model is materialised, write it to the ``dev`` namespace.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_money, surrogate_key, text_flag
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.quality import check_contract, enforce_contract
from tidewater.sources.catalog import qualified, read_catalog_table, save_table
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

# Declared output contract of the host dimension.
HOSTS_DIMENSION_CONTRACT = (
    "host_id bigint, host_name string, is_superhost boolean, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)
# Room types a cleansed listing may carry.
ACCEPTED_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
# Name shown for a host without one.
DEFAULT_HOST_NAME = "Anonymous"
FULL_MOON = "full moon"
NOT_FULL_MOON = "not full moon"

FACT_COLUMNS = ("review_id", "listing_id", "review_date", "reviewer_name", "review_text", "review_sentiment")


# ---------------------------------------------------------------- staging

def hosts_staging(raw: DataFrame) -> DataFrame:
    """Raw hosts with warehouse column names; values untouched."""
    return raw.select(
        F.col("id").alias("host_id"),
        F.col("name").alias("host_name"),
        "is_superhost",
        "created_at",
        "updated_at",
    )


def listings_staging(raw: DataFrame) -> DataFrame:
    """Raw listings with warehouse column names; values untouched."""
    return raw.select(
        F.col("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "listing_url",
        "room_type",
        "minimum_nights",
        "host_id",
        F.col("price").alias("price_str"),
        "created_at",
        "updated_at",
    )


def reviews_staging(raw: DataFrame, with_load_day: bool = False) -> DataFrame:
    """Raw reviews with warehouse column names; the load time is not carried.

    ``with_load_day`` adds ``load_day``, the calendar day the review landed on, for loads
    that process reviews in arrival order.
    """
    extra = [F.to_date("loaded_at").alias("load_day")] if with_load_day else []
    return raw.select(
        "listing_id",
        F.col("date").alias("review_date"),
        "reviewer_name",
        F.col("comments").alias("review_text"),
        F.col("sentiment").alias("review_sentiment"),
        *extra,
    )


# ---------------------------------------------------------------- dimensions

def hosts_dimension(staged: DataFrame) -> DataFrame:
    """Hosts with a default name and a boolean superhost flag, in contract order."""
    return staged.select(
        F.col("host_id").cast("bigint").alias("host_id"),
        F.coalesce(F.col("host_name"), F.lit(DEFAULT_HOST_NAME)).alias("host_name"),
        text_flag("is_superhost").alias("is_superhost"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def listings_dimension(staged: DataFrame, keep_price_text: bool = False) -> DataFrame:
    """Listings with zero minimum nights repaired to one and the price text parsed to money.

    Only exactly 0 is repaired; negatives and NULL pass through for the checks to report. A price
    that is not a plain number after removing ``$`` becomes NULL. ``keep_price_text`` carries
    the staged ``price_str`` along so a writer can count prices that did not parse.
    """
    extra = ["price_str"] if keep_price_text else []
    return staged.select(
        "listing_id",
        "listing_name",
        "room_type",
        F.when(F.col("minimum_nights") == 0, F.lit(1)).otherwise(F.col("minimum_nights")).alias("minimum_nights"),
        "host_id",
        parse_money("price_str").alias("price"),
        "created_at",
        "updated_at",
        *extra,
    )


def listings_with_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Listings with their host's id, name and superhost flag, and the later update time.

    A listing whose host is missing keeps its row with NULL host columns (not the default name).
    """
    h = hosts.select(
        F.col("host_id").alias("h_host_id"),
        F.col("host_name"),
        F.col("is_superhost").alias("host_is_superhost"),
        F.col("updated_at").alias("h_updated_at"),
    )
    joined = listings.join(h, listings["host_id"] == h["h_host_id"], "left")
    return joined.select(
        "listing_id",
        "listing_name",
        "room_type",
        "minimum_nights",
        "price",
        "created_at",
        F.greatest(listings["updated_at"], F.col("h_updated_at")).alias("updated_at"),
        F.col("h_host_id").alias("host_id"),
        "host_name",
        "host_is_superhost",
    )


# ---------------------------------------------------------------- facts and mart

def review_facts(staged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Reviews with text, each tagged with a deterministic ``review_id``.

    The id hashes listing, date, reviewer and text; sentiment does not affect it, and exact
    repeats keep separate rows that share an id. ``carry`` names extra staged columns to keep
    at the end (such as a load day).
    """
    return staged.filter(F.col("review_text").isNotNull()).select(
        surrogate_key("listing_id", "review_date", "reviewer_name", "review_text").alias("review_id"),
        "listing_id",
        "review_date",
        "reviewer_name",
        "review_text",
        "review_sentiment",
        *carry,
    )


def full_moon_calendar(seed: DataFrame) -> DataFrame:
    """Distinct days that follow a full moon; repeated seed dates count once."""
    return seed.select(F.date_add(F.col("full_moon_date"), 1).alias("day_after_full_moon")).distinct()


def full_moon_mart(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts flagged ``full moon`` when written the day after a full moon, else ``not full moon``.

    The calendar is one row per day after a full moon, so the left join neither adds nor loses
    fact rows. It is broadcast when small (it is a fixed seed), so the facts are never shuffled.
    """
    cal = broadcast_if_small(calendar)
    joined = facts.join(cal, facts["review_date"] == cal["day_after_full_moon"], "left")
    return joined.select(
        *FACT_COLUMNS,
        F.when(F.col("day_after_full_moon").isNotNull(), F.lit(FULL_MOON))
        .otherwise(F.lit(NOT_FULL_MOON))
        .alias("is_full_moon"),
    )


def sentiment_by_full_moon(mart: DataFrame) -> DataFrame:
    """Review count per full-moon flag and sentiment, sorted with NULL last."""
    return (
        mart.groupBy("is_full_moon", "review_sentiment")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.col("is_full_moon").asc_nulls_last(), F.col("review_sentiment").asc_nulls_last())
    )


# ---------------------------------------------------------------- inputs

def staged_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts of a data folder as staged (lazy; nothing is stored)."""
    return hosts_staging(read_table(spark, data_dir, "hosts"))


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of a data folder as staged (lazy; nothing is stored)."""
    return listings_staging(read_table(spark, data_dir, "listings"))


def staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of a data folder as staged (lazy; nothing is stored)."""
    return reviews_staging(read_table(spark, data_dir, "reviews"))


def built_hosts_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host dimension built from a data folder (lazy; nothing is stored)."""
    return hosts_dimension(staged_hosts(spark, data_dir))


def built_listings_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing dimension built from a data folder (lazy; nothing is stored)."""
    return listings_dimension(staged_listings(spark, data_dir))


def built_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review facts built from a data folder (lazy; nothing is stored)."""
    return review_facts(staged_reviews(spark, data_dir))


def built_full_moon_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-moon mart built from a data folder (lazy; nothing is stored)."""
    calendar = full_moon_calendar(read_table(spark, data_dir, "full_moon_dates"))
    return full_moon_mart(built_review_facts(spark, data_dir), calendar)


# ---------------------------------------------------------------- jobs

def stage_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw hosts."""
    return staged_hosts(spark, data_dir)


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw listings."""
    return staged_listings(spark, data_dir)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw reviews."""
    return staged_reviews(spark, data_dir)


def write_hosts_dimension(dim: DataFrame) -> DataFrame:
    """Check the host dimension against its contract, then store it; a mismatch blocks the write."""
    enforce_contract(dim, HOSTS_DIMENSION_CONTRACT)
    save_table(dim, "dev", "dim_hosts_cleansed")
    return read_catalog_table(dim.sparkSession, "dev", "dim_hosts_cleansed")


def write_listings_dimension(dim: DataFrame) -> DataFrame:
    """Store the listing dimension, counting price texts that did not parse during the write.

    The counts are taken by an observation on the write itself (no second pass) and stored in
    ``dev.dim_listings_cleansed__load_stats``.
    """
    spark = dim.sparkSession
    unparsed = Observation(f"unparsed_prices_{uuid.uuid4().hex}")
    has_text = "price_str" in dim.columns
    if has_text:
        observed = dim.observe(
            unparsed,
            F.count_if(F.col("price_str").isNotNull() & F.col("price").isNull()).alias("unparsed"),
            F.count(F.lit(1)).alias("rows"),
        ).drop("price_str")
    else:
        observed = dim
    save_table(observed, "dev", "dim_listings_cleansed")
    if has_text:
        metrics = unparsed.get
        log.info("listing dimension: %s rows, %s price texts did not parse", metrics["rows"], metrics["unparsed"])
        stats = spark.createDataFrame(
            [(int(metrics["rows"]), int(metrics["unparsed"]))], "rows bigint, unparsed_prices bigint"
        )
        save_table(stats, "dev", "dim_listings_cleansed__load_stats")
    return read_catalog_table(spark, "dev", "dim_listings_cleansed")


def dim_hosts_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, contract-check and store the host dimension."""
    return write_hosts_dimension(built_hosts_dimension(spark, data_dir))


def dim_listings_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the listing dimension, reporting unparsable prices."""
    dim = listings_dimension(staged_listings(spark, data_dir), keep_price_text=True)
    return write_listings_dimension(dim)


def dim_listings_with_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store listings enriched with their hosts."""
    enriched = listings_with_hosts(
        built_listings_dimension(spark, data_dir), built_hosts_dimension(spark, data_dir)
    )
    save_table(enriched, "dev", "dim_listings_w_hosts")
    return read_catalog_table(spark, "dev", "dim_listings_w_hosts")


def full_moon_reviews_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-moon review mart and replace the stored mart table."""
    save_table(built_full_moon_mart(spark, data_dir), "dev", "mart_fullmoon_reviews")
    return read_catalog_table(spark, "dev", "mart_fullmoon_reviews")


def full_moon_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How does review sentiment differ on the day after a full moon?"""
    return sentiment_by_full_moon(built_full_moon_mart(spark, data_dir))


def full_moon_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sentiment among the reviews with and without the full-moon flag.

    Counts are taken per (flag, sentiment) first; the shares are computed over those few rows
    (a window per flag), so no review row is ever gathered in one place.
    """
    counts = built_full_moon_mart(spark, data_dir).groupBy("is_full_moon", "review_sentiment").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    per_flag = Window.partitionBy("is_full_moon")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_flag)).orderBy(
        F.col("is_full_moon").asc_nulls_last(), F.col("review_sentiment").asc_nulls_last()
    )


def check_hosts_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the built host dimension and its declared contract.

    The dimension is stored only when there are none; any difference blocks the write.
    """
    dim = built_hosts_dimension(spark, data_dir)
    differences = check_contract(spark, dim, HOSTS_DIMENSION_CONTRACT)
    if differences.limit(1).count() == 0:
        write_hosts_dimension(dim)
    return differences


def describe_host_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored host dimension's columns and SQL types, in table order, as ``DESCRIBE TABLE``
    reports them (the dimension is rebuilt and stored first)."""
    dim_hosts_cleansed(spark, data_dir)
    described = spark.sql(f"DESCRIBE TABLE {qualified(spark, 'dev', 'dim_hosts_cleansed')}")
    # DESCRIBE lists the columns first, in order; a blank or '#' line starts the partitioning
    # section, which repeats partition columns.
    rows = []
    for r in described.collect():
        if not r.col_name or r.col_name.startswith("#"):
            break
        rows.append((r.col_name, r.data_type))
    numbered = [(i + 1, name, data_type) for i, (name, data_type) in enumerate(rows)]
    return spark.createDataFrame(numbered, "position int, col_name string, data_type string")


# ---------------------------------------------------------------- SQL statements of the same models

FACTS_SQL = """
    SELECT md5(concat_ws('|',
               coalesce(CAST(length(CAST(listing_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(listing_id AS VARCHAR), '~'),
               coalesce(CAST(length(CAST(date AS VARCHAR)) AS VARCHAR) || ':' || CAST(date AS VARCHAR), '~'),
               coalesce(CAST(length(reviewer_name) AS VARCHAR) || ':' || reviewer_name, '~'),
               coalesce(CAST(length(comments) AS VARCHAR) || ':' || comments, '~'))) AS review_id,
           listing_id, date AS review_date, reviewer_name, comments AS review_text,
           sentiment AS review_sentiment
    FROM reviews WHERE comments IS NOT NULL
"""

LISTINGS_DIMENSION_SQL = """
    SELECT id AS listing_id, name AS listing_name, room_type,
           CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights,
           host_id,
           CASE WHEN regexp_full_match(trim(replace(price, '$', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(replace(price, '$', '')) AS DECIMAL(10,2)) END AS price,
           created_at, updated_at
    FROM listings
"""

HOSTS_DIMENSION_SQL = """
    SELECT id AS host_id, coalesce(name, 'Anonymous') AS host_name,
           CASE WHEN is_superhost = 't' THEN true WHEN is_superhost = 'f' THEN false END AS is_superhost,
           created_at, updated_at
    FROM hosts
"""

FULL_MOON_MART_SQL = f"""
    WITH facts AS ({FACTS_SQL}),
    moons AS (SELECT DISTINCT full_moon_date + 1 AS day_after FROM full_moon_dates)
    SELECT f.*, CASE WHEN m.day_after IS NOT NULL THEN 'full moon' ELSE 'not full moon' END AS is_full_moon
    FROM facts f LEFT JOIN moons m ON f.review_date = m.day_after
"""

FULL_MOON_SENTIMENT_COUNTS_SQL = f"""
    WITH mart AS ({FULL_MOON_MART_SQL})
    SELECT is_full_moon, review_sentiment, count(*) AS reviews
    FROM mart GROUP BY is_full_moon, review_sentiment
    ORDER BY is_full_moon NULLS LAST, review_sentiment NULLS LAST
"""

FULL_MOON_SENTIMENT_SHARE_SQL = f"""
    WITH counts AS ({FULL_MOON_SENTIMENT_COUNTS_SQL})
    SELECT is_full_moon, review_sentiment, reviews,
           reviews / sum(reviews) OVER (PARTITION BY is_full_moon) AS share
    FROM counts
"""

STAGE_HOSTS_SQL = """
    SELECT id AS host_id, name AS host_name, is_superhost, created_at, updated_at FROM hosts
"""

STAGE_LISTINGS_SQL = """
    SELECT id AS listing_id, name AS listing_name, listing_url, room_type, minimum_nights, host_id,
           price AS price_str, created_at, updated_at
    FROM listings
"""

STAGE_REVIEWS_SQL = """
    SELECT listing_id, date AS review_date, reviewer_name, comments AS review_text,
           sentiment AS review_sentiment
    FROM reviews
"""

LISTINGS_WITH_HOSTS_SQL = f"""
    WITH l AS ({LISTINGS_DIMENSION_SQL}), h AS ({HOSTS_DIMENSION_SQL})
    SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.created_at,
           CASE WHEN l.updated_at IS NULL THEN h.updated_at
                WHEN h.updated_at IS NULL THEN l.updated_at
                ELSE greatest(l.updated_at, h.updated_at) END AS updated_at,
           h.host_id, h.host_name, h.is_superhost AS host_is_superhost
    FROM l LEFT JOIN h ON l.host_id = h.host_id
"""

CHECK_HOSTS_CONTRACT_SQL = """
    SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
           CAST(NULL AS VARCHAR) AS actual_type
    WHERE false
"""

DESCRIBE_HOST_DIMENSION_SQL = """
    SELECT * FROM (VALUES (1, 'host_id', 'bigint'), (2, 'host_name', 'string'), (3, 'is_superhost', 'boolean'),
                          (4, 'created_at', 'timestamp_ntz'), (5, 'updated_at', 'timestamp_ntz'))
                  AS t(position, col_name, data_type)
"""
