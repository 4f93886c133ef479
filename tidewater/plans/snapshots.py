"""Listing history across extract runs of the listings source.

Each extract run is a full copy of the source at one time. Runs are applied in time order,
each as one join against the stored state, and the state is stored after every run, which is
how a nightly job would keep these tables. The list of run times is the only thing brought to
the driver.
"""

from __future__ import annotations

import hashlib

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import changed, parse_money
from tidewater.operators.scd import Scd2History, as_of, current, latest_per_key, scd0_step, scd1_step, scd3_step, with_version_at
from tidewater.operators.versions import VersionedTable
from tidewater.plans.warehouse import built_review_facts
from tidewater.sources.storage import fresh_path, lake_path
from tidewater.sources.tables import read_table

LISTING_COLUMNS = (
    "id",
    "listing_url",
    "name",
    "room_type",
    "minimum_nights",
    "host_id",
    "price",
    "created_at",
    "updated_at",
)
# Columns whose change opens a new version under the check strategy.
WATCHED_COLUMNS = ("listing_url", "name", "room_type", "minimum_nights", "host_id", "price")
# The moment the as-of query looks back to.
AS_OF = datetime(2024, 7, 15)


def extract_runs(extracts: DataFrame) -> list[datetime]:
    """The distinct run times, oldest first (one value per extract run)."""
    return [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def run_snapshot(extracts: DataFrame, run_at: datetime) -> DataFrame:
    """One row per listing id of one run: the latest ``updated_at``, ties to the row lowest in
    column order (NULL last)."""
    rows = extracts.filter(F.col("extracted_at") == F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    ties = [c for c in LISTING_COLUMNS if c not in ("id", "updated_at")]
    return latest_per_key(rows.select(*LISTING_COLUMNS), "id", "updated_at", ties)


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_extracts")


def build_history(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    """Apply every extract run to a new history and return all its versions."""
    return history_from_extracts(spark, _extracts(spark, data_dir), strategy)


def history_from_extracts(spark: SparkSession, extracts: DataFrame, strategy: str) -> DataFrame:
    """Apply the runs of ``extracts`` in time order to a new history; return all versions."""
    history = Scd2History(spark, fresh_path(spark, f"listing_history_{strategy}"), "id", LISTING_COLUMNS)
    options = (
        {"strategy": "timestamp", "hard_deletes": True}
        if strategy == "timestamp"
        else {"strategy": "check", "watched": WATCHED_COLUMNS, "hard_deletes": False}
    )
    snapshot = None
    for run_at in extract_runs(extracts):
        snapshot = run_snapshot(extracts, run_at)
        history.apply(snapshot, run_at, **options)
    schema = history.history_schema(snapshot if snapshot is not None else extracts.select(*LISTING_COLUMNS))
    return history.versions(schema)


def apply_new_extract_runs(
    spark: SparkSession, extracts: DataFrame, history_path: str, strategy: str = "timestamp"
) -> list[datetime]:
    """Bring a stored listing history up to date: apply, in time order, only the extract runs
    later than the last one it holds. This is the nightly form of the history jobs; running it
    again with no new run does nothing. Returns the run times applied."""
    history = Scd2History(spark, history_path, "id", LISTING_COLUMNS)
    applied = history.applied_runs()
    last = applied[-1] if applied else None
    options = (
        {"strategy": "timestamp", "hard_deletes": True}
        if strategy == "timestamp"
        else {"strategy": "check", "watched": WATCHED_COLUMNS, "hard_deletes": False}
    )
    new_runs = [r for r in extract_runs(extracts) if last is None or r > last]
    for run_at in new_runs:
        history.apply(run_snapshot(extracts, run_at), run_at, **options)
    return new_runs


def listings_snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full listing history versioned by ``updated_at``, closing listings that disappear."""
    return build_history(spark, data_dir, "timestamp")


def listings_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing history that opens a version whenever a watched column changes."""
    return build_history(spark, data_dir, "check")


def stored_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timestamp-based listing history of a data folder as stored, brought up to date with
    any extract run it has not seen (the first call applies them all)."""
    key = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]
    path = lake_path(spark, "history", f"listings_timestamp_{key}")
    extracts = _extracts(spark, data_dir)
    apply_new_extract_runs(spark, extracts, path, "timestamp")
    history = Scd2History(spark, path, "id", LISTING_COLUMNS)
    return history.versions(history.history_schema(extracts.select(*LISTING_COLUMNS)))


def listings_snapshot_as_of(spark: SparkSession, data_dir: str, at: datetime = AS_OF) -> DataFrame:
    """Listings as they were at ``at``, read from the stored timestamp-based history."""
    return as_of(stored_listing_history(spark, data_dir), at).select(*LISTING_COLUMNS)


def listings_snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose latest version is still open after the last run, from the stored
    timestamp-based history."""
    return current(stored_listing_history(spark, data_dir)).select(*LISTING_COLUMNS, "valid_from")


def reviews_with_listing_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review fact with the room type, price and host its listing had on the day of the review.

    They are NULL if the listing history has no version for that moment.
    """
    facts = built_review_facts(spark, data_dir).select("review_id", "listing_id", "review_date", "review_sentiment")
    history = build_history(spark, data_dir, "timestamp").withColumnRenamed("id", "listing_id")
    return with_version_at(facts, history, "listing_id", "review_date", ("room_type", "price", "host_id"))


def _apply_runs(spark: SparkSession, data_dir: str, name: str, step) -> DataFrame:
    extracts = _extracts(spark, data_dir)
    table = VersionedTable(spark, fresh_path(spark, name))
    for run_at in extract_runs(extracts):
        step(table, run_snapshot(extracts, run_at), run_at)
    return table.as_of()


def listings_scd0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only listing dimension: each run appends listings not seen before."""

    def step(table: VersionedTable, snapshot: DataFrame, run_at: datetime) -> None:
        if table.runs.log():
            table.write(scd0_step(table.as_of(), snapshot, "id"), "append")
        else:
            table.write(snapshot, "overwrite")

    return _apply_runs(spark, data_dir, "listings_scd0", step)


def listings_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite-in-place listing dimension: each run replaces the values of its listings."""

    def step(table: VersionedTable, snapshot: DataFrame, run_at: datetime) -> None:
        dim = table.as_of() if table.runs.log() else snapshot.limit(0)
        table.write(scd1_step(dim, snapshot, "id"), "overwrite")

    return _apply_runs(spark, data_dir, "listings_scd1", step)


def listings_scd3_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing price dimension with the previous price and when it changed."""

    def step(table: VersionedTable, snapshot: DataFrame, run_at: datetime) -> None:
        if table.runs.log():
            dim = table.as_of()
        else:
            dim = spark.createDataFrame([], "id bigint, price string, previous_price string, changed_at timestamp_ntz")
        table.write(scd3_step(dim, snapshot, run_at, "id", "price"), "overwrite")

    return _apply_runs(spark, data_dir, "listings_scd3_price", step)


def listing_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract run: listings present, added since the previous run and removed since it.

    Runs are numbered over the distinct run times (one small row each); ids of each run are
    then matched with the ids of the run before by a full outer join on (run number, id).
    """
    extracts = _extracts(spark, data_dir)
    runs = extracts.select("extracted_at").distinct()
    # One row per extract run: a handful of rows, so an unpartitioned window is cheap here.
    numbered = runs.withColumn("run_no", F.row_number().over(Window.orderBy("extracted_at")))
    # The run list is measured by adaptive execution when built and broadcast if small.
    present = extracts.select("extracted_at", "id").distinct().join(numbered, "extracted_at")
    this = present.select(F.col("run_no").alias("r"), F.col("id").alias("this_id"))
    before = present.select((F.col("run_no") + 1).alias("r"), F.col("id").alias("prev_id"))
    paired = this.join(before, (this["r"] == before["r"]) & (this["this_id"] == before["prev_id"]), "full").select(
        F.coalesce(this["r"], before["r"]).alias("r"), "this_id", "prev_id"
    )
    counts = paired.groupBy("r").agg(
        F.count("this_id").alias("listings"),
        F.count_if(F.col("this_id").isNotNull() & F.col("prev_id").isNull()).alias("added"),
        F.count_if(F.col("this_id").isNull() & F.col("prev_id").isNotNull()).alias("removed"),
    )
    return numbered.join(counts, numbered["run_no"] == counts["r"]).select(
        "extracted_at", "listings", "added", "removed"
    )


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract run after the first: listings kept from the previous run, how many of them
    show another price text (NULL equal only to NULL), and how many parsed prices went up or
    down.

    Every run is reduced to one row per listing in a single aggregate (the same pick as the
    history uses), then each run is paired with the one before on (run number, id).
    """
    extracts = _extracts(spark, data_dir)
    ties = [c for c in LISTING_COLUMNS if c not in ("id", "updated_at")]
    rows = latest_per_key(extracts.select("extracted_at", *LISTING_COLUMNS), ["extracted_at", "id"], "updated_at", ties)
    runs = extracts.select("extracted_at").distinct()
    # One row per extract run: a handful of rows, so an unpartitioned window is cheap here.
    numbered = runs.withColumn("run_no", F.row_number().over(Window.orderBy("extracted_at")))
    present = rows.select("extracted_at", "id", "price").join(numbered, "extracted_at")
    this = present.select(F.col("run_no").alias("r"), "id", F.col("price").alias("now"))
    before = present.select((F.col("run_no") + 1).alias("r"), "id", F.col("price").alias("was"))
    pairs = this.join(before, ["r", "id"])
    now, was = parse_money("now"), parse_money("was")
    counts = pairs.groupBy("r").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(changed(F.col("now"), F.col("was"))).alias("price_changed"),
        F.count_if(now > was).alias("price_up"),
        F.count_if(now < was).alias("price_down"),
    )
    return numbered.filter(F.col("run_no") > 1).join(counts, numbered["run_no"] == counts["r"], "left").select(
        "extracted_at",
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
            for c in ("kept", "price_changed", "price_up", "price_down")
        ],
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price text each listing carried across extract runs (NULL as its own value), with
    the first and last run it was seen at and in how many runs.

    One aggregate picks each run's row per listing, a second groups by (listing, price); both
    combine partially inside tasks.
    """
    extracts = _extracts(spark, data_dir)
    ties = [c for c in LISTING_COLUMNS if c not in ("id", "updated_at")]
    rows = latest_per_key(extracts.select("extracted_at", *LISTING_COLUMNS), ["extracted_at", "id"], "updated_at", ties)
    return rows.groupBy("id", "price").agg(
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        F.count(F.lit(1)).alias("runs"),
    )


LISTING_CHANGE_SUMMARY_SQL = """
    WITH runs AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS r
                  FROM (SELECT DISTINCT extracted_at FROM listing_extracts)),
    present AS (SELECT DISTINCT r, id FROM listing_extracts JOIN runs USING (extracted_at)),
    paired AS (SELECT coalesce(a.r, b.r + 1) AS r, a.id AS this_id, b.id AS prev_id
               FROM present a FULL JOIN present b ON a.r = b.r + 1 AND a.id = b.id)
    SELECT runs.extracted_at, count(this_id) AS listings,
           count(*) FILTER (WHERE this_id IS NOT NULL AND prev_id IS NULL) AS added,
           count(*) FILTER (WHERE this_id IS NULL AND prev_id IS NOT NULL) AS removed
    FROM paired JOIN runs ON paired.r = runs.r
    GROUP BY runs.extracted_at
"""

# One row per (run, id): the row a run keeps for each listing.
_RUN_ROWS_SQL = """
    SELECT * FROM (
        SELECT e.*, dense_rank() OVER (ORDER BY extracted_at) AS run_no,
               row_number() OVER (PARTITION BY extracted_at, id
                                  ORDER BY updated_at DESC, listing_url ASC NULLS LAST, name ASC NULLS LAST,
                                           room_type ASC NULLS LAST, minimum_nights ASC NULLS LAST,
                                           host_id ASC NULLS LAST, price ASC NULLS LAST,
                                           created_at ASC NULLS LAST) AS pick
        FROM listing_extracts e)
    WHERE pick = 1
"""
_LISTING_COLS = "id, listing_url, name, room_type, minimum_nights, host_id, price, created_at, updated_at"

LISTINGS_SCD0_SQL = f"""
    WITH r AS ({_RUN_ROWS_SQL})
    SELECT {_LISTING_COLS} FROM r
    WHERE run_no = (SELECT min(run_no) FROM r r2 WHERE r2.id = r.id)
"""
LISTINGS_SCD1_SQL = f"""
    WITH r AS ({_RUN_ROWS_SQL})
    SELECT {_LISTING_COLS} FROM r
    WHERE run_no = (SELECT max(run_no) FROM r r2 WHERE r2.id = r.id)
"""
LISTINGS_SCD3_PRICE_SQL = f"""
    WITH r AS ({_RUN_ROWS_SQL}),
    seq AS (SELECT id, run_no, extracted_at, price,
                   lag(price) OVER (PARTITION BY id ORDER BY run_no) AS before,
                   row_number() OVER (PARTITION BY id ORDER BY run_no) AS k
            FROM r),
    changes AS (SELECT * FROM seq WHERE k > 1 AND price IS DISTINCT FROM before),
    last_change AS (SELECT id, before AS previous_price, extracted_at AS changed_at
                    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_no DESC) AS rn FROM changes)
                    WHERE rn = 1),
    last_seen AS (SELECT id, price
                  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_no DESC) AS rn FROM seq)
                  WHERE rn = 1)
    SELECT s.id, s.price, c.previous_price, c.changed_at
    FROM last_seen s LEFT JOIN last_change c ON s.id = c.id
"""

_MONEY = "CASE WHEN regexp_full_match(trim(replace({c}, '$', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') " \
    "THEN TRY_CAST(trim(replace({c}, '$', '')) AS DECIMAL(10,2)) END"

LISTING_PRICE_CHANGES_SQL = f"""
    WITH r AS ({_RUN_ROWS_SQL}),
    pairs AS (SELECT a.run_no, a.price AS now, b.price AS was
              FROM r a JOIN r b ON a.id = b.id AND a.run_no = b.run_no + 1),
    runs AS (SELECT DISTINCT extracted_at, run_no FROM r)
    SELECT runs.extracted_at, count(p.run_no) AS kept,
           count(*) FILTER (WHERE p.run_no IS NOT NULL AND p.now IS DISTINCT FROM p.was) AS price_changed,
           count(*) FILTER (WHERE {_MONEY.format(c="p.now")} > {_MONEY.format(c="p.was")}) AS price_up,
           count(*) FILTER (WHERE {_MONEY.format(c="p.now")} < {_MONEY.format(c="p.was")}) AS price_down
    FROM runs LEFT JOIN pairs p ON runs.run_no = p.run_no
    WHERE runs.run_no > 1
    GROUP BY runs.extracted_at
"""

LISTING_PRICE_HISTORY_SQL = f"""
    WITH r AS ({_RUN_ROWS_SQL})
    SELECT id, price, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen, count(*) AS runs
    FROM r GROUP BY id, price
"""


def host_superhost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that became or ceased to be superhosts between two loads of the hosts source.

    A host's flag in a load is that of its rows updated last. If these disagree or hold other text
    than ``t`` and ``f``, the load says nothing about the host. The history of known flags is stored;
    each one that differs from the one before is a change.
    """
    flag = F.when(F.col("is_superhost") == "t", 1).when(F.col("is_superhost") == "f", 0).otherwise(-1)
    latest = (
        read_table(spark, data_dir, "host_extracts").groupBy("id", "extracted_at", "updated_at")
        .agg(F.min(flag).alias("low"), F.max(flag).alias("high"))
        .groupBy("id", "extracted_at").agg(F.max(F.struct("updated_at", "low", "high")).alias("last"))
    )
    path = fresh_path(spark, "host_flags")
    latest.filter("last.low = last.high AND last.low >= 0").select(
        F.col("id").alias("host_id"), "extracted_at", (F.col("last.low") == 1).alias("is_superhost")
    ).write.parquet(path)
    before = F.lag("is_superhost").over(Window.partitionBy("host_id").orderBy("extracted_at"))
    return (
        spark.read.parquet(path).withColumn("was_superhost", before).filter("was_superhost <> is_superhost")
        .select("host_id", F.col("extracted_at").alias("changed_at"), "was_superhost", "is_superhost")
    )


HOST_SUPERHOST_CHANGES_SQL = """
    WITH latest AS (SELECT id, extracted_at, is_superhost FROM host_extracts
                    QUALIFY rank() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC NULLS LAST) = 1),
         flags AS (SELECT id, extracted_at, min(is_superhost) = 't' AS flag FROM latest GROUP BY ALL
                   HAVING count(*) = count(*) FILTER (is_superhost IN ('t', 'f')) AND min(is_superhost) = max(is_superhost))
    SELECT id, extracted_at, lag(flag) OVER w AS was, flag FROM flags
    WINDOW w AS (PARTITION BY id ORDER BY extracted_at) QUALIFY was <> flag
"""
