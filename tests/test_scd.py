"""Listing history against a plain sequential version of the same rules, plus its laws."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.plans import plan_text
from tidewater.operators.scd import Scd2History, scd2_step, with_version_at
from tidewater.plans import snapshots
from tidewater.plans.warehouse import built_review_facts
from tidewater.sources.storage import fresh_path

COLS = list(snapshots.LISTING_COLUMNS)


def _dedupe(run: pd.DataFrame) -> pd.DataFrame:
    ties = [c for c in COLS if c not in ("id", "updated_at")]
    r = run[COLS].sort_values(["id", "updated_at"] + ties, ascending=[True, False] + [True] * len(ties),
                              na_position="last", kind="mergesort")
    return r.drop_duplicates("id", keep="first")


def _same(a, b) -> bool:
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return a == b


def sequential_history(extracts: pd.DataFrame, strategy: str):
    """Apply runs one by one with dictionaries: the rules written out plainly."""
    opened, closed, last_to = {}, [], {}
    for t in sorted(extracts.extracted_at.unique()):
        t = pd.Timestamp(t)
        snap = _dedupe(extracts[extracts.extracted_at == t])
        for row in snap.to_dict("records"):
            k = row["id"]
            if k in opened:
                o = opened[k]
                if strategy == "timestamp" and row["updated_at"] > o["valid_from"]:
                    closed.append({**o, "valid_to": row["updated_at"]})
                    opened[k] = {**row, "valid_from": row["updated_at"]}
                elif strategy == "check" and any(not _same(row[c], o[c]) for c in snapshots.WATCHED_COLUMNS):
                    closed.append({**o, "valid_to": t})
                    opened[k] = {**row, "valid_from": t}
            else:
                start = row["updated_at"] if strategy == "timestamp" else t
                if k in last_to:
                    start = max(start, last_to[k])
                opened[k] = {**row, "valid_from": start}
        if strategy == "timestamp":
            present = set(snap.id)
            for k in [k for k in opened if k not in present]:
                o = opened.pop(k)
                last_to[k] = max(t, o["valid_from"])
                closed.append({**o, "valid_to": last_to[k]})
    return closed + [{**o, "valid_to": None} for o in opened.values()]


def _norm(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return int(v) if hasattr(v, "item") and not isinstance(v, str) else v


@pytest.mark.parametrize("strategy,query", [
    ("timestamp", snapshots.listings_snapshot_timestamp),
    ("check", snapshots.listings_snapshot_check),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_matches_sequential_rules(spark, request, folder, strategy, query):
    data_dir = request.getfixturevalue(folder)
    extracts = pd.read_parquet(os.path.join(data_dir, "listing_extracts.parquet"))
    expected = sorted((tuple(_norm(r[c]) for c in COLS + ["valid_from", "valid_to"]) for r in sequential_history(extracts, strategy)), key=str)
    got = sorted((tuple(_norm(x) for x in r) for r in query(spark, data_dir).collect()), key=str)
    assert got == expected


def test_history_laws_and_rerun(spark, odd_dir):
    history = snapshots.listings_snapshot_timestamp(spark, odd_dir)
    open_per_id = history.filter(F.col("valid_to").isNull()).groupBy("id").count()
    assert open_per_id.filter("count > 1").count() == 0
    # Versions of an id, in start order, must each end no later than the next one starts.
    by_start = Window.partitionBy("id").orderBy("valid_from")
    following = history.withColumn("next_from", F.lead("valid_from").over(by_start))
    overlaps = following.filter(F.col("next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from"))))
    assert overlaps.count() == 0
    assert history.filter(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_rerunning_a_run_changes_nothing(spark, small_dir):
    extracts = spark.read.parquet(os.path.join(small_dir, "listing_extracts.parquet"))
    runs = snapshots.extract_runs(extracts)
    history = Scd2History(spark, fresh_path(spark, "rerun"), "id", snapshots.LISTING_COLUMNS)
    for run_at in runs:
        history.apply(snapshots.run_snapshot(extracts, run_at), run_at)
    schema = history.history_schema(extracts.select(*snapshots.LISTING_COLUMNS))
    before = sorted(map(tuple, history.versions(schema).collect()), key=str)
    history.apply(snapshots.run_snapshot(extracts, runs[-1]), runs[-1])
    after = sorted(map(tuple, history.versions(schema).collect()), key=str)
    assert before == after


def test_as_of_and_current_are_views_of_the_history(spark, small_dir):
    history = snapshots.listings_snapshot_timestamp(spark, small_dir)
    at = snapshots.AS_OF
    expected = history.filter((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
    got = snapshots.listings_snapshot_as_of(spark, small_dir)
    assert got.count() == expected.count() == got.select("id").distinct().count()
    current = snapshots.listings_snapshot_current(spark, small_dir)
    assert current.count() == current.select("id").distinct().count()


# Made-up extract runs: few ids, few prices and few update times, so that repeats within a
# run, equal and earlier update times, ones ahead of the run, disappearing and returning ids all occur.
_T = [pd.Timestamp(2024, m, 1, 4) for m in (3, 6, 9, 12)]
_U = [pd.Timestamp(2024, 1, d) for d in (1, 5, 9)] + [pd.Timestamp(2024, 7, 1), pd.Timestamp(2025, 1, 1)]
_extract_rows = st.lists(
    st.tuples(st.sampled_from(_T), st.integers(1, 4), st.sampled_from(["$1", "$2", None]), st.sampled_from(_U)),
    min_size=1, max_size=25,
)


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_extract_rows)
def test_generated_runs_match_sequential_rules(spark, rows):
    records = [
        {"extracted_at": t, "id": k, "listing_url": f"u{k}", "name": "n", "room_type": "Private room",
         "minimum_nights": 1, "host_id": 1, "price": p, "created_at": _U[0], "updated_at": u}
        for t, k, p, u in rows
    ]
    extracts = pd.DataFrame.from_records(records)
    schema = ("extracted_at timestamp_ntz, id bigint, listing_url string, name string, room_type string, "
              "minimum_nights int, host_id bigint, price string, created_at timestamp_ntz, updated_at timestamp_ntz")
    def plain(v):
        return v.to_pydatetime() if isinstance(v, pd.Timestamp) else v

    frame = spark.createDataFrame([tuple(plain(r[c]) for c in ["extracted_at"] + COLS) for r in records], schema)
    for strategy in ("timestamp", "check"):
        expected = sorted((tuple(_norm(r[c]) for c in COLS + ["valid_from", "valid_to"]) for r in sequential_history(extracts, strategy)), key=str)
        got = sorted((tuple(_norm(x) for x in r) for r in snapshots.history_from_extracts(spark, frame, strategy).collect()), key=str)
        assert got == expected, strategy


def test_null_update_time_keeps_the_open_version(spark):
    schema = "id bigint, price string, updated_at timestamp_ntz"
    t = pd.Timestamp(2024, 1, 1).to_pydatetime()
    latest = spark.createDataFrame([(1, "$1", t, t, None)], schema + ", valid_from timestamp_ntz, valid_to timestamp_ntz")
    snapshot = spark.createDataFrame([(1, "$2", None)], schema)
    after = scd2_step(latest, snapshot, pd.Timestamp(2024, 2, 1).to_pydatetime(), "id", ["id", "price", "updated_at"]).collect()
    assert [(r.id, r.price, r.valid_to, r.is_latest) for r in after] == [(1, "$1", None, True)]


def test_a_run_is_applied_by_one_join(spark, small_dir):
    extracts = spark.read.parquet(os.path.join(small_dir, "listing_extracts.parquet"))
    history = Scd2History(spark, fresh_path(spark, "plan"), "id", snapshots.LISTING_COLUMNS)
    runs = snapshots.extract_runs(extracts)
    snapshot = snapshots.run_snapshot(extracts, runs[0])
    history.apply(snapshot, runs[0])
    latest = history.latest(history.history_schema(snapshot))
    plan = plan_text(scd2_step(latest, snapshot, runs[1], "id", snapshots.LISTING_COLUMNS))
    tree = plan.split("== Physical Plan ==")[1].split("\n(1)")[0]
    assert tree.count("Join") == 1 and tree.count("Scan") == 2


def by_comparing_all(facts, history, key, day, columns):
    """Each fact with the version valid at the start of its day, found by trying every version."""
    found = []
    for fact in facts:
        at = None if fact[day] is None else pd.Timestamp(fact[day])
        valid = [v for v in history.get(fact[key], []) if at is not None and v["valid_from"] <= at
                 and (v["valid_to"] is None or v["valid_to"] > at)]
        assert len(valid) <= 1
        found.append((*fact, *([valid[0][c] for c in (*columns, "valid_from")] if valid else [None] * (len(columns) + 1))))
    return Counter(found)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reviews_with_listing_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = built_review_facts(spark, data_dir).select("review_id", "listing_id", "review_date", "review_sentiment").collect()
    history = defaultdict(list)
    for version in snapshots.listings_snapshot_timestamp(spark, data_dir).collect():
        history[version["id"]].append(version)
    got = Counter(map(tuple, snapshots.reviews_with_listing_version(spark, data_dir).collect()))
    assert got == by_comparing_all(facts, history, "listing_id", "review_date", ("room_type", "price", "host_id"))
    assert any(row[-1] is not None for row in got) and any(row[-1] is None for row in got)


def test_versions_at_the_edges_of_days(spark):
    """Versions that start or end at midnight, follow each other within a day, or are empty."""
    day = dt.datetime(2024, 5, 2)
    hours = [(1, "a", 0, 24), (1, "b", 24, 30), (1, "c", 30, 30), (1, "d", 30, 48), (1, "e", 50, None), (2, "f", 10, 10), (2, "g", 10, 20)]
    history = spark.createDataFrame(
        [(k, v, day + dt.timedelta(hours=a), None if b is None else day + dt.timedelta(hours=b)) for k, v, a, b in hours],
        "k int, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame(
        [(k, (day + dt.timedelta(days=d)).date()) for k in (1, 2, None) for d in range(-1, 5)] * 2 + [(1, None)], "k int, d date")
    found = Counter((r["k"], None if r["d"] is None else r["d"].day, r["v"]) for r in with_version_at(facts, history, "k", "d", ("v",)).collect())
    values = {(1, 2): "a", (1, 3): "b", (1, 5): "e", (1, 6): "e"}
    assert found == Counter((r["k"], r["d"] and r["d"].day, values.get((r["k"], r["d"] and r["d"].day))) for r in facts.collect())


def test_nightly_history_applies_only_new_runs(spark, small_dir):
    extracts = spark.read.parquet(os.path.join(small_dir, "listing_extracts.parquet"))
    runs = snapshots.extract_runs(extracts)
    path = fresh_path(spark, "nightly_history")
    first = snapshots.apply_new_extract_runs(spark, extracts.filter(F.col("extracted_at") <= F.lit(runs[1])), path)
    assert first == runs[:2]
    assert snapshots.apply_new_extract_runs(spark, extracts, path) == runs[2:]
    assert snapshots.apply_new_extract_runs(spark, extracts, path) == []
    history = Scd2History(spark, path, "id", snapshots.LISTING_COLUMNS)
    schema = history.history_schema(extracts.select(*snapshots.LISTING_COLUMNS))
    got = sorted(map(tuple, history.versions(schema).collect()), key=str)
    assert got == sorted(map(tuple, snapshots.listings_snapshot_timestamp(spark, small_dir).collect()), key=str)
