"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored
from tidewater.operators.joins import broadcast_if_small

# A key with more rows than this is joined where its rows lie. A table has few such keys for its size.
CROWD = 10_000


def join_many_to_one(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """Inner join of ``many`` rows per ``key`` with at most one row of ``one``; no task gets a whole crowd.

    Rows of ``one`` for crowded keys are few and go to every task that holds rows of ``many``; the other
    keys are shuffled. ``many`` is read three times, so it should be a stored table.
    """
    crowded = many.groupBy(key).count().filter(F.col("count") > CROWD).select(key)
    lookup = broadcast_if_small(stored(one.join(crowded, key, "left_semi"), "crowded_keys"))
    return many.join(lookup, key).unionByName(many.join(lookup.select(key), key, "left_anti").join(one, key))
