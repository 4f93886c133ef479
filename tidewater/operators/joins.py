"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unmarked and Spark
    plans a shuffle join (sort-merge, with adaptive skew splitting) instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def outer_join_in_parts(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str, large: str = "right"
) -> DataFrame:
    """A left, right or full outer equi-join that stays balanced when the ``large`` side has hot
    keys (one key holding a large share of its rows).

    Adaptive execution splits a skewed partition only on a side the join keeps whole (the left
    of a left join, the right of a right join) or on either side of an inner join. So:

    - a join that keeps the large side is Spark's own outer join;
    - a join that keeps only the small side is an inner join plus the small side's rows whose
      key is not among the large side's *distinct* keys (a hot key is one row there);
    - a full join is the outer join keeping the large side plus those unmatched small rows.

    The large side is read once in full, plus once for its keys when the small side is kept.
    The columns not filled by a match are NULL; NULL keys match nothing.
    """
    if how not in ("left", "right", "full"):
        raise ValueError(f"unsupported outer join {how}")
    if large not in ("left", "right"):
        raise ValueError(f"large must be 'left' or 'right', not {large}")
    cond = left[left_key] == right[right_key]
    columns = [*left.columns, *right.columns]
    keeps_large = how == large
    if keeps_large:
        return left.join(right, cond, how).select(*columns)
    small, small_key = (left, left_key) if large == "right" else (right, right_key)
    big, big_key = (right, right_key) if large == "right" else (left, left_key)
    base = left.join(right, cond, "inner" if how != "full" else large)
    keys = big.select(F.col(big_key).alias("__key")).distinct()
    lonely = small.join(keys, small[small_key] == keys["__key"], "left_anti").select(*small.columns)
    if large == "right":
        lonely = lonely.select(*lonely.columns, *[F.lit(None).cast(t).alias(c) for c, t in right.dtypes])
    else:
        lonely = lonely.select(*[F.lit(None).cast(t).alias(c) for c, t in left.dtypes], *lonely.columns)
    return base.select(*columns).unionByName(lonely)
