"""Put documents into shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import number_within, read_documents, text_or_empty

# Equal texts share a hash, hence a unit; so many units keep a shard even to a ten-thousandth.
UNITS = 65_536


def fill_greedily(ends: list[int], capacity: int, first: int, last: int) -> list[int]:
    """Where each shard ends if the units ``first`` to ``last`` are filled in up to ``capacity``.

    ``ends[i]`` is the total size of all units before unit ``i``.
    """
    cuts, at = [], first
    while at < last:
        at = min(bisect_right(ends, ends[at] + capacity) - 1, last)
        cuts.append(at)
    return cuts


def smallest_capacity(ends: list[int], shards: int, first: int, last: int) -> int:
    """The smallest shard capacity with which ``shards`` contiguous shards hold the units."""
    low = max((ends[i + 1] - ends[i] for i in range(first, last)), default=0)
    high = max(low, ends[last] - ends[first])
    while low < high:
        middle = (low + high) // 2
        if len(fill_greedily(ends, middle, first, last)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End of each shard for an ordered list of unit sizes, with the largest shard as small as can be.

    A unit larger than an even share gets a shard of its own, and both sides of it are cut anew, so
    that the other shards stay even. Where that would make the largest shard larger than it need be,
    shards are filled up to the smallest feasible capacity instead.
    """
    ends = [0, *accumulate(sizes)]

    def cut(first: int, last: int, parts: int) -> list[int]:
        if first == last or parts <= 1:
            return [last] * parts
        widest = max(range(first, last), key=lambda i: sizes[i])
        if sizes[widest] * parts > ends[last] - ends[first] and last - first > 1:
            left, right = ends[widest] - ends[first], ends[last] - ends[widest + 1]
            least = int(left > 0)
            most = parts - 1 - int(right > 0)
            if least <= most:
                share = min(max(round((parts - 1) * left / max(1, left + right)), least), most)
                return [*cut(first, widest, share), widest + 1, *cut(widest + 1, last, parts - 1 - share)]
        found = fill_greedily(ends, smallest_capacity(ends, parts, first, last), first, last)
        return found + [last] * (parts - len(found))

    cuts = [*cut(0, len(sizes), shards)[:-1], len(sizes)]
    capacity = smallest_capacity(ends, shards, 0, len(sizes))
    if max(ends[b] - ends[a] for a, b in zip([0, *cuts], cuts)) > capacity:
        cuts = fill_greedily(ends, capacity, 0, len(sizes))
        cuts += [len(sizes)] * (shards - len(cuts))
    return cuts


def shard_documents(docs: DataFrame, shards: int, units: int = UNITS) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to each document's ``doc_id``.

    ``size`` is the text's UTF-8 bytes plus one. Documents are ordered by a hash of their text and
    grouped into at most ``units`` units that are never split. Only the sizes of the units, at most
    ``units`` numbers, are read by the driver, which finds the smallest feasible shard capacity and
    the cuts. ``slot`` numbers a shard's documents from 0 without gaps.

    NULL text counts as empty text. Equal texts always share a shard, which may make that shard
    larger than the others. An empty table gives an empty result; other columns are not kept.
    """
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("__unit"),
    )
    sized = rows.groupBy("__unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    known = {r["__unit"]: r for r in sized.collect()}
    cuts = minimax_cuts([known[u]["size"] if u in known else 0 for u in range(units)], shards)
    shard = sum((F.col("__unit") >= cut).cast("int") for cut in cuts[:-1]) + F.lit(0)
    total = sum(r["rows"] for r in known.values())
    placed = rows.withColumn("shard", shard.cast("int"))
    return number_within(placed, "shard", ["__unit", "text_crc32", "doc_id"], total, "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )


def shard_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return shard_documents(read_documents(spark, data_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
