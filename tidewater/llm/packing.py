"""Pack tokenized documents into as few training sequences of a fixed length as possible.

How many pieces there are of each length fully describes the packing problem, and there are no more
lengths than a sequence has tokens. The plan is made from those counts alone, whatever the size of the
corpus: first the sets of lengths are fixed that provably dominate every alternative (Martello and
Toth's reduction), then the rest is packed best-fit, longest first. Spark then numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import number_within, read_documents
from tidewater.llm.storing import in_slices, stored
from tidewater.llm.tokenizing import TokenizerFile, tokenizer_file

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
RUN_SCHEMA = "length bigint, from_rank bigint, pieces bigint, per_sequence bigint, first_sequence bigint, at bigint"


class PackingPlan:
    """Places for all pieces, as runs: pieces of one length, numbered on, over consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.given: dict[int, int] = defaultdict(int)
        while self._fix_dominating_sets():
            pass
        self._best_fit()

    def _put(self, length: int, pieces: int, per_sequence: int, sequence: int, at: int) -> None:
        self.runs.append((length, self.given[length], pieces, per_sequence, sequence, at))
        self.given[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def _fix(self, *lengths: int) -> None:
        """Give the set ``lengths`` sequences of its own, as many as there are pieces for."""
        times = min(self.left[x] // lengths.count(x) for x in lengths)
        at = 0
        for length in lengths:
            self._put(length, times, 1, self.sequences, at)
            at += length
        self.sequences += times

    def _others(self, length: int, most: int) -> list[int]:
        """The ``most`` smallest pieces left beside one of ``length``."""
        found: list[int] = []
        for x in self.lengths:
            found += [x] * min(self.left[x] - (x == length), most - len(found))
            if len(found) == most:
                break
        return found

    def _largest(self, room: int, *taken: int) -> int:
        """The largest length left that fits in ``room`` beside the ``taken`` pieces, or 0."""
        i = bisect_right(self.lengths, room)
        while i and self.left[self.lengths[i - 1]] <= taken.count(self.lengths[i - 1]):
            i -= 1
        return self.lengths[i - 1] if i else 0

    def _dominating(self, length: int) -> tuple[int, ...]:
        """A set with ``length`` in it that is at least as good as any other, or nothing if unproven.

        A set dominates another if the other's pieces fit into the places of its own.
        """
        room = self.capacity - length
        small = self._others(length, 3)
        if not small or small[0] > room:
            return (length,)
        second = self._largest(room, length)
        if second == room or len(small) < 2 or small[0] + small[1] > room:
            return length, second
        if len(small) < 3 or sum(small) > room:
            third = self._largest(room - second, length, second)
            if third and third >= self._largest(room // 2, length):
                return length, second, third
        return ()

    def _fix_dominating_sets(self) -> bool:
        fixed = False
        for length in reversed(list(self.lengths)):
            while length in self.left and (found := self._dominating(length)):
                self._fix(*found)
                fixed = True
        return fixed

    def _best_fit(self) -> None:
        rooms: list[int] = []
        open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def leave(room: int, sequence: int, sequences: int) -> None:
            if room and sequences:
                if not open_at[room]:
                    insort(rooms, room)
                open_at[room].append((sequence, sequences))

        for length in reversed(list(self.lengths)):
            while pieces := self.left.get(length, 0):
                i = bisect_left(rooms, length)
                if i == len(rooms):
                    new = -(-pieces // (self.capacity // length))
                    leave(self.capacity, self.sequences, new)
                    self.sequences += new
                    continue
                room = rooms[i]
                sequence, sequences = open_at[room].pop()
                if not open_at[room]:
                    rooms.pop(i)
                each = min(room // length, pieces)
                filled = min(sequences, pieces // each)
                self._put(length, filled * each, each, sequence, self.capacity - room)
                leave(room - each * length, sequence, filled)
                leave(room, sequence + filled, sequences - filled)


def cut_pieces(docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int) -> DataFrame:
    """Every document's tokens and ``end_id``, cut into pieces of at most ``capacity`` tokens."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokenizer.ids()
        for batch in in_slices(batches):
            rows = [
                (doc_id, at // capacity, at, min(capacity, len(tokens) // 4 - at),
                 zlib.crc32(memoryview(tokens)[4 * at:4 * (at + capacity)]))
                for doc_id, tokens in zip(batch.column("doc_id").to_pylist(),
                                          (x + end for x in ids.encode(batch.column("text").to_pylist())))
                for at in range(0, len(tokens) // 4, capacity)
            ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut, into full pieces and a last one. Each piece gets
    ``sequence_id`` and ``offset``, its place there; a sequence is filled from 0 without gaps. The driver
    reads one count per length, at most ``capacity`` of them.

    NULL and empty texts are one piece with only ``end_id``. Equal rows are packed as often as they
    occur. An empty table gives an empty result; columns other than ``doc_id`` and ``text`` are not kept.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(PackingPlan(counts, capacity).runs, RUN_SCHEMA)
    ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], sum(counts.values()), "rank")
    nth = F.col("rank") - F.col("from_rank")
    return ranked.join(F.broadcast(runs), "length").filter((nth >= 0) & (nth < F.col("pieces"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("at") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def pack_all_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens of the 49k word vocabulary."""
    tokenizer = TokenizerFile(tokenizer_file("word_bpe_49k.json", tokenizers))
    return pack_documents(read_documents(spark, data_dir), tokenizer)
