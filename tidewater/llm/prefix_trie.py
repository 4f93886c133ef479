"""Conversations arranged as a trie of the beginnings they share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.joining import join_many_to_one
from tidewater.llm.storing import stored

# Turns grouped by one ROLLUP; a longer conversation goes on in further blocks of as many columns.
BLOCK_TURNS = 8
# Ids of conversations that end at one node are joined into texts of at most two to this power of ids.
ID_BITS = 13


def turn_key(role: Column, text: Column) -> Column:
    """A turn as its digest and its number of code points; NULL counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.length(text).cast("long").alias("chars"))


def node_after(top: Column, turns: Column) -> Column:
    """The node that an array of turns leads to from the node ``top``: id, depth and code points from the root."""
    ids = F.array_join(F.transform(turns, lambda turn: turn["id"]), "")
    chars = F.aggregate(turns, top["chars"], lambda total, turn: total + turn["chars"])
    return F.when(F.size(turns) == 0, top).otherwise(F.struct(
        F.md5(F.concat(top["id"], ids)).alias("id"), (top["depth"] + F.size(turns)).alias("depth"), chars.alias("chars")))


def in_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: number of turns, the node it ends at, code points, and its ``blocks`` of turns.

    A block holds up to eight turns and the node before them.
    """
    rows = turns.select("conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    told = (
        rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.transform("said", lambda s: s["key"]).alias("turns"), F.size("said").alias("n_turns"))
    )
    root = F.struct(F.lit("").alias("id"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("chars"))
    numbers = F.sequence(F.lit(0), F.expr(f"greatest(n_turns - 1, 0) DIV {BLOCK_TURNS}").cast("int"))

    def turns_of(block: Column) -> Column:
        return F.slice("turns", block * BLOCK_TURNS + 1, F.lit(BLOCK_TURNS))

    def next_top(tops: Column, block: Column) -> Column:
        return F.concat(tops, F.array(node_after(F.element_at(tops, -1), turns_of(block))))

    return told.withColumn("tops", F.aggregate(numbers, F.array(root), next_top)).select(
        "conv_id", "n_turns", F.element_at("tops", -1)["id"].alias("ends_at"), F.element_at("tops", -1)["chars"].alias("chars"),
        F.transform(numbers, lambda n: F.struct(F.get("tops", n).alias("top"), turns_of(n).alias("turns"))).alias("blocks"))


def roll_up(talks: DataFrame, measures: str) -> DataFrame:
    """Aggregate the conversations that pass through each node, for the nodes of all depths at once.

    ``GROUP BY top, ROLLUP (turn_1, ..., turn_8)`` makes a group of each beginning of a block, and
    ``grouping_id`` tells how many turns it has. Groups whose last turn is NULL hold conversations that
    ended before it; the node before a block belongs to the block above, except for the root.
    """
    names = [f"turn_{i}" for i in range(1, BLOCK_TURNS + 1)]
    blocks = talks.select("*", F.explode("blocks").alias("block")).select(
        "*", "block.top", *[F.get("block.turns", F.lit(i)).alias(name) for i, name in enumerate(names)])
    groups = talks.sparkSession.sql(
        f"""SELECT top, {', '.join(names)}, {BLOCK_TURNS} - bit_count(grouping_id()) AS taken, {measures}
            FROM {{blocks}} GROUP BY top, ROLLUP ({', '.join(names)})""", blocks=blocks)
    turns, taken = F.array(*names), F.col("taken").cast("int")
    kept = ((taken == 0) & (F.col("top.depth") == 0)) | F.get(turns, taken - 1).isNotNull()
    above = node_after(F.col("top"), F.slice(turns, F.lit(1), F.greatest(taken - 1, F.lit(0))))
    return (
        groups.filter(kept)
        .withColumns({"node": node_after(F.col("top"), F.slice(turns, F.lit(1), taken)), "above": above})
        .withColumns({"parent": F.when(taken > 0, F.col("above.id")), "depth": F.col("node.depth").cast("long"),
                      "chars_before": F.col("above.chars"), "node": F.col("node.id")})
        .drop("top", "taken", "above", *names)
    )


def digests_of_lists(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces joined by commas; they come node by node and in order."""
    node, digest = None, None
    for batch in pieces:
        nodes, digests = [], []
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def ending_digests(talks: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Half the conversations may be copies that end at one node. Their ids are joined in pieces by many
    tasks, and the task that digests them holds one piece at a time.
    """
    piece = F.shiftright("conv_id", ID_BITS)
    pieces = talks.groupBy(F.col("ends_at").alias("node"), piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        digests_of_lists, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations: one row per distinct beginning, from the empty one at the root.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. A conversation's turns
    are ordered by ``turn``, NULL first and ties in a fixed order. NULL roles and texts count as empty,
    repeated rows as turns of their own; rows without conv_id are left out. ``conversations`` may list
    further conv_ids, which have no turns if ``turns`` lacks them. An empty table gives no rows.

    Each node has these columns: the smallest ``conv_id`` among the conversations that begin with it;
    ``depth``, its number of turns; ``parent_conv_id``, that of the node above (NULL for the root);
    ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_tokens`` over the node and all below it: nodes
    without children, and the code points of turns that need not be stored or computed again, as each
    is shared by several conversations; and ``ends_sha256``, a digest of the ids that end at the node.

    A conversation owns the nodes of which it is the smallest member. These are its last ones, so sums
    over distinct nodes are sums over conversations, which a second rollup takes.
    """
    talks = stored(in_blocks(turns, conversations), "conversation_blocks")
    nodes = stored(roll_up(talks, "min(conv_id) AS conv_id, max(n_turns) AS longest"), "conversation_nodes")
    owned = stored(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("owned_from"), F.min("chars_before").alias("chars_above"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaves"), F.min_by("parent", "depth").alias("node"),
    ), "conversation_owners")
    branches = owned.filter("node IS NOT NULL").select("conv_id", "node")
    origins = join_many_to_one(branches, nodes.select("node", F.col("conv_id").alias("branch_of")), "node").drop("node")
    members = talks.join(owned.drop("node"), "conv_id", "left").join(origins, "conv_id", "left").withColumns({
        "leaves": F.coalesce("leaves", F.lit(0)), "shared": F.coalesce("chars_above", "chars")})
    sums = roll_up(members, """
        min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaves) AS n_leaves, sum(shared) AS shared,
        min_by(shared, conv_id) AS owner_shared, min_by(n_turns, conv_id) AS owner_turns,
        min_by(owned_from, conv_id) AS owned_from, min_by(branch_of, conv_id) AS branch_of""")
    result = (
        sums.join(branches.groupBy("node").agg(F.count("*").alias("branches")), "node", "left")
        .join(ending_digests(talks), "node", "left")
    )
    return result.select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("owned_from"), F.col("conv_id")).otherwise(F.col("branch_of")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branches", F.lit(0)) + (F.col("owner_turns") > F.col("depth")).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("shared") - F.col("owner_shared") - (F.col("n_convs") - 1) * F.col("chars_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
