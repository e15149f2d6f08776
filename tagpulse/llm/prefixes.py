"""The prefix trie of a table of conversations, by collapsing equal conversations first.

A node stands for all conversations that begin with the same turns. It is
known by ``node``, two 64-bit hashes of these turns, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import looked_up, staged
from tagpulse.operators.ranking import with_positions
from tagpulse.session import ship_with_functions

#: Turns of one conversation that a task numbers in a row, and the width of the id range of an end list, as powers of two.
BLOCK_BITS = 16
LIST_BITS = 12
SIDES = ("a", "b")


@dataclass(frozen=True)
class Trie:
    """``nodes`` and, for those at which conversations end, their ids in ``ends``.

    ``nodes``: ``node``; ``conv_id``, the smallest member, and ``depth``, so
    that the node's last turn is turn ``depth`` of that conversation;
    ``parent_conv_id``; ``n_convs``, conversations that begin like this;
    ``n_children``; ``n_leaves`` below or at the node; and ``saved_chars``: what
    storing every turn of the subtree once saves.

    ``ends``: ``node``, ``part`` and ``conv_ids``, each list ascending and at
    most 4,096 long, as are the parts of a node.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """``node`` and ``ends_sha256``: the SHA-256 of its ending conversations' ids, ascending and joined by commas."""
        ship_with_functions()

        def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            node, digest = None, hashlib.sha256()
            for batch in batches:
                found = []
                for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                    if next_node == node:
                        digest.update(b",")
                    else:
                        if node:
                            found.append({"node": node, "ends_sha256": digest.hexdigest()})
                        node, digest = next_node, hashlib.sha256()
                    digest.update(ids.encode())
                yield pa.RecordBatch.from_pylist(found, schema)
            if node:
                yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

        schema = pa.schema([("node", pa.struct([(side, pa.int64()) for side in SIDES])), ("ends_sha256", pa.string())])
        lists = self.ends.select("node", "part", F.array_join("conv_ids", ",").alias("ids"))
        return (lists.repartition("node").sortWithinPartitions("node", "part")
                     .mapInArrow(digests, "node struct<a:bigint,b:bigint>, ends_sha256 string"))


def _running(rows: DataFrame, sums: dict[str, Column], hashes: dict[str, Column]) -> DataFrame:
    """Add running sums and running xors over the turns of each conversation, in the order of ``at``.

    A conversation of any length is worked on in blocks, side by side; what the
    blocks before one add up to is then put on top.
    """
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    totals = {name: F.sum(column) for name, column in sums.items()} | {name: F.bit_xor(column) for name, column in hashes.items()}
    inside = Window.partitionBy("conv", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", block).agg(*[total.alias(name) for name, total in totals.items()])
    before = blocks.select("conv", "block", F.lag("block").over(Window.partitionBy("conv").orderBy("block")).alias("last"),
                           *[F.sum(name).over(earlier).alias(f"{name}_before") for name in sums],
                           *[F.bit_xor(name).over(earlier).alias(f"{name}_before") for name in hashes]).where("last is not null")
    joined = (rows.withColumn("block", block).withColumns({name: total.over(inside) for name, total in totals.items()})
                  .join(before.drop("last"), ["conv", "block"], "left"))

    def base(name: str) -> Column:
        return F.coalesce(f"{name}_before", F.lit(0))
    return joined.withColumns({name: F.col(name) + base(name) for name in sums} | {
        name: F.col(name).bitwiseXOR(base(name)) for name in hashes}).drop("block", *[f"{name}_before" for name in totals])


def _numbered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv``, ``at`` (ascending in each conversation), ``depth``, ``chars`` and the hashes ``a`` and ``b`` of every turn."""
    spoken = [F.coalesce(turns[name], F.lit("")) for name in (role, text)]
    narrow = turns.where(turns[key].isNotNull()).select(
        turns[key].alias("conv"), turns[turn].alias("turn"), F.length(spoken[1]).cast("bigint").alias("chars"),
        *[F.xxhash64(F.lit(side), *spoken).alias(side) for side in SIDES])
    ordered = with_positions(narrow, [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "at").drop("turn")
    deep = _running(ordered, {"depth": F.lit(1)}, {})
    return deep.withColumns({side: F.xxhash64(side, "depth") for side in SIDES})


def _node(a: str | Column = "a", b: str | Column = "b") -> Column:
    return F.struct(F.col(a).alias("a") if isinstance(a, str) else a.alias("a"), F.col(b).alias("b") if isinstance(b, str) else b.alias("b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, from the root that all share.

    Equal conversations are first collapsed into one weighted sequence with a
    list of the ids that end there. Sequences that begin a longer one are no
    leaves. Then the prefixes of the distinct sequences are added up.

    Turns are ordered by ``turn``, nulls first, and those with the same number
    by a hash of role and text. Null roles and texts are empty ones. Turns
    without a conversation id are left out. ``conversations`` may name ids that
    have no turns; they end at the root. An empty table has no nodes.
    """
    numbered = staged(_numbered(turns, key, turn, role, text), "conversation-turns")
    known = numbered.select("conv", F.lit(1).alias("turns"), "chars", "a", "b")
    if conversations is not None:
        known = known.union(conversations.where(conversations[key].isNotNull()).select(
            conversations[key], F.lit(0), F.lit(0), F.lit(0), F.lit(0)))
    whole = staged(known.groupBy("conv").agg(
        F.sum("turns").alias("length"), F.sum("chars").alias("total"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")), "conversations")
    # every conversation belongs to one sequence, so its smallest id names the sequence
    sequences = staged(whole.groupBy("a", "b", "length", "total").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("weight")), "sequences")

    steps = numbered.join(sequences.select("conv"), "conv", "left_semi")
    added = _running(steps.withColumnsRenamed({"a": "own_a", "b": "own_b"}), {"through": F.col("chars")},
                     {"a": F.col("own_a"), "b": F.col("own_b")})
    parent = _node(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b")))
    roots = sequences.select("conv", F.lit(0).alias("depth"), F.lit(0).alias("chars"), F.lit(0).alias("through"),
                             F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")).alias("node"),
                             F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"))
    prefixes = staged(added.select("conv", "depth", "chars", "through", _node().alias("node"), parent.alias("parent"))
                           .union(roots), "prefixes")

    # of the conversations through a node the smallest owns it, so each owns the end of its own path, or nothing
    owned = (prefixes.groupBy("node", "depth", "chars").agg(F.min("conv").alias("conv"))
                     .groupBy("conv").agg(F.min("depth").alias("owns_from"), F.sum("chars").alias("owned")))
    inner = prefixes.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.select("conv", _node().alias("node")).join(inner, "node", "left_anti").select("conv", F.lit(1).alias("leaf"))
    weighted = (sequences.select("conv", "total", "weight").join(owned, "conv", "left").join(leaves, "conv", "left")
                         .fillna(0, ["owned", "leaf"]))
    rest = F.expr("total - through + chars")
    nodes = staged(prefixes.join(weighted, "conv").groupBy("node", "parent", "depth").agg(
        F.min("conv").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").cast("bigint").alias("n_leaves"),
        (F.sum(F.col("weight") * rest) - F.sum(F.when(F.col("depth") >= F.col("owns_from"), rest).otherwise(F.col("owned"))))
        .alias("saved_chars")), "nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = looked_up(nodes.where("parent is not null"), parents, "parent", spread_by="node").unionByName(
        nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    full = placed.join(children, "node", "left").fillna(0, ["n_children"])
    ends = (whole.groupBy(_node().alias("node"), F.shiftright("conv", LIST_BITS).alias("part"))
                 .agg(F.sort_array(F.collect_list("conv")).alias("conv_ids")))
    return Trie(full.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends)
