"""Conversations that start alike, as a tree of their common beginnings.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. A model that has read a node's text for one member need not read it
again for the others, which is what the sums of saved text measure.

Turns become numbers by hashing. Conversations are sorted by these numbers and dealt into
shards of consecutive ones, so the members of a node are neighbours. Within a shard, the
columns of a padded matrix show where neighbours first differ, and one reduction per
depth sums up all nodes of that depth. Every shard also sees the conversation just before
and just after it. Nodes that reach over its borders are passed on in parts and joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweave.llm.stage import staged

NODES = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved long, ends string, node binary, parent binary, shard long")
SUMS = ["n_convs", "n_children", "n_leaves", "saved"]


def padded(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int, width: int) -> np.ndarray:
    """Columns ``first`` to ``first + width`` of ragged rows, -1 where a row has ended."""
    column = np.arange(first, first + width)
    inside = column < lengths[:, None]
    table = np.full(inside.shape, -1, np.int64)
    table[inside] = flat[(starts[:, None] + column)[inside]]
    return table


def sorted_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                width: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Lexicographic order of ragged rows, and how many numbers each shares with the one before.

    Rows that start another come before it; equal rows keep their order. Only rows that
    have not ended take part in the next ``width`` columns, so one long row costs
    no more than its length.
    """
    order, shared = np.argsort(lengths > 0, kind="stable"), np.zeros(len(lengths), np.int64)
    group = np.zeros(len(lengths), np.int64)  # by place: equal so far
    for first in range(0, int(lengths.max(initial=0)), width):
        at = np.flatnonzero(lengths[order] > first)
        rows = order[at]
        table = padded(flat, starts[rows], lengths[rows], first, width)
        goes_on = lengths[rows] > first + width
        ranks = np.lexsort([goes_on, *table.T[::-1], group[at]])
        order[at], table, goes_on = rows[ranks], table[ranks], goes_on[ranks]
        changed = np.ones(table.shape, bool)
        changed[1:] = table[1:] != table[:-1]
        tied = np.zeros(len(at), bool)  # equal to the row before in all earlier columns
        tied[1:] = np.diff(group[at]) == 0
        same = (~np.logical_or.accumulate(changed, axis=1)).sum(axis=1)
        ended = np.minimum(lengths[order[at]] - first, width)
        shared[at] += np.where(tied, np.minimum(same, ended), 0)
        group[at] = np.cumsum(~(tied & (same == width)))
    return order, shared


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many first numbers two rows share."""
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def _shard_nodes(shard: int, convs: np.ndarray, flat: np.ndarray, spent: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray, before: np.ndarray | None, after: np.ndarray | None) -> Iterator[tuple]:
    """The nodes of consecutive conversations, depth by depth.

    Conversation i has the turns ``flat[starts[i]:starts[i] + lengths[i]]``; ``spent`` sums
    up the bytes before each turn. A node that also has members in the shard before or
    after is named in ``node``, and its children name it in ``parent``.
    """
    ranks, shared = sorted_rows(flat, starts, lengths)
    convs, lengths, starts = convs[ranks], lengths[ranks], starts[ranks]
    first, last = (flat[starts[i]: starts[i] + lengths[i]] for i in (0, -1))
    shared[0] = -1 if before is None else common_start(before, first)
    shared_next = np.append(shared[1:], -1 if after is None else common_start(last, after))
    leaf = shared_next < lengths  # the last member of a node that no conversation continues
    from_before, into_after = int(shared[0]), int(shared_next[-1])

    names = {}
    for row, reach in ((first, from_before), (last, into_after)):
        name = hashlib.blake2b(digest_size=16)
        for depth in range(reach + 1):
            names[depth, row is last] = name.digest()
            name.update(row[depth: depth + 1].tobytes())

    at = np.arange(len(convs))
    up_conv, up_name = np.full(len(convs), -1), np.zeros(len(convs), np.int8)  # of the node one depth up
    for depth in range(int(lengths.max()) + 1):
        alive = lengths[at] >= depth
        at, up_conv, up_name = at[alive], up_conv[alive], up_name[alive]
        own = shared[at]
        begins = own < depth
        begins[0] = True
        node = np.flatnonzero(begins)
        saved = np.where(own >= depth, spent[starts[at] + np.maximum(own, 0)]
                         - spent[starts[at] + max(depth - 1, 0)], 0)
        lowest = np.minimum.reduceat(convs[at], node)
        n_convs = np.diff(np.append(node, len(at)))
        n_children = np.add.reduceat((lengths[at] > depth) & (own <= depth), node, dtype=np.int64)
        n_leaves = np.add.reduceat(leaf[at], node, dtype=np.int64)
        n_saved = np.add.reduceat(saved, node)
        n_ends = np.add.reduceat(lengths[at] == depth, node, dtype=np.int64)
        # 1: reaches into the shard before; 2: into the one after.
        split = np.zeros(len(node), np.int8)
        if from_before >= depth and at[0] == 0:
            split[0] = 1
        if into_after >= depth and at[-1] == len(convs) - 1:
            split[-1] = split[-1] or 2
        for i, (low, parent_conv, parent_split) in enumerate(zip(
                lowest.tolist(), up_conv[node].tolist(), up_name[node].tolist(), strict=True)):
            ends = ",".join(map(str, convs[at[node[i]: node[i] + n_ends[i]]].tolist()))
            yield (depth, low, parent_conv if depth and not parent_split else None, int(n_convs[i]),
                   int(n_children[i]), int(n_leaves[i]), int(n_saved[i]), ends,
                   names[depth, split[i] == 2] if split[i] else None,
                   names[depth - 1, parent_split == 2] if parent_split else None, shard)
        up_conv, up_name = np.repeat(lowest, n_convs), np.repeat(split, n_convs)


def _nodes(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """The nodes of one shard (shard, conv_id, turns, sizes, side)."""
    side = table["side"].to_numpy()
    edges = {int(side[i]): np.array(table["turns"][i].as_py(), np.int64) for i in np.flatnonzero(side)}
    own = table.filter(pa.array(side == 0)).sort_by("conv_id").combine_chunks()
    turns, sizes = (own[c].combine_chunks() for c in ("turns", "sizes"))
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    spent = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False))])
    rows = _shard_nodes(table["shard"][0].as_py(), own["conv_id"].to_numpy(), turns.flatten().to_numpy(
        zero_copy_only=False), spent, np.cumsum(lengths) - lengths, lengths, edges.get(-1), edges.get(1))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _joined(schema: pa.Schema) -> Callable:
    """One row for each node from its parts, which arrive together and in the order of shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ends = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**current, "ends": ends.hexdigest()}], schema=schema)
        for batch in batches:
            for part in batch.to_pylist():
                if current and current["node"] == part["node"]:
                    for name in SUMS:
                        current[name] += part[name]
                    current["conv_id"] = min(current["conv_id"], part["conv_id"])
                    if part["ends"]:
                        ends.update(("," * current["has_ends"] + part["ends"]).encode())
                else:
                    if current:
                        yield finished()
                    current, ends = part, hashlib.sha256(part["ends"].encode())
                current["has_ends"] = current.get("has_ends", False) or bool(part["ends"])
        if current:
            yield finished()
    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 17) -> DataFrame:
    """All nodes of the tree of ``turns`` (conv_id, turn, role, text; ids are integers).

    A conversation's turns are ordered by ``turn``, NULL first, and equal numbers by a hash
    of their content. A NULL role or text is the empty one. ``conversations`` may name more
    conversations (``conv_id``), which have no turns and belong to the root only. Rows
    without a ``conv_id`` belong to no conversation and are left out; other columns are
    ignored. Without conversations there are no nodes.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of the
    node one turn shorter; ``n_convs``, the members; ``n_children``; ``n_leaves``, the nodes without
    children at or below this one; ``saved_bytes``, the UTF-8 bytes of text at or below it
    that members repeat after another; ``ends_sha256``, the SHA-256 of the ids of members that end
    here, ascending and joined by commas.

    A task holds about ``shard_turns`` turns as two numbers each, and at least one whole
    conversation.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    number = F.xxhash64(role, text).bitwiseAND(F.lit((1 << 63) - 1))
    turn = F.struct(F.col("turn"), number.alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")
        rows = rows.unionAll(conversations.select(F.col("conv_id").cast("long"), none))
    sequences = staged(rows.where("conv_id IS NOT NULL").groupBy("conv_id")
                       .agg(F.sort_array(F.collect_list("turn")).alias("t"))
                       .select("conv_id", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes")), "turn-numbers")
    n_turns = sequences.agg(F.sum(F.size("turns") + 1).alias("n")).first()["n"] or 0
    shards = staged(sequences.repartitionByRange(1 + n_turns // shard_turns, "turns", "conv_id")
                    .withColumn("shard", F.spark_partition_id().cast("long")), "turn-shards")

    in_order = Window.orderBy("shard")  # one row for each shard
    edges = (shards.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
             .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    sides = F.explode(F.array(*[F.struct(F.col(c).alias("turns"), F.lit(side).alias("side"))
                                for c, side in (("before", -1), ("after", 1))])).alias("edge")
    beside = edges.select("shard", sides).where("edge.turns IS NOT NULL").select(
        F.lit(None).cast("long").alias("conv_id"), "edge.turns", F.lit(None).cast("array<long>").alias("sizes"),
        "shard", "edge.side")
    schema = StructType.fromDDL(NODES)
    arrow = to_arrow_schema(schema)
    parts = staged(shards.withColumn("side", F.lit(0)).unionAll(beside).groupBy("shard")
                   .applyInArrow(lambda table: _nodes(table, arrow), schema), "tree-parts")

    whole = parts.where("node IS NULL").withColumn("ends", F.sha2("ends", 256))
    split = staged(parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
                   .mapInArrow(_joined(arrow), schema), "joined-nodes")
    nodes = whole.unionAll(split)
    parents = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv"))
    below = nodes.where("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("parent_conv"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               F.col("saved").alias("saved_bytes"), F.col("ends").alias("ends_sha256")]
    return nodes.where("parent IS NULL").select(*columns).unionAll(below.select(*columns))
