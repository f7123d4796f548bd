"""The prefix trie of all conversations, built as a burst trie.

A container holds the rest of every conversation that begins with the same turns. Containers with too many turns burst:
the turns that all of their conversations still share become nodes, and what follows moves to one container per next
turn. The containers that are left fit a task each; sorted, they are swept into nodes in one pass. Sums over subtrees
then flow from the containers up through the burst nodes.

Equal conversations take part as one with a count. A turn is known by a 128-bit digest of its role and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.conversations import portions, turn_positions
from revcast.sources.tables import workspace, write_table

CONTAINER_TURNS = 1 << 16
SALTS = 16

_NODE = (
    "parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_chars long, sequence string"
)
_NAMES = [field.split()[0] for field in _NODE.split(", ")]
_KINDS = [pa.binary(), *[pa.int64()] * 7, pa.string()]


def conversation_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``turns`` (digest and code points of each) and ``sequence``, a digest of them all.

    Turns follow their numbers, nulls first, and those of one number their role and text; null roles and texts count as
    empty. ``conversations`` may name conversations without turns in ``conv_id``. Null ids are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("position", digest.alias("id"), F.char_length(text).cast("long").alias("chars"))
    found = turn_positions(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    found = found.select("conv_id", F.transform("turns", lambda turn: F.struct(turn["id"], turn["chars"])).alias("turns"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select("conv_id").distinct()
        found = found.join(others, "conv_id", "full").withColumn(
            "turns", F.coalesce("turns", F.array().cast(found.schema["turns"].dataType))
        )
    return found.withColumn("sequence", F.md5(F.array_join(F.transform("turns", lambda turn: F.hex(turn["id"])), "").cast("binary")))


def conversation_trie(sequences: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences`` (see ``conversation_sequences``).

    A node is known by ``depth`` (0: the root, before any turn) and ``conv_id``, the smallest conversation that begins so.
    ``parent_conv_id`` with the depth above names its parent, ``n_convs`` counts its conversations, ``n_children`` the turns
    that follow, ``n_leaves`` the ends without a further turn below it. ``saved_chars`` is what storing each turn of its
    subtree once saves, in code points. ``sequence`` is set where conversations end. Without conversations there are no nodes.
    """
    folder = workspace(sequences.sparkSession, "conversation-trie")
    distinct = sequences.groupBy("sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    distinct = write_table(distinct.join(sequences.select("conv_id", "turns"), "conv_id"), f"{folder}/distinct")
    root = distinct.agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.max(F.when(F.size("turns") == 0, F.col("sequence"))).alias("sequence"),
    ).where("n_convs > 0")
    top = F.lit(b"")
    burst = [
        root.select(
            top.alias("head"),
            F.lit(None).cast("binary").alias("parent"),
            F.lit(None).cast("long").alias("parent_conv_id"),
            F.lit(0).cast("long").alias("depth"),
            F.array(F.lit(0).cast("long")).alias("chars"),
            "conv_id",
            "n_convs",
            "sequence",
        )
    ]
    least = root.first()
    held = distinct.where(F.size("turns") > 0).select(
        F.get("turns", F.lit(0))["id"].alias("head"),
        top.alias("parent"),
        F.lit(least and least["conv_id"]).cast("long").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("depth"),
        *distinct.columns,
    )
    containers = []
    while held is not None:
        container, heads, held = _burst(held, container_turns, f"{folder}/{len(containers)}")
        containers.append(container)
        burst += [heads] if heads is not None else []
    small = containers[0]
    for container in containers[1:]:
        small = small.unionByName(container)
    nodes = write_table(
        small.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_sweep, _NODE), f"{folder}/nodes"
    )

    tops = nodes.where("parent is not null").groupBy("parent").agg(*_sums(F.count("*")))
    for number, heads in reversed(list(enumerate(burst))):
        above = write_table(_burst_nodes(heads, tops), f"{folder}/burst-{number}")
        nodes = nodes.unionByName(above)
        counted = above.where("parent is not null").groupBy("parent").agg(*_sums(F.count("*")))
        tops = tops.unionByName(counted).groupBy("parent").agg(*_sums(F.sum("n_children")))
    return nodes.drop("parent")


def _sums(children) -> list:
    return [children.alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars")]


def _burst(held: DataFrame, container_turns: int, path: str) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """The containers that may stay, the nodes of those that burst, and the containers that they leave behind.

    The members of one container may be a large part of all conversations, so they meet their container's sums by salted keys.
    """
    sizes = held.groupBy("head").agg(F.count("*").alias("members"), F.sum(F.size("turns")).alias("size"))
    salt = F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")
    large = sizes.where((F.col("members") > 1) & (F.col("size") > container_turns)).select(
        "head", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("large")
    )
    sized = write_table(held.withColumn("salt", salt).join(large, ["head", "salt"], "left"), path)
    small, full = sized.where("large is null").drop("large", "salt"), sized.where("large").drop("large")
    if full.isEmpty():
        return small, None, None
    # Whatever the least and the greatest member share, all members between them share too.
    ends = full.groupBy("head", "parent", "parent_conv_id", "depth").agg(
        F.min(F.struct("turns", "sequence")).alias("low"),
        F.max("turns").alias("high"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
    )
    differs = F.array_position(F.zip_with("low.turns", "high", lambda one, other: ~one["id"].eqNullSafe(other["id"])), True)
    heads = ends.withColumn("shared", differs.cast("int") - 1).select(
        "head",
        "parent",
        "parent_conv_id",
        "depth",
        "shared",
        F.slice("low.turns", F.lit(1), F.col("shared"))["chars"].alias("chars"),
        "conv_id",
        "n_convs",
        F.when(F.size("low.turns") == F.col("shared"), F.col("low.sequence")).alias("sequence"),
    )
    heads = write_table(heads, f"{path}-burst")
    above = heads.select(
        "head", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "shared", F.col("conv_id").alias("least")
    )
    rest = full.join(above, ["head", "salt"]).where(F.size("turns") > F.col("shared"))
    following = F.get("turns", "shared")["id"]
    held = rest.select(
        F.unhex(F.md5(F.concat("head", F.hex(following).cast("binary")))).alias("head"),
        F.col("head").alias("parent"),
        F.col("least").alias("parent_conv_id"),
        (F.col("depth") + F.col("shared")).alias("depth"),
        F.slice("turns", F.col("shared") + 1, F.size("turns")).alias("turns"),
        "sequence",
        "conv_id",
        "n_convs",
    )
    return small, heads.drop("shared"), held


def _burst_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst containers, each a chain of turns that all of its conversations share."""
    below = tops.select(F.col("parent").alias("head"), "n_children", "n_leaves", F.col("saved_chars").alias("saved_below"))
    chain = heads.join(below, "head", "left").select("*", F.posexplode("chars").alias("at", "turn_chars"))
    last = F.col("at") == F.size("chars") - 1
    from_here = Window.partitionBy("head").orderBy(F.desc("at"))
    saved = F.sum("turn_chars").over(from_here) * (F.col("n_convs") - 1) + F.coalesce("saved_below", F.lit(0))
    return chain.select(
        F.when(F.col("at") == 0, F.col("parent")).alias("parent"),
        "conv_id",
        (F.col("depth") + F.col("at")).alias("depth"),
        F.when(F.col("at") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.coalesce("n_children", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        saved.alias("saved_chars"),
        F.when(last, F.col("sequence")).alias("sequence"),
    )


class _Node:
    """A node whose subtree the sweep has not left yet."""

    __slots__ = ("turn", "chars", "conv_id", "n_convs", "sequence", "n_leaves", "saved", "children")

    def __init__(self, turn: bytes, chars: int, conv_id: int):
        self.turn, self.chars, self.conv_id = turn, chars, conv_id
        self.n_convs = self.n_leaves = self.saved = 0
        self.sequence, self.children = None, []

    def row(self, parent: bytes | None, depth: int, parent_conv_id: int) -> tuple:
        counts = self.n_convs, len(self.children), self.n_leaves, self.saved
        return parent, self.conv_id, depth, parent_conv_id, *counts, self.sequence


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns the sorted members of containers into nodes; only the nodes above the present member are open."""
    open_nodes: list[_Node] = []
    container: tuple = (None, None, None, 0)

    def close(down_to: int) -> Iterator[tuple]:
        while len(open_nodes) > down_to:
            node = open_nodes.pop()
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.chars
            depth = container[3] + len(open_nodes)
            for child in node.children:
                yield child.row(None, depth + 1, node.conv_id)
                child.children = []
            if open_nodes:
                above = open_nodes[-1]
                above.conv_id = min(above.conv_id, node.conv_id)
                above.n_convs += node.n_convs
                above.n_leaves += node.n_leaves
                above.saved += node.saved
                above.children.append(node)
            else:
                yield node.row(container[1], depth, container[2])

    for batch in portions(batches):
        rows: list[tuple] = []
        turns = batch.column("turns")
        ids, chars = (turns.flatten().field(name).to_pylist() for name in ("id", "chars"))
        columns = [batch.column(name).to_pylist() for name in ("head", "parent", "parent_conv_id", "depth")]
        members = zip(*(batch.column(name).to_pylist() for name in ("conv_id", "n_convs", "sequence")))
        begin = 0
        for head, length, (conv_id, n_convs, sequence) in zip(zip(*columns), turns.value_lengths().to_pylist(), members):
            if head != container:
                rows += close(0)
                container = head
            end, shared = begin + length, 0
            while shared < min(len(open_nodes), length) and open_nodes[shared].turn == ids[begin + shared]:
                shared += 1
            rows += close(shared)
            open_nodes += [_Node(ids[at], chars[at], conv_id) for at in range(begin + shared, end)]
            ending = open_nodes[-1]
            ending.n_convs += n_convs
            ending.conv_id = min(ending.conv_id, conv_id)
            ending.sequence = sequence
            begin = end
        yield _batch(rows)
    yield _batch(list(close(0)))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _NAMES]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _KINDS)], _NAMES)
