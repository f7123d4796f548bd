"""Repairs the structure of conversations: an optional system turn, then user and assistant in turns.

The cheapest repair is a lightest derivation, found with Knuth's agenda. An item says that some turns are dealt with and
which role spoke last; it is deduced from an earlier item and one edit. Items leave the agenda by cost and then by
the edits made so far, both of which only grow, so the first derivation of an item to leave it is the best one.

Edits are named by their initials: Keep costs 0, Rerole (to user or assistant) 1, Delete 2, Insert (an empty user or
assistant turn) 5. Blank and repeated turns must be deleted; a truncated turn that stays costs 5 more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.llm.conversations import portions, turn_order, turn_positions
from revcast.sources.tables import workspace, write_table

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_TURNS = 256

_SPACES = " \t\n\x0b\x0c\r"
# Initials of the roles that may speak after a role's initial; the first turn follows none.
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}

Repairs = dict[str, tuple[int, str]]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``position``, its first ``fault`` and whether it is ``illegal`` after the turn before.

    Faults are ``blank`` (white space at most), ``duplicate`` (an earlier turn of the conversation has the same role and
    text) and ``truncated`` (the text does not end in ``.``, ``!`` or ``?``). Null roles and texts count as empty. Turns
    follow their numbers, nulls first, and those of one number their role and text. Turns without ``conv_id`` are left out.
    """
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    same = turn_order().partitionBy("conv_id", "role", "text").orderBy("position")
    initial, trimmed = F.left("role", F.lit(1)), F.rtrim("text", F.lit(_SPACES))
    before = F.lag(initial).over(turn_order())
    return (
        turn_positions(filled)
        .withColumns(
            {
                "initial": initial,
                "illegal": F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)),
                "new_number": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(turn_order())),
            }
        )
        .withColumn(
            "fault",
            F.when(trimmed == "", "blank")
            .when(F.row_number().over(same) > 1, "duplicate")
            .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The report on every conversation, and the turns of the repaired ones.

    The report has ``conv_id``, ``gaps`` (numbers missing between the first and last turn), turns that are ``blank``,
    ``duplicate``, ``truncated`` and ``illegal``, the least ``cost`` of a repair, and its edits' initials in order, ``audit``; of
    repairs that cost the same, the one whose audit comes first by ASCII. ``conversations`` may name conversations
    without turns in ``conv_id``; they need no repair. Without any rows both tables are empty.

    The turns have ``conv_id``, ``number`` (place in the audit), ``edit``, ``role`` and ``text``; deleted ones are left out.
    """
    folder = workspace(turns.sparkSession, "repaired-conversations")
    marked = write_table(marked_turns(turns), f"{folder}/marked")
    whole = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    step = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(whole))
    in_order = F.sort_array(F.collect_list(F.struct("position", step.otherwise(whole).alias("step"))))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(in_order["step"], "").alias("steps"),
    )
    if conversations is not None:
        others = conversations.where("conv_id is not null").select("conv_id").distinct()
        zeros = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal")}
        found = found.join(others, "conv_id", "full").fillna({**zeros, "steps": ""})
    repairs = T.StructType([*found.schema.fields, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    repaired = write_table(found.mapInArrow(_repaired, repairs), f"{folder}/repairs")
    edits = repaired.select("conv_id", "steps", "audit").mapInArrow(
        _edits, "conv_id long, number long, position long, edit string, new_role string"
    )
    texts = marked.select("conv_id", F.col("position").cast("long").alias("position"), "role", "text")
    kept = edits.where("edit <> 'D'").join(texts, ["conv_id", "position"], "left")
    return repaired.drop("steps"), kept.select(
        "conv_id",
        "number",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def lightest_repair(steps: str) -> tuple[int, str]:
    """Least cost and audit for turns given by their roles' initials: upper case if truncated, ``x`` if to be deleted.

    Long conversations are derived in blocks, for every role that may have spoken before, and joined in pairs.
    """
    blocks = [steps[begin : begin + BLOCK_TURNS] for begin in range(0, len(steps), BLOCK_TURNS)] or [""]
    derived = [{last: _derive(block, last) for last in (_FOLLOWERS if at else [""])} for at, block in enumerate(blocks)]
    while len(derived) > 1:
        pairs = [derived[at : at + 2] for at in range(0, len(derived), 2)]
        derived = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return min(repair for last, repair in derived[0][""].items() if last in _COMPLETE)


def _derive(steps: str, last: str) -> Repairs:
    """The best repair of ``steps`` after a turn of role ``last``, for every role that may speak last in the end."""
    agenda, final, goals = [(0, "", 0, last)], set(), {}
    while agenda:
        cost, audit, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(agenda, (cost + INSERT, audit + "I", at, following))
        if at == len(steps):
            goals[last] = (cost, audit)
            continue
        heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, last))
        initial = steps[at].lower()
        if initial != "x":
            stays = cost + (TRUNCATED if steps[at].isupper() else 0)
            heapq.heappush(agenda, (stays + REROLE, audit + "R", at + 1, following))
            if initial in _FOLLOWERS[last]:
                heapq.heappush(agenda, (stays, audit + "K", at + 1, initial))
    return goals


def _joined(left: dict[str, Repairs], right: dict[str, Repairs]) -> dict[str, Repairs]:
    """Repairs of two neighbouring blocks as those of one."""
    joined = {}
    for first, repairs in left.items():
        best: Repairs = {}
        for middle, (cost, audit) in repairs.items():
            for last, (more, rest) in right[middle].items():
                if last not in best or cost + more <= best[last][0]:
                    repair = (cost + more, audit + rest)
                    best[last] = min(best.get(last, repair), repair)
        joined[first] = best
    return joined


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repairs = [lightest_repair(steps) for steps in batch.column("steps").to_pylist()]
        costs = pa.array([cost for cost, _ in repairs], pa.int64())
        yield batch.append_column("cost", costs).append_column("audit", pa.array([audit for _, audit in repairs], pa.string()))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, with the position of the turn that it concerns and the role that it gives."""
    names = ["conv_id", "number", "position", "edit", "new_role"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    for batch in portions(batches):
        rows = []
        for conv_id, steps, audit in zip(*(column.to_pylist() for column in batch.columns)):
            position, last = 0, ""
            for number, edit in enumerate(audit):
                position += edit != "I"
                role = None
                if edit in "RI":
                    last = "a" if last == "u" else "u"
                    role = _ROLES[last]
                elif edit == "K":
                    last = steps[position - 1].lower()
                rows.append((conv_id, number, None if edit == "I" else position, edit, role))
        columns = zip(*rows) if rows else [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)
