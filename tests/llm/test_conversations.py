"""Trie and repair of conversations against brute force; all conversations are made up for the test."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from revcast.llm import conversation_repair, conversation_trie
from revcast.llm.conversations import joined_digests

SCHEMA = "conv_id long, turn long, role string, text string, position int, sequence string, head string"


def talks() -> dict[int, list[tuple]]:
    """Conversations with long shared beginnings, copies, one without turns, and odd values."""
    draw = random.Random(3)
    base = [("user", f"shared {number}") for number in range(12)]
    found = {number: base[: draw.randint(0, 12)] + [("user", str(draw.randint(0, 3)))] * draw.randint(0, 3) for number in range(40)}
    found |= {50 + number: base for number in range(5)}
    return found | {60: [(None, None), ("", "")], 61: [("user", "é" * 5000)], 62: []}


def rows(found: dict[int, list[tuple]]) -> list[tuple]:
    out = [(conv_id, turn, *pair, 7, "own", "own") for conv_id, turns in found.items() for turn, pair in enumerate(turns)]
    return [*out, (None, 1, "user", "no conversation", 7, "own", "own")]


@pytest.mark.parametrize("container_turns", [1, 8, 1 << 16])
def test_trie_of_any_container_size(spark, container_turns):
    found = talks()
    turns = spark.createDataFrame(rows(found), SCHEMA)
    ids = spark.createDataFrame([(conv_id,) for conv_id in found], "conv_id long")
    sequences = {conv_id: tuple((role or "", text or "") for role, text in turns) for conv_id, turns in found.items()}
    members = collections.defaultdict(list)
    for conv_id, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    expected = []
    for node, ids_below in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        leaves = sum(not children[other] for other in below)
        parent = min(members[node[:-1]]) if node else None
        ends = node in sequences.values()
        expected.append((min(ids_below), len(node), parent, len(ids_below), children[node], leaves, saved, ends))
    nodes = conversation_trie.conversation_trie(conversation_trie.conversation_sequences(turns, ids), container_turns)
    got = [(*row[:-1], row["sequence"] is not None) for row in nodes.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(conversation_trie.conversation_sequences(nothing)).isEmpty()
    report, turns = conversation_repair.repair_conversations(nothing)
    assert report.isEmpty() and turns.isEmpty()


def cheapest(steps: str) -> tuple[int, str]:
    """The best of all repairs with at most as many insertions as could pay."""
    best = {"": (0, "")}
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def inserted(state):
        for _ in range(3):
            for last, (cost, audit) in list(state.items()):
                for role in "ua":
                    if (last, role) in follow:
                        state[role] = min(state.get(role, (99999, "")), (cost + 5, audit + "I"))
        return state

    for step in steps:
        after = {}
        for last, (cost, audit) in inserted(best).items():
            stays = 5 if step.isupper() else 0
            options = [(last, 2, "D")]
            if step != "x":
                options += [(role, 1 + stays, "R") for role in "ua" if (last, role) in follow]
                options += [(step.lower(), stays, "K")] if (last, step.lower()) in follow else []
            for role, more, edit in options:
                after[role] = min(after.get(role, (99999, "")), (cost + more, audit + edit))
        best = after
    return min(repair for last, repair in inserted(best).items() if last in ("", "a"))


def test_lightest_repairs(monkeypatch):
    for length in range(5):
        for steps in itertools.product("suaUAox", repeat=length):
            assert conversation_repair.lightest_repair("".join(steps)) == cheapest("".join(steps))
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 3)
    draw = random.Random(4)
    for length in range(40):
        steps = "".join(draw.choices("suaSUAox", k=length))
        assert conversation_repair.lightest_repair(steps) == cheapest(steps)


def test_repaired_turns(spark):
    found = {1: [("user", "Hello."), ("user", "Hello."), (None, " "), ("user", "Fine!")], 2: [], 3: [("assistant", "Yes")]}
    ids = spark.createDataFrame([(conv_id,) for conv_id in found], "conv_id long")
    report, turns = conversation_repair.repair_conversations(spark.createDataFrame(rows(found), SCHEMA).where("conv_id > 0"), ids)
    reports = {row["conv_id"]: (row["blank"], row["duplicate"], row["truncated"], row["cost"], row["audit"]) for row in report.collect()}
    assert reports == {1: (1, 1, 0, 5, "KDDR"), 2: (0, 0, 0, 0, ""), 3: (0, 0, 1, 2, "D")}
    repaired = [(row["conv_id"], row["role"], row["text"]) for row in turns.orderBy("conv_id", "number").collect()]
    assert repaired == [(1, "user", "Hello."), (1, "assistant", "Fine!")]


def test_joined_digests(spark):
    import hashlib

    parts = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("b", 1, None), (None, 1, "z")], "name string, at int, part string")
    found = {row["name"]: row["sha256"] for row in joined_digests(parts, "name", parts["at"], parts["part"], ",").collect()}
    assert found == {"a": hashlib.sha256(b"x,y").hexdigest(), "b": hashlib.sha256(b"").hexdigest()}
