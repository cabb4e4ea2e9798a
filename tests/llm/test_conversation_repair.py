"""Repair of conversations, compared with trying every way to edit them."""

from __future__ import annotations

import hashlib
import random

import pytest
from lendlake.llm.conversation_repair import EditPlanner, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, digest string"
EMPTY = hashlib.sha256().hexdigest()


def cheapest(rows):
    """(cost, edits) by trying every edit string that is not yet dearer than the best."""
    best = None
    stack = [(0, "", 0, "")]
    while stack:
        i, last, cost, edits = stack.pop()
        if best and (cost > best[0] or len(edits) > 2 * len(rows) + 2):
            continue
        if i == len(rows) and last in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        due = follows[-1]
        if cost + 2 <= 3 * len(rows):
            stack.append((i, due, cost + 2, edits + "I"))
        if i < len(rows):
            initial, fault = rows[i]
            if fault < 2:
                stack.append((i + 1, due, cost + 2 + fault, edits + "R"))
                if initial and initial in follows:
                    stack.append((i + 1, initial, cost + fault, edits + "K"))
            stack.append((i + 1, last, cost + 3, edits + "D"))
    return best


@pytest.mark.parametrize("held_bytes", [1, 1_000_000])
def test_edits_are_the_cheapest_and_first_in_order(held_bytes):
    rng = random.Random(5)
    planner = EditPlanner(held_bytes)
    for _ in range(150):
        rows = [(rng.choice("sua uauaua"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(6))]
        for row in rows:
            planner.turn(*row)
        assert planner.finish() == cheapest(rows), rows
        planner.restart()


def test_long_conversations_leave_memory_and_come_back():
    planner = EditPlanner(held_bytes=1000)
    for i in range(100_001):
        planner.turn("ua"[i % 2], 0)
    assert planner.finish() == (2, "K" * 100_001 + "I")


def rows_of_report(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    everyone = turns.select("conv_id").union(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return {r.conv_id: r for r in repair_report(turns, everyone).collect()}


def test_faults_and_repairs_of_odd_conversations(spark):
    # Chat turns made up for the test. The column digest clashes with a name used inside.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "Hi!", None), (2, 0, "user", "Hi!", None), (2, 3, "assistant", "Cut off", None),
        (3, None, "assistant", None, None), (3, None, None, "What?", None),
        (4, 5, "user", " \t\n", None),
        (None, 1, "user", "No id?", None),
    ]
    got = rows_of_report(spark, rows, ids=[9])
    assert set(got) == {1, 2, 3, 4, 9}
    assert got[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert got[2][1:8] == (2, 0, 1, 1, 1, 4, "KDK")
    assert got[3][1:8] == (0, 1, 0, 0, 1, 6, "DD")
    assert got[4][1:8] == (0, 1, 0, 0, 0, 3, "D") and got[4].repaired_sha256 == EMPTY
    assert got[9][1:8] == (0, 0, 0, 0, 0, 0, "") and got[9].repaired_sha256 == EMPTY


def test_repaired_turns_alternate_and_match_their_digest(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "and then", "", "Why?", "x" * 100_000 + "."]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(texts), None) for c in range(60) for t in range(rng.randrange(9))]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lines = {}
    for r in sorted(repaired_turns(turns, plan_repairs(turns)).collect()):
        lines.setdefault(r.conv_id, []).append(r)
    for c, found in rows_of_report(spark, rows).items():
        repaired = lines.get(c, [])
        assert [r.position for r in repaired] == list(range(1, len(repaired) + 1))
        roles = "".join(r.role[0] for r in repaired).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in repaired).encode()).hexdigest()


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).count() == 0 and repaired_turns(empty, plan_repairs(empty)).count() == 0
