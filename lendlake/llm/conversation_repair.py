"""Repair of chat transcripts whose turns are missing, blank, repeated, cut short or out of turn.

A transcript is well formed if it is empty, or an optional system turn followed
by user and assistant turns in strict alternation that end with an assistant
turn.  The cheapest edits that make it so are found by dynamic programming over
the turns in order: four states (nothing yet, after a system, a user or an
assistant turn) each hold the cheapest way to get there.

Turns are repartitioned by conversation, sorted, and streamed through tasks:
the four states are carried from one Arrow batch to the next, and each turn
leaves one small number that says how every state was reached.  So a
conversation of any length needs four bytes a turn, and beyond ``held_bytes``
those lie in a scratch file of the running task.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed

START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE_DUE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # what a transcript that ends in this state still lacks

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1  # costs; the last is added for every truncated turn that stays
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)  # faults of a turn

WHITE_SPACE = " \t\n\x0b\f\r"
PLAN_SCHEMA = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


class EditPlanner:
    """Cheapest edits of one conversation after another, turn by turn.

    ``K``, ``R``, ``D`` and ``I`` keep, rerole, delete and insert a turn.  Of
    equally cheap edits the first in ASCII order is chosen.  For that every
    state also has the rank of its edits among those of the other states:
    after the same number of turns none is the beginning of another, so the
    order of two never changes when more edits follow.

    What a turn does depends only on its role and fault and on how the states
    compare, so each such step is worked out once and has a number.
    """

    def __init__(self, held_bytes: int):
        self.numbers: dict[tuple, int] = {}
        self.steps: list[tuple] = []
        self.trail = tempfile.SpooledTemporaryFile(max_size=held_bytes)
        self.restart()

    def restart(self) -> None:
        """Forgets the conversation so far."""
        self.cost, self.states = 0, ((0, 0), None, None, None)  # (cost above the cheapest state, rank) of each state
        self.recent = array("I")
        self.trail.seek(0)
        self.trail.truncate()

    def turn(self, initial: str, fault: int) -> None:
        key = (self.states, initial, fault)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.steps)
            self.steps.append(self._step(*key))
        more, self.states, _ = self.steps[number]
        self.cost += more
        self.recent.append(number)
        if len(self.recent) >= 16_384:
            self.trail.write(self.recent.tobytes())
            self.recent = array("I")

    @staticmethod
    def _step(states: tuple, initial: str, fault: int) -> tuple:
        """(added cost, states, (state before, edits) for each state) of one turn."""
        found: dict[int, tuple] = {}
        for before, held in enumerate(states):
            if held is None:
                continue
            cost, rank = held
            ways = [(before, DELETE, "D")]
            if fault <= TRUNCATED:
                left = CUT_SHORT if fault == TRUNCATED else 0
                # An insertion before a deletion, or two in a row, would reach no state more cheaply.
                for state, spent, edits in ((before, left, ""), (AFTER[before][ROLE_DUE[before][0]], left + INSERT, "I")):
                    if initial in AFTER[state]:
                        ways.append((AFTER[state][initial], spent + KEEP, edits + "K"))
                    ways.append((AFTER[state][ROLE_DUE[state][0]], spent + REROLE, edits + "R"))
            for state, spent, edits in ways:
                way = (cost + spent, rank, edits, before)
                found[state] = min(found.get(state, way), way)
        least = min(way[0] for way in found.values())
        order = sorted(found, key=lambda state: found[state][1:3])
        after = tuple((found[s][0] - least, order.index(s)) if s in found else None for s in range(4))
        return least, after, tuple((found[s][3], found[s][2]) if s in found else None for s in range(4))

    def finish(self) -> tuple[int, str]:
        """Cost and edits of the conversation."""
        ends = [(held[0] + INSERT * len(CLOSING[s]), held[1], s) for s, held in enumerate(self.states) if held]
        more, _, state = min(ends)
        edits = [CLOSING[state]]
        for block in self._blocks_backwards():
            for number in reversed(block):
                state, edit = self.steps[number][2][state]
                edits.append(edit)
        return self.cost + more, "".join(reversed(edits))

    def _blocks_backwards(self, size: int = 65_536) -> Iterator[array]:
        yield self.recent
        at = self.trail.tell()
        while at:
            at, length = max(0, at - size), min(at, size)
            self.trail.seek(at)
            yield array("I", self.trail.read(length))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, by turn; turns of one number by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def _checked(turns: DataFrame) -> DataFrame:
    """``turns`` with role and text never null, and a ``digest`` of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest")
    )


def plan_repairs(turns: DataFrame, held_bytes: int = 64_000_000) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A turn's first fault counts: ``blank`` (white space only), ``duplicate``
    (an earlier turn says the same in the same role) or ``truncated`` (it does
    not end in ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers,
    ``illegal`` neighbouring turns whose roles may not follow each other.
    ``audit`` holds one letter for each edit: keep, rerole, delete, insert.

    Turns are taken by number, null first, then by role and text.  A null role
    or text counts as empty; rows without ``conv_id`` belong to no conversation and are
    left out.  Very long texts are read whole.
    Only digests of the texts are moved for this, not the texts.
    """
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (
        F.when(F.col("blank"), BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(F.col("sound"), SOUND).otherwise(TRUNCATED)
    )
    judged = (
        _checked(turns)
        .select("conv_id", "turn", "role", "digest", (bare == "").alias("blank"), F.right(bare, F.lit(1)).isin(*".!?").alias("sound"))
        .withColumn("fault", fault)
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "role", "digest")
    )
    ordered = judged.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "fault")
    schema = PLAN_SCHEMA.format(id=turns.schema["conv_id"].dataType.simpleString())

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planner = EditPlanner(held_bytes)
        conversation = None  # (id,) of the open conversation

        def summary() -> dict:
            cost, audit = planner.finish()
            gaps = 0 if lowest is None else last - lowest + 1 - numbered
            return {
                "conv_id": conversation[0], "gaps": gaps, "blank": faults[BLANK], "duplicate": faults[DUPLICATE],
                "truncated": faults[TRUNCATED], "illegal": illegal, "cost": cost, "audit": audit,
            }

        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if conversation != (conv_id,):
                    if conversation:
                        done.append(summary())
                        planner.restart()
                    conversation = (conv_id,)
                    lowest = last = before = None
                    faults, numbered, illegal = [0] * 4, 0, 0
                if turn is not None and turn != last:
                    lowest, last, numbered = turn if lowest is None else lowest, turn, numbered + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                faults[fault] += 1
                planner.turn(initial, fault)
            yield _batch(done, batch.schema.field(0).type)
        if conversation:
            yield _batch([summary()], batch.schema.field(0).type)

    def _batch(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
        counts = [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", id_type), *counts, ("audit", pa.string())]))

    return ordered.mapInArrow(plan, schema)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
    """The repaired turns, (conv_id, position, role, text), of each batch, and the type of the ids.

    Before its turns, a conversation has a row with position 0, so that emptied ones show too.
    """
    audit, at, end, state, position = "", 0, 0, START, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, position
        while audit[at : at + 1] == "I":
            role = ROLE_DUE[state]
            at, state, position = at + 1, AFTER[state][role[0]], position + 1
            yield conv_id, position, role, ""

    for batch in batches:
        out = []
        for conv_id, role, text, plan in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if plan is not None:
                audit, at, end, state, position = plan, 0, len(plan.rstrip("I")), START, 0
                out.append((conv_id, 0, None, None))
                continue
            out += inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = ROLE_DUE[state] if edit == "R" else role
                state, position = AFTER[state][role[0]], position + 1
                out.append((conv_id, position, role, text))
            if at == end:
                out += inserted()
        yield batch.schema.field(0).type, out


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row that brings its edits."""
    rows = _checked(turns).withColumn("plan", F.lit(None).cast("string"))
    heads = plans.select("conv_id", F.col("audit").alias("plan"))
    both = rows.unionByName(heads, allowMissingColumns=True).withColumn("later", F.col("plan").isNull())
    return _in_order(both, "later").select("conv_id", "role", "text", "plan")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The well-formed conversations that the edits in ``plans`` (see ``plan_repairs``) make of ``turns``.

    Columns ``conv_id``, ``position`` (from 1), ``role`` and ``text``; inserted
    turns have an empty text.  Emptied conversations have no rows.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for id_type, rows in _edited(batches):
            columns = list(zip(*(row for row in rows if row[1]), strict=True)) or [()] * 4
            types = (id_type, pa.int64(), pa.string(), pa.string())
            arrays = [pa.array(values, t) for values, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "position", "role", "text"])

    return _with_plans(turns, plans).mapInArrow(apply, f"conv_id {kind}, position long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as lines ``role:text``: columns ``conv_id``, ``repaired_sha256``."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(ids: list, digests: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

        content = None
        for id_type, rows in _edited(batches):
            ids, digests = [], []
            for conv_id, position, role, text in rows:
                if position:
                    content.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
                    continue
                if content:
                    ids.append(current)
                    digests.append(content.hexdigest())
                current, content = conv_id, hashlib.sha256()
            yield finished(ids, digests)
        if content:
            yield finished([current], [content.hexdigest()])

    return _with_plans(turns, plans).mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired text for every distinct ``conv_id`` in ``conversations``.

    Conversations without turns have zeros, no edits and the digest of an empty text.
    """
    plans = checkpointed(plan_repairs(turns))
    found = plans.join(repaired_digests(turns, plans), "conv_id", "left")
    counts = [n for n, kind in plans.dtypes if kind == "bigint" and n != "conv_id"]
    return (
        conversations.select("conv_id")
        .where("conv_id IS NOT NULL")
        .distinct()
        .join(found, "conv_id", "left")
        .fillna(0, counts)
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )
