"""Repairs the order of roles in conversations with the fewest, cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. A generalised LR parser reads each conversation once. It keeps
one stack top for each grammar state, reached by keeping, reroling or deleting turns and
by inserting missing ones. Tops in equal states merge into the one with the smaller (cost,
audit), the audit being the initials of the edits. The stacks share their beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn is free
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
# State (initial of the last role, empty at the start) -> initials that may follow, and the one an edit produces.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
PRODUCED = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")

RESULT = {
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
RESULT_DDL = "conv_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"


@dataclass
class Top:
    """A stack top: the cheapest way to reach its state after the turns read so far.

    `rank` orders the audits of the present tops. No audit is the beginning of another,
    since each ends with the edit of the same turn, so the rank decides every later tie.
    """

    cost: int
    rank: int
    edits: tuple | None  # (earlier edits, the last few initials): a stack that tops share
    digest: object  # SHA-256 of the repaired turns
    empty: bool = True

    def after(self, cost: int, rank: int, edits: str, lines: list[str]) -> "Top":
        digest, empty = self.digest, self.empty
        if lines:
            digest = digest.copy()
            digest.update((("" if empty else "\n") + "\n".join(lines)).encode("utf-8", "surrogatepass"))
            empty = False
        return Top(cost, rank, (self.edits, edits) if edits else self.edits, digest, empty)


def with_insertions(state: str) -> Iterator[tuple[str, int, list[str]]]:
    """(state, number, turns) after inserting 0, 1 or 2 turns; a third would lead back to a state reached before."""
    lines: list[str] = []
    for number in range(3):
        yield state, number, lines
        state = PRODUCED[state]
        lines = [*lines, f"{ROLES[state]}:"]


@dataclass
class Conversation:
    """One conversation being read, turn by turn."""

    conv_id: int
    tops: dict[str, Top] = field(default_factory=lambda: {"": Top(0, 0, None, hashlib.sha256())})
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0, "": 0})
    seen: set[bytes] = field(default_factory=set)
    illegal: int = 0
    last_initial: str | None = None
    first_turn: int | None = None
    last_turn: int | None = None
    numbers: int = 0

    def fault(self, role: str, text: str) -> str:
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        known = key in self.seen
        self.seen.add(key)
        last = text.rstrip(WHITE_SPACE)[-1:]
        return "blank" if not last else "duplicate" if known else "" if last in SENTENCE_ENDS else "truncated"

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.numbers = turn, self.numbers + 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.last_initial = initial
        fault = self.fault(role, text)
        self.faults[fault] += 1

        best: dict[str, tuple] = {}

        def offer(state: str, *way) -> None:
            if state not in best or way[:3] < best[state][:3]:
                best[state] = way

        for start, top in self.tops.items():
            # Deleting after an insertion costs the same as before it, and that audit comes first.
            offer(start, top.cost + DELETE, top.rank, "D", start, [])
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault else 0
            for state, number, lines in with_insertions(start):
                cost = top.cost + number * INSERT + extra
                if initial and initial in FOLLOWS[state]:
                    offer(initial, cost, top.rank, "I" * number + "K", start, [*lines, f"{role}:{text}"])
                new = PRODUCED[state]
                offer(new, cost + REROLE, top.rank, "I" * number + "R", start, [*lines, f"{ROLES[new]}:{text}"])
        order = sorted(best, key=lambda state: best[state][1:3])
        self.tops = {
            state: self.tops[best[state][3]].after(best[state][0], rank, best[state][2], best[state][4])
            for rank, state in enumerate(order)
        }

    def result(self) -> tuple:
        ways = [
            (top.cost + number * INSERT, top.rank, "I" * number, top, lines)
            for start, top in self.tops.items() for state, number, lines in with_insertions(start) if state in COMPLETE
        ]
        cost, rank, inserted, top, lines = min(ways, key=lambda way: way[:3])
        final = top.after(cost, rank, inserted, lines)
        edits, link = [], final.edits
        while link:
            link, piece = link
            edits.append(piece)
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.numbers
        counts = (self.faults[f] for f in ("blank", "duplicate", "truncated"))
        return (self.conv_id, gaps, *counts, self.illegal, cost, "".join(reversed(edits)), final.digest.hexdigest())


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns, each conversation's together and in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role, text)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Turns have conv_id, turn, role and text. They are taken by turn, null first, then role
    and text. Null roles and texts count as empty, rows without conv_id are ignored.

    gaps: numbers missing between the smallest and the largest turn. blank, duplicate and
    truncated: turns without text, with role and text of an earlier one, or without an
    end of sentence; the first of these faults counts. illegal: neighbours whose roles
    may not follow each other. cost and audit: the cheapest edits, first in
    ASCII order if several cost the same, as K(eep), R(erole), D(elete) and I(nsert). Blank
    and duplicate turns must go; a truncated one that stays adds to the cost.
    repaired_sha256: digest of the repaired turns as lines role:text.

    With `conversations` (a conv_id column) given, each of them has a row, also without turns.

    A conversation streams through one task: a digest of its whole text needs it in order. Its
    turns aren't held there, only 16 bytes for each distinct one and the edits so far.
    """

    def repair(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.result())
                    current = Conversation(conv_id)
                current.read(*turn)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), RESULT.values())], list(RESULT))
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(current.result(), RESULT.values())], list(RESULT))

    found = _in_order(turns).mapInArrow(repair, RESULT_DDL)
    if conversations is None:
        return found
    every = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(found, "conv_id", "left")
    return every.fillna(0, COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits that find_repairs chose: conv_id, position (from 0), role and text."""
    turn_columns = ["conv_id", "turn", "role", "text"]
    edits = repairs.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = turns.select(*turn_columns).withColumn("is_turn", F.lit(1)).unionByName(edits.withColumn("is_turn", F.lit(0)))
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = both.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), "is_turn", F.col("turn").cast("bigint"), role, text)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")

    def edit(batches):
        conv_id, audit, at, state, position = None, "", 0, "", 0
        for batch in batches:
            out: list[tuple] = []

            def put(role: str, text: str) -> None:
                nonlocal state, position
                out.append((conv_id, position, role, text))
                state, position = role[:1], position + 1

            def insert() -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    put(ROLES[PRODUCED[state]], "")
                    at += 1

            for row_conv, is_turn, _, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not is_turn:
                    conv_id, audit, at, state, position = row_conv, text, 0, "", 0
                else:
                    action, at = audit[at], at + 1
                    if action != "D":
                        put(role if action == "K" else ROLES[PRODUCED[state]], text)
                insert()
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("conv_id", "position", "role", "text"), row)) for row in out],
                pa.schema({"conv_id": pa.int64(), "position": pa.int64(), "role": pa.string(), "text": pa.string()}))

    return ordered.mapInArrow(edit, "conv_id bigint, position bigint, role string, text string")
