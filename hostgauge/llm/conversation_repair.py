"""Repair the role order of conversations at the least cost.

A sound conversation may open with a system message and then alternates between
user and assistant, ending with the assistant. An LR parser reads the roles of
each conversation; its graph-structured stack follows all repairs at once:
every message may be kept, deleted or given another role, and empty messages may
be inserted. Stacks with the same top go on alike, so only the one of least
(cost, edits) stays. Messages are final as soon as all stacks agree on them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\v\f\r"
SETTLE_EVERY = 64

# Parser of the grammar: talk = nothing | turns | s turns; turns = u a | turns u a.
# States: 0 start, 1 s, 2 u, 3 turns, 4 s turns, 5 u a, 6 turns u, 7 turns u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
REDUCE = {5: 2, 7: 3}
GOTO = {0: 3, 1: 4}
ACCEPTING = {0, 3, 4}

SCHEMA = (
    "conv_id {kind}, place long, role string, text string, edit string, "
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


class Stack(NamedTuple):
    """A stack of parser states; stacks share what lies below their tops."""

    state: int
    below: Stack | None


class Repair(NamedTuple):
    """The cheapest edits that lead to a stack, those already settled left out."""

    cost: int
    edits: str
    stack: Stack


def shifted(stack: Stack, role: str) -> Stack | None:
    """The stack after reading a role, whole turns folded up; None where the grammar has no such role."""
    state = SHIFT.get((stack.state, role))
    if state is None:
        return None
    stack = Stack(state, stack)
    if length := REDUCE.get(state):
        for _ in range(length):
            stack = stack.below
        stack = Stack(GOTO[stack.state], stack)
    return stack


class Conversation:
    """Repairs one conversation, message by message, and counts its faults."""

    def __init__(self, key: object) -> None:
        self.key = key
        self.tops = {0: Repair(0, "", Stack(0, None))}
        self.waiting: deque[tuple[str | None, str | None]] = deque()
        self.settled: list[str] = []
        self.place = 0
        self.last = ""
        self.least = self.most = self.turn = self.before = None
        self.turns = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def _offer(self, tops: dict[int, Repair], repair: Repair) -> bool:
        """Keep the repair if it is the best with its stack's top."""
        held = tops.get(repair.stack.state)
        better = held is None or repair[:2] < held[:2]
        if better:
            tops[repair.stack.state] = repair
        return better

    def _insert(self) -> None:
        """Offer empty messages at this point, until they help no stack."""
        changed = True
        while changed:
            changed = False
            for cost, edits, stack in list(self.tops.values()):
                for role in ROLES:
                    if new := shifted(stack, role):
                        changed |= self._offer(self.tops, Repair(cost + COST[INSERT], edits + INSERT, new))

    def read(self, turn: int | None, role: str | None, text: str | None, again: bool) -> Iterator[tuple]:
        """Take the next message; yields the messages that are settled by then."""
        if turn is not None and turn != self.turn:
            self.least = turn if self.least is None else self.least
            self.most = self.turn = turn
            self.turns += 1
        initial = (role or "")[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.before = initial
        words = (text or "").rstrip(BLANKS)
        fault = "blank" if not words else "duplicate" if again else "truncated" if words[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self._insert()
        extra = TRUNCATED_COST if fault == "truncated" else 0
        tops: dict[int, Repair] = {}
        for cost, edits, stack in self.tops.values():
            self._offer(tops, Repair(cost + COST[DELETE], edits + DELETE, stack))
            if fault in ("blank", "duplicate"):
                continue
            if new := shifted(stack, initial):
                self._offer(tops, Repair(cost + COST[KEEP] + extra, edits + KEEP, new))
            for other in ROLES:
                if new := shifted(stack, other):
                    self._offer(tops, Repair(cost + COST[REROLE] + extra, edits + REROLE, new))
        self.tops = tops
        self.waiting.append((role, text))
        if len(self.waiting) % SETTLE_EVERY == 0:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Carry out the edits that all stacks have in common."""
        common = commonprefix([r.edits for r in self.tops.values()])
        self.tops = {s: r._replace(edits=r.edits[len(common) :]) for s, r in self.tops.items()}
        self.settled.append(common)
        for edit in common:
            role, text = (None, "") if edit == INSERT else self.waiting.popleft()
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if self.last == "u" else "u"]
            self.last = role[:1]
            yield (self.key, self.place, role, text, edit, *[None] * len(REPORT))
            self.place += 1

    def close(self) -> Iterator[tuple]:
        """The messages still open, and the conversation's report."""
        self._insert()
        best = min(r for s, r in self.tops.items() if s in ACCEPTING)
        self.tops = {best.stack.state: best}
        yield from self._settle()
        gaps = self.most - self.least + 1 - self.turns if self.turns else 0
        yield (self.key, None, None, None, None, gaps, *self.faults.values(), best.cost, "".join(self.settled))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired messages of every conversation, in order, and a report after each.

    Takes conv_id, turn, role and text; other columns are left out. Messages come
    by turn, those without one first, and ties by role and text. A message is
    blank, or else a duplicate of an earlier one of equal role and text, or else
    truncated if it does not end in `.`, `!` or `?`. Blank messages and duplicates
    are deleted.

    A repaired message has its place from 0, role, text and edit (K kept, R given
    another role, I inserted). The report, in a row without place, has the faults
    found, `illegal` pairs of roles side by side, missing turns (`gaps`), the cost
    and all edits in order (`audit`, with D for deleted messages). A null text is
    blank; a null role fits nowhere; rows with a null conv_id are one conversation.

    The messages of a conversation pass through one task in order, which holds
    only those that are not settled.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    # The window asks for no other partitioning than by conv_id, so rows move once.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("again", F.row_number().over(alike) > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "again")
    schema = SCHEMA.format(kind=kind)
    names = [*"conv_id place role text edit".split(), *REPORT]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([(n, pa.string() if n in ("role", "text", "edit", "audit") else pa.int64()) for n in names])
        current = None
        for batch in batches:
            arrow = arrow.set(0, pa.field("conv_id", batch.schema.field("conv_id").type))
            out: list[tuple] = []
            for key, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or key != current.key:
                    if current:
                        out.extend(current.close())
                    current = Conversation(key)
                out.extend(current.read(*message))
            yield _table(out, arrow)
        if current:
            yield _table(list(current.close()), arrow)

    return rows.mapInArrow(run, schema)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def with_digest(repaired: DataFrame) -> DataFrame:
    """One row per conversation: the report and repaired_sha256, the digest of its `role:text` lines.

    Reads the messages in the order in which `repair_conversations` returns them.
    """
    columns = ["conv_id", *REPORT]
    kinds = [f"`{c}` {repaired.schema[c].dataType.simpleString()}" for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            ends, digests = [], []
            for i, (place, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "role", "text")), strict=True)):
                if place is None:
                    ends.append(i)
                    digests.append(digest.hexdigest())
                    digest = hashlib.sha256()
                else:
                    digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            reports = batch.select(columns).take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*reports.columns, pa.array(digests, pa.string())], names=[*columns, "repaired_sha256"])

    return repaired.mapInArrow(run, ", ".join([*kinds, "repaired_sha256 string"]))
