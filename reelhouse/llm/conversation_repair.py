"""Find faults in conversations and repair them with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant turns that alternate, the
assistant last.  The edits of a conversation are a path through a lattice: a node is a place before a turn
together with the role that came last, an arc keeps, changes, deletes or inserts a turn at an integer cost.
An auction finds the cheapest path: each node has a price, which never exceeds the cost of any arc plus the price at
its end; the path goes on along an arc where both are equal, and where there is none, the price of its last node rises
and the path gives that node up.  All cheapest paths use arcs with equality only, and the one whose letters come first is taken.

A conversation passes one task, because its edits are one text and its hash is taken over its whole repaired
text.  That task reads it in order as a stream and holds a few bytes for each turn, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.intermediate import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: The role that came last: none, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "-sua"
FOLLOWERS = {NONE: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: The role of an inserted or changed turn after each role.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ("", "blank", "duplicate", "truncated")
STRIDE = 8
OUT_ROWS, OUT_CHARS = 5_000, 1 << 23

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class Lattice:
    """The edits of one conversation; ``turns`` has the role's place in ``INITIALS`` plus four times the fault's in ``FAULTS``."""

    def __init__(self, turns: bytes):
        self.turns = turns
        self.prices = [0] * (4 * len(turns) + 4)
        self.settled = bytearray(len(self.prices))
        self.settled[4 * len(turns) + NONE] = self.settled[4 * len(turns) + ASSISTANT] = 1

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        """``(letter, cost, end)`` of each edit at a node, in the order of the letters."""
        place, last = divmod(node, 4)
        new = NEXT[last]
        if place < len(self.turns):
            fault, role = divmod(self.turns[place], 4)
            yield "D", DELETE, node + 4
            yield "I", INSERT, 4 * place + new
            if FAULTS[fault] in ("", "truncated"):
                extra = TRUNCATED if fault else 0
                if role in FOLLOWERS[last]:
                    yield "K", KEEP + extra, 4 * place + 4 + role
                yield "R", REROLE + extra, 4 * place + 4 + new
        else:
            yield "I", INSERT, 4 * place + new

    def settle(self, origin: int) -> None:
        """Run the auction from ``origin`` until its path meets a node whose price is already the cost to the end."""
        prices, path = self.prices, [origin]
        while not self.settled[path[-1]]:
            node = path[-1]
            least, end = min((cost + prices[end], end) for _, cost, end in self.arcs(node))
            if prices[node] == least:
                path.append(end)
            else:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
        for node in path:
            self.settled[node] = 1

    def solve(self) -> tuple[int, str]:
        """The least cost and the letters of its edits.

        Origins lie a few turns apart, from the last to the first, so that no path is given up over a long way.
        The nodes between two of them start with the least price that is already known.
        """
        for place in range(len(self.turns) // STRIDE * STRIDE, -1, -STRIDE):
            after = 4 * (place + STRIDE)
            if after < len(self.prices):
                self.prices[4 * place:after] = [min(self.prices[after:after + 4])] * (4 * STRIDE)
            for last in range(4):
                self.settle(4 * place + last)
        node, letters, prices = NONE, [], self.prices
        while node not in (4 * len(self.turns), 4 * len(self.turns) + ASSISTANT):
            for letter, cost, end in self.arcs(node):
                if prices[node] == cost + prices[end]:
                    self.settle(end)  # a price that was too low rises now, and the arc drops out
                    if prices[node] == cost + prices[end]:
                        break
            letters.append(letter)
            node = end
        return prices[NONE], "".join(letters)


@lru_cache(1 << 14)
def _short_edits(turns: bytes) -> tuple[int, str]:
    return Lattice(turns).solve()


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """``(cost, letters)`` of the cheapest repair; short conversations of the same shape are solved once."""
    return _short_edits(turns) if len(turns) <= 32 else Lattice(turns).solve()


def repaired(letters: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``(letter, role, text)`` of the turns after the edits."""
    last = NONE
    for letter in letters:
        role, text = next(turns) if letter != "I" else ("", "")
        if letter == "D":
            continue
        last = INITIALS.index(role[0]) if letter == "K" else NEXT[last]
        yield letter, role if letter == "K" else NAMES[last], text


def map_conversations(rows: DataFrame, f: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Apply ``f`` to the rows of each conversation, which lie together and in order; neither is ever held as a whole."""
    types = [{"bigint": pa.int64(), "string": pa.string()}[c.split()[1]] for c in columns.split(", ")]
    names = ["conv_id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, out, chars = [None, *types], [], 0

        def stream() -> Iterator[tuple]:
            for batch in batches:
                kinds[0] = batch.schema.field(0).type
                for k in range(0, batch.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in batch.slice(k, 256).columns))

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names=names)

        for conv, group in groupby(stream(), key=lambda row: row[0]):
            for row in f(group):
                out.append((conv, *row))
                chars += sum(len(x) for x in row if isinstance(x, str))
                if len(out) == OUT_ROWS or chars > OUT_CHARS:
                    yield batch()
                    out, chars = [], 0
        if out:
            yield batch()

    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}")


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with empty texts for nulls; turn, role and ``said`` order a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                        F.md5(text.cast("binary")).alias("said"), text.alias("text"))


def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The report of one conversation from its ``(conv_id, is_turn, turn, initial, fault)``."""
    codes, first, number, numbers, illegal, last = bytearray(), None, None, 0, 0, None
    for _, is_turn, turn, initial, fault in rows:
        if not is_turn:
            continue
        if turn is not None and turn != number:
            first, number, numbers = turn if first is None else first, turn, numbers + 1
        role = INITIALS.index(initial) if initial and initial in INITIALS else NONE
        illegal += last is not None and (last == NONE or role not in FOLLOWERS[last])
        last = role
        codes.append(role + 4 * fault)
    faults = [sum(codes.count(4 * k + role) for role in range(4)) for k in (1, 2, 3)]
    yield (number - first + 1 - numbers if numbers else 0, *faults, illegal, *cheapest_edits(bytes(codes)))


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each ``conv_id``: its faults and its cheapest repair.

    Turns are taken by number, those without one first; of equal numbers by role, then by a hash of the text.
    A turn's first fault counts: ``blank``, ``duplicate`` (an earlier turn has its role and text) or ``truncated``
    (no full stop, exclamation or question mark at the end).  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles can't follow each other.  Blank and duplicate turns must go, at a cost of 3, as any other may;
    a changed role and an inserted turn cost 2, a truncated turn that stays 1.  ``audit`` has the first letters of
    the edits: Delete, Insert, Keep, Rerole; of equally cheap ones the first in ASCII order.

    ``conversations (conv_id)`` names conversations to report even without any turn.  Null roles and texts count as
    empty, and an empty role as one that fits nowhere; turns with a null ``conv_id`` are one conversation.  Other
    columns are ignored.
    """
    text = F.col("text")
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 1).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    rows = _turns(turns).select("conv_id", "is_turn", "turn", F.substring("role", 1, 1).alias("initial"), "role", "said", fault.alias("fault"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("turn"))
    rows = (rows.repartition("conv_id").withColumn("nth", nth)
            .sortWithinPartitions("conv_id", "turn", "role", "said", "nth")
            .select("conv_id", "is_turn", "turn", "initial", F.when((F.col("fault") != 1) & (F.col("nth") > 1), 2).otherwise(F.col("fault"))))
    return map_conversations(rows, judge, REPORT)


def _edited(turns: DataFrame, audits: DataFrame, f: Callable[[tuple, Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Apply ``f`` to each conversation's report and repaired turns.  Every text is shuffled once."""
    fields = [c.split()[0] for c in REPORT.split(", ")]
    rows = (_turns(turns).unionByName(audits.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "said")
            .select("conv_id", "role", "text", *fields))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        report = next(rows)[3:]
        return f(report, repaired(report[-1], ((role, text) for _, role, text, *_ in rows)))

    return map_conversations(rows, run, columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, edit, role, text)``: the repaired conversations, their turns numbered from 0.

    ``edit`` is K for a kept turn, R for one with another role and I for an inserted one, whose text is empty.
    """
    def run(report: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((k, *row) for k, row in enumerate(rows))

    return _edited(turns, stored(audit_conversations(turns), "audits"), run, "turn bigint, edit string, role string, text string")


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``audit_conversations`` with ``repaired_sha256``, the hash of the repaired ``role:text`` lines."""
    def run(report: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        digest = sha256()
        for k, (_, role, text) in enumerate(rows):
            digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
        yield *report, digest.hexdigest()

    return _edited(turns, stored(audit_conversations(turns, conversations), "audits"), run, f"{REPORT}, repaired_sha256 string")
