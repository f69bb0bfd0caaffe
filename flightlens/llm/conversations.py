"""Repair of conversations with the fewest and cheapest edits.

A conversation is in order when its roles read: an optional system message, then user
and assistant in turn. Every row is kept, given the other role, or deleted, and missing
turns are inserted with an empty text. Blank and repeated rows have to go, and keeping
a text that breaks off costs extra.

What a row may follow depends on one of four states only: nothing yet, after the system
message, after a user, after an assistant. So the cheapest edits are found by divide and
conquer: costs from the front and from the back, one for each state, meet in the middle.
The state in which they cross splits the conversation into two that are solved alike, in
memory that holds one character for each row. Of equally cheap repairs, the one whose
edits read first in the alphabet is taken. A row's edits never begin another row's, so
two ways to the same place differ before it, and their order is known there.

Rows are cut into blocks of ``BLOCK``. Of a long conversation, each block reports what
it costs between any two states; the states at the borders follow from these reports,
and all blocks are then solved on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import map_rows, written
from flightlens.operators.ranking import grouped_positions

BLOCK = 4096
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: 0 nothing yet, 1 after the system message, 2 after a user, 3 after an assistant.
START, USER, ASSISTANT = 0, 2, 3
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The only role that an inserted or changed row can have in each state.
WANTED = ["user", "user", "assistant", "user"]

#: What a row is: its role's initial, in upper case if its text breaks off, or that it has to go.
BLANK, DUPLICATE, OTHER = "b", "d", "x"

Step = tuple[tuple[tuple | None, ...], ...]


@lru_cache(maxsize=16)
def row_step(symbol: str) -> Step:
    """For each state before a row and after it: least cost and the edits, or None."""
    table = []
    for before in range(4):
        best: dict[int, tuple[int, str]] = {}
        for state, cost, edits in ((before, 0, ""), (NEXT[before, WANTED[before][0]], INSERT, "I")):
            options = [(state, cost + DELETE, edits + "D")]
            if symbol not in (BLANK, DUPLICATE):
                cost += TRUNCATED * symbol.isupper()
                options.append((NEXT[state, WANTED[state][0]], cost + REROLE, edits + "R"))
                if (state, symbol.lower()) in NEXT:
                    options.append((NEXT[state, symbol.lower()], cost, edits + "K"))
            for after, *found in options:
                best[after] = min(best.get(after, tuple(found)), tuple(found))
        table.append(tuple(best.get(after) for after in range(4)))
    return tuple(table)


@lru_cache(maxsize=100_000)
def _advance(front: tuple, step: Step) -> tuple[tuple, int]:
    """Costs and order of the best ways to each state, one step further, and the least cost, from which they count."""
    found = {}
    for before, way in enumerate(front):
        for after, edit in enumerate(step[before]) if way else ():
            if edit:
                option = (way[0] + edit[0], way[1], edit[1])
                found[after] = min(found.get(after, option), option)
    order = sorted(found, key=lambda state: found[state][1:])
    least = min(way[0] for way in found.values())
    return tuple((found[s][0] - least, order.index(s)) if s in found else None for s in range(4)), least


@lru_cache(maxsize=100_000)
def _retreat(back: tuple, step: Step) -> tuple:
    """Costs from each state to the end, one step earlier; costs count from the least."""
    costs = [min((edit[0] + rest for edit, rest in zip(row, back, strict=True) if edit and rest is not None), default=None) for row in step]
    least = min(c for c in costs if c is not None)
    return tuple(None if c is None else c - least for c in costs)


def _front(steps: Sequence[Step], low: int, high: int, first: int) -> tuple[tuple, int]:
    front, total = tuple((0, 0) if s == first else None for s in range(4)), 0
    for i in range(low, high):
        front, least = _advance(front, steps[i])
        total += least
    return front, total


def crossings(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """States from ``first`` to ``last`` around all steps, on the cheapest way whose edits come first."""
    states = [first] * len(steps) + [last]

    def split(low: int, high: int) -> None:
        if high - low < 2:
            return
        middle = (low + high) // 2
        front, _ = _front(steps, low, middle, states[low])
        back = tuple(0 if s == states[high] else None for s in range(4))
        for i in range(high - 1, middle - 1, -1):
            back = _retreat(back, steps[i])
        states[middle] = min((way[0] + rest, way[1], s) for s, (way, rest) in enumerate(zip(front, back, strict=True)) if way and rest is not None)[2]
        split(low, middle)
        split(middle, high)

    split(0, len(steps))
    return states


def last_state(steps: Sequence[Step]) -> int:
    """State before the end on the best way; after a user, an assistant is inserted there."""
    front, _ = _front(steps, 0, len(steps), START)
    extra = {START: 0, USER: INSERT, ASSISTANT: 0}
    return min((front[s][0] + cost, front[s][1], s) for s, cost in extra.items() if front[s])[2]


def edits_between(symbols: str, first: int, last: int) -> tuple[int, str]:
    """Cost and edits of the best way through rows from one state to another."""
    steps = [row_step(s) for s in symbols]
    states = crossings(steps, first, last)
    chosen = [step[a][b] for step, a, b in zip(steps, states, states[1:], strict=False)]
    return sum(c for c, _ in chosen), "".join(e for _, e in chosen)


@lru_cache(maxsize=100_000)
def _short_repair(symbols: str) -> tuple[int, str]:
    last = last_state([row_step(s) for s in symbols])
    cost, edits = edits_between(symbols, START, last)
    return (cost + INSERT, edits + "I") if last == USER else (cost, edits)


def _block_step(symbols: str) -> Step:
    """A whole block as one step: cost between any two states, and their order in place of edits."""
    steps = [row_step(s) for s in symbols]
    table = []
    for first in range(4):
        front, least = _front(steps, 0, len(steps), first)
        table.append(tuple((least + way[0], way[1]) if way else None for way in front))
    return tuple(table)


def _rows(conversations: DataFrame) -> DataFrame:
    space = F.lit(" ")
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return rows.filter("conv_id is not null").withColumn("digest", F.xxhash64("role", "text"))


def _blocks(rows: DataFrame) -> DataFrame:
    """(conv_id, block, symbols): what each row is, as one character."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    ends = F.col("text").rlike(r"[.!?][ \t-\r]*\z")
    symbol = F.when(~F.col("text").rlike(r"[^ \t-\r]"), BLANK).when(ends, known).otherwise(F.upper(known))
    small = rows.select("conv_id", "turn", "digest", symbol.alias("symbol"))
    placed = grouped_positions(small, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("digest")])
    again = placed.groupBy("conv_id", "digest").agg(F.min("position").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    marked = placed.join(again, ["conv_id", "digest"], "left").withColumn(
        "symbol", F.when((F.col("position") > F.col("first")) & (F.col("symbol") != BLANK), DUPLICATE).otherwise(F.col("symbol")))
    block = F.floor((F.col("position") - 1) / BLOCK).alias("block")
    gathered = marked.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(F.struct("position", "symbol"))).alias("s"))
    return gathered.select("conv_id", "block", F.concat_ws("", "s.symbol").alias("symbols"))


def _solved(blocks: DataFrame) -> DataFrame:
    """(conv_id, block, symbols, cost, audit)."""
    schema = "conv_id long, block long, symbols string, cost long, audit string"
    long = blocks.filter("block > 0").select("conv_id").distinct()

    def whole(batch: pd.DataFrame) -> pd.DataFrame:
        found = [_short_repair(s) for s in batch["symbols"]]
        return batch.assign(cost=[c for c, _ in found], audit=[a for _, a in found])

    def report(batch: pd.DataFrame) -> pd.DataFrame:
        steps = [[v for row in _block_step(s) for cell in row for v in (cell or (-1, -1))] for s in batch["symbols"]]
        return batch[["conv_id", "block"]].assign(step=steps)

    def borders(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for conversation, reports in batch.itertuples(index=False):
            steps = []
            for r in reports:
                cells = [None if r["step"][i] < 0 else (int(r["step"][i]), int(r["step"][i + 1])) for i in range(0, 32, 2)]
                steps.append(tuple(tuple(cells[i : i + 4]) for i in range(0, 16, 4)))
            states = crossings(steps, START, last_state(steps))
            out += [(conversation, r["block"], a, b, i == len(steps) - 1) for i, (r, a, b) in enumerate(zip(reports, states, states[1:], strict=False))]
        return pd.DataFrame(out, columns=["conv_id", "block", "first", "last", "end"])

    def between(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for conversation, block, symbols, first, last, end in batch.itertuples(index=False):
            cost, edits = edits_between(symbols, first, last)
            added = end and last == USER
            out.append((conversation, block, symbols, cost + INSERT * added, edits + "I" * added))
        return pd.DataFrame(out, columns=["conv_id", "block", "symbols", "cost", "audit"])

    several = blocks.join(long, "conv_id", "left_semi")
    reports = map_rows(several, report, "conv_id long, block long, step array<long>")
    gathered = reports.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "step"))).alias("reports"))
    placed = several.join(map_rows(gathered, borders, "conv_id long, block long, first int, last int, end boolean"), ["conv_id", "block"])
    parts = map_rows(placed.select("conv_id", "block", "symbols", "first", "last", "end"), between, schema)
    return map_rows(blocks.join(long, "conv_id", "left_anti"), whole, schema).unionByName(parts)


class _Repair:
    """One conversation: applies its edits to the rows as they come, and sums up what it sees."""

    def __init__(self, name: int):
        self.name, self.symbols, self.edits, self.cost = name, [], [], 0
        self.audit, self.at, self.state, self.lines = "", 0, START, 0
        self.digest = hashlib.sha256()
        self.role, self.illegal = None, 0
        self.turns, self.low, self.turn = 0, None, None

    def _line(self, role: str, text: str, edit: str) -> tuple:
        self.state = NEXT[self.state, role[:1]]
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1
        return self.name, self.lines, role, text, edit

    def row(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The repaired rows that end with this one."""
        if not self.audit:
            self.audit = "".join(self.edits)
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if turn is not None and turn != self.turn:
            self.low, self.turn, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if self.audit[self.at] == "I":
            yield self._line(WANTED[self.state], "", "insert")
            self.at += 1
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            yield self._line(role, text, "keep")
        elif edit == "R":
            yield self._line(WANTED[self.state], text, "rerole")

    def end(self) -> Iterator[tuple]:
        if self.at < len(self.audit):
            yield self._line(WANTED[self.state], "", "insert")

    def report(self) -> tuple:
        symbols = "".join(self.symbols)
        truncated = sum(map(symbols.count, "SUAX"))
        gaps = 0 if self.low is None else self.turn - self.low + 1 - self.turns
        return self.name, gaps, symbols.count(BLANK), symbols.count(DUPLICATE), truncated, self.illegal, self.cost, self.audit, self.digest.hexdigest()


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPAIRED = "conv_id long, position long, role string, text string, edit string"


def _replayed(conversations: DataFrame, schema: str) -> DataFrame:
    """Rows of each conversation after its edits, read in order and held one at a time."""
    rows = _rows(conversations)
    heads = written(_solved(written(_blocks(rows))))
    both = heads.unionByName(rows, allowMissingColumns=True).select("conv_id", "block", "symbols", "cost", "audit", "turn", "digest", "role", "text")
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("block").asc_nulls_last(), F.col("turn").asc_nulls_first(), "digest")
    names = [field.split()[0] for field in schema.split(", ")]
    whole = schema == REPORT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Repair | None = None
        out: list[tuple] = []

        def finish() -> None:
            if now is not None:
                rest = list(now.end())
                out.extend([now.report()] if whole else rest)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [[] for _ in names]
            kinds = [pa.int64() if "long" in f else pa.string() for f in schema.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for name, block, symbols, cost, audit, turn, _, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.name != name:
                    finish()
                    now = _Repair(name)
                if block is not None:
                    now.symbols.append(symbols)
                    now.edits.append(audit)
                    now.cost += cost
                    continue
                lines = list(now.row(turn, role, text))
                if not whole:
                    out.extend(lines)
            yield batch_of(out)
            out.clear()
        finish()
        yield batch_of(out)

    return ordered.mapInArrow(run, schema)


def repair(conversations: DataFrame) -> DataFrame:
    """Repaired rows: conv_id, position (from 1), role, text and edit (keep, rerole or insert).

    ``conversations`` has conv_id, turn, role and text; rows are taken by turn, those
    without one first, and rows of the same turn in a fixed order. A null role or text
    counts as one space. Rows without conv_id are left out. Repeated rows are deleted but
    for the first. Deleted rows are missing here; a conversation may have none left.
    """
    return _replayed(conversations, REPAIRED)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of the repaired rows.

    gaps are turns missing between the first and the last. Each row counts once, as blank,
    duplicate (same role and text as an earlier row) or truncated (its last character that
    isn't white space is none of ``.!?``). illegal counts neighbours whose roles can't
    follow each other. audit has a letter for each edit: D delete, I insert, K keep, R other
    role. The digest is the SHA-256 of ``role:text`` lines.
    """
    return _replayed(conversations, REPORT)
