"""The cheapest repair against trying out all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from flightlens.llm import conversations
from flightlens.llm.conversations import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string, digest string"


def _fault(rows, i) -> str:
    role, text = rows[i]
    if not text.encode().split():
        return "blank"
    if (role, text) in rows[:i]:
        return "duplicate"
    return "" if re.search(r"[.!?][ \t-\r]*\Z", text) else "truncated"


def _cheapest(rows) -> tuple:
    """(cost, audit, repaired rows) over every choice of edits, with up to one insertion in each gap."""
    faults = [_fault(rows, i) for i in range(len(rows))]
    best = None
    for edits in product("KUAD", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults, strict=True)):
            continue
        for added in product(["", "user", "assistant"], repeat=len(rows) + 1):
            out, audit, cost = [], "", 0
            for i, (gap, edit) in enumerate(zip(added, [*edits, ""], strict=True)):
                if gap:
                    out, audit, cost = [*out, (gap, "")], audit + "I", cost + 5
                if edit == "D":
                    audit, cost = audit + "D", cost + 2
                elif edit:
                    role = {"K": rows[i][0], "U": "user", "A": "assistant"}[edit]
                    out.append((role, rows[i][1]))
                    audit, cost = audit + ("K" if edit == "K" else "R"), cost + (edit != "K") + 5 * (faults[i] == "truncated")
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, out)
    return best


def _expected(name, turned) -> tuple:
    rows = [r[1:] for r in turned]
    turns = {t for t, _, _ in turned if t is not None}
    faults = [_fault(rows, i) for i in range(len(rows))]
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:], strict=False))
    cost, audit, repaired = _cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (name, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def _made_up(seed: int, size: int) -> list:
    draw = random.Random(seed)
    turns = sorted(draw.sample(range(9), size))
    if draw.random() < 0.2:
        turns[0] = None
    roles = ["user", "assistant", "user", "assistant", "system", " ", "tool", ""]
    return [(t, draw.choice(roles[: draw.choice([4, 8])]), draw.choice(["Hi.", "No", "Why? ", "", " \n", "Yes!\n", f"T{t}."])) for t in turns]


def _table(spark, made: dict):
    rows = [(name, *row, "clash", "clash") for name, turned in made.items() for row in turned]
    return spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(1))


def test_report_matches_trying_all_edits(spark):
    made = {i: _made_up(i, 1 + i % 4) for i in range(60)}
    found = sorted(map(tuple, repair_report(_table(spark, made)).collect()))
    assert found == [_expected(name, turned) for name, turned in made.items()]


def test_long_conversations_are_solved_in_blocks(spark, monkeypatch):
    made = {i: [(t, *_made_up(100 * i + t, 1)[0][1:]) for t in range(5 + 13 * i)] for i in range(8)}
    whole = sorted(map(tuple, repair_report(_table(spark, made)).collect()))
    monkeypatch.setattr(conversations, "BLOCK", 4)
    assert sorted(map(tuple, repair_report(_table(spark, made)).collect())) == whole


def test_repaired_rows_are_in_order_and_match_the_digest(spark):
    table = _table(spark, {i: _made_up(i, 1 + i % 8) for i in range(40)})
    lines: dict[int, list] = {}
    for row in repair(table).orderBy("conv_id", "position").collect():
        lines.setdefault(row.conv_id, []).append(row)
    for report in repair_report(table).collect():
        own = lines.get(report.conv_id, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in own).encode()).hexdigest() == report.repaired_sha256


def test_nulls_repeated_rows_and_an_empty_table(spark):
    rows = [(1, 0, None, None), (1, None, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (None, 1, "user", "Hi.")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    report, = repair_report(table).collect()
    assert tuple(report)[:-1] == (1, 0, 1, 1, 0, 3, 4, "KDKD")
    assert repair_report(table.limit(0)).count() == repair(table.limit(0)).count() == 0
