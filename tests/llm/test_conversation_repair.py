"""Conversation repair against trying all edits in order. All turns are made up for the test."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from linkcomp.llm import conversation_repair as repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def best_repair(rows, faults):
    """Cost, audit and turns, from the last row to the first; up to four turns are put in at a place."""
    behind = {}
    for k in range(len(rows), -1, -1):
        here = {last: [(0, "", ())] if k == len(rows) and last in ("", "a") else [] for last in NEXT}
        for last, ways in here.items() if k < len(rows) else ():
            _, role, text = rows[k]
            cut = faults[k] == "truncated"
            ways += [(c + 3, "D" + e, t) for c, e, t in behind[last]]
            for new in NEXT[last] if faults[k] not in ("blank", "duplicate") else ():
                ways += [(c + cut, "K" + e, ((role, text), *t)) for c, e, t in behind[new] if new == role[:1]]
                ways += [(c + cut + 2, "R" + e, ((NAMES[new], text), *t)) for c, e, t in behind[new] if new != "s"]
        for _ in range(4):
            for last in NEXT:
                here[last] += [(c + 2, "I" + e, ((NAMES[new], ""), *t)) for new in NEXT[last] if new != "s" for c, e, t in here[new][:1]]
                here[last] = sorted(here[last])[:1]
        behind = here
    return behind[""][0]


def report(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {t for t, _, _ in rows if t is not None}
    faults = []
    for k, (_, role, text) in enumerate(rows):
        seen = re.findall(r"[^\x20\x09-\x0D]", text)
        again = any(r[1:] == (role, text) for r in rows[:k])
        faults.append("blank" if not seen else "duplicate" if again else "truncated" if seen[-1] not in ".!?" else "")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = best_repair(rows, faults)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, digest)


@pytest.fixture(scope="module")
def turns():
    draw = np.random.default_rng(6)
    rows = []
    for conv in range(120):
        for k in range(draw.integers(1, 9) if conv else 60):
            role = draw.choice(["user", "assistant", "system", "tool", None], p=[.45, .4, .07, .04, .04])
            text = draw.choice([f"Line {k}.", f"Line {k}", "Yes!", "Yes!", " \n", "", None, "é? \t"])
            turn = None if draw.random() < .05 else int(k * (1 + (draw.random() < .1)))
            rows.append((conv if conv != 5 else None, turn, role, text, "x"))
    return rows + rows[30:40] * 2 + [(500, 1, "user", "a " * 100_000 + ".", "x"), (500, 2, "assistant", "b.", "x")]


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_conversations(spark, turns, part_turns):
    """Whole, and in parts of a few turns that are put together again."""
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, part string")
    parts = repair.repaired_conversations(df, part_turns=part_turns)
    want = defaultdict(list)
    for conv, *row, _ in turns:
        want[conv].append(row)
    got = repair.conversation_reports(parts).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {conv: report(rows) for conv, rows in want.items()}
    assert len(got) == len(want)


def test_cheapest_edits():
    row = lambda role, fault="": (role, fault == "gone", fault == "cut")
    assert repair.cheapest_edits((row("u"), row("a"))) == (0, "KK")
    assert repair.cheapest_edits((row("u"),)) == (2, "KI")
    assert repair.cheapest_edits(()) == (0, "")
    assert repair.cheapest_edits((row("u"), row("u"), row("a", "cut"))) == (3, "KIKK")
    assert repair.cheapest_edits((), "u", ("u",)) == (0, "") and repair.cheapest_edits((), "u", ("s",)) is None


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair.conversation_reports(repair.repaired_conversations(df)).count() == 0
