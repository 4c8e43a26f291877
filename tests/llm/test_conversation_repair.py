"""Repaired conversations against a search through all edits; the turns are made up for these tests."""

import hashlib
import heapq
import itertools
import re

import numpy as np

from tabspark.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
LEGAL = re.compile(r"(s?(ua)+)?")


def search(turns):
    """Cheapest edits, the first in ASCII, and the repaired lines: a search by cost, then by edits."""
    seen, faults = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, lines = heapq.heappop(heap)
        roles = "".join(line[0] for line in lines)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit, "\n".join(lines), faults
        state = (at, roles[-1:], len(roles) == 0)
        if (state, cost, audit) in done or not any(LEGAL.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        done.add((state, cost, audit))
        for role in ("user", "assistant"):
            if cost < 4 * len(turns):
                heapq.heappush(heap, (cost + 3, audit + "I", at, (*lines, f"{role}:")))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, lines))
            if fault in (None, "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, (*lines, f"{new}:{text}")))


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for _, t, r, x, _ in rows))
    turns = [(r, x) for _, _, r, x in rows]
    cost, audit, lines, faults = search(turns)
    numbers = {t for given, t, _, _ in rows if given}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest())


def conversations():
    rng = np.random.default_rng(5)
    texts = ["Fine.", "Cut off", " ", "", None, "Why?", "One more.\n", "Go!"]
    rows = [(None, None, None, None, "x"), (None, 3, "user", "Is it?", "x")]
    for conv_id in range(60):
        for turn in range(int(rng.integers(1, 7))):
            role = ["user", "assistant", "system", "tool", None][rng.choice(5, p=[.4, .35, .15, .05, .05])]
            text = texts[rng.integers(0, len(texts))]
            rows += [(conv_id, None if rng.random() < 0.1 else turn * 2, role, text and f"{turn} {text}" * (rng.random() < .8), "x")]
    return rows + rows[10:14]


def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch):
    rows = conversations()
    df = spark.createDataFrame(rows, SCHEMA)
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    want = {key: expected(value) for key, value in by_id.items()}
    for part in (200_000, 3):  # in small parts most conversations run over several
        monkeypatch.setattr(cr, "PART_TURNS", part)
        got = {row[0]: tuple(row)[1:] for row in cr.repair_report(df).collect()}
        assert got == want


def test_a_long_conversation_in_many_parts_equals_one_part(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(1, int(t), ["user", "assistant", "system"][rng.choice(3, p=[.5, .45, .05])], f"{t}." if rng.random() < .9 else "", "x") for t in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = cr.repair_report(df).collect()
    monkeypatch.setattr(cr, "PART_TURNS", 100)
    assert cr.repair_report(df).collect() == whole
    assert LEGAL.fullmatch("".join(r.role[0] for r in cr.repair_turns(df).where("edit <> 'D'").orderBy("place", "step").collect()))


def test_no_turns_give_no_report(spark):
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
