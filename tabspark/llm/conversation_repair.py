"""Repair of damaged conversations at the least cost, by Hirschberg's divide and conquer.

A conversation is well formed if its roles read: perhaps a system turn, then pairs of a
user's and an assistant's turn.  Four states tell what may follow.  An edit keeps a turn,
gives it another role, deletes it, or inserts an empty one before it.

The cheapest edits are found with two vectors of four costs.  One comes forward from the
start and one backward from the end; where they meet in the middle, the cheapest crossing
splits the task in two.  So no table of all turns and states is kept.  Forward vectors
also rank their states by the edits that lead there, which settles ties.

Spark sorts the turns and cuts them into parts.  A conversation that runs over several
parts is joined by small cost matrices, one for each part, and then repaired in each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.staging import Staged

START, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn by a user or an assistant, whichever may follow; both inserts and new roles take it.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What a part holds at most, so that one worker can take it.
PART_TURNS, PART_BYTES = 200_000, 64_000_000

WHITE_SPACE = " \t\n\x0b\f\r"
EDIT_SCHEMA = "conv_id long, place long, step int, edit string, new_role string, cost int, illegal int"
REPORT_SCHEMA = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


def edits_of(initial: str, fault: str) -> list[list[tuple[float, str]]]:
    """Cheapest (cost, edits) for one turn from each state to each state; ties go to the first in ASCII."""
    table = [[(inf, "")] * 4 for _ in range(4)]

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        table[before][after] = min(table[before][after], (cost, edits))

    for before in range(4):
        offer(before, before, DELETE, "D")
        if fault == "d":
            continue
        extra = TRUNCATED if fault == "t" else 0
        for state, inserted in ((before, ""), (FOLLOWING[before], "I")):
            cost = extra + INSERT * len(inserted)
            offer(before, FOLLOWING[state], cost + RELABEL, inserted + "R")
            if state in KEEPS[initial]:
                offer(before, KEEPS[initial][state], cost, inserted + "K")
    return table


#: A turn is one character: its role's initial; capital if it is truncated, and "-" if it has to go.
EDITS = {"-": edits_of("?", "d")}
EDITS |= {(x.upper() if fault else x): edits_of(x, fault) for x in "sua" for fault in ("", "t")}
EDITS |= {"?": edits_of("?", ""), "!": edits_of("?", "t")}
#: The end of a conversation: turns that are missing are inserted.
EDITS["$"] = [[(inf, "")] * 3 + [x] for x in ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))]


def forward(turns: str, start: int) -> tuple[list[float], list[int]]:
    """Least cost from ``start`` to each state, and the order of the states by the least edits of that cost."""
    costs, ranks = [inf] * 4, [0] * 4
    costs[start] = 0
    for turn in turns:
        table = EDITS[turn]
        best = [min((costs[a] + table[a][b][0], ranks[a], table[a][b][1]) for a in range(4)) for b in range(4)]
        order = sorted(x[1:] for x in best)
        costs, ranks = [x[0] for x in best], [order.index(x[1:]) for x in best]
    return costs, ranks


def backward(turns: str, end: int) -> list[float]:
    """Least cost from each state to ``end``."""
    costs = [inf] * 4
    costs[end] = 0
    for turn in reversed(turns):
        costs = [min(cost + rest for (cost, _), rest in zip(row, costs)) for row in EDITS[turn]]
    return costs


@lru_cache(maxsize=50_000)
def _short(turns: str, start: int, end: int) -> tuple[str, ...]:
    return tuple(_split(turns, start, end))


def _split(turns: str, start: int, end: int) -> list[str]:
    if len(turns) == 1:
        return [EDITS[turns][start][end][1]]
    middle = len(turns) // 2
    (costs, ranks), rest = forward(turns[:middle], start), backward(turns[middle:], end)
    crossing = min(range(4), key=lambda x: (costs[x] + rest[x], ranks[x]))
    return [*cheapest_edits(turns[:middle], start, crossing), *cheapest_edits(turns[middle:], crossing, end)]


def cheapest_edits(turns: str, start: int = START, end: int = ASSISTANT) -> list[str] | tuple[str, ...]:
    """The edits of each turn; of equally cheap ones the first in ASCII order.  ``$`` ends a conversation."""
    return _short(turns, start, end) if len(turns) <= 32 else _split(turns, start, end)


def _runs(table: pa.Table) -> list[tuple[int, int]]:
    """Where each conversation of a sorted part begins and ends."""
    ids = table["conv_id"].to_pylist()
    starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
    return list(zip(starts, [*starts[1:], len(ids)]))


def _turns(table: pa.Table) -> str:
    return "".join(table["turn_code"].to_pylist())


def summarise(table: pa.Table) -> pa.Table:
    """Cost matrices of a part's first and last conversation, which may go on in the parts beside it."""
    table = table.sort_by("place")
    turns, runs = _turns(table), _runs(table)
    rows = []
    for begin, end in sorted({runs[0], runs[-1]}):
        vectors = [forward(turns[begin:end], start) for start in range(4)]
        rows.append((table["part"][0].as_py(), table["conv_id"][begin].as_py(), table["initial"][end - 1].as_py(),
                     [float(x) for costs, _ in vectors for x in costs], [x for _, ranks in vectors for x in ranks]))
    return pa.Table.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.string(), pa.list_(pa.float64()), pa.list_(pa.int32())))],
        ["part", "conv_id", "initial", "costs", "ranks"])


def chain(table: pa.Table) -> pa.Table:
    """The states in which each part of one conversation starts and ends; no end state where the conversation ends."""
    parts = table.sort_by("part").to_pylist()
    costs, ranks, back = [0.0, inf, inf, inf], [0] * 4, []
    for part in parts:
        best = [min((costs[a] + part["costs"][4 * a + b], ranks[a], part["ranks"][4 * a + b], a) for a in range(4))
                for b in range(4)]
        order = sorted(x[1:3] for x in best)
        costs, ranks = [x[0] for x in best], [order.index(x[1:3]) for x in best]
        back.append([x[3] for x in best])
    close = [row[ASSISTANT][0] for row in EDITS["$"]]
    state = min(range(4), key=lambda x: (costs[x] + close[x], ranks[x]))
    leave: int | None = None
    for k in reversed(range(len(parts))):
        before = back[k][state]
        parts[k] |= {"entry": before, "leave": leave, "previous": parts[k - 1]["initial"] if k else None}
        state = leave = before
    return pa.Table.from_arrays(
        [pa.array([p[c] for p in parts], kind) for c, kind in
         (("part", pa.int32()), ("conv_id", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("previous", pa.string()))],
        ["part", "conv_id", "entry", "leave", "previous"])


def repair_part(table: pa.Table, borders: pa.Table) -> pa.Table:
    """One row for each edit in a part of the sorted turns."""
    table = table.sort_by("place")
    turns, initials, places = _turns(table), table["initial"].to_pylist(), table["place"].to_pylist()
    bounds = {x["conv_id"]: x for x in borders.to_pylist()}
    rows: list[tuple] = []
    for begin, end in _runs(table):
        conv_id = table["conv_id"][begin].as_py()
        bound = bounds.get(conv_id, {"entry": START, "leave": None, "previous": None})
        state, previous = bound["entry"], bound["previous"]
        ends = bound["leave"] is None
        edits = cheapest_edits(turns[begin:end] + "$" * ends, state, ASSISTANT if ends else bound["leave"])
        for at, letters in enumerate(edits, begin):
            closing = at == end
            for step, edit in enumerate(letters):
                truncated = not closing and edit != "D" and edit != "I" and (turns[at].isupper() or turns[at] == "!")
                cost = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * truncated
                illegal = 0
                if edit != "I":
                    illegal = int(previous is not None and previous + initials[at] not in ("su", "ua", "au"))
                    previous = initials[at]
                if edit == "K":
                    state = KEEPS[initials[at]][state]
                elif edit != "D":
                    state = FOLLOWING[state]
                rows.append((conv_id, places[min(at, end - 1)], step + 2 * closing, edit,
                             ROLE[state] if edit in "RI" else None, cost, illegal))
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32()]
    return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                [x.split()[0] for x in EDIT_SCHEMA.split(", ")])


def repair_turns(df: DataFrame) -> DataFrame:
    """Edits that make the conversations of ``df`` (``conv_id``, ``turn``, ``role``, ``text``) well formed.

    Returns one row for each turn and each inserted one, in the order of ``place`` and ``step``: ``edit`` (K keep,
    R new role, D delete, I insert), ``role`` and ``text`` after it, its ``cost``, the turn's ``fault`` (blank,
    duplicate, truncated or null) and ``illegal`` (1 if its role may not follow the one before it).

    Turns are taken by number, those without one first; ties go by role and text.  A null role or text counts
    as one space, turns without a ``conv_id`` form one conversation, and equal rows are duplicates.  Roles count by
    their initials.  An empty table gives an empty result, and other columns are ignored.
    """
    staged = Staged(df.sparkSession, "conversation-repair")
    rows = df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    number = 1 + max(size["rows"] // PART_TURNS, size["bytes"] // PART_BYTES)
    # The last column only deals copies of one row to several parts.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("_copy")]
    turns = staged.write(rows.withColumn("_copy", F.monotonically_increasing_id())
                         .repartitionByRange(number, *order).sortWithinPartitions(*order).drop("_copy")
                         .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = (turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
              .select("place", F.lit(True).alias("_first")))
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(words == "", "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    marks = staged.write(
        turns.select("part", "place", "conv_id", initial.alias("initial"), F.col("text"))
        .join(firsts, "place", "left").withColumn("fault", fault).drop("text", "_first")
        .withColumn("turn_code", F.when(F.col("fault").isin("blank", "duplicate"), "-")
                    .when(F.col("fault").isNull(), F.col("initial"))
                    .when(F.col("initial") == "?", "!").otherwise(F.upper("initial"))), "marks")
    borders = (marks.groupBy("part").applyInArrow(
        summarise, "part int, conv_id long, initial string, costs array<double>, ranks array<int>")
        .groupBy("conv_id").applyInArrow(chain, "part int, conv_id long, entry int, leave int, previous string"))
    edits = marks.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(repair_part, EDIT_SCHEMA)
    # Only a turn's own edit brings its text along.
    texts = turns.select("place", F.col("role").alias("_role"), F.col("text").alias("_text"))
    own = F.col("edit") != "I"
    return (edits.join(texts, "place").join(marks.select("place", F.col("fault").alias("_fault")), "place")
            .select("conv_id", "place", "step", "edit", F.coalesce("new_role", "_role").alias("role"),
                    F.when(own, F.col("_text")).otherwise("").alias("text"), "cost",
                    F.when(own, F.col("_fault")).alias("fault"), "illegal"))


def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose sorted edits stream by; no conversation is held in memory."""
    open_id, state = object(), None
    schema = pa.schema([(x.split()[0], {"long": pa.int64(), "string": pa.string()}[x.split()[1]]) for x in REPORT_SCHEMA.split(", ")])

    def closed() -> tuple:
        return (open_id, *(state["count"][x] for x in ("blank", "duplicate", "truncated", "illegal", "cost")),
                "".join(state["audit"]), state["hash"].hexdigest())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        done = []
        columns = [batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "cost", "fault", "illegal")]
        for conv_id, edit, role, text, cost, fault, illegal in zip(*columns):
            if state is None or conv_id != open_id:
                if state is not None:
                    done.append(closed())
                open_id = conv_id
                state = {"audit": [], "hash": hashlib.sha256(), "empty": True,
                         "count": dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", None), 0)}
            state["audit"].append(edit)
            state["count"][fault] += 1
            state["count"]["illegal"] += illegal
            state["count"]["cost"] += cost
            if edit != "D":
                state["hash"].update(("" if state["empty"] else "\n").encode() + f"{role}:{text}".encode())
                state["empty"] = False
        if done:
            yield batch_of(done)
    if state is not None:
        yield batch_of([closed()])


def repair_report(df: DataFrame) -> DataFrame:
    """One row for each conversation of ``df``: its faults, missing turn numbers, and how it was repaired.

    ``gaps`` counts the missing numbers between the first and the last turn.  ``audit`` has a letter for each
    edit, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  Its input and
    handling are those of ``repair_turns``.
    """
    repaired = (repair_turns(df).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
                .select("conv_id", "edit", "role", "text", "cost", "fault", "illegal").mapInArrow(digest, REPORT_SCHEMA))
    turn = F.col("turn").cast("long")
    gaps = (df.groupBy(F.col("conv_id").cast("long").alias("_id"))
            .agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps")))
    return repaired.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", *[x.split()[0] for x in REPORT_SCHEMA.split(", ")[1:]])
