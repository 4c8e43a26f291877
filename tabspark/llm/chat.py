"""Chat formatting with the cheapest repair of the order of roles.

Turns must follow a small automaton: perhaps a system turn, then user and
assistant in alternation, the last word being the assistant's.  For each
conversation dynamic programming finds the cheapest repair: joining a turn to the
one before it, giving it another role, or inserting an empty turn.

The cost of a run of turns is a small matrix from the state before it to the
state after it, and matrices of adjacent runs combine.  So a conversation may
be cut at any turn, and one that holds most rows is repaired in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.staging import Staged

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}
#: What may follow what.
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
JOIN, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 1.0
NEVER = float("inf")

#: Turns that one task repairs at a time.
PART_TURNS = 100_000
TURN_SCHEMA = "conv_id long, turn long, role string, text string, part int, place long"
RESULT_SCHEMA = "conv_id long, turn long, place long, role string, repaired_role string, action string, rendered string"


class Step(NamedTuple):
    cost: float
    inserted: int | None
    joined: bool


def _step(before: int, after: int) -> Step:
    """The cheapest way from one role to the next."""
    if before == after:
        return Step(JOIN, None, True)
    if (before, after) in LEGAL:
        return Step(0.0, None, False)
    between = [x for x in NAMES if (before, x) in LEGAL and (x, after) in LEGAL]
    return Step(INSERT, between[0], False) if between else Step(NEVER, None, False)


STEPS = {(before, after): _step(before, after) for before in range(4) for after in NAMES}
#: What it costs to close a conversation in each state.
CLOSE = [NEVER, 2 * INSERT, INSERT, 0.0]


def relabel_cost(role: str | None, after: int) -> float:
    if role not in ROLES:
        return NAME_UNKNOWN
    return 0.0 if ROLES[role] == after else RELABEL


def forward(roles: Iterable[str | None], costs: list[float]) -> tuple[list[float], list[list[int]]]:
    """Least costs of all states after the turns, and for each turn the state before each state."""
    back = []
    for role in roles:
        best = [(NEVER, START)] * 4
        for after in NAMES:
            known = relabel_cost(role, after)
            best[after] = min((costs[before] + STEPS[before, after].cost + known, before) for before in range(4))
        costs = [cost for cost, _ in best]
        back.append([before for _, before in best])
    return costs, back


def only(state: int) -> list[float]:
    return [0.0 if state == x else NEVER for x in range(4)]


def repair(roles: list[str | None], entry: int = START, leave: int | None = None) -> list[int]:
    """The state before the turns and after each of them.  ``leave`` is the last one, or None for a conversation's end."""
    costs, back = forward(roles, only(entry))
    state = min(range(4), key=lambda x: (costs[x] + CLOSE[x], x)) if leave is None else leave
    path = [state]
    for before in reversed(back):
        path.append(before[path[-1]])
    return path[::-1]


def _conversations(table: pa.Table) -> list[tuple[int, int]]:
    """First and end row of the conversations in a sorted part."""
    ids = table["conv_id"].to_pylist()
    cuts = [0] + [k for k in range(1, len(ids)) if ids[k] != ids[k - 1]] + [len(ids)]
    return list(zip(cuts, cuts[1:]))


def summarise(table: pa.Table) -> pa.Table:
    """The matrices of a part's first and last conversation, which may go on in the parts beside it."""
    table = table.sort_by("place")
    roles, runs = table["role"].to_pylist(), _conversations(table)
    matrix = lambda run: [x for entry in range(4) for x in forward(roles[run[0]:run[1]], only(entry))[0]]
    ids = table["conv_id"]
    return pa.table({"part": table["part"][:1], "first": pa.array([ids[0].as_py()], pa.int64()),
                     "last": pa.array([ids[-1].as_py()], pa.int64()), "whole": [len(runs) == 1],
                     "head": [matrix(runs[0])], "tail": [matrix(runs[-1])]})


def join_parts(parts: list) -> dict[int, tuple[int, int | None]]:
    """For each part the state in which it starts, and in which it ends if its last conversation goes on."""
    entry, leave = {row.part: START for row in parts}, {row.part: None for row in parts}
    k = 0
    while k < len(parts):
        end = k
        while end + 1 < len(parts) and parts[end + 1].first == parts[end].last and (end == k or parts[end].whole):
            end += 1
        if end > k:
            costs, back = only(START), []
            for row in parts[k:end + 1]:
                matrix = row.tail if row.part == parts[k].part else row.head
                best = [min((costs[a] + matrix[4 * a + b], a) for a in range(4)) for b in range(4)]
                costs = [cost for cost, _ in best]
                back.append([a for _, a in best])
            state = min(range(4), key=lambda x: (costs[x] + CLOSE[x], x))
            for row, before in zip(reversed(parts[k + 1:end + 1]), reversed(back[1:])):
                state = before[state]
                entry[row.part] = state
            for row, after in zip(parts[k:end], parts[k + 1:end + 1]):
                leave[row.part] = entry[after.part]
        k = max(end, k + 1)
    return {part: (entry[part], leave[part]) for part in entry}


def open_turn(role: int, first: bool) -> str:
    return ("" if first else "<|end|>\n") + f"<|{NAMES[role]}|>\n"


def plain(text: str | None) -> str:
    """The text with a blank in whatever looks like a marker, so that no text opens or ends a turn."""
    return (text or "").replace("<|", "< |")


def render(bounds: dict[int, tuple[int, int | None]]) -> Callable[[pa.Table], pa.Table]:
    """Repaired turns of a part, each with its piece of the rendered conversation."""

    def rendered(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        turns, runs = table.to_pylist(), _conversations(table)
        entry, leave = bounds[turns[0]["part"]]
        out = []
        for number, (begin, end) in enumerate(runs):
            goes_on = leave if number == len(runs) - 1 else None
            path = repair([x["role"] for x in turns[begin:end]], entry if number == 0 else START, goes_on)
            for turn, before, after in zip(turns[begin:end], path, path[1:]):
                step, actions, piece = STEPS[before, after], [], ""
                if step.inserted is not None:
                    actions.append("insert")
                    piece = open_turn(step.inserted, before == START)
                if turn["role"] != NAMES[after]:
                    actions.append("relabel")
                if step.joined:
                    actions.append("join")
                piece += "\n\n" if step.joined else open_turn(after, before == START and step.inserted is None)
                out.append({**{c: turn[c] for c in ("conv_id", "turn", "place", "role")}, "repaired_role": NAMES[after],
                            "action": "+".join(actions) or "keep", "rendered": piece + plain(turn["text"])})
            if goes_on is None:
                missing = {SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT]}.get(path[-1], [])
                out[-1]["rendered"] += "".join(open_turn(role, False) for role in missing) + "<|end|>\n"
                if missing:
                    out[-1]["action"] = out[-1]["action"].removeprefix("keep") + ("+" * (out[-1]["action"] != "keep")) + "close"
        return pa.Table.from_pylist(out, schema=pa.schema([
            (name, {"long": pa.int64(), "string": pa.string()}[kind])
            for name, kind in (x.split() for x in RESULT_SCHEMA.split(", "))]))

    return rendered


def format_conversations(df: DataFrame) -> DataFrame:
    """One row for each turn of ``df`` (``conv_id``, ``turn``, ``role``, ``text``), with its repaired role.

    ``rendered``, joined in the order of ``place``, is the formatted conversation.  Equal
    rows are one turn.  Turns without a number come last, and ties go by text.
    A null or unknown role is named by its place, a null text is an empty one, ``<|`` in a text becomes ``< |``, and
    turns without a ``conv_id`` form one conversation.  Other columns are ignored.
    """
    staged = Staged(df.sparkSession, "chat")
    turns = df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").distinct()
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.xxhash64("text", "role"), F.col("text")]
    number = max(1, -(-df.count() // PART_TURNS))
    parts = staged.write(turns.repartitionByRange(number, *order).sortWithinPartitions(*order)
                         .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "turns")
    summaries = (parts.groupBy("part").applyInArrow(
        summarise, "part int, first long, last long, whole boolean, head array<double>, tail array<double>")
        .orderBy("part").collect())
    return parts.groupBy("part").applyInArrow(render(join_parts(summaries)), RESULT_SCHEMA)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All stored conversations, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
