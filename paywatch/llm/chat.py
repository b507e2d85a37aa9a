"""Repairing the turns of conversations at least cost and rendering them for training.

A legal conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Dynamic programming over that automaton
decides for each turn whether to keep it, merge it into the one before, give it
another role, or put an empty turn before it.

Costs combine like matrices (least sum over the state between two stretches),
so a long conversation is solved in parts that run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.operators.numbering import number_rows
from paywatch.session import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ["", "system", "user", "assistant"]
# Other names under which chat logs store the three roles.
ALIASES = {"human": USER, "prompter": USER, "customer": USER, "bot": ASSISTANT, "gpt": ASSISTANT, "ai": ASSISTANT, "model": ASSISTANT, "developer": SYSTEM}
ROLES = ALIASES | {name: k for k, name in enumerate(NAMES) if name}
UNKNOWN = START
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, RELABEL_UNKNOWN, INSERT = 1, 2, 1, 3
FAR = 1 << 40
PART_TURNS = 10_000


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Cost of a turn by its role, the state before and the state after; and the role of an empty turn put before it."""
    cost, empty = np.full((4, 4, 4), FAR), np.zeros((4, 4, 4), np.int64)
    for role in range(4):
        for before in range(4):
            for after in (SYSTEM, USER, ASSISTANT):
                change = 0 if role == after else RELABEL_UNKNOWN if role == UNKNOWN else RELABEL
                ways = [(change, 0)] if after in FOLLOWS[before] else []
                ways += [(change + MERGE, 0)] if after == before else []
                ways += [(change + INSERT, middle) for middle in FOLLOWS[before] if after in FOLLOWS[middle]]
                if ways:
                    cost[role, before, after], empty[role, before, after] = min(ways)
    return cost, empty


STEP_COST, STEP_EMPTY = _steps()
# Cost of ending in each state: only after an assistant turn, which may be added empty.
END_COST = np.array([0, 2 * INSERT, INSERT, 0])


def best_path(roles: list[int], first: int, last: int | None = None) -> list[int]:
    """The cheapest states after each turn, from state ``first`` to ``last`` (None: to a legal end)."""
    cost = np.full(4, FAR)
    cost[first] = 0
    back = []
    for role in roles:
        total = cost[:, None] + STEP_COST[role]
        back.append(total.argmin(0))
        cost = total.min(0)
    state = int((cost + END_COST).argmin()) if last is None else last
    path = []
    for step in reversed(back):
        path.append(state)
        state = int(step[state])
    return path[::-1]


def part_costs(roles: list[int]) -> np.ndarray:
    """Least cost through a stretch of turns for each state before and after it."""
    cost = np.where(np.eye(4, dtype=bool), 0, FAR)
    for role in roles:
        cost = np.minimum((cost[:, :, None] + STEP_COST[role][None]).min(1), FAR)
    return cost


def join_parts(costs: list[list[int]]) -> list[int]:
    """States at the borders of a conversation's parts, from the start to the end, for the least total cost."""
    total, back = np.array([0, FAR, FAR, FAR]), []
    for flat in costs:
        step = total[:, None] + np.array(flat).reshape(4, 4)
        back.append(step.argmin(0))
        total = step.min(0)
    states = [int((total + END_COST).argmin())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def _turn(role: int, text: str) -> str:
    return f"<|{NAMES[role]}|>\n{text}\n<|end|>\n"


def render(roles: list[int], texts: list[str], first: int, last: int, closes: bool) -> tuple[str, int, int, int, int]:
    """The repaired stretch, and its turns, merges, relabels and empty turns.

    A stretch that begins by merging into the turn before it starts without a
    role line, so that joined parts read like one text.
    """
    out: list[str] = []
    merged = relabelled = inserted = turns = 0
    state, held = first, None
    for role, text, after in zip(roles, texts, best_path(roles, first, last)):
        empty = int(STEP_EMPTY[role, state, after])
        relabelled += role != after
        if after == state and not empty:
            merged += 1
            held = (held or []) + [text]
        else:
            if held is not None:
                out.append("\n".join(held) + "\n<|end|>\n")
            elif state != START and not turns:
                out.append("<|end|>\n")
            if empty:
                out.append(_turn(empty, ""))
                inserted, turns = inserted + 1, turns + 1
            out.append(f"<|{NAMES[after]}|>\n")
            held, turns = [text], turns + 1
        state = after
    if held is not None:
        out.append("\n".join(held) + "\n")
    if closes:
        out.append("<|end|>\n" if state != START else "")
        missing = {SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT]}.get(state, [])
        out += [_turn(role, "") for role in missing]
        inserted, turns = inserted + len(missing), turns + len(missing)
    return "".join(out), turns, merged, relabelled, inserted


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[int], list[str]]]:
    """Consecutive rows of one conversation part: its first row without the turn, the roles and the texts."""
    key, head, roles, texts = None, {}, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["conv_id"], row["part"]) != key:
                if roles:
                    yield head, roles, texts
                key, head, roles, texts = (row["conv_id"], row["part"]), row | {"kind": batch.schema.field("conv_id").type}, [], []
            roles.append(ROLES.get((row["role"] or "").strip().lower(), UNKNOWN))
            texts.append(row.get("text") or "")
    if roles:
        yield head, roles, texts


def turns_in_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Turns with their ``place`` in the order of all turns and their ``part`` of the conversation.

    No task needs to hold a whole conversation.
    """
    placed = number_rows(turns.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"], "place")
    # Only these have more than one part.
    long = materialize(
        placed.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("place").alias("first"), F.count("*").alias("n")).where(F.col("n") > part_turns),
        "long-conversations",
    )
    part = F.coalesce(F.floor((F.col("place") - F.col("first")) / part_turns), F.lit(0)).cast("int")
    return placed.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left").select(
        "conv_id", part.alias("part"), "place", "role", "text"
    )


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair and render every conversation of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``text``, ``n_turns``, ``n_merged``,
    ``n_relabelled`` and ``n_inserted``.  A conversation of up to
    ``part_turns`` turns is one row; the texts of a longer one's parts join to
    the whole.  Turns with equal or null numbers follow in the order of role and text,
    null first.  Unknown or null roles take whichever role is cheapest, a null
    text is empty, and turns with a null ``conv_id`` form one conversation.
    Exact repeats of a turn are turns of their own.
    """
    kind = dict(turns.dtypes)["conv_id"]
    ordered = turns_in_parts(turns, part_turns)
    by_part = lambda df: df.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place")

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, of = [], None
        for head, roles, _ in _runs(batches):
            found.append((head["conv_id"], head["part"], part_costs(roles).ravel().tolist()))
            of = head["kind"]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (of, pa.int32(), pa.list_(pa.int64())))], ["conv_id", "part", "costs"])

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = [join_parts([p["costs"] for p in parts]) for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(states, pa.list_(pa.int32()))], ["conv_id", "states"])

    long = ordered.where("part > 0").select(F.col("conv_id").alias("long_id")).distinct()
    parts = by_part(ordered.drop("text").join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")).mapInArrow(
        costs, f"conv_id {kind}, part int, costs array<bigint>"
    )
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts")).mapInArrow(
        borders, f"conv_id {kind}, states array<int>"
    ).withColumnRenamed("conv_id", "of")
    solved = ordered.join(joined, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "part", "place", "role", "text", F.get("states", "part").alias("first"), F.get("states", F.col("part") + 1).alias("last"),
        F.coalesce(F.col("part") == F.size("states") - 2, F.lit(True)).alias("closes"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.null(), pa.int32(), pa.string(), *[pa.int64()] * 4]
        names = ["conv_id", "part", "text", "n_turns", "n_merged", "n_relabelled", "n_inserted"]
        held: list[tuple] = []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
        for head, roles, texts in _runs(batches):
            kinds[0], first = head["kind"], START if head["first"] is None else head["first"]
            held.append((head["conv_id"], head["part"], *render(roles, texts, first, head["last"], head["closes"])))
            if len(held) == 1000:
                yield pack()
                held = []
        if held:
            yield pack()

    return by_part(solved).mapInArrow(write, f"conv_id {kind}, part int, text string, n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint")


def training_conversations(spark, folder: str) -> DataFrame:
    """Every conversation, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
