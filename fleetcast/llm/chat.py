"""Chat formatting: repair the roles of a conversation at the least cost, then render it.

A legal conversation is an optional system turn, then user and assistant turns in
alternation.  For every turn the repair chooses its role and how it joins what came
before: follow on, merge into the turn before, or follow an empty turn of the role that
is missing.  Dynamic programming over the last role finds the cheapest choices.

A conversation is worked on in stretches of turn numbers.  The cost of a stretch from
any last role to any other is a small matrix, so only those matrices have to meet in one
place, never the turns of a long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import arrow_schema

ROLES = ("system", "user", "assistant")
START = 3  #: state before the first turn; the other states are the last turn's role
STRETCH = 4096  #: turn numbers in a stretch
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0  #: costs
_FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}


def _step(last: int, role: int) -> tuple[float, str, int | None]:
    """Cheapest way to add a turn of ``role`` after ``last``: its cost, name and inserted role."""
    if role in _FOLLOWS[last]:
        return 0.0, "follow", None
    if role == last:
        return MERGE, "merge", None
    between = [x for x in _FOLLOWS[last] if role in _FOLLOWS[x]]
    return (INSERT, "insert", between[0]) if between else (np.inf, "", None)


_STEPS = [[_step(last, role) for role in range(3)] for last in range(4)]
_JOIN = np.array([[step[0] for step in row] + [np.inf] for row in _STEPS])
#: By given role (the last entry: an unknown one), the cost of each last role becoming each next one.
_COSTS = [_JOIN + [0.0 if role == given else RELABEL for role in (*ROLES, None)] for given in (*ROLES, "")]

_COST_ROWS = [c.tolist() for c in _COSTS]


def _codes(turns: list[dict]) -> list[int]:
    roles = [(t["role"] or "").strip().lower() for t in turns]
    return [ROLES.index(r) if r in ROLES else len(ROLES) for r in roles]


def stretch_costs(codes: list[int]) -> np.ndarray:
    """Least cost of a stretch from each last role to each other one."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for c in codes:
        total = (total[:, :, None] + _COSTS[c]).min(1)
    return total


def cheapest_roles(codes: list[int], first: int, last: int | None) -> list[int]:
    """Repaired roles from state ``first``, ending in ``last`` if given; ties go to the earlier role."""
    costs, back = {first: 0.0}, []
    for c in codes:
        options = [min((cost + _COST_ROWS[c][state][role], state) for state, cost in costs.items()) for role in range(len(ROLES))]
        back.append([state for _, state in options])
        costs = {role: cost for role, (cost, _) in enumerate(options)}
    state, roles = min(costs, key=lambda s: (costs[s], s)) if last is None else last, []
    for came in reversed(back):
        roles.append(state)
        state = came[state]
    return roles[::-1]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per given turn, in order of ``conv_id``, ``turn``, ``place``:
    its repaired ``role``, the ``action`` taken (``follow``, ``merge`` or ``insert``),
    whether it was ``relabelled``, and ``rendered``, its piece of the conversation.  The
    pieces of a conversation, joined in order, are the whole rendered conversation.

    Turns with equal numbers are ordered by role and text; turns without a number come
    first.  Unknown and missing roles are relabelled, missing texts are empty.  Rows
    without ``conv_id`` form one conversation.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"), stretch.alias("stretch"))
    ends = rows.groupBy("conv_id").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high"))
    turns_in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    stretches = rows.groupBy("conv_id", "stretch").agg(turns_in_order).alias("r")
    same = F.col("r.conv_id").eqNullSafe(F.col("e.conv_id"))
    long = stretches.join(ends.where("low < high").alias("e"), same, "left_semi")
    states = long.mapInArrow(_matrices, MATRICES).groupBy("conv_id").applyInPandas(_chain, "conv_id long, stretch long, first int, last int")
    same_stretch = F.col("r.conv_id").eqNullSafe(F.col("s.conv_id")) & (F.col("r.stretch") == F.col("s.stretch"))
    placed = stretches.join(states.alias("s"), same_stretch, "left").join(ends.alias("e"), same)
    return placed.select("r.*", "first", "last", (F.col("r.stretch") == F.col("high")).alias("ending")).mapInArrow(_render, TURNS)


MATRICES = "conv_id long, stretch long, costs array<double>"
TURNS = "conv_id long, turn long, place int, role string, action string, relabelled boolean, rendered string"


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost matrix of each stretch."""
    for batch in batches:
        costs = [stretch_costs(_codes(turns)).ravel() for turns in batch.column("turns").to_pylist()]
        columns = [batch.column("conv_id"), batch.column("stretch"), pa.array(costs, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema(MATRICES))


def _chain(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """States between the stretches of one conversation on its cheapest path."""
    group = group.sort_values("stretch")
    state, back = np.full(4, np.inf), []
    state[START] = 0
    for flat in group["costs"]:
        total = state[:, None] + np.reshape(flat, (4, 4))
        back.append(total.argmin(0))
        state = total.min(0)
    last = [int(state.argmin())]
    for came in reversed(back):
        last.append(int(came[last[-1]]))
    last.reverse()
    return pd.DataFrame({"conv_id": key[0], "stretch": group["stretch"], "first": last[:-1], "last": last[1:]})


def render_turns(turns: list[dict], first: int = START, last: int | None = None, ending: bool = True) -> list[tuple]:
    """Place, role, action, relabelled and rendered piece of each turn of a stretch.

    A turn is closed by the turn after it, the last one of a conversation by itself.
    """
    codes, state, rows = _codes(turns), first, []
    for place, (turn, given, role) in enumerate(zip(turns, codes, cheapest_roles(codes, first, last), strict=True)):
        _, action, missing = _STEPS[state][role]
        head = "" if state == START else "<|im_end|>\n"
        if missing is not None:
            head += f"<|im_start|>{ROLES[missing]}\n<|im_end|>\n"
        head = "\n\n" if action == "merge" else f"{head}<|im_start|>{ROLES[role]}\n"
        tail = "<|im_end|>\n" if ending and place == len(turns) - 1 else ""
        rows.append((place, ROLES[role], action, role != given, head + (turn["text"] or "") + tail))
        state = role
    return rows


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(TURNS)
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            pieces = render_turns(r["turns"], START if r["first"] is None else r["first"], r["last"], r["ending"])
            rows += [(r["conv_id"], t["turn"], *piece) for t, piece in zip(r["turns"], pieces, strict=True)]
        columns = list(zip(*rows, strict=True)) or [()] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
