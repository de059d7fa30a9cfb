"""Chats in legal turn order at the least cost, rendered as text.

User and assistant turns alternate, beginning with the user; a system turn may open the chat
or follow an answer. Turns that break this are merged into the turn before, preceded by an
empty turn, or given another role, whichever costs least over the whole chat. Only turns
without a known role are given one lightly: putting words in another's mouth costs more than an
empty turn. Blocks of turns
are summed up as transfer matrices between roles, so a very long chat is repaired and
rendered block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.frames import staged
from jobpulse.llm.maxplus import boundary_states, combine

ROLES = ["system", "user", "assistant"]
START = len(ROLES)  # the state before the first turn
MERGE, NAME, INSERT, RELABEL = 1.0, 2.0, 3.0, 10.0  # NAME: a role for a turn that has none
BLOCK_TURNS = 256

# Scores of following one role (row; the last row is the start) with another.
FOLLOW = -np.array([
    [MERGE, 0, INSERT],
    [INSERT, MERGE, 0],
    [0, 0, MERGE],
    [0, 0, INSERT],
])


def turn_scores(role: str | None) -> np.ndarray:
    """Transfer matrix of one turn: from the role before it to the role it gets."""
    change = np.array([0 if role == name else -(RELABEL if role in ROLES or name == "system" else NAME) for name in ROLES])
    return np.hstack([FOLLOW + change, np.full((4, 1), -np.inf)])


def _turns(table: pa.Table) -> list[tuple]:
    """Distinct turns of a block in order; a null turn number comes first."""
    rows = {(r["turn"], r["role"], r["text"]) for r in table.select(["turn", "role", "text"]).to_pylist()}
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))


def _sum_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    total = None
    for _, role, _ in _turns(table):
        total = turn_scores(role) if total is None else combine(total, turn_scores(role))
    return pa.table({"conv_id": pa.array([key[0].as_py()], pa.int64()), "block": pa.array([key[1].as_py()], pa.int64()),
                     "scores": pa.array([total.ravel().tolist()], pa.list_(pa.float64()))})


def _choose(table: pa.Table) -> pa.Table:
    table = table.sort_by("block")
    pieces = [np.array(s).reshape(4, 4) for s in table["scores"].to_pylist()]
    states = boundary_states([pieces[0][START:], *pieces[1:]])
    return pa.table({"conv_id": table["conv_id"], "block": table["block"], "before": pa.array([START, *states[1:-1]], pa.int64()),
                     "after": pa.array(states[1:], pa.int64())})


def repair_turns(turns: list[tuple], before: int, after: int) -> tuple[str, list[int]]:
    """Text of the repaired turns between two known roles, and how many were merged, relabelled and inserted."""
    pieces = [turn_scores(role) for _, role, _ in turns]
    pieces[0] = pieces[0][before:before + 1]
    pieces[-1] = pieces[-1][:, after:after + 1]
    states = [before, *boundary_states(pieces)[1:-1], after]
    parts, merged, relabelled, inserted = [], 0, 0, 0
    for (_, role, text), last, now in zip(turns, states, states[1:]):
        relabelled += role != ROLES[now]
        if last == now:
            merged += 1
            parts.append(f"{text or ''}\n")
            continue
        missing = 1 if now == 2 and last != 1 else 2 if now == 0 and last == 1 else None
        if missing is not None:
            inserted += 1
            parts.append(f"<|{ROLES[missing]}|>\n\n")
        parts.append(f"<|{ROLES[now]}|>\n{text or ''}\n")
    return "".join(parts), [merged, relabelled, inserted]


def _render(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    text, counts = repair_turns(_turns(table), table["before"][0].as_py(), table["after"][0].as_py())
    values = [key[0].as_py(), key[1].as_py(), text, *counts]
    return pa.table({name: pa.array([v], pa.string() if name == "rendered" else pa.int64()) for name, v in zip(
        ("conv_id", "block", "rendered", "merged", "relabelled", "inserted"), values)})


def format_chats(turns: DataFrame) -> DataFrame:
    """Repaired chats of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row for each chat and block of ``BLOCK_TURNS`` turn numbers: ``rendered`` text and
    the repairs made. A chat's blocks in order make up its text. Exactly repeated turns count
    once; equal turn numbers are ordered by role and text; a null or unknown role is
    relabelled; a null text is empty; rows with a null ``conv_id`` are one chat.
    """
    dealt = staged(turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
                   .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).cast("long")), "turns")
    summed = dealt.groupBy("conv_id", "block").applyInArrow(_sum_up, "conv_id long, block long, scores array<double>")
    path = summed.groupBy("conv_id").applyInArrow(_choose, "conv_id long, block long, before long, after long")
    joined = dealt.alias("t").join(path.alias("p"), F.expr("t.conv_id <=> p.conv_id and t.block = p.block")).select("t.*", "before", "after")
    return joined.groupBy("conv_id", "block").applyInArrow(
        _render, "conv_id long, block long, rendered string, merged long, relabelled long, inserted long")
