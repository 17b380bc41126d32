"""Repairs the order of roles in chats at the least cost and renders them for training.

A legal chat is an optional system turn, then user and assistant in turn, ending with the
assistant.  Each source turn may keep its role or take another one, and may be merged into
the turn before it or start a new one, after empty turns where the order needs them.
Dynamic programming over the role of the latest turn finds the cheapest repair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, GUESS, INSERT = 1, 2, 1, 3
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NEVER = 10**9


def _path(state: int, role: int) -> list[int] | None:
    """The fewest empty turns that make ``role`` legal after ``state``."""
    paths = [[state]]
    for path in paths:
        if role in NEXT[path[-1]]:
            return path[1:]
        paths += [path + [r] for r in NEXT[path[-1]] if r not in path]
    return None


def _moves(given: int) -> dict[tuple[int, int], tuple[int, bool, list[int]]]:
    """By state and new role: cost, whether the turn is merged, and the empty turns before it."""
    moves = {}
    for role in range(3):
        price = 0 if given == role else GUESS if given == 3 else RELABEL
        for state in range(4):
            empty = _path(state, role)
            options = [] if empty is None else [(price + INSERT * len(empty), False, empty)]
            options += [(price + MERGE, True, [])] if state == role else []
            if options:
                moves[state, role] = min(options, key=lambda x: x[0])
    return moves


# By given role; the last entry is for null and unknown roles, which are cheap to relabel.
MOVES = [_moves(given) for given in range(4)]
COSTS = np.full((4, 4, 4), NEVER)
for _given, _options in enumerate(MOVES):
    for (_state, _role), (_price, _, _) in _options.items():
        COSTS[_given, _state, _role] = _price
ENDING = np.array([INSERT * 2, INSERT, 0, NEVER])  # empty turns up to a closing assistant


def _code(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else 3


def cheapest(given: list[int], entry: int, leave: int | None) -> tuple[int, list[int]]:
    """The least cost from state ``entry`` to ``leave`` (None: a legal end), and the new roles."""
    cost, back = np.full(4, NEVER), []
    cost[entry] = 0
    for code in given:
        options = cost[:, None] + COSTS[code]
        back.append(options.argmin(0))
        cost = options.min(0)
    state = int((cost + ENDING).argmin()) if leave is None else leave
    total = int(cost[state] + (ENDING[state] if leave is None else 0))
    roles = []
    for step in reversed(back):
        roles.append(state)
        state = int(step[state])
    return total, roles[::-1]


def _rendered(turns: list, given: list[int], roles: list[int], entry: int, last: bool) -> tuple[str, int, int, int]:
    state, parts, counts = entry, [], [0, 0, 0]
    for turn, code, role in zip(turns, given, roles):
        _, merged, empty = MOVES[code][state, role]
        text = (turn["text"] or "").replace("<|im_", "<| im_")
        for new in [] if merged else [*empty, role]:
            parts.append(f"{'' if state == START else CLOSE + chr(10)}{OPEN}{ROLES[new]}\n")
            state = new
        parts.append(f"\n{text}" if merged else text)
        counts = [counts[0] + merged, counts[1] + (code != role), counts[2] + len(empty)]
    while last and state != 2:
        state = 1 if state == 0 else 2
        parts.append(f"{CLOSE}\n{OPEN}{ROLES[state]}\n")
        counts[2] += 1
    return "".join(parts) + (f"{CLOSE}\n" if last else ""), *counts


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, part, turns, entry, leave in batch.itertuples(index=False, name=None):
            given = [_code(turn["role"]) for turn in turns]
            entry, leave = START if pd.isna(entry) else int(entry), None if pd.isna(leave) else int(leave)
            cost, roles = cheapest(given, entry, leave)
            rows.append((conv_id, part, len(turns), cost, *_rendered(turns, given, roles, entry, leave is None)))
        frame = pd.DataFrame(rows, columns=["conv_id", "part", "turns", "cost", "text", "merged", "relabelled", "inserted"])
        yield frame.assign(conv_id=frame["conv_id"].astype("Int64"))


def _part_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The least cost through a part from each state to each state, as 16 numbers."""
    for batch in batches:
        rows = []
        for conv_id, part, turns in batch[["conv_id", "part", "turns"]].itertuples(index=False, name=None):
            through = np.where(np.eye(4, dtype=bool), 0, NEVER)
            for turn in turns:
                through = np.minimum((through[:, :, None] + COSTS[_code(turn["role"])]).min(1), NEVER)
            rows.append((conv_id, part, through.ravel().tolist()))
        yield pd.DataFrame(rows, columns=["conv_id", "part", "through"])


def _borders(frame: pd.DataFrame) -> pd.DataFrame:
    """The states in which the cheapest repair of one long chat enters and leaves each part."""
    frame = frame.sort_values("part")
    cost, back = np.where(np.arange(4) == START, 0, NEVER), []
    for through in frame["through"]:
        options = cost[:, None] + np.asarray(through).reshape(4, 4)
        back.append(options.argmin(0))
        cost = np.minimum(options.min(0), NEVER)
    state, leave, entry = int((cost + ENDING).argmin()), [], []
    for step in reversed(back):
        leave.append(state)
        state = int(step[state])
        entry.append(state)
    leave[0] = None  # the last part ends the chat
    found = pd.DataFrame({"entry": entry[::-1], "leave": pd.array(leave[::-1], "Int64")}, index=frame.index)
    return frame[["conv_id", "part"]].join(found)


def format_chats(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Repairs and renders every chat of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, part, turns, cost, text, merged, relabelled, inserted``, one row per
    chat.  A chat with more turn numbers than ``part_turns`` comes in parts, whose texts put
    together in order of ``part`` are the whole chat; its repair is still the cheapest overall,
    and no task holds more than a part of it.

    Turns are ordered by number (null comes before 0), then role and text; equal rows count once.
    Roles are compared without case and outer blanks, and null or unknown ones are relabelled
    at less cost.  A null text is empty.  Each row without ``conv_id`` is a chat of its own.
    Markers in a text are broken up by a blank, so that they cannot open a turn.
    """
    part = F.floor(F.coalesce("turn", F.lit(0)) / part_turns)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text",
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(part).alias("part"),
    ).distinct()
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    long_chats = (
        rows.where("conv_id is not null").groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .where("low <> high").select("conv_id")
    )
    borders = (
        parts.join(long_chats, "conv_id", "left_semi")
        .mapInPandas(_part_costs, "conv_id long, part long, through array<long>")
        .groupBy("conv_id").applyInPandas(_borders, "conv_id long, part long, entry int, leave int")
    )
    return parts.join(borders, ["conv_id", "part"], "left").select("conv_id", "part", "turns", "entry", "leave").mapInPandas(
        _repair, "conv_id long, part long, turns int, cost long, text string, merged int, relabelled int, inserted int"
    )
