"""Repair of conversations whose turns are blank, repeated, or not in turns.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. The cheapest edits
that lead there are found while the turns stream by: what must be known of all turns so far is the cost of the best
way into each of four states. How each state was reached takes four bytes a turn, which go to disk where a
conversation is very long, and so do its turns.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. For each one the initial
#: of the role that comes next, and the state behind it.
NEXT, BEHIND = "uuau", (2, 2, 3, 2)
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
EDITS = "DIKR"  # delete, insert, keep, give another role
RIGHT_PAIRS = {"su", "ua", "au"}
#: Bytes of a conversation that are held in memory; the rest goes to a temporary file of the task.
HELD = 8 << 20
#: Turns whose edits are traced back at a time, and rows of a result batch.
TURNS = 10_000


class Costs(NamedTuple):
    """What edits cost; keeping a turn is free."""

    role: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


def _inserted(state: int, times: int) -> int:
    for _ in range(times):
        state = BEHIND[state]
    return state


@lru_cache(maxsize=None)
def _step(ways: tuple, initial: str, fault: str, costs: Costs) -> tuple[int, tuple, bytes]:
    """One turn later: what the cheapest way costs more, the new ways, and how each state was reached.

    ``ways`` has for each state (cost above the cheapest, place among all ways in the order of their edits), or None.
    Two ways never have equal edits, and none begins with another one, so a tie goes by place first. How a state was
    reached is state before * 16 + turns inserted * 4 + the edit's place in EDITS.
    """
    found: list[tuple | None] = [None] * 4
    for before, way in enumerate(ways):
        for times in range(3) if way else ():
            state, cost = _inserted(before, times), way[0] + times * costs.insert
            options = [("D", state, costs.delete)]
            if fault not in ("blank", "duplicate"):
                extra = costs.truncated if fault == "truncated" else 0
                options.append(("R", BEHIND[state], costs.role + extra))
                if initial == NEXT[state]:
                    options.append(("K", BEHIND[state], extra))
                if initial == "s" and state == 0:
                    options.append(("K", 1, extra))
            for edit, after, more in options:
                new = (cost + more, way[1], "I" * times + edit, before * 16 + times * 4 + EDITS.index(edit))
                found[after] = min(found[after] or new, new)
    least = min(f[0] for f in found if f)
    order = sorted(f[1:3] for f in found if f)
    return (least, tuple(f and (f[0] - least, order.index(f[1:3])) for f in found), bytes(f[3] if f else 0 for f in found))


class Conversation:
    """The turns of one conversation so far and the cheapest ways to repair them."""

    def __init__(self, conv_id: int | None, costs: Costs):
        self.conv_id, self.costs = conv_id, costs
        self.turns, self.steps = SpooledTemporaryFile(HELD), SpooledTemporaryFile(HELD)
        self.ways: tuple = ((0, 0), None, None, None)
        self.size = self.cost = self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, number: int | None, role: str, text: str, seen: bool) -> None:
        initial, marks = role[:1], text.rstrip(SPACES)
        fault = "blank" if not marks else "duplicate" if seen else "" if marks[-1] in ".!?" else "truncated"
        if number is not None and number != self.last:
            self.numbers += 1
            self.first, self.last = number if self.first is None else self.first, number
        self.illegal += self.size > 0 and self.initial + initial not in RIGHT_PAIRS
        self.faults[fault] += 1
        more, self.ways, step = _step(self.ways, initial if initial in ("s", "u", "a") else "", fault, self.costs)
        self.cost, self.size, self.initial = self.cost + more, self.size + 1, initial
        self.steps.write(step)
        pickle.dump((role, text), self.turns)

    def repaired(self) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) in order; a deleted turn as it was. Adds what inserts at the end cost."""
        ends = [(way[0] + times * self.costs.insert, way[1], times, state)
                for state, way in enumerate(self.ways) if way for times in range(3) if _inserted(state, times) in ENDS]
        cost, _, last, state = min(ends)
        self.cost += cost
        for stop in range(self.size, 0, -TURNS):  # trace the way back, leaving each turn's edit in the first of its bytes
            start = max(0, stop - TURNS)
            self.steps.seek(4 * start)
            steps = bytearray(self.steps.read(4 * (stop - start)))
            for at in range(len(steps) - 4, -1, -4):
                steps[at] = step = steps[at + state]
                state = step >> 4
            self.steps.seek(4 * start)
            self.steps.write(steps)
        self.steps.seek(0)
        self.turns.seek(0)
        state = 0

        def inserts(times: int) -> Iterator[tuple[str, str, str]]:
            nonlocal state
            for _ in range(times):
                yield "I", ROLES[NEXT[state]], ""
                state = BEHIND[state]

        for _ in range(self.size):
            step = self.steps.read(4)[0]
            role, text = pickle.load(self.turns)
            yield from inserts(step >> 2 & 3)
            edit = EDITS[step & 3]
            if edit == "R":
                role = ROLES[NEXT[state]]
            if edit != "D":
                state = 1 if state == 0 and role[:1] == "s" else BEHIND[state]
            yield edit, role, text
        yield from inserts(last)

    def report(self) -> dict:
        """Counts, costs, all edits and a hash of the repaired turns."""
        edits, digest, lead = [], hashlib.sha256(), ""
        for edit, role, text in self.repaired():
            edits.append(edit)
            if edit != "D":
                digest.update(f"{lead}{role}:{text}".encode())
                lead = "\n"
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **{f: n for f, n in self.faults.items() if f}, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}


def _conversations(frames: Iterator[pd.DataFrame], costs: Costs) -> Iterator[Conversation]:
    """Conversations of sorted turns; one may reach over any number of batches."""
    current = None
    for frame in frames:
        columns = [frame[c].tolist() for c in ("conv_id", "no_conv", "turn", "no_turn", "role", "text", "seen")]
        for conv_id, no_conv, turn, no_turn, role, text, seen in zip(*columns):
            conv_id = None if no_conv else conv_id
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id, costs)
            current.add(None if no_turn else turn, role, text, seen)
    if current is not None:
        yield current


def _streamed(turns: DataFrame, rows: Callable[[Conversation], Iterator[dict]], schema: str, costs: Costs) -> DataFrame:
    """``rows`` of every conversation, whose turns arrive in order at one task."""
    names = schema.replace(",", "").split()[::2]

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for conversation in _conversations(frames, costs):
            for row in rows(conversation):
                held.append(row)
                if len(held) == TURNS:
                    yield pd.DataFrame(held, columns=names, dtype=object)
                    held = []
        if held:
            yield pd.DataFrame(held, columns=names, dtype=object)

    # nulls get a flag, as pandas would turn their columns into floats
    rows_in = turns.select(
        F.coalesce("conv_id", F.lit(0)).cast("long").alias("conv_id"), F.col("conv_id").isNull().alias("no_conv"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.col("turn").isNull().alias("no_turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "no_conv", "role", "text").orderBy(F.desc("no_turn"), "turn")
    order = ["conv_id", "no_conv", F.desc("no_turn"), "turn", "role", "text"]
    return (rows_in.withColumn("seen", F.row_number().over(same) > 1)
            .repartition("conv_id", "no_conv").sortWithinPartitions(*order).mapInPandas(repair, schema))


def repair_turns(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of all conversations with the edits that repair them most cheaply.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Edits are K (keep), R (another role),
    I (insert an empty turn) and D (delete); ``place`` counts from 0, deleted turns included, so the repaired
    conversation is what is left without them. Blank turns and turns whose role and text came before must go; a turn
    that does not end in ``.``, ``!`` or ``?`` costs extra if it stays. Of equally cheap edits the first in the
    order of the alphabet are taken.

    Turns are ordered by number, null first, then by role and text. A null role or text is empty, and turns without
    a conversation id form one conversation. An empty table gives an empty result.
    """
    def rows(conversation: Conversation) -> Iterator[dict]:
        for place, (edit, role, text) in enumerate(conversation.repaired()):
            yield {"conv_id": conversation.conv_id, "place": place, "edit": edit, "role": role, "text": text}

    return _streamed(turns, rows, "conv_id long, place long, edit string, role string, text string", costs)


def repair_report(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: its faults, what the repair of ``repair_turns`` costs, its edits and a hash of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other, ``audit`` has the
    initials of all edits in order, and ``repaired_sha256`` hashes the repaired ``role:text`` lines.
    """
    return _streamed(turns, lambda conversation: iter([conversation.report()]),
                     "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                     "audit string, repaired_sha256 string", costs)
