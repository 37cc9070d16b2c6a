"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in
alternation, ending with the assistant. Blank and repeated turns must go, and
turns that break off are better gone than kept.

The edits are found by iterative-deepening A*: a depth-first search that tries
edits in the order of their initials, under a bound on the cost that rises until
a path is accepted. States that failed are remembered with what was left to
spend, so none is searched again for less. The first accepted path is therefore
the cheapest, and of equally cheap ones the first in that order.

Long conversations are searched in short stretches, for each way that a stretch
can begin and end, and the stretches' edits are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equimeans.shipping import ship_package

#: Cost of each edit, in the order in which edits are tried: delete a turn, insert
#: one, keep one, give one another role. What breaks off costs extra unless deleted.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
BROKEN_OFF = 5

#: Turns searched at once.
STRETCH = 24

#: Turns that a task hands on at once.
_TURNS_AT_ONCE = 2000

_SPACE = " \t\n\v\f\r"

# What a conversation has so far: nothing, a system turn, an open question, an answer.
_NOTHING, _SYSTEM, _ASKED, _ANSWERED = _STATES = range(4)
_DONE = (_NOTHING, _ANSWERED)
_KEPT = {
    (_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _ASKED, (_SYSTEM, "u"): _ASKED, (_ASKED, "a"): _ANSWERED, (_ANSWERED, "u"): _ASKED,
}
_WRITTEN = {_NOTHING: "user", _SYSTEM: "user", _ASKED: "assistant", _ANSWERED: "user"}


def fault(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """A turn's first fault: ``blank``, ``duplicate`` of a turn in ``seen`` or ``truncated``; empty if it has none."""
    words = text.strip(_SPACE)
    if not words:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if words[-1] in ".!?" else "truncated"


@lru_cache(maxsize=100_000)
def search(turns: tuple[tuple[str, str], ...], begin: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``begin`` to one of ``ends``.

    ``turns`` has each turn's role initial and fault. None if nothing leads there.
    """
    least = [0]
    for _initial, wrong in reversed(turns):
        least.append(least[-1] + (COSTS["D"] if wrong else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def edits(place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Each edit possible here: its initial and cost, and the place and state it leads to."""
        written = _KEPT[state, _WRITTEN[state][0]]
        if place == len(turns):
            yield "I", COSTS["I"], place, written
            return
        initial, wrong = turns[place]
        yield "D", COSTS["D"], place + 1, state
        yield "I", COSTS["I"], place, written
        if wrong in ("", "truncated"):
            extra = BROKEN_OFF if wrong else 0
            if (state, initial) in _KEPT:
                yield "K", COSTS["K"] + extra, place + 1, _KEPT[state, initial]
            yield "R", COSTS["R"] + extra, place + 1, written

    def accepted(place: int, state: int, left: int) -> str | None:
        if place == len(turns) and state in ends:
            return ""
        if left < least[place] or left <= failed.get((place, state), -1):
            return None
        for initial, cost, then, becomes in edits(place, state):
            if cost <= left:
                rest = accepted(then, becomes, left - cost)
                if rest is not None:
                    return initial + rest
        failed[place, state] = left
        return None

    # Deleting all turns but one and inserting two reaches every state that can be reached.
    most = COSTS["D"] * len(turns) + BROKEN_OFF + 2 * COSTS["I"]
    for bound in range(least[0], most + 1):
        path = accepted(0, begin, bound)
        if path is not None:
            return bound, path
    return None


def cheapest_edits(turns: list[tuple[str, str]], stretch: int = STRETCH) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound; see ``search``."""
    if len(turns) <= stretch:
        return search(tuple(turns), _NOTHING, _DONE)
    best = {_NOTHING: (0, "")}
    for at in range(0, len(turns), stretch):
        part = tuple(turns[at : at + stretch])
        ways: dict[int, tuple[int, str]] = {}
        for begin, (cost, path) in best.items():
            for end in _STATES:
                found = search(part, begin, (end,))
                if found:
                    way = (cost + found[0], path + found[1])
                    ways[end] = min(way, ways.get(end, way))
        best = ways
    return min(best[end] for end in _DONE if end in best)


def edited(turns: list[tuple[str, str]], path: str) -> list[tuple[str, str]]:
    """Apply edits to a conversation's roles and texts; inserted turns are empty."""
    state, rest, out = _NOTHING, iter(turns), []
    for edit in path:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = role if edit == "K" else _WRITTEN[state]
        out.append((role, text))
        state = _KEPT[state, role[0]]
    return out


def repaired(turns: DataFrame) -> DataFrame:
    """Describe the faults of each conversation and mend its structure.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A conversation's turns are ordered by ``turn`` (nulls first), equal
    ones by role and text. Null roles and texts count as empty, repeated rows are
    repeated turns, and rows without ``conv_id`` form one conversation.

    Returns for each conversation ``conv_id``; ``gaps`` in the numbers of its
    turns; how many turns are ``blank``, ``duplicate`` and ``truncated``, by
    their first fault; ``illegal``, the neighbouring turns whose roles may not
    follow each other; ``cost`` and ``audit`` (the initials) of the edits; and
    ``turns`` (``role`` and ``text``) after them. Roles are told apart by their
    first letter.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            _repair,
            "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "turns array<struct<role:string,text:string>>",
        )
    )


_REPAIRED = pa.schema(
    {
        "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
        "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("conv_id", "turn", "role", "text")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
    ready, held = [], 0
    for conversation, own in groupby(rows, lambda row: row[0]):
        numbers, roles, texts = zip(*(row[1:] for row in own), strict=True)
        ready.append({"conv_id": conversation, **describe(numbers, roles, texts)})
        held += len(numbers)
        if held >= _TURNS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(ready, _REPAIRED)
            ready, held = [], 0
    if ready:
        yield pa.RecordBatch.from_pylist(ready, _REPAIRED)


def describe(numbers: tuple[int | None, ...], roles: tuple[str, ...], texts: tuple[str, ...]) -> dict:
    """The faults, edits and repaired turns of one conversation, as ``repaired`` returns them."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in zip(roles, texts, strict=True):
        faults.append(fault(*turn, seen))
        seen.add(turn)
    initials = [role[:1] for role in roles]
    cost, audit = cheapest_edits(list(zip(initials, faults, strict=True)))
    known = {n for n in numbers if n is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in edited(list(zip(roles, texts, strict=True)), audit)],
    }
