"""Iterative fitting of many centre sets at once: standard Lloyd and fair Lloyd.

Each round is one pass over the persisted points that assigns and summarises
the points of every active model together. Tasks pre-aggregate, Spark finishes
the aggregation, and the model-sized summary (at most K rows per model and
label) is collected: the update formulas then give the new centres, which the
next round broadcasts. The plan of every round starts again from the persisted
points, so lineage never grows.

Every finished round is written to the shared checkpoint folder. A run that is
stopped and started again with the same inputs resumes after the last finished
round and gives the same result.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.functions.kernels import Model, ModelBook
from equimeans.operators.assign import distance_counts, is_packed, long_stats, packed
from equimeans.operators.cut_off import cut_offs
from equimeans.operators.local_update import fair_step, lloyd_step, objectives, summarise
from equimeans.workspace import list_names, read_small_file, remove_path, work_dir, write_small_file

FAIR = "fair"
STANDARD = "standard"
#: Relative margin within which a distance counts as equal to a cut-off.
REACH_MARGIN = 1e-9
# Fair objectives below this are rounding errors of 0.
ZERO = 1e-12


@dataclass
class FitOutcome:
    """Final centres, rounds run per model and, when asked, the per-round trace."""

    book: ModelBook
    rounds: dict[int, int]
    trace: list[tuple] = field(default_factory=list)

    def rows(self) -> list[tuple[int, int, int, list[float]]]:
        return [
            (m.model_id, set_id, int(c), [float(v) for v in vec])
            for set_id, models in self.book.by_set.items()
            for m in models
            for c, vec in zip(m.clusters, m.centers)
        ]


def _models(book: ModelBook) -> dict[int, tuple[int, Model]]:
    return {m.model_id: (s, m) for s, ms in book.by_set.items() for m in ms}


def sub_book(book: ModelBook, keep: set[int]) -> ModelBook:
    sub = ModelBook()
    for s, ms in book.by_set.items():
        for m in ms:
            if m.model_id in keep:
                sub.add(s, m)
    return sub


def _run_key(book: ModelBook, rule: str, limits: dict[int, int], tol: float, exact: bool, source: str) -> str:
    h = hashlib.sha1()
    h.update(json.dumps([rule, sorted(limits.items()), tol, exact, source]).encode())
    for s in sorted(book.by_set):
        for m in sorted(book.by_set[s], key=lambda m: m.model_id):
            h.update(np.int64(m.model_id).tobytes())
            h.update(np.int64(s).tobytes())
            h.update(m.clusters.tobytes())
            h.update(np.ascontiguousarray(m.centers).tobytes())
    return h.hexdigest()[:20]


def _save_round(spark: SparkSession, base: str, t: int, book: ModelBook, rounds: dict[int, int], stopped: set[int], trace: list[tuple]) -> None:
    """Record the state after round ``t`` as one small JSON file, written atomically."""
    state = {
        "round": t,
        "models": [
            {
                "model_id": m.model_id,
                "set_id": s,
                "clusters": m.clusters.tolist(),
                "centers": m.centers.tolist(),
                "rounds": rounds[m.model_id],
                "stopped": m.model_id in stopped,
            }
            for s, ms in book.by_set.items()
            for m in ms
        ],
        "trace": [list(r) for r in trace],
    }
    write_small_file(spark, f"{base}/round-{t:05d}.json", json.dumps(state))


def _load_latest(spark: SparkSession, base: str):
    names = sorted(n for n in list_names(spark, base) if n.startswith("round-") and n.endswith(".json"))
    if not names:
        return None
    state = json.loads(read_small_file(spark, f"{base}/{names[-1]}"))
    book = ModelBook()
    rounds: dict[int, int] = {}
    stopped: set[int] = set()
    for m in state["models"]:
        book.add(
            m["set_id"],
            Model(m["model_id"], np.array(m["clusters"], dtype=np.int32), np.array(m["centers"], dtype=np.float64)),
        )
        rounds[m["model_id"]] = m["rounds"]
        if m["stopped"]:
            stopped.add(m["model_id"])
    trace = [tuple(r) for r in state["trace"]]
    return int(state["round"]), book, rounds, stopped, trace


def group_reach(points: DataFrame, book: ModelBook, percent: int, exact: bool = True) -> dict[int, dict[str, float]]:
    """Per model, how far from the nearest centre A and B points may lie to be among the nearest ``percent`` %.

    Squared distances, a little above the cut-off itself so that points at the cut-off stay.
    A first pass finds the bin of distances that holds the cut-off, a second one its exact place.
    """
    bins = {}
    for r in cut_offs(distance_counts(points, book, exact), percent).collect():
        bins.setdefault(r.model_id, {})[r.grp] = r.cut_off
    found = cut_offs(distance_counts(points, book, exact, bins), percent).collect()
    reach: dict[int, dict[str, float]] = {}
    for r in found:
        reach.setdefault(r.model_id, {})[r.grp] = r.cut_off * (1 + REACH_MARGIN)
    return reach


def fit_lloyd(
    points: DataFrame,
    start: ModelBook,
    rule: str | dict[int, str],
    max_iter: int | dict[int, int],
    tol: float = 1e-4,
    exact: bool = True,
    record: bool = False,
    source: str | None = None,
    keep_percent: int = 100,
    least_gain: float | None = None,
) -> FitOutcome:
    """Fit every model of ``start`` on ``points`` (``set_id, features, grp``, or ``packed``).

    ``rule='fair'`` runs exactly ``max_iter`` rounds of assignment and fair
    update. ``rule='standard'`` runs at most ``max_iter`` Lloyd rounds and stops
    a model after a round in which no centre moved more than ``tol``.
    ``rule`` and ``max_iter`` may differ per model; models of both rules share
    the passes over the points. With ``record=True`` the outcome's trace
    has, per model and round t = 0..M, the fair objective over A and B of the
    centres after t updates and the search's gamma, f_a and f_b of update t.

    ``source`` names the input for resuming; without it, rounds are not saved.
    With ``keep_percent`` below 100, every round updates the centres from the
    nearest points of each group only (see ``group_reach``).
    With ``least_gain`` and ``record``, a model stops at the first round that does
    not lower its recorded objective by at least this share, or if it has none.
    """
    spark = points.sparkSession
    if not is_packed(points):
        blocks = packed(points.where(F.col("set_id").isin(start.set_ids()))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_lloyd(blocks, start, rule, max_iter, tol, exact, record, source, keep_percent, least_gain)
        finally:
            blocks.unpersist()
    models = _models(start)
    rules = {mid: (rule if isinstance(rule, str) else rule[mid]) for mid in models}
    if any(r not in (FAIR, STANDARD) for r in rules.values()):
        raise ValueError(f"unknown rule in {sorted(set(rules.values()))}")
    limits = {mid: (max_iter if isinstance(max_iter, int) else int(max_iter.get(mid, 0))) for mid in models}
    if any(v < 0 for v in limits.values()):
        raise ValueError("max_iter must not be negative")
    book, rounds, stopped, trace, first = start, {mid: 0 for mid in models}, set(), [], 0
    base = None
    if source is not None:
        key = _run_key(start, json.dumps(sorted(rules.items())), limits, tol, exact, f"{source}|{record}|{keep_percent}|{least_gain}")
        base = f"{work_dir(spark)}/equimeans/fits/{key}"
        resumed = _load_latest(spark, base)
        if resumed is not None:
            first, book, rounds, stopped, trace = resumed
            first += 1

    written: list[int] = []
    t = first
    while True:
        active = {mid for mid in models if rounds[mid] < limits[mid] and mid not in stopped}
        if not active and not (record and t <= max(limits.values(), default=0)):
            break
        scored = {mid for mid in models if rounds[mid] == t} if record else set()
        wanted = active | scored
        if not wanted:
            break
        current = sub_book(book, wanted)
        reach = group_reach(points, current, keep_percent, exact) if keep_percent < 100 else None
        # The updates need A and B apart from the rest, so stray labels never reach the driver one by one.
        summary = summarise(long_stats(points, current, exact, reach, merged=True).collect())
        round_trace = []
        shifts: dict[int, float] = {}
        updates: dict[int, Model] = {}
        now = models_now(book)
        before = {r[0]: r[2] for r in trace if r[1] == t - 1}
        for mid in sorted(wanted):
            model_summary = summary.get(mid, {})
            if mid in scored:
                phi = objectives(model_summary)[1]
                round_trace.append((mid, t, phi, None, None, None))
                if least_gain is not None and (phi is None or (t > 0 and settled(before[mid], phi, least_gain))):
                    active.discard(mid)
                    stopped.add(mid)
            if mid not in active:
                continue
            model = now[mid]
            if rules[mid] == FAIR:
                moved, found = fair_step(model, model_summary)
                if record:
                    round_trace.append(
                        (mid, t + 1, None, *((found.gamma, found.f_a, found.f_b) if found else (None, None, None)))
                    )
            else:
                moved, shifts[mid] = lloyd_step(model, model_summary)
            updates[mid] = moved

        book = _apply(book, updates)
        for mid in active:
            rounds[mid] += 1
            if rules[mid] == STANDARD and shifts.get(mid, 0.0) <= tol:
                stopped.add(mid)
        trace = _merge_trace(trace, round_trace)
        if base is not None:
            _save_round(spark, base, t, book, rounds, stopped, trace)
            # Only the latest round is needed to resume; drop the one this run wrote before it.
            if written:
                remove_path(spark, f"{base}/round-{written[-1]:05d}.json")
            written.append(t)
        t += 1
    if written:
        remove_path(spark, f"{base}/round-{written[-1]:05d}.json")
    return FitOutcome(book=book, rounds=rounds, trace=sorted(trace, key=lambda r: (r[0], r[1])))


def settled(before: float, after: float, least_gain: float) -> bool:
    """Whether a round failed to lower the objective by at least the share ``least_gain``."""
    before, after = (phi if phi >= ZERO else 0.0 for phi in (before, after))
    return after >= (1 - least_gain) * before


def models_now(book: ModelBook) -> dict[int, Model]:
    return {m.model_id: m for ms in book.by_set.values() for m in ms}


def _apply(book: ModelBook, updates: dict[int, Model]) -> ModelBook:
    out = ModelBook()
    for s, ms in book.by_set.items():
        for m in ms:
            out.add(s, updates.get(m.model_id, m))
    return out


def _merge_trace(trace: list[tuple], new_rows: list[tuple]) -> list[tuple]:
    """Combine trace rows per (model, iteration): the phi of round t's start and
    the search of update t arrive in different passes."""
    merged: dict[tuple[int, int], list] = {(r[0], r[1]): list(r) for r in trace}
    for r in new_rows:
        cur = merged.setdefault((r[0], r[1]), [r[0], r[1], None, None, None, None])
        for i in range(2, 6):
            if r[i] is not None:
                cur[i] = r[i]
    return [tuple(v) for v in merged.values()]


def outcome_frame(spark: SparkSession, outcome: FitOutcome) -> DataFrame:
    schema = "model_id bigint, set_id bigint, cluster int, center array<double>"
    return spark.createDataFrame(outcome.rows(), schema)


def trace_frame(spark: SparkSession, outcome: FitOutcome) -> DataFrame:
    schema = "model_id bigint, iteration int, phi_ab double, gamma double, f_a double, f_b double"
    return spark.createDataFrame(outcome.trace, schema)
