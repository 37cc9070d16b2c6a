"""NumPy kernels that run inside Arrow-batched Spark tasks.

The nearest-centre search is a dense K x D computation per point. Spark's
higher-order array functions evaluate it outside whole-stage code generation
and are tens of times slower than a vectorised NumPy loop, so assignment runs
in ``mapInArrow`` tasks. Spark still partitions and shuffles all the work; the
kernels only see one Arrow record batch at a time.

Centre matrices travel as a broadcast variable holding a ``ModelBook``: for each
point set, the list of models (centre sets) that apply to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

#: Labels that the fair objective compares.
GROUPS = ("A", "B")
# Sums that a task keeps before it sends them on.
_MAX_CELLS = 4_000_000


@dataclass
class Model:
    """One set of centres applied to the points of one point set."""

    model_id: int
    clusters: np.ndarray  # int32, ascending
    centers: np.ndarray  # float64, K x D


@dataclass
class ModelBook:
    """Models grouped by the point set they apply to."""

    by_set: dict[int, list[Model]] = field(default_factory=dict)

    def add(self, set_id: int, model: Model) -> None:
        self.by_set.setdefault(int(set_id), []).append(model)

    @property
    def n_values(self) -> int:
        return sum(m.centers.size for ms in self.by_set.values() for m in ms)

    def set_ids(self) -> list[int]:
        return sorted(self.by_set)


def pair_sq_dists(coords: np.ndarray, rows: np.ndarray, centers: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Squared distances of pairs of a row and a centre, summed over dimensions in order from 0.

    ``coords`` holds one row per dimension. Summing one coordinate at a time
    keeps the result independent of BLAS and gives identical centres identical
    distances, so ties are exact.
    """
    out = np.zeros(len(chosen), dtype=np.float64)
    for own, theirs in zip(coords, centers.T):
        diff = own[rows] - theirs[chosen]
        out += diff * diff
    return out


# Relative margin that covers the rounding error of the matrix-product ranking.
_RANK_MARGIN = 1e-9
# Distances ranked at a time: few enough to stay in a core's cache.
_RANK_CELLS = 1 << 17


def nearest(points: np.ndarray, centers: np.ndarray, exact: bool = True):
    """Index of the nearest centre (lowest on ties) and the squared distance.

    Centres are ranked with one matrix product around the centres' mean. With
    ``exact=True`` every centre whose ranked distance is within a margin far
    above rounding error of the best is re-scored by directly summed squared
    differences, so the answer is the exact nearest centre and identical
    centres tie exactly. With ``exact=False`` the ranking decides, so only a
    near-tie within rounding error can resolve either way. The returned
    distance is always computed directly.
    """
    n, k = points.shape[0], centers.shape[0]
    idx = np.empty(n, dtype=np.int64)
    if n == 0:
        return idx, np.empty(n, dtype=np.float64)
    # One row per dimension or centre and one column per point: NumPy then works along the points.
    coords = np.ascontiguousarray(points.T)
    origin = centers.mean(axis=0)
    cc = centers - origin
    c_norm = np.einsum("ij,ij->i", cc, cc)
    # Counts the centres close to a point and adds up their places: the place itself where there is one.
    tally = np.array([np.ones(k), np.arange(k)], dtype=np.float32)
    step = max(1, _RANK_CELLS // k)
    for lo in range(0, n, step):
        block = coords[:, lo : lo + step]
        pc = block - origin[:, None]
        ranked = (-2.0 * cc) @ pc
        ranked += c_norm[:, None]
        bound = ranked.min(axis=0)
        if exact:
            bound += _RANK_MARGIN * (np.einsum("ij,ij->j", pc, pc) + c_norm.max() + 1.0)
        close = ranked <= bound
        count, place = tally @ close.astype(np.float32)
        best = place.astype(np.int64)
        unsure = np.nonzero(count != 1)[0]
        if len(unsure):
            scores = ranked[:, unsure].T.copy()
            if exact:
                row, centre = np.nonzero(close[:, unsure].T)
                scores[count[unsure] > 1] = np.inf
                scores[row, centre] = pair_sq_dists(block, unsure[row], centers, centre)
            best[unsure] = scores.argmin(axis=1)
        idx[lo : lo + step] = best
    return idx, pair_sq_dists(coords, slice(None), centers, idx)


def _features_matrix(features: pa.Array, rows: np.ndarray, dim: int) -> np.ndarray:
    sub = features.take(pa.array(rows, type=pa.int64()))
    flat = sub.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(-1, dim)


def _rows_of_sets(set_ids: np.ndarray):
    """Each set in a batch with the places of its rows."""
    order = np.argsort(set_ids, kind="stable")
    sorted_ids = set_ids[order]
    uniq, starts = np.unique(sorted_ids, return_index=True)
    ends = np.append(starts[1:], len(sorted_ids))
    for s, lo, hi in zip(uniq.tolist(), starts.tolist(), ends.tolist()):
        yield int(s), np.sort(order[lo:hi])


def assign_batches(batches, book: ModelBook, passthrough: list[str], exact: bool):
    """Yield one row per (point, model of its set): passthrough, model_id, cluster, sq_dist."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        set_ids = batch.column("set_id").to_numpy(zero_copy_only=False)
        features = batch.column("features")
        for set_id, rows in _rows_of_sets(set_ids):
            models = book.by_set.get(set_id)
            if not models:
                continue
            dim = models[0].centers.shape[1]
            pts = _features_matrix(features, rows, dim)
            taken = batch.take(pa.array(rows, type=pa.int64()))
            for m in models:
                i, d = nearest(pts, m.centers, exact)
                cols = [taken.column(c) for c in passthrough]
                cols += [
                    pa.array(np.full(len(rows), m.model_id, dtype=np.int64)),
                    pa.array(m.clusters[i].astype(np.int32)),
                    pa.array(d),
                ]
                yield pa.RecordBatch.from_arrays(
                    cols, names=passthrough + ["model_id", "cluster", "sq_dist"]
                )


LONG_FIELDS = ["model_id", "cluster", "grp", "j", "a", "b"]


class _Totals:
    """Running cluster sums of one model: per label an array of shape 2 x (1 + dim) x K.

    Row 0 holds the counts and the squared distances, row ``j + 1`` the sums of
    coordinate ``j`` of the points and of point minus centre. Points farther
    from their centre than their label's entry in ``reach`` are left out.
    """

    def __init__(self, model: Model, reach: dict[str, float]):
        self.model = model
        self.reach = reach
        self.by_label: dict[str | None, np.ndarray] = {}

    @property
    def cells(self) -> int:
        return sum(sums.size for sums in self.by_label.values())

    def add(self, pts: np.ndarray, codes: np.ndarray, labels: list[str | None], exact: bool) -> None:
        k, dim = self.model.centers.shape
        cluster, dist = nearest(pts, self.model.centers, exact)
        if self.reach:
            kept = dist <= np.array([self.reach.get(label, np.inf) for label in labels])[codes]
            pts, codes, cluster, dist = pts[kept], codes[kept], cluster[kept], dist[kept]
        key = codes * k + cluster
        size = len(labels) * k
        found = np.empty((len(labels), 2, dim + 1, k))
        found[:, 0, 0] = np.bincount(key, minlength=size).reshape(-1, k)
        found[:, 1, 0] = np.bincount(key, weights=dist, minlength=size).reshape(-1, k)
        for j in range(dim):
            shifted = pts[:, j] - self.model.centers[:, j][cluster]
            found[:, 0, j + 1] = np.bincount(key, weights=pts[:, j], minlength=size).reshape(-1, k)
            found[:, 1, j + 1] = np.bincount(key, weights=shifted, minlength=size).reshape(-1, k)
        for label, sums in zip(labels, found):
            if label in self.by_label:
                self.by_label[label] += sums
            else:
                self.by_label[label] = sums.copy()

    def rows(self):
        """The sums so far, as one batch per label, clusters without points left out."""
        dim = self.model.centers.shape[1]
        for label, sums in self.by_label.items():
            present = np.nonzero(sums[0, 0])[0]
            n = len(present) * (dim + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, self.model.model_id, dtype=np.int64)),
                    pa.array(np.tile(self.model.clusters[present].astype(np.int32), dim + 1)),
                    pa.array([label] * n, type=pa.string()),
                    pa.array(np.repeat(np.arange(-1, dim, dtype=np.int32), len(present))),
                    pa.array(sums[0][:, present].ravel()),
                    pa.array(sums[1][:, present].ravel()),
                ],
                names=LONG_FIELDS,
            )


def pack_batches(batches, by: list[str]):
    """Blocks of points: per batch and set one row with a coordinate matrix, label codes and the labels.

    Points whose ``by`` columns differ lie in different blocks, which keep these columns.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        blocks = [
            (
                set_id,
                len(rows),
                np.ascontiguousarray(pts.T).tobytes(),
                codes.astype(np.int32).tobytes(),
                labels,
                *(run.column(name)[0].as_py() for name in by),
            )
            for run in _runs(batch, by)
            for set_id, rows, pts, codes, labels in _labelled_rows(run)
        ]
        types = [*_BLOCK_TYPES, *(batch.schema.field(name).type for name in by)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, type=kind) for column, kind in zip(zip(*blocks), types)], names=[*BLOCK_FIELDS, *by]
        )


def _runs(batch: pa.RecordBatch, by: list[str]):
    """The batch cut wherever one of the ``by`` columns changes."""
    changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for name in by:
        changed |= np.diff(batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()) != 0
    edges = [0, *(np.nonzero(changed)[0] + 1).tolist(), batch.num_rows]
    for lo, hi in pairwise(edges):
        yield batch.slice(lo, hi - lo)


BLOCK_FIELDS = ["set_id", "n", "matrix", "codes", "labels"]
_BLOCK_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.string())]


def _labelled_rows(batch: pa.RecordBatch):
    """``set_id, rows, points, label codes, labels`` for each set in a batch of points."""
    set_ids = batch.column("set_id").to_numpy(zero_copy_only=False)
    features, grp = batch.column("features"), batch.column("grp")
    for set_id, rows in _rows_of_sets(set_ids):
        taken = pa.array(rows, type=pa.int64())
        pts = features.take(taken).flatten().to_numpy(zero_copy_only=False)
        enc = grp.take(taken).dictionary_encode(null_encoding="encode")
        codes = enc.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        yield set_id, rows, np.asarray(pts, dtype=np.float64).reshape(len(rows), -1), codes, enc.dictionary.to_pylist()


def _blocks(batches, book: ModelBook):
    """``set_id, points, label codes, labels, models`` from batches of points or of packed blocks."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if "matrix" not in batch.schema.names:
            for set_id, _rows, pts, codes, labels in _labelled_rows(batch):
                if set_id in book.by_set:
                    yield set_id, pts, codes, labels, book.by_set[set_id]
            continue
        for set_id, n, matrix, codes, labels in zip(*(batch.column(name) for name in BLOCK_FIELDS)):
            models = book.by_set.get(set_id.as_py())
            if models:
                pts = np.frombuffer(matrix.as_buffer(), dtype=np.float64).reshape(-1, n.as_py()).T
                codes = np.frombuffer(codes.as_buffer(), dtype=np.int32).astype(np.int64)
                yield set_id.as_py(), pts, codes, labels.as_py(), models


def _only_groups(codes: np.ndarray, labels: list[str | None]) -> tuple[np.ndarray, list[str]]:
    """Codes of A, B and ``other``, which takes all further labels."""
    return np.array([GROUPS.index(x) if x in GROUPS else len(GROUPS) for x in labels])[codes], [*GROUPS, "other"]


def partial_stats_batches(batches, book: ModelBook, exact: bool, reach: dict[int, dict[str, float]], merged: bool = False):
    """Map-side combine of the cluster statistics over a whole task.

    Per (model, cluster, label) it emits a row with ``j = -1`` holding the
    count (``a``) and the sum of squared distances to the centre (``b``), and
    per coordinate ``j`` a row with the sum of the points (``a``) and the
    sum of point minus centre (``b``). The long layout lets Spark finish the
    aggregation with a single hash aggregate, whatever the dimension.
    ``merged`` counts all labels but A and B as ``other``.

    Sums are kept while the points of one set last and sent on when the next
    set begins or when they grow large, so a task holds few of them.
    """
    current, totals = None, []
    for set_id, pts, codes, labels, models in _blocks(batches, book):
        if set_id != current or sum(t.cells for t in totals) > _MAX_CELLS:
            for t in totals:
                yield from t.rows()
            current, totals = set_id, [_Totals(m, reach.get(m.model_id, {})) for m in models]
        if merged:
            codes, labels = _only_groups(codes, labels)
        for t in totals:
            t.add(pts, codes, labels, exact)
    for t in totals:
        yield from t.rows()


COUNT_FIELDS = ["model_id", "grp", "sq_dist", "n"]
# Low bits of a distance that its bin leaves out: bins are 1/64 of a power of two wide.
_BIN_BITS = 46


def bin_floor(distances: np.ndarray) -> np.ndarray:
    """The smallest distance in the bin of each distance; doubles from 0 sort like their bits."""
    return ((distances + 0.0).view(np.int64) >> _BIN_BITS << _BIN_BITS).view(np.float64)


def distance_count_batches(batches, book: ModelBook, exact: bool, bins: dict[int, dict[str, float]] | None):
    """How many A and B points of each model lie at which squared distance from their nearest centre.

    Distances count as the floor of their bin. With ``bins``, those in the named
    bin of their model and label are kept exact, those below count as -1 and
    those above as infinite.
    """
    found: dict[tuple[int, str], dict[float, int]] = {}
    for _set_id, pts, codes, labels, models in _blocks(batches, book):
        codes, labels = _only_groups(codes, labels)
        for m in models:
            _cluster, dist = nearest(pts, m.centers, exact)
            floors = bin_floor(dist)
            for code, label in enumerate(GROUPS):
                own = codes == code
                values = floors[own]
                if bins is not None:
                    named = bins.get(m.model_id, {}).get(label, np.inf)
                    values = np.where(values < named, -1.0, np.where(values > named, np.inf, dist[own]))
                sums = found.setdefault((m.model_id, label), {})
                for value, n in zip(*(x.tolist() for x in np.unique(values, return_counts=True))):
                    sums[value] = sums.get(value, 0) + n
    for (model_id, label), sums in found.items():
        n = len(sums)
        columns = [np.full(n, model_id), pa.array([label] * n, type=pa.string()), list(sums), list(sums.values())]
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=COUNT_FIELDS)
