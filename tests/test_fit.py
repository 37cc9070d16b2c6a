"""Multi-round fits against an independent NumPy implementation, and resuming."""

import uuid
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from equimeans.operators.assign import assign_nearest, book_from_rows, long_stats, packed
from equimeans.operators.cut_off import cut_offs
from equimeans.plans import fit as fit_module
from equimeans.plans.fit import FAIR, REACH_MARGIN, STANDARD, fit_lloyd, group_reach, models_now


def numpy_fit(points, labels, centres, rounds, rule, tol=1e-4):
    """Fair or standard Lloyd written straight from the update formulas."""
    c = centres.astype(float).copy()
    for _ in range(rounds):
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        idx = d.argmin(axis=1)
        if rule == STANDARD:
            new = c.copy()
            for i in range(len(c)):
                if (idx == i).any():
                    new[i] = points[idx == i].mean(axis=0)
            moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
            c = new
            if moved <= tol:
                break
            continue
        n_a, n_b = (labels == "A").sum(), (labels == "B").sum()
        keep = []
        for i in range(len(c)):
            a = points[(idx == i) & (labels == "A")]
            b = points[(idx == i) & (labels == "B")]
            if len(a) == 0 and len(b) == 0:
                continue
            mu_a = a.mean(axis=0) if len(a) else b.mean(axis=0)
            mu_b = b.mean(axis=0) if len(b) else mu_a
            keep.append(
                (
                    i,
                    len(a) / n_a if n_a else 0.0,
                    len(b) / n_b if n_b else 0.0,
                    float(np.sqrt(((mu_a - mu_b) ** 2).sum())),
                    mu_a,
                    mu_b,
                    ((a - mu_a) ** 2).sum(),
                    ((b - mu_b) ** 2).sum(),
                )
            )
        fixed_a = sum(k[6] for k in keep) / n_a if n_a else 0.0
        fixed_b = sum(k[7] for k in keep) / n_b if n_b else 0.0
        g, step = 0.5, 0.5
        for _t in range(10):
            step /= 2
            xs = [(1 - g) * be * el / (g * al + (1 - g) * be) for _, al, be, el, *_ in keep]
            f_a = fixed_a + sum(k[1] * x * x for k, x in zip(keep, xs))
            f_b = fixed_b + sum(k[2] * (k[3] - x) ** 2 for k, x in zip(keep, xs))
            if f_a == f_b:
                break
            g = g + step if f_a > f_b else g - step
        for k, x in zip(keep, xs):
            i, _, _, el, mu_a, mu_b, _, _ = k
            c[i] = ((el - x) * mu_a + x * mu_b) / el if el != 0 else mu_a
    return c


def _data(spark, seed=3):
    rng = np.random.default_rng(seed)
    a = rng.normal(0.0, 1.0, size=(120, 3))
    b = rng.normal(2.0, 0.7, size=(40, 3))
    pts = np.vstack([a, b])
    labels = np.array(["A"] * len(a) + ["B"] * len(b))
    rows = [(1, p.tolist(), g) for p, g in zip(pts, labels)] + [(1, [9.0, 9.0, 9.0], "C")]
    df = spark.createDataFrame(rows, "set_id bigint, features array<double>, grp string").repartition(3)
    start = np.array([[0.0, 0.0, 0.0], [1.0, 1.0, 1.0], [3.0, 2.0, 2.0], [50.0, 50.0, 50.0]])
    return df, pts, labels, start


def test_fair_fit_matches_reference(spark):
    df, pts, labels, start = _data(spark)
    book = book_from_rows([(1, 1, i, c.tolist()) for i, c in enumerate(start)])
    out = fit_lloyd(df, book, FAIR, 6)
    got = out.book.by_set[1][0].centers
    # The stray label 'C' takes part in assignment only, never in the fair update.
    keep = labels != "C"
    allp = np.vstack([pts[keep], [[9.0, 9.0, 9.0]]])
    alll = np.concatenate([labels[keep], ["C"]])
    assert got == pytest.approx(numpy_fit(allp, alll, start, 6, FAIR), abs=1e-9)


def test_standard_fit_matches_reference(spark):
    df, pts, labels, start = _data(spark)
    book = book_from_rows([(1, 1, i, c.tolist()) for i, c in enumerate(start)])
    out = fit_lloyd(df, book, STANDARD, 10)
    allp = np.vstack([pts, [[9.0, 9.0, 9.0]]])
    ref = numpy_fit(allp, np.concatenate([labels, ["C"]]), start, 10, STANDARD)
    assert out.book.by_set[1][0].centers == pytest.approx(ref, abs=1e-9)


def test_zero_rounds_return_the_start(spark):
    df, _, _, start = _data(spark)
    book = book_from_rows([(1, 1, i, c.tolist()) for i, c in enumerate(start)])
    assert fit_lloyd(df, book, FAIR, 0).book.by_set[1][0].centers.tolist() == start.tolist()


def test_result_ignores_partitioning(spark):
    df, _, _, start = _data(spark)
    book = book_from_rows([(1, 1, i, c.tolist()) for i, c in enumerate(start)])
    one = fit_lloyd(df.repartition(1), book, FAIR, 4).book.by_set[1][0].centers
    many = fit_lloyd(df.repartition(7), book, FAIR, 4).book.by_set[1][0].centers
    assert one == pytest.approx(many, abs=1e-12)


def test_stopped_run_resumes_with_same_result(spark, monkeypatch):
    df, _, _, start = _data(spark, seed=11)
    book = book_from_rows([(1, 1, i, c.tolist()) for i, c in enumerate(start)])
    expected = fit_lloyd(df, book, FAIR, 5).book.by_set[1][0].centers

    real_save = fit_module._save_round
    calls = []

    def failing_save(spark_, base, t, *args):
        real_save(spark_, base, t, *args)
        calls.append(t)
        if t == 2:
            raise RuntimeError("stopped after round 2")

    source = f"resume-test-{uuid.uuid4()}"
    monkeypatch.setattr(fit_module, "_save_round", failing_save)
    with pytest.raises(RuntimeError):
        fit_lloyd(df, book, FAIR, 5, source=source)
    monkeypatch.setattr(fit_module, "_save_round", real_save)
    resumed = fit_lloyd(df, book, FAIR, 5, source=source)
    assert calls == [0, 1, 2]
    assert resumed.rounds == {1: 5}
    assert resumed.book.by_set[1][0].centers == pytest.approx(expected, abs=1e-12)


def test_trace_records_every_round(spark):
    df, _, _, start = _data(spark)
    book = book_from_rows([(1, 1, i, c.tolist()) for i, c in enumerate(start)])
    out = fit_lloyd(df, book, FAIR, 3, record=True)
    its = [r[1] for r in out.trace]
    assert its == [0, 1, 2, 3]
    assert out.trace[0][3] is None and all(r[3] is not None for r in out.trace[1:])
    assert all(r[2] is not None for r in out.trace)


def test_stored_centre_sets_match_reference(spark, data_dir):
    import os

    from equimeans.plans import fit_jobs
    from equimeans.plans.deployment import Deployment

    base = os.path.join(data_dir, "sf0.001")
    dep = Deployment(spark, base)
    rows = dep.valid.select("set_id", "features", "grp").collect()
    by_set = {}
    for r in rows:
        by_set.setdefault(r.set_id, []).append((r.features, r.grp))
    fair = {}
    for r in fit_jobs.fair_kmeans_from_centres(spark, base).collect():
        fair.setdefault(r.center_set_id, {})[r.cluster] = r.center
    standard = {}
    for r in fit_jobs.standard_kmeans_from_centres(spark, base).collect():
        standard.setdefault(r.center_set_id, {})[r.cluster] = r.center
    checked = 0
    for set_id, models in dep.book.by_set.items():
        if set_id not in by_set:
            continue
        pts = np.array([f for f, _ in by_set[set_id]])
        labels = np.array([g for _, g in by_set[set_id]])
        for m in models:
            ref_fair = numpy_fit(pts, labels, m.centers, 10, FAIR)
            ref_std = numpy_fit(pts, labels, m.centers, 10, STANDARD)
            got_fair = np.array([fair[m.model_id][c] for c in sorted(fair[m.model_id])])
            got_std = np.array([standard[m.model_id][c] for c in sorted(standard[m.model_id])])
            scale = max(1.0, float(np.abs(pts).max()))
            assert got_fair == pytest.approx(ref_fair, abs=1e-7 * scale)
            assert got_std == pytest.approx(ref_std, abs=1e-7 * scale)
            checked += 1
    assert checked > 20


def test_trace_ends_at_the_fitted_objective(spark, data_dir):
    import os

    from equimeans.plans import fit_jobs

    base = os.path.join(data_dir, "sf0.001")
    last = {}
    for r in fit_jobs.fair_kmeans_trace(spark, base).collect():
        if r.iteration == fit_jobs.FIT_ROUNDS:
            last[r.center_set_id] = r.phi_ab
    report = {r.center_set_id: r.phi_ab_fair for r in fit_jobs.compare_clusterings(spark, base).collect()}
    for cs, phi in last.items():
        if phi is None:
            assert report[cs] is None
        else:
            assert report[cs] == pytest.approx(phi, rel=1e-9)


def test_thousands_of_labels_fit_like_one(spark):
    # Labels made up for the test: every third point has its own.
    label = "CASE id % 3 WHEN 0 THEN 'A' WHEN 1 THEN 'B' ELSE {} END"
    rows = spark.range(6000).selectExpr("0L AS set_id", "array(CAST(id % 97 AS DOUBLE)) AS features", "id")
    start = book_from_rows([(0, 0, 0, [10.0]), (0, 0, 1, [80.0])])
    fits = [
        fit_lloyd(rows.selectExpr("set_id", "features", f"{label.format(other)} AS grp"), start, "fair", 3)
        for other in ("concat('x', id)", "'x'")
    ]
    assert [f.book.by_set[0][0].centers.tolist() for f in fits][0] == fits[1].book.by_set[0][0].centers.tolist()


def _nearest_share(dist, percent):
    """The smallest distance within which at least ``percent`` % of ``dist`` lie."""
    return np.sort(dist)[(len(dist) * percent + 99) // 100 - 1]


def test_cut_offs_are_exact(spark):
    rng = np.random.default_rng(12)
    groups = {
        (1, "A"): np.concatenate([rng.exponential(1.0, 30_000), [1e300] * 5]),
        (1, "B"): np.round(rng.exponential(1.0, 20_000), 1),
        (2, "A"): rng.random(100),
        (2, "B"): rng.random(99),
        (3, "A"): np.zeros(1),
        (3, "B"): np.full(15_000, 7.0),
    }
    rows = [(model, grp, float(d)) for (model, grp), dist in groups.items() for d in dist]
    table = spark.createDataFrame(rows, "model_id long, grp string, sq_dist double").repartition(5).persist()
    for percent in (99, 50, 1):
        got = {(r.model_id, r.grp): r.cut_off for r in cut_offs(table, percent).collect()}
        assert got == {key: _nearest_share(dist, percent) for key, dist in groups.items()}
    table.unpersist()


def test_far_points_do_not_move_the_robust_fit(spark):
    rng = np.random.default_rng(13)
    labels = np.array(["A"] * 500 + ["B"] * 90 + ["C"] * 20)
    points = rng.normal(size=(610, 2)) + rng.integers(0, 3, 610)[:, None] * 6
    start = np.array([[0.0, 0.0], [5.0, 5.0], [13.0, 13.0]])

    def fitted(points):
        rows = [(1, [float(v) for v in p], str(g)) for p, g in zip(points, labels)]
        table = spark.createDataFrame(rows, "set_id long, features array<double>, grp string").repartition(3)
        book = book_from_rows([(4, 1, i, c.tolist()) for i, c in enumerate(start)])
        return fit_lloyd(table, book, FAIR, 4, keep_percent=99).book.by_set[1][0].centers

    expected = start
    points[:5] = [1000.0, -1000.0]
    for _ in range(4):
        dist = ((points[:, None, :] - expected[None]) ** 2).sum(axis=2).min(axis=1)
        kept = np.zeros(len(points), dtype=bool)
        for grp in "AB":
            own = labels == grp
            kept |= own & (dist <= _nearest_share(dist[own], 99))
        assert kept.sum() == 495 + 90
        expected = numpy_fit(points[kept], labels[kept], expected, 1, FAIR)
    got = fitted(points)
    np.testing.assert_allclose(got, expected, rtol=1e-9)
    points[:5] = [-1e9, 1e9]
    np.testing.assert_allclose(fitted(points), got, rtol=1e-12)


def _labelled_points(spark):
    rng = np.random.default_rng(8)
    rows = [(s, rng.normal(size=s + 1).tolist(), "AABC"[i % 4]) for s in (1, 2) for i in range(3000)]
    return spark.createDataFrame(rows, "set_id bigint, features array<double>, grp string")


def _two_models():
    return book_from_rows([(s, s, c, [float(c)] * (s + 1)) for s in (1, 2) for c in range(3)])


def test_the_farthest_points_are_found_in_packed_points(spark):
    points, book = _labelled_points(spark), _two_models()
    found = group_reach(packed(points), book, 99)
    near = assign_nearest(points, book, ["grp"]).collect()
    for s in (1, 2):
        for grp in "AB":
            distances = sorted(r.sq_dist for r in near if r.model_id == s and r.grp == grp)
            cut_off = distances[-(-99 * len(distances) // 100) - 1]
            assert found[s][grp] == cut_off * (1 + REACH_MARGIN)


def test_packed_points_have_the_same_statistics(spark):
    points, book = _labelled_points(spark), _two_models()
    plain, blocks = (
        {(r.model_id, r.cluster, r.grp, r.j): (r.a, r.b) for r in long_stats(p, book).collect()} for p in (points, packed(points))
    )
    assert plain.keys() == blocks.keys() and {k[2] for k in plain} == {"A", "B", "C"}
    assert all(blocks[k] == pytest.approx(v, rel=1e-9, abs=1e-9) for k, v in plain.items())


def test_points_are_packed_once_for_all_rounds(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(fit_module, "packed", lambda points: calls.append(1) or packed(points))
    out = fit_lloyd(_labelled_points(spark), _two_models(), FAIR, 4)
    assert calls == [1] and set(out.rounds.values()) == {4}


def test_blocks_can_be_selected_by_a_column(spark):
    points, book = _labelled_points(spark).withColumn("month", F.expr("pmod(hash(features), 3)")), _two_models()
    blocks = packed(points, ["month"])
    early, early_blocks = (
        {(r.model_id, r.cluster, r.grp, r.j): (r.a, r.b) for r in long_stats(p.where("month < 2"), book).collect()}
        for p in (points, blocks)
    )
    assert early.keys() == early_blocks.keys()
    assert all(early_blocks[k] == pytest.approx(v, rel=1e-9, abs=1e-9) for k, v in early.items())


def test_a_settled_model_leaves_the_passes(spark, monkeypatch):
    passes = []

    def counted(points, book, *rest, **named):
        passes.append(set(models_now(book)))
        return long_stats(points, book, *rest, **named)

    monkeypatch.setattr(fit_module, "long_stats", counted)
    out = fit_lloyd(_labelled_points(spark), _two_models(), FAIR, 200, record=True, least_gain=0.01)
    for model_id in (1, 2):
        phis = [r[2] for r in out.trace if r[0] == model_id]
        assert sum(model_id in active for active in passes) == len(phis) < 200
        assert phis[-1] >= 0.99 * phis[-2] and all(b < 0.99 * a for a, b in pairwise(phis[:-1]))
