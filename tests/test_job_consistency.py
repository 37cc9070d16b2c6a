"""Jobs that compute the same figure by different routes must agree."""

import os

import pytest

from equimeans.operators.assign import is_packed
from equimeans.plans import centre_jobs, fit_jobs, line_jobs, point_jobs
from equimeans.plans.deployment import Deployment
from equimeans.plans.fit import fit_lloyd


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_comparison_scores_the_fitted_centres(spark, base):
    report = {r.center_set_id: r for r in fit_jobs.compare_clusterings(spark, base).collect()}
    fair = fit_jobs.fair_kmeans_from_centres(spark, base).collect()
    standard = fit_jobs.standard_kmeans_from_centres(spark, base).collect()
    fair_assign = fit_jobs.assign_fair_model(spark, base).collect()
    counts = {r.set_id: r for r in point_jobs.group_counts(spark, base).collect()}
    costs = {}
    for r in fair_assign:
        n, q = costs.get((r.center_set_id, r.grp), (0, 0.0))
        costs[(r.center_set_id, r.grp)] = (n + 1, q + r.sq_dist)
    for cs, row in report.items():
        if row.set_id in counts:
            c = counts[row.set_id]
            assert (row.n, row.n_a, row.n_b) == (c.n, c.n_a, c.n_b)
        group = [q / n for (m, _g), (n, q) in costs.items() if m == cs]
        if group:
            assert row.phi_fair == pytest.approx(max(group), rel=1e-9)
    assert {r.center_set_id for r in fair} == set(report)
    assert {r.center_set_id for r in standard} == set(report)


def test_text_route_counts_match_line_counts(spark, base):
    report = fit_jobs.compare_clusterings(spark, base)
    text = {r.center_set_id: r for r in line_jobs.compare_clusterings_text(spark, base).collect()}
    lines = {r.set_id: r for r in line_jobs.line_group_counts(spark, base).collect()}
    assert text
    for cs, r in text.items():
        c = lines[r.set_id]
        assert (r.n, r.n_a, r.n_b) == (c.n, c.n_a, c.n_b)
    assert set(text) <= {r.center_set_id for r in report.collect()}


def test_fast_objective_close_to_exact(spark, base):
    exact = {r.center_set_id: r for r in centre_jobs.fair_objective(spark, base).collect()}
    fast = {r.center_set_id: r for r in centre_jobs.fair_objective_fast(spark, base).collect()}
    assert exact.keys() == fast.keys()
    for k, r in exact.items():
        assert fast[k].phi == pytest.approx(r.phi, rel=1e-6)
        assert (fast[k].set_id, fast[k].k) == (r.set_id, r.k)


def test_scaling_times_cover_every_step_and_agree_on_the_result(spark, data_dir, monkeypatch):
    monkeypatch.setattr(fit_jobs, "SCALING_STEPS", (0.5, 1))
    read = []
    monkeypatch.setattr(fit_jobs, "fit_lloyd", lambda points, *rest: read.append(is_packed(points)) or fit_lloyd(points, *rest))
    rows = fit_jobs.benchmark_fit_scaling(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == 8 and read == [True] * 4
    for step in ("standard_objective", "fair_objective"):
        low, high = (r.worst_phi for r in rows if r.step == step)
        assert low == pytest.approx(high, rel=1e-9)
