"""Jobs around fitted centres agree with the fits that they build on."""

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from equimeans.operators.assign import packed
from equimeans.plans import centre_jobs, fit, fit_jobs, line_jobs, model_jobs, point_jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def compared(spark, base):
    return {r.center_set_id: r for r in fit_jobs.compare_clusterings(spark, base).collect()}


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_settled_round():
    assert model_jobs.settled_round([4.0, 2.0, 1.0, 1.0]) == 2
    assert model_jobs.settled_round([4.0, 5.0]) == 0
    assert model_jobs.settled_round([0.0, 0.0]) == 0
    assert model_jobs.settled_round([4.0, 2.0]) is None


def test_convergence_follows_the_trace(spark, base):
    trace = {}
    for r in fit_jobs.fair_kmeans_trace(spark, base).collect():
        trace.setdefault(r.center_set_id, {})[r.iteration] = r.phi_ab
    rows = model_jobs.fair_kmeans_convergence(spark, base).collect()
    assert {r.center_set_id for r in rows} == {m for m, phis in trace.items() if phis[0] is not None}
    for r in rows:
        phis = trace[r.center_set_id]
        assert _close(r.phi_start, phis[0]) and r.phi_converged <= r.phi_start
        for t in range(min(r.converged_round, fit_jobs.FIT_ROUNDS)):
            assert phis[t + 1] < phis[t]
        if r.converged_round < fit_jobs.FIT_ROUNDS:
            assert phis[r.converged_round + 1] >= (1 - model_jobs.LEAST_GAIN) * phis[r.converged_round] - 1e-12


def test_sweep_ends_with_the_whole_centre_set(spark, base, compared):
    counts = {}
    for r in model_jobs.sweep_cluster_counts(spark, base).collect():
        counts.setdefault(r.center_set_id, {})[r.k] = (r.phi_standard, r.phi_fair)
    assert counts.keys() == {m for m, r in compared.items() if r.phi_ab_fair is not None}
    for centre_set, found in counts.items():
        *smaller, whole = sorted(found)
        assert smaller == [2**i for i in range(len(smaller))] and 2 ** len(smaller) >= whole
        assert _close(found[whole][0], compared[centre_set].phi_ab_standard)
        assert _close(found[whole][1], compared[centre_set].phi_ab_fair)


def test_switches_add_up_to_both_models(spark, base):
    report = model_jobs.clustering_switch_report(spark, base).persist()
    for job, cluster, cost in (
        (fit_jobs.assign_standard_model, "standard_cluster", "cost_standard"),
        (fit_jobs.assign_fair_model, "fair_cluster", "cost_fair"),
    ):
        key = ["center_set_id", "grp", "cluster"]
        total = F.sum(F.col(cost) * F.col("n")) / F.sum("n")
        found = report.withColumn("cluster", F.col(cluster)).groupBy(*key).agg(F.sum("n").alias("n"), total.alias("cost"))
        model = job(spark, base).groupBy(*key).agg(F.count("*").alias("n"), F.avg("sq_dist").alias("cost"))
        found, model = ({tuple(r[:3]): r[3:] for r in df.collect()} for df in (found, model))
        assert found.keys() == model.keys()
        assert all(n == model[k][0] and _close(cost, model[k][1]) for k, (n, cost) in found.items())
    report.unpersist()


def test_delivered_files_are_scored_once(spark, base):
    first = model_jobs.score_delivered_files(spark, base).collect()
    again = model_jobs.score_delivered_files(spark, base).collect()
    assert sorted(r[:4] for r in first) == sorted(r[:4] for r in again)
    points = line_jobs.ingest_point_lines(spark, base).groupBy("file_name", "grp").count().collect()
    assert {(r.file_name, r.grp, r.n) for r in first} == {tuple(r) for r in points}


def test_one_bad_row_refuses_a_point_set(spark, tmp_path):
    good = ([0.0, 1.0], "A")
    bad = {
        "null_features": [(None, "A")],
        "wrong_dimension": [([1.0], "A")],
        "null_element": [([1.0, None], "A")],
        "non_finite": [([1.0, float("nan")], "A"), ([float("-inf"), 1.0], "x")],
        "null_group": [([1.0, 1.0], None)],
        "stray_group": [([1.0, 1.0], "a")],
        "ok": [([2.0, 3.0], "B")],
    }
    sets = dict(enumerate(bad))
    rows = [(s, *point) for s, name in sets.items() for point in [good, good, *bad[name]]]
    known = [(s, 2) for s in sets] + [(90, 2)]
    centres = [(s + 100, s, c, [float(c), 0.0]) for s in [*sets, 90, 91] for c in (0, 1)]
    stamp = F.lit(datetime.datetime(2026, 1, 1)).alias("loaded_at")
    for name, data, schema in (
        ("points", rows, "set_id bigint, features array<double>, grp string"),
        ("point_sets", known, "set_id bigint, dim int"),
        ("center_sets", centres, "center_set_id bigint, set_id bigint, cluster int, center array<double>"),
    ):
        spark.createDataFrame(data, schema).select("*", stamp).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.center_set_id - 100: r for r in model_jobs.fit_checked_point_sets(spark, str(tmp_path)).collect()}
    expected = sets | {90: "no_rows", 91: "unknown_set"}
    assert {s: r.status for s, r in found.items()} == expected
    for s, r in found.items():
        assert r.bad_rows == (None if s == 91 else 0 if s == 90 or expected[s] == "ok" else len(bad[expected[s]]))
        assert (r.phi_fair is None) == (r.status != "ok")


def test_monthly_refits_take_all_points_so_far(spark, base):
    rows = model_jobs.refresh_fair_model_monthly(spark, base).orderBy("center_set_id", "month").collect()
    n = {r.set_id: r.n for r in point_jobs.group_counts(spark, base).collect()}
    sets = {r.center_set_id: r.set_id for r in centre_jobs.Deployment(spark, base).center_sets.select("center_set_id", "set_id").distinct().collect()}
    last = {}
    for r in rows:
        assert r.month.day == 1
        assert r.n == r.n_new + (last[r.center_set_id].n if r.center_set_id in last else 0)
        last[r.center_set_id] = r
    assert {m: r.n for m, r in last.items()} == {m: n[sets[m]] for m in last}
    assert {sets[m] for m in last} == set(n) & set(sets.values())


def test_monthly_refits_do_not_pack_points_again(spark, tmp_path, monkeypatch):
    points = [(1, [float(i % 7), float(i % 5)], "AB"[i % 2], datetime.datetime(2026, 1 + i % 3, 15)) for i in range(60)]
    centres = [(5, 1, c, [float(c), 0.0]) for c in (0, 3)]
    for name, rows, schema in (
        ("points", points, "set_id bigint, features array<double>, grp string, loaded_at timestamp"),
        ("point_sets", [(1, 2)], "set_id bigint, dim int"),
        ("center_sets", centres, "center_set_id bigint, set_id bigint, cluster int, center array<double>"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    again = []
    monkeypatch.setattr(fit, "packed", lambda points: again.append(1) or packed(points))
    found = model_jobs.refresh_fair_model_monthly(spark, str(tmp_path)).orderBy("month").collect()
    assert [(r.n_new, r.n) for r in found] == [(20, 20), (20, 40), (20, 60)] and not again


def test_robust_fit_sets_few_points_aside(spark, base, compared):
    from equimeans.plans.deployment import Deployment

    centres = model_jobs.fair_kmeans_without_outliers(spark, base)
    assert {r.center_set_id for r in centres.collect()} == compared.keys()
    aside = spark.read.parquet(Deployment(spark, base).output_path("fair_outliers"))
    found = aside.groupBy("center_set_id", "grp").count().collect()
    assert found and {r.grp for r in found} <= {"A", "B"}
    for r in found:
        size = compared[r.center_set_id].n_a if r.grp == "A" else compared[r.center_set_id].n_b
        assert r["count"] <= size // 100
