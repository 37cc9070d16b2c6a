"""Nearest-centre assignment: exactness, ties, the fast backend and point validity."""

import math

import numpy as np
import pytest

from equimeans.functions.kernels import nearest
from equimeans.operators.assign import assign_nearest, book_from_rows, cluster_stats
from equimeans.operators.stats import fair_objective, group_costs
from equimeans.sources.points import validate_points, valid_points


def brute_force(points, centres):
    best = []
    for p in points:
        d = [sum((x - c) ** 2 for x, c in zip(p, cen)) for cen in centres]
        i = min(range(len(d)), key=lambda k: (d[k], k))
        best.append((i, d[i]))
    return best


def test_exact_kernel_matches_brute_force():
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(500, 5))
    cen = rng.normal(size=(12, 5))
    idx, dist = nearest(pts, cen, exact=True)
    for (i, d), j, e in zip(brute_force(pts, cen), idx, dist):
        assert i == j and d == pytest.approx(e, rel=1e-12)


def test_identical_centres_go_to_lowest_cluster():
    cen = np.array([[1.0, 1.0], [0.0, 0.0], [0.0, 0.0]])
    idx, _ = nearest(np.array([[0.1, 0.0], [0.0, 0.1]]), cen, exact=True)
    assert idx.tolist() == [1, 1]


def test_tie_between_distinct_centres_goes_low():
    idx, dist = nearest(np.array([[1.0]]), np.array([[0.0], [2.0]]), exact=True)
    assert idx.tolist() == [0] and dist.tolist() == [1.0]


def test_fast_kernel_stays_within_rounding_far_from_origin():
    rng = np.random.default_rng(2)
    pts = 1e4 + rng.normal(size=(2000, 7))
    cen = 1e4 + rng.normal(size=(100, 7))
    fi, fd = nearest(pts, cen, exact=False)
    ei, ed = nearest(pts, cen, exact=True)
    for p, i, d, j, e in zip(pts, fi, fd, ei, ed):
        bound = 1e-9 * max(1.0, float(p @ p), float(cen[i] @ cen[i]))
        exact_d = float(((p - cen[i]) ** 2).sum())
        assert exact_d <= e + bound
        assert d == pytest.approx(exact_d, rel=1e-6, abs=1e-9)


def test_spark_assignment_keeps_repeats_and_every_model(spark):
    rows = [(1, 10, [0.0, 0.0], "A"), (1, 10, [0.0, 0.0], "A"), (1, 11, [4.0, 4.0], "B"), (2, 12, [9.0], "A")]
    points = spark.createDataFrame(rows, "set_id bigint, point_id bigint, features array<double>, grp string")
    book = book_from_rows(
        [(100, 1, 0, [0.0, 1.0]), (100, 1, 1, [4.0, 4.0]), (101, 1, 0, [3.0, 3.0]), (200, 2, 0, [8.0])]
    )
    got = sorted(tuple(r) for r in assign_nearest(points, book, ["point_id"]).collect())
    assert got == sorted(
        [
            (10, 100, 0, 1.0),
            (10, 100, 0, 1.0),
            (11, 100, 1, 0.0),
            (10, 101, 0, 18.0),
            (10, 101, 0, 18.0),
            (11, 101, 0, 2.0),
            (12, 200, 0, 1.0),
        ]
    )


def test_costs_count_every_label_and_objective_scales(spark):
    rows = [(1, [0.0], "A"), (1, [2.0], "A"), (1, [10.0], "B"), (1, [13.0], "b"), (1, [1.0], " A")]
    points = spark.createDataFrame(rows, "set_id bigint, features array<double>, grp string")
    book = book_from_rows([(1, 1, 0, [1.0]), (1, 1, 1, [11.0])])
    costs = {r.grp: (r.n, r.cost) for r in group_costs(cluster_stats(points, book)).collect()}
    assert costs == {"A": (2, 1.0), "B": (1, 1.0), "b": (1, 4.0), " A": (1, 0.0)}
    obj = fair_objective(cluster_stats(points, book)).first()
    assert (obj.phi, obj.phi_ab) == (4.0, 1.0)
    # Shifting points and centres keeps phi; scaling by s multiplies it by s^2.
    moved = spark.createDataFrame([(1, [3 * (x[0] + 5)], g) for _, x, g in rows], "set_id bigint, features array<double>, grp string")
    book2 = book_from_rows([(1, 1, 0, [18.0]), (1, 1, 1, [48.0])])
    assert fair_objective(cluster_stats(moved, book2)).first().phi == pytest.approx(36.0)


def test_point_validation_reasons(spark):
    # Made-up rows covering each rejection reason in order.
    sets = spark.createDataFrame([(1, 2)], "set_id bigint, dim int")
    rows = [
        (1, 1, [1.0, 2.0], "A"),
        (2, 9, [1.0, 2.0], "A"),
        (3, 1, None, "A"),
        (4, 1, [1.0], "A"),
        (5, 1, [1.0, None], "A"),
        (6, 1, [float("nan"), 1.0], "A"),
        (7, 1, [float("inf"), 1.0], "A"),
        (8, 1, [-0.0, 1.0], None),
        (9, 1, [-0.0, 1e6], "\uff21"),
        (10, None, [1.0, 2.0], "A"),
    ]
    points = spark.createDataFrame(rows, "point_id bigint, set_id bigint, features array<double>, grp string")
    reasons = {r.point_id: r.reason for r in validate_points(points, sets).collect()}
    assert reasons == {
        1: "valid",
        2: "unknown_set",
        3: "null_features",
        4: "wrong_dimension",
        5: "null_element",
        6: "non_finite",
        7: "non_finite",
        8: "null_group",
        9: "valid",
        10: "unknown_set",
    }
    assert sorted(r.point_id for r in valid_points(points, sets).collect()) == [1, 9]


def test_exact_distances_match_python_sum():
    p = np.array([[0.1, 0.2, 0.3]])
    c = np.array([[0.3, 0.2, 0.1]])
    _, d = nearest(p, c)
    assert d[0] == ((0.1 - 0.3) ** 2 + (0.2 - 0.2) ** 2) + (0.3 - 0.1) ** 2
    assert math.isclose(d[0], 0.08)
