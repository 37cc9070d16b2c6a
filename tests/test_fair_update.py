"""Hand-worked fair updates, worked from the update formulas on paper."""

import math

import numpy as np
import pytest
from equimeans.operators.assign import book_from_rows, centres_frame, cluster_stats
from equimeans.operators.update import fair_center_update, lloyd_center_update

# (A points, B points, starting centres, gamma, new centres, phi)
CASES = {
    "immediate_balance": ([0, 0, 0], [4], [0], 0.5, [2], 4.0),
    "fifth_evaluation": ([-1, 1], [4], [0], 0.53125, [1.875], 4.515625),
    "nine_moves_not_ten": ([-10, 10], [1], [0], 1 - 2**-10, [2**-10], 100 + 2**-20),
    "one_group_clusters": ([(0, 0), (2, 0)], [(10, 0), (10, 4)], [(0, 0), (10, 0)], 2**-10, [(1, 0), (10, 2)], 4.0),
    "unequal_weights": ([0, 0, 0, 100], [4, 104, 104, 104], [0, 100], 0.5, [1, 103], 3.0),
    "b_absent": ([0, 2], [], [0], 1 - 2**-10, [1], 1.0),
    "empty_cluster": ([0, 0, 0], [4], [0, 1000], 0.5, [2, 1000], 4.0),
}


def _vec(v):
    return [float(x) for x in v] if isinstance(v, tuple) else [float(v)]


def _flat(rows):
    return [float(x) for r in rows for x in r]


def _frames(spark, a, b, centres):
    rows = [(1, _vec(p), "A") for p in a] + [(1, _vec(p), "B") for p in b]
    points = spark.createDataFrame(rows, "set_id bigint, features array<double>, grp string")
    book = book_from_rows([(7, 1, i, _vec(c)) for i, c in enumerate(centres)])
    return points, book


@pytest.mark.parametrize("name", sorted(CASES))
def test_spark_fair_update_matches_hand_values(spark, name):
    a, b, start, gamma, expected, _phi = CASES[name]
    points, book = _frames(spark, a, b, start)
    new, search = fair_center_update(cluster_stats(points, book), centres_frame(spark, book))
    got = sorted((r.cluster, r.center) for r in new.collect())
    assert _flat(c for _, c in got) == pytest.approx(_flat(_vec(e) for e in expected), abs=1e-9)
    found = search.collect()
    assert found and found[0].gamma == pytest.approx(gamma, abs=1e-12)


def test_nine_moves_separate_from_ten():
    # With ten moves the weight would be 1 - 2**-11; the search keeps the ninth.
    a, b, start, gamma, expected, _ = CASES["nine_moves_not_ten"]
    assert abs(gamma - (1 - 2**-11)) > 1e-9


def test_one_group_data_equals_lloyd(spark):
    rows = [(1, [float(x), float(y)], "A") for x, y in [(0, 0), (1, 0), (5, 5), (6, 5), (0, 1)]]
    points = spark.createDataFrame(rows, "set_id bigint, features array<double>, grp string")
    book = book_from_rows([(3, 1, 0, [0.0, 0.0]), (3, 1, 1, [5.0, 5.0])])
    frame = centres_frame(spark, book)
    fair, _ = fair_center_update(cluster_stats(points, book), frame)
    lloyd = lloyd_center_update(cluster_stats(points, book), frame)
    f = sorted((r.cluster, r.center) for r in fair.collect())
    g = sorted((r.cluster, r.center) for r in lloyd.collect())
    assert _flat(c for _, c in f) == pytest.approx(_flat(c for _, c in g), abs=1e-12)


def test_weights_sum_to_one_and_centres_between_means(spark):
    rng = np.random.default_rng(7)
    a = [tuple(v) for v in rng.normal(0, 1, size=(40, 3))]
    b = [tuple(v) for v in rng.normal(1.5, 1, size=(15, 3))]
    points, book = _frames(spark, a, b, [tuple(v) for v in rng.normal(0.5, 1, size=(3, 3))])
    stats = cluster_stats(points, book)
    from equimeans.operators.stats import cluster_weights

    w = cluster_weights(stats).collect()
    assert sum(r.alpha for r in w) == pytest.approx(1.0)
    assert sum(r.beta for r in w) == pytest.approx(1.0)
    new, _ = fair_center_update(stats, centres_frame(spark, book))
    by_cluster = {r.cluster: np.array(r.center) for r in new.collect()}
    for r in w:
        mu_a, mu_b, c = np.array(r.mu_a), np.array(r.mu_b), by_cluster[r.cluster]
        # The new centre lies on the segment between the two group means.
        assert math.dist(mu_a, c) + math.dist(c, mu_b) == pytest.approx(math.dist(mu_a, mu_b), abs=1e-9)
