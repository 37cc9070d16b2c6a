"""The pyspark.ml Estimator and Model."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from equimeans.operators.assign import book_from_rows
from equimeans.plans.estimator import FairKMeans, FairKMeansModel
from equimeans.plans.fit import FAIR, fit_lloyd


def _frame(spark):
    rng = np.random.default_rng(12)
    rows = [(i, rng.normal(0, 1, 2).tolist(), "A") for i in range(60)]
    rows += [(100 + i, rng.normal(3, 1, 2).tolist(), "B") for i in range(20)]
    return spark.createDataFrame(rows, "id bigint, features array<double>, grp string")


def test_fit_from_given_centres_equals_fit_loop(spark):
    df = _frame(spark)
    start = [[0.0, 0.0], [3.0, 3.0], [10.0, 10.0]]
    model = FairKMeans(k=3, maxIter=5, initialCenters=start).fit(df)
    pts = df.selectExpr("CAST(0 AS BIGINT) AS set_id", "features", "grp")
    ref = fit_lloyd(pts, book_from_rows([(0, 0, i, c) for i, c in enumerate(start)]), FAIR, 5)
    assert np.array(model.clusterCenters()) == pytest.approx(ref.book.by_set[0][0].centers, abs=1e-12)


def test_transform_and_scores(spark):
    df = _frame(spark).withColumn("vec", array_to_vector("features"))
    model = FairKMeans(k=2, maxIter=4, featuresCol="vec", seed=3).fit(df)
    assert isinstance(model, FairKMeansModel) and len(model.clusterCenters()) == 2
    out = model.transform(df)
    assert set(out.columns) == {"id", "grp", "vec", "cluster", "sq_dist"}
    assert out.count() == 80
    costs = {r.grp: r.cost for r in model.groupCosts(df).collect()}
    phi, phi_ab = model.fairObjective(df)
    assert phi == pytest.approx(max(costs.values())) and phi_ab == phi
    by_cluster = out.groupBy("cluster").count().collect()
    assert sum(r["count"] for r in by_cluster) == 80


def test_standard_rule(spark):
    df = _frame(spark)
    model = FairKMeans(k=2, maxIter=20, rule="standard", initialCenters=[[0.0, 0.0], [3.0, 3.0]]).fit(df)
    centres = np.array(model.clusterCenters())
    out = model.transform(df).toPandas()
    for c in range(2):
        members = np.array(out[out.cluster == c].features.tolist())
        assert centres[c] == pytest.approx(members.mean(axis=0), abs=1e-9)


@pytest.mark.parametrize(
    ("features", "group", "message"),
    [
        (None, "A", "null features"),
        ([1.0, float("nan")], "A", "NaN"),
        ([1.0, None], "A", "null, NaN"),
        ([1.0, 2.0, 3.0], "A", "2 to 3 coordinates"),
        ([1.0, 2.0], "C", "a group other"),
        ([1.0, 2.0], None, "a group other"),
    ],
)
def test_unusable_rows_are_refused(spark, features, group, message):
    bad = spark.createDataFrame([(999, features, group)], "id bigint, features array<double>, grp string")
    with pytest.raises(ValueError, match=message):
        FairKMeans(k=2).fit(_frame(spark).union(bad))
