"""``pyspark.ml`` Estimator and Model for fair k-means on one DataFrame.

``FairKMeans`` fits centres on a DataFrame with a features column (an array
of doubles or an MLlib vector) and a group column. ``rule="fair"`` runs
Fair-Lloyd for exactly ``maxIter`` rounds; ``rule="standard"`` runs Lloyd for
at most ``maxIter`` rounds with tolerance ``tol``. Without ``initialCenters``
the start is k-means|| seeding with ``seed``. The model's ``transform`` adds
the nearest cluster and the squared distance to it; ``groupCosts`` and
``fairObjective`` score any DataFrame.

The work is the same as in the table jobs: one pass per round over the
persisted input, and only centres reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasPredictionCol, HasSeed, HasTol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equimeans.functions.kernels import Model as CentreModel
from equimeans.functions.kernels import ModelBook
from equimeans.operators.assign import assign_nearest, cluster_stats
from equimeans.operators.stats import fair_objective, group_costs
from equimeans.plans.fit import FAIR, STANDARD, fit_lloyd
from equimeans.plans.seeding import seed_models

_SET = 0
_MODEL = 0


class _FairKMeansParams(HasFeaturesCol, HasPredictionCol, HasMaxIter, HasSeed, HasTol):
    k = Param(Params._dummy(), "k", "number of centres", typeConverter=TypeConverters.toInt)
    groupCol = Param(Params._dummy(), "groupCol", "column with the group label", typeConverter=TypeConverters.toString)
    distanceCol = Param(Params._dummy(), "distanceCol", "column for the squared distance", typeConverter=TypeConverters.toString)
    rule = Param(Params._dummy(), "rule", "'fair' or 'standard'", typeConverter=TypeConverters.toString)
    initialCenters = Param(Params._dummy(), "initialCenters", "starting centres, one list per cluster", typeConverter=TypeConverters.toListListFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(
            k=2,
            maxIter=10,
            tol=1e-4,
            seed=20240611,
            featuresCol="features",
            groupCol="grp",
            predictionCol="cluster",
            distanceCol="sq_dist",
            rule=FAIR,
        )


def _as_points(df: DataFrame, features_col: str, group_col: str) -> DataFrame:
    feats = F.col(features_col)
    if isinstance(df.schema[features_col].dataType, VectorUDT):
        feats = vector_to_array(feats)
    return df.select(
        F.lit(_SET).cast("bigint").alias("set_id"),
        feats.cast("array<double>").alias("features"),
        F.col(group_col).cast("string").alias("grp"),
    )


def _check_points(points: DataFrame, groups: bool) -> None:
    """Refuse rows that would silently give wrong centres."""
    bad = {
        "null features": F.col("features").isNull(),
        "null, NaN or infinite coordinates": F.exists(
            "features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        ),
    }
    if groups:
        bad["a group other than 'A' and 'B'"] = ~F.coalesce(F.col("grp").isin("A", "B"), F.lit(False))
    sizes = [F.min(F.size("features")).alias("shortest"), F.max(F.size("features")).alias("longest")]
    found = points.agg(*(F.count_if(rule).alias(what) for what, rule in bad.items()), *sizes).first()
    for what in bad:
        if found[what]:
            raise ValueError(f"{found[what]} rows have {what}")
    if found.shortest != found.longest:
        raise ValueError(f"rows have {found.shortest} to {found.longest} coordinates; all need the same number")


def _book(centres: np.ndarray) -> ModelBook:
    book = ModelBook()
    book.add(_SET, CentreModel(_MODEL, np.arange(len(centres), dtype=np.int32), centres))
    return book


class FairKMeans(Estimator, _FairKMeansParams):
    """Fits fair (or standard) k-means centres; see the module docstring."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "FairKMeansModel":
        rule = self.getOrDefault(self.rule)
        if rule not in (FAIR, STANDARD):
            raise ValueError("rule must be 'fair' or 'standard'")
        points = _as_points(dataset, self.getFeaturesCol(), self.getOrDefault(self.groupCol))
        points = points.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _check_points(points, rule == FAIR)
            if self.isSet(self.initialCenters):
                start = _book(np.array(self.getOrDefault(self.initialCenters), dtype=np.float64))
            else:
                start = seed_models(points, [(_MODEL, _SET, self.getOrDefault(self.k), self.getSeed())])
            if not start.by_set:
                raise ValueError("no points to fit")
            out = fit_lloyd(points, start, rule, self.getMaxIter(), self.getTol())
        finally:
            points.unpersist()
        model = FairKMeansModel(out.book.by_set[_SET][0].centers)
        return self._copyValues(model)


class FairKMeansModel(Model, _FairKMeansParams):
    """Fitted centres; ``transform`` labels rows with their nearest centre."""

    def __init__(self, centres: np.ndarray | None = None):
        super().__init__()
        self._centres = np.zeros((0, 0)) if centres is None else np.asarray(centres, dtype=np.float64)

    def clusterCenters(self) -> list[np.ndarray]:
        return [c.copy() for c in self._centres]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Adds the prediction and distance columns. The features come back as
        an array of doubles; other columns named ``set_id``, ``features`` or
        holding vectors are not carried through."""
        fcol = self.getFeaturesCol()
        ftype = dataset.schema[fcol].dataType
        feats = vector_to_array(F.col(fcol)) if isinstance(ftype, VectorUDT) else F.col(fcol).cast("array<double>")
        keep = [
            c
            for c in dataset.columns
            if c not in ("set_id", "features", fcol) and not isinstance(dataset.schema[c].dataType, VectorUDT)
        ]
        source = dataset.select(*keep, F.lit(_SET).cast("bigint").alias("set_id"), feats.alias("features"))
        out = assign_nearest(source, _book(self._centres), keep + ["features"])
        return (
            out.drop("model_id")
            .withColumnRenamed("features", fcol)
            .withColumnRenamed("cluster", self.getPredictionCol())
            .withColumnRenamed("sq_dist", self.getOrDefault(self.distanceCol))
        )

    def groupCosts(self, dataset: DataFrame) -> DataFrame:
        """Mean squared distance to the nearest centre per group: ``grp, n, cost``."""
        points = _as_points(dataset, self.getFeaturesCol(), self.getOrDefault(self.groupCol))
        return group_costs(cluster_stats(points, _book(self._centres))).select("grp", "n", "cost")

    def fairObjective(self, dataset: DataFrame) -> tuple[float | None, float | None]:
        """``(phi, phi_ab)``: the largest group cost over all groups, and over 'A' and 'B'."""
        points = _as_points(dataset, self.getFeaturesCol(), self.getOrDefault(self.groupCol))
        row = fair_objective(cluster_stats(points, _book(self._centres))).first()
        return (row.phi, row.phi_ab) if row else (None, None)
