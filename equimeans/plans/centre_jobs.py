"""Jobs that evaluate the stored centre sets on the valid points of their sets.

Every centre set is evaluated in one pass over the points: the nearest-centre
search of all centre sets of a point set runs in the same task, and the
statistics are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.operators import stats as S
from equimeans.operators.assign import assign_nearest as assign_points
from equimeans.operators.assign import centres_frame, cluster_stats, stored_cluster_stats
from equimeans.operators.update import fair_center_update as fair_step
from equimeans.operators.update import fair_search, lloyd_center_update as lloyd_step
from equimeans.plans.deployment import Deployment
from equimeans.sources.points import is_finite
from equimeans.workspace import bounded_rows

# Centre sets are a fixed catalogue; their descriptive rows are broadcast.
CENTRE_SET_MAX_ROWS = 1_000_000


def _stats(dep: Deployment, exact: bool = True) -> DataFrame:
    """The statistics of every stored centre set, from one pass over the points."""
    return cluster_stats(dep.valid, dep.book, exact)


def _as_centre_set(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("model_id", "center_set_id")


def _info(dep: Deployment) -> DataFrame:
    info = dep.model_info()
    bounded_rows(info, CENTRE_SET_MAX_ROWS, "centre sets")
    return F.broadcast(info)


def _assign(spark: SparkSession, base_dir: str, exact: bool) -> DataFrame:
    dep = Deployment(spark, base_dir)
    out = assign_points(dep.valid, dep.book, ["point_id"], exact)
    return out.select(F.col("model_id").alias("center_set_id"), "point_id", "cluster", "sq_dist")


def assign_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest centre of every centre set of a point's set (ties to the lowest cluster)."""
    return _assign(spark, base_dir, exact=True)


def assign_nearest_fast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest centre ranked by matrix products; only rounding-level near-ties may differ."""
    return _assign(spark, base_dir, exact=False)


def group_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    costs = _as_centre_set(S.group_costs(_stats(dep)))
    return costs.join(_info(dep), "center_set_id").select("center_set_id", "grp", "set_id", "n", "cost")


def _objective(spark: SparkSession, base_dir: str, exact: bool) -> DataFrame:
    dep = Deployment(spark, base_dir)
    phi = _as_centre_set(S.fair_objective(_stats(dep, exact)))
    return phi.join(_info(dep), "center_set_id").select("center_set_id", "set_id", "k", "phi", "phi_ab")


def fair_objective(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest group cost per centre set, over all labels and over A and B."""
    return _objective(spark, base_dir, exact=True)


def fair_objective_fast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _objective(spark, base_dir, exact=False)


def fairness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A and B counts and costs per centre set, the worse-off group and the gap."""
    dep = Deployment(spark, base_dir)
    rep = _as_centre_set(S.fairness_report(_stats(dep)))
    return rep.join(_info(dep), "center_set_id").select(
        "center_set_id", "set_id", "n_a", "n_b", "cost_a", "cost_b", "worse_group", "gap"
    )


def cluster_group_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return _as_centre_set(S.cluster_group_sums(_stats(dep)))


def cluster_group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return _as_centre_set(S.cluster_group_means(_stats(dep)))


def cluster_group_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return _as_centre_set(S.cluster_group_scatter(_stats(dep)))


def cluster_group_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return _as_centre_set(S.cluster_group_weights(_stats(dep)))


def cluster_fairness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return _as_centre_set(S.cluster_fairness_profile(_stats(dep), dep.cluster_list()))


def fair_update_search(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return _as_centre_set(fair_search(_stats(dep)))


def fair_center_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fair step from every stored centre set."""
    dep = Deployment(spark, base_dir)
    new, _ = fair_step(stored_cluster_stats(dep.valid, dep.book), centres_frame(spark, dep.book))
    return _as_centre_set(new).select("center_set_id", "cluster", "center")


def lloyd_center_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """One standard Lloyd step from every stored centre set."""
    dep = Deployment(spark, base_dir)
    new = lloyd_step(stored_cluster_stats(dep.valid, dep.book), centres_frame(spark, dep.book))
    return _as_centre_set(new).select("center_set_id", "cluster", "center")


def validate_center_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, dimension, finiteness, contiguity and duplicate centres of each centre set."""
    dep = Deployment(spark, base_dir)
    cs = dep.center_sets.join(dep.dims, "set_id", "left")
    row_ok = (
        F.col("dim").isNotNull()
        & F.col("center").isNotNull()
        & (F.size("center") == F.col("dim"))
        & F.forall("center", is_finite)
    )
    # A cluster duplicates a lower one when an equal centre has a smaller cluster id.
    lowest = cs.groupBy("center_set_id", "center").agg(F.min("cluster").alias("first_cluster"))
    dup = (
        cs.join(lowest, ["center_set_id", "center"], "left")
        .where(F.col("center").isNotNull() & (F.col("cluster") > F.col("first_cluster")))
        .groupBy("center_set_id")
        .agg(F.countDistinct("cluster").alias("duplicates"))
    )
    per_set = cs.groupBy("center_set_id").agg(
        F.min("set_id").alias("set_id"),
        F.count(F.lit(1)).cast("int").alias("k"),
        F.min(F.when(row_ok, 1).otherwise(0)).alias("ok"),
        F.min("cluster").alias("lo"),
        F.max("cluster").alias("hi"),
        F.countDistinct("cluster").alias("distinct_clusters"),
        F.count("cluster").alias("non_null_clusters"),
    )
    return per_set.join(dup, "center_set_id", "left").select(
        "center_set_id",
        "set_id",
        "k",
        (F.col("ok") == 1).alias("dim_ok"),
        (
            (F.col("lo") == 0)
            & (F.col("hi") == F.col("k") - 1)
            & (F.col("distinct_clusters") == F.col("k"))
            & (F.col("non_null_clusters") == F.col("k"))
        ).alias("contiguous"),
        F.coalesce(F.col("duplicates"), F.lit(0)).cast("int").alias("duplicates"),
    )
