"""Per-cluster group statistics and group costs, all derived from ``cluster_stats``.

Input ``stats`` rows are ``model_id, cluster, grp, n, vec_sum, shift_sum,
sq_sum`` (see ``equimeans.operators.assign.cluster_stats``). They are at most
models x K x labels rows, so every function here works on small data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = ("A", "B")


def sq_norm(v: Column) -> Column:
    """Sum of squares of an array, added in order from the first element."""
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two arrays, added in order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def scale(v: Column, by: Column) -> Column:
    return F.transform(v, lambda x: x / by)


def scatter_of(n: Column, shift_sum: Column, sq_sum: Column) -> Column:
    """Sum of squared distances to the group mean, from sums taken around the centre."""
    return F.greatest(sq_sum - sq_norm(shift_sum) / n, F.lit(0.0))


def cluster_group_sums(stats: DataFrame) -> DataFrame:
    """Count and element-wise sum of the A and B points of each cluster."""
    return stats.where(F.col("grp").isin(*GROUPS)).select("model_id", "cluster", "grp", "n", "vec_sum")


def cluster_group_scatter(stats: DataFrame) -> DataFrame:
    """Sum of squared distances from A and B points to their own group's mean in their cluster."""
    return stats.where(F.col("grp").isin(*GROUPS)).select(
        "model_id",
        "cluster",
        "grp",
        "n",
        scatter_of(F.col("n"), F.col("shift_sum"), F.col("sq_sum")).alias("scatter"),
    )


def cluster_ab(stats: DataFrame) -> DataFrame:
    """One row per model and cluster with A or B points: counts, means, gap and scatter.

    A group absent from the cluster takes the other group's mean, so its gap
    ``ell`` is 0.
    """
    ab = stats.where(F.col("grp").isin(*GROUPS))

    def pick(g: str, c: str) -> Column:
        return F.first(F.when(F.col("grp") == g, F.col(c)), ignorenulls=True)

    wide = ab.groupBy("model_id", "cluster").agg(
        F.coalesce(pick("A", "n"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(pick("B", "n"), F.lit(0)).cast("bigint").alias("n_b"),
        pick("A", "vec_sum").alias("sum_a"),
        pick("B", "vec_sum").alias("sum_b"),
        pick("A", "shift_sum").alias("shift_a"),
        pick("B", "shift_sum").alias("shift_b"),
        pick("A", "sq_sum").alias("sq_a"),
        pick("B", "sq_sum").alias("sq_b"),
    )
    mean_a = F.when(F.col("n_a") > 0, scale(F.col("sum_a"), F.col("n_a")))
    mean_b = F.when(F.col("n_b") > 0, scale(F.col("sum_b"), F.col("n_b")))
    return (
        wide.withColumn("mu_a", F.coalesce(mean_a, mean_b))
        .withColumn("mu_b", F.coalesce(mean_b, mean_a))
        .withColumn("ell", F.sqrt(sq_distance(F.col("mu_a"), F.col("mu_b"))))
        .withColumn(
            "scatter_a",
            F.when(F.col("n_a") > 0, scatter_of(F.col("n_a"), F.col("shift_a"), F.col("sq_a"))).otherwise(0.0),
        )
        .withColumn(
            "scatter_b",
            F.when(F.col("n_b") > 0, scatter_of(F.col("n_b"), F.col("shift_b"), F.col("sq_b"))).otherwise(0.0),
        )
        .select("model_id", "cluster", "n_a", "n_b", "mu_a", "mu_b", "ell", "scatter_a", "scatter_b")
    )


def cluster_group_means(stats: DataFrame) -> DataFrame:
    """Both group means of each cluster and the distance ``ell`` between them."""
    return cluster_ab(stats).select("model_id", "cluster", "n_a", "n_b", "mu_a", "mu_b", "ell")


def _guarded_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def cluster_weights(stats: DataFrame) -> DataFrame:
    """Per cluster: alpha and beta (shares of all A and B points of the model)
    and each group's fixed cost (total scatter over group size), with the
    cluster means and gap needed by the fair update."""
    per_model = Window.partitionBy("model_id")
    ab = cluster_ab(stats)
    return (
        ab.withColumn("na_total", F.sum("n_a").over(per_model))
        .withColumn("nb_total", F.sum("n_b").over(per_model))
        .withColumn("alpha", _guarded_ratio(F.col("n_a"), F.col("na_total")))
        .withColumn("beta", _guarded_ratio(F.col("n_b"), F.col("nb_total")))
        .withColumn("fixed_a", _guarded_ratio(F.sum("scatter_a").over(per_model), F.col("na_total")))
        .withColumn("fixed_b", _guarded_ratio(F.sum("scatter_b").over(per_model), F.col("nb_total")))
    )


def cluster_group_weights(stats: DataFrame) -> DataFrame:
    return cluster_weights(stats).select("model_id", "cluster", "alpha", "beta", "fixed_a", "fixed_b")


def group_costs(stats: DataFrame) -> DataFrame:
    """Mean squared distance to the nearest centre per model and exact label."""
    return stats.groupBy("model_id", "grp").agg(
        F.sum("n").cast("bigint").alias("n"),
        (F.sum("sq_sum") / F.sum("n")).alias("cost"),
    )


def fair_objective(stats: DataFrame) -> DataFrame:
    """Per model: ``phi``, the largest group cost over every label present, and
    ``phi_ab`` over the labels 'A' and 'B' only (null when neither is present)."""
    costs = group_costs(stats)
    return costs.groupBy("model_id").agg(
        F.max("cost").alias("phi"),
        F.max(F.when(F.col("grp").isin(*GROUPS), F.col("cost"))).alias("phi_ab"),
    )


def fairness_report(stats: DataFrame) -> DataFrame:
    """Per model: A and B counts and costs, the worse-off group and the gap."""
    costs = group_costs(stats)
    wide = costs.groupBy("model_id").agg(
        F.coalesce(F.sum(F.when(F.col("grp") == "A", F.col("n"))), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum(F.when(F.col("grp") == "B", F.col("n"))), F.lit(0)).cast("bigint").alias("n_b"),
        F.max(F.when(F.col("grp") == "A", F.col("cost"))).alias("cost_a"),
        F.max(F.when(F.col("grp") == "B", F.col("cost"))).alias("cost_b"),
    )
    both = F.col("cost_a").isNotNull() & F.col("cost_b").isNotNull()
    return wide.select(
        "model_id",
        "n_a",
        "n_b",
        "cost_a",
        "cost_b",
        F.when(both, F.when(F.col("cost_a") > F.col("cost_b"), "A").when(F.col("cost_b") > F.col("cost_a"), "B").otherwise("tie")).alias(
            "worse_group"
        ),
        F.when(both, F.abs(F.col("cost_a") - F.col("cost_b"))).alias("gap"),
    )


def cluster_fairness_profile(stats: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per model and every cluster (empty ones too): size, A/B counts and costs,
    and each group's share of the model's A and B points.

    ``clusters`` lists ``model_id, cluster`` for all clusters of each model.
    """
    per_cluster = stats.groupBy("model_id", "cluster").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("grp") == "A", F.col("n"))).alias("n_a"),
        F.sum(F.when(F.col("grp") == "B", F.col("n"))).alias("n_b"),
        F.sum(F.when(F.col("grp") == "A", F.col("sq_sum"))).alias("q_a"),
        F.sum(F.when(F.col("grp") == "B", F.col("sq_sum"))).alias("q_b"),
    )
    per_model = Window.partitionBy("model_id")
    full = clusters.join(per_cluster, ["model_id", "cluster"], "left")
    n_a = F.coalesce(F.col("n_a"), F.lit(0)).cast("bigint")
    n_b = F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint")
    return (
        full.select(
            "model_id",
            "cluster",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            F.when(n_a > 0, F.col("q_a") / n_a).alias("cost_a"),
            F.when(n_b > 0, F.col("q_b") / n_b).alias("cost_b"),
        )
        .withColumn("total_a", F.sum("n_a").over(per_model))
        .withColumn("total_b", F.sum("n_b").over(per_model))
        .select(
            "model_id",
            "cluster",
            "n",
            "n_a",
            "n_b",
            "cost_a",
            "cost_b",
            F.when(F.col("total_a") > 0, F.col("n_a") / F.col("total_a")).alias("share_a"),
            F.when(F.col("total_b") > 0, F.col("n_b") / F.col("total_b")).alias("share_b"),
        )
    )
