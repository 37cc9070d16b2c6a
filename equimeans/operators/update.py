"""Centre updates: the fair step that balances two groups, and the Lloyd step.

Both run as Spark queries over the per-cluster statistics. The fair step's
search over the shared weight ``gamma`` is a fold over at most K cluster rows
per model, written with Spark's ``aggregate``; no data reaches the driver.

The fair step, for cluster i with group counts nA_i, nB_i and group means
muA_i, muB_i (an absent group takes the other's mean):

* ``ell_i = |muA_i - muB_i|``, ``alpha_i = nA_i / NA``, ``beta_i = nB_i / NB``;
* ``FA`` is the A points' total squared distance to their cluster's A mean
  over NA, likewise ``FB``;
* ``x_i(g) = (1 - g) beta_i ell_i / (g alpha_i + (1 - g) beta_i)``;
* ``fA = FA + sum alpha_i x_i^2`` and ``fB = FB + sum beta_i (ell_i - x_i)^2``.

Starting at g = 1/2, round t = 1..10 evaluates fA and fB at g, stops when they
are equal, and otherwise moves g by 2^-(t+1) towards the larger cost's group.
The offsets of the last evaluated g give the new centres
``((ell_i - x_i) muA_i + x_i muB_i) / ell_i`` (``muA_i`` when ``ell_i`` is 0).
Clusters without A or B points keep their centre and stay out of the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimeans.operators.assign import sum_vectors
from equimeans.operators.stats import cluster_weights, sq_distance

SEARCH_ROUNDS = 10


def _offset(c: Column, g: Column) -> Column:
    one_minus = F.lit(1.0) - g
    return ((one_minus * c["beta"]) * c["ell"]) / (g * c["alpha"] + one_minus * c["beta"])


def _group_costs_at(clusters: Column, fixed_a: Column, fixed_b: Column, g: Column) -> tuple[Column, Column]:
    def add_a(acc, c):
        x = _offset(c, g)
        return acc + (c["alpha"] * x) * x

    def add_b(acc, c):
        y = c["ell"] - _offset(c, g)
        return acc + (c["beta"] * y) * y

    return F.aggregate(clusters, fixed_a, add_a), F.aggregate(clusters, fixed_b, add_b)


def balance_search(clusters: Column, fixed_a: Column, fixed_b: Column) -> Column:
    """Struct ``gamma, evaluations, f_a, f_b`` of the search over ``gamma``.

    ``clusters`` is an array of ``struct(alpha, beta, ell)`` in cluster order.
    """
    start = F.struct(
        F.lit(0.5).alias("g"),
        F.lit(None).cast("double").alias("g_eval"),
        F.lit(None).cast("double").alias("f_a"),
        F.lit(None).cast("double").alias("f_b"),
        F.lit(0).alias("evals"),
        F.lit(False).alias("stop"),
    )

    def step(s, t):
        f_a, f_b = _group_costs_at(clusters, fixed_a, fixed_b, s["g"])
        move = F.pow(F.lit(2.0), -(t + 1))
        new_g = F.when(f_a > f_b, s["g"] + move).when(f_a < f_b, s["g"] - move).otherwise(s["g"])
        evaluated = F.struct(
            new_g.alias("g"),
            s["g"].alias("g_eval"),
            f_a.alias("f_a"),
            f_b.alias("f_b"),
            t.alias("evals"),
            (f_a == f_b).alias("stop"),
        )
        return F.when(s["stop"], s).otherwise(evaluated)

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(SEARCH_ROUNDS)), start, step)
    return F.struct(
        folded["g_eval"].alias("gamma"),
        folded["evals"].alias("evaluations"),
        folded["f_a"].alias("f_a"),
        folded["f_b"].alias("f_b"),
    )


def fair_search(stats: DataFrame) -> DataFrame:
    """Per model with A or B points: ``gamma, evaluations, f_a, f_b, fixed_a, fixed_b``."""
    w = cluster_weights(stats)
    per_model = w.groupBy("model_id").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "alpha", "beta", "ell"))).alias("clusters"),
        F.first("fixed_a").alias("fixed_a"),
        F.first("fixed_b").alias("fixed_b"),
    )
    found = per_model.select(
        "model_id", "fixed_a", "fixed_b", balance_search(F.col("clusters"), F.col("fixed_a"), F.col("fixed_b")).alias("s")
    )
    return found.select(
        "model_id",
        F.col("s.gamma").alias("gamma"),
        F.col("s.evaluations").alias("evaluations"),
        F.col("s.f_a").alias("f_a"),
        F.col("s.f_b").alias("f_b"),
        "fixed_a",
        "fixed_b",
    )


def fair_center_update(stats: DataFrame, centres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One fair step. Returns ``(new centres, search)``.

    ``centres`` has ``model_id, set_id, cluster, center`` for all clusters; the
    new centres have the same layout. Only A and B points move centres.
    """
    w = cluster_weights(stats)
    search = fair_search(stats)
    moved = _moved(w, search)
    updated = centres.join(moved, ["model_id", "cluster"], "left").select(
        "model_id", "set_id", "cluster", F.coalesce(F.col("new_center"), F.col("center")).alias("center")
    )
    return updated, search


def _moved(w: DataFrame, search: DataFrame) -> DataFrame:
    g = F.col("gamma")
    one_minus = F.lit(1.0) - g
    x = ((one_minus * F.col("beta")) * F.col("ell")) / (g * F.col("alpha") + one_minus * F.col("beta"))
    with_x = w.join(search.select("model_id", "gamma"), "model_id").withColumn("x", x)
    blended = F.zip_with(
        "mu_a",
        "mu_b",
        lambda a, b: ((F.col("ell") - F.col("x")) * a + F.col("x") * b) / F.col("ell"),
    )
    return with_x.select(
        "model_id",
        "cluster",
        F.when(F.col("ell") != 0, blended).otherwise(F.col("mu_a")).alias("new_center"),
    )


def lloyd_center_update(stats: DataFrame, centres: DataFrame) -> DataFrame:
    """One Lloyd step: each centre moves to the mean of all its points, any label;
    an empty cluster keeps its centre. Adds ``shift``, the distance moved."""
    totals = sum_vectors(
        stats.select("model_id", "cluster", "n", "vec_sum"),
        ["model_id", "cluster"],
        ["vec_sum"],
        ["n"],
    )
    means = totals.select("model_id", "cluster", F.transform("vec_sum", lambda v: v / F.col("n")).alias("mean"))
    joined = centres.join(means, ["model_id", "cluster"], "left")
    new_center = F.coalesce(F.col("mean"), F.col("center"))
    return joined.select(
        "model_id",
        "set_id",
        "cluster",
        new_center.alias("center"),
        F.sqrt(sq_distance(new_center, F.col("center"))).alias("shift"),
    )
