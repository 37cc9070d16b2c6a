"""Jobs that fit standard and fair centres from the stored centre sets.

All centre sets are fitted together: each round is one pass over the valid
points, whatever the number of centre sets. Results are written as tables
partitioned by centre set; a rerun replaces the partitions it produces.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.functions.kernels import Model, ModelBook
from equimeans.operators.assign import assign_nearest, cluster_stats, packed
from equimeans.operators.counts import group_counts
from equimeans.operators.stats import fair_objective
from equimeans.plans.deployment import Deployment
from equimeans.plans.fit import FAIR, STANDARD, FitOutcome, fit_lloyd, outcome_frame, trace_frame

# Rounds of the fair fit, and the most rounds of the standard fit.
FIT_ROUNDS = 10
# A standard fit stops once no centre moves further than this.
STANDARD_TOL = 1e-4


def store_by_centre_set(df: DataFrame, name: str, dep: Deployment) -> str:
    """Write ``df`` partitioned by ``center_set_id`` and return the table's path.

    Only the partitions that ``df`` contains are replaced. Every input folder has
    its own table, so that jobs on one leave the results of others as they are.
    """
    path = dep.output_path(name)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("center_set_id")
        .parquet(path)
    )
    return path


def fit_centre_sets(dep: Deployment, rule: str, record: bool = False, rounds: int = FIT_ROUNDS) -> FitOutcome:
    points = dep.fit_points(pack=True)
    try:
        return fit_lloyd(
            points,
            dep.book,
            rule,
            rounds,
            STANDARD_TOL,
            record=record,
            source=f"{dep.fingerprint('points', 'point_sets', 'center_sets')}|centre_sets|{rule}",
        )
    finally:
        points.unpersist()


def _centres(spark: SparkSession, outcome: FitOutcome) -> DataFrame:
    return outcome_frame(spark, outcome).select(
        F.col("model_id").alias("center_set_id"), "cluster", "center"
    )


def standard_kmeans_from_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-blind Lloyd from each centre set; final centres are stored per centre set."""
    dep = Deployment(spark, base_dir)
    out = fit_centre_sets(dep, STANDARD)
    centres = _centres(spark, out)
    store_by_centre_set(centres, "standard_centres", dep)
    return centres


def fair_kmeans_from_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly ten fair rounds from each centre set; final centres are stored per centre set."""
    dep = Deployment(spark, base_dir)
    out = fit_centre_sets(dep, FAIR)
    centres = _centres(spark, out)
    store_by_centre_set(centres, "fair_centres", dep)
    return centres


def fair_kmeans_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per centre set and round: fair objective over A and B, and the search's weight and costs."""
    dep = Deployment(spark, base_dir)
    out = fit_centre_sets(dep, FAIR, record=True)
    return trace_frame(spark, out).select(
        F.col("model_id").alias("center_set_id"), "iteration", "phi_ab", "gamma", "f_a", "f_b"
    )


def _assign_model(spark: SparkSession, base_dir: str, rule: str, name: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    out = fit_centre_sets(dep, rule)
    assigned = assign_nearest(dep.valid, out.book, ["point_id", "grp"]).select(
        F.col("model_id").alias("center_set_id"), "point_id", "grp", "cluster", "sq_dist"
    )
    stored = spark.read.parquet(store_by_centre_set(assigned, name, dep))
    stored = stored.withColumn("center_set_id", F.col("center_set_id").cast("bigint"))
    return stored.where(F.col("center_set_id").isin(sorted(dep.model_sets()))).select(*assigned.columns)


def assign_fair_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every valid point under the fitted fair centres, stored per centre set."""
    return _assign_model(spark, base_dir, FAIR, "fair_assignments")


def assign_standard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every valid point under the fitted standard centres, stored per centre set."""
    return _assign_model(spark, base_dir, STANDARD, "standard_assignments")


def paired_start(book: ModelBook) -> tuple[ModelBook, dict[int, str], dict[int, tuple[int, str]]]:
    """Two copies of every model, one per rule, with fresh ids for the pair."""
    paired = ModelBook()
    rules: dict[int, str] = {}
    origin: dict[int, tuple[int, str]] = {}
    next_id = 0
    for s in sorted(book.by_set):
        for m in sorted(book.by_set[s], key=lambda m: m.model_id):
            for rule in (STANDARD, FAIR):
                paired.add(s, Model(next_id, m.clusters.copy(), m.centers.copy()))
                rules[next_id] = rule
                origin[next_id] = (m.model_id, rule)
                next_id += 1
    return paired, rules, origin


def score_pairs(points: DataFrame, book: ModelBook, origin: dict[int, tuple[int, str]]) -> dict[int, dict[str, tuple]]:
    """Fair objectives (all labels, and A and B) of every fitted model, by original id."""
    found: dict[int, dict[str, tuple]] = {}
    for r in fair_objective(cluster_stats(points, book)).collect():
        base_id, rule = origin[r.model_id]
        found.setdefault(base_id, {})[rule] = (r.phi, r.phi_ab)
    return found


def compare_clusterings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard and fair fits from every centre set, scored by the fair objective.

    Both fits of all centre sets share each pass over the points, and so does
    the final scoring. One report row per centre set is stored, replacing
    earlier rows for it.
    """
    dep = Deployment(spark, base_dir)
    start, rules, origin = paired_start(dep.book)
    points = dep.fit_points()
    try:
        out = fit_lloyd(points, start, rules, FIT_ROUNDS, STANDARD_TOL, source=f"{dep.fingerprint('points', 'point_sets', 'center_sets')}|compare")
        scores = score_pairs(points, out.book, origin)
        counts = {r.set_id: r for r in group_counts(points, "set_id").collect()}
    finally:
        points.unpersist()
    rows = []
    for cs, set_id in sorted(dep.model_sets().items()):
        c = counts.get(set_id)
        st = scores.get(cs, {}).get(STANDARD, (None, None))
        fa = scores.get(cs, {}).get(FAIR, (None, None))
        rows.append((cs, set_id, c.n if c else 0, c.n_a if c else 0, c.n_b if c else 0, st[0], fa[0], st[1], fa[1]))
    schema = (
        "center_set_id bigint, set_id bigint, n bigint, n_a bigint, n_b bigint, phi_standard double, "
        "phi_fair double, phi_ab_standard double, phi_ab_fair double"
    )
    report = spark.createDataFrame(rows, schema)
    store_by_centre_set(report, "compare_clusterings", dep)
    return report


# Partition counts timed by the scaling job, as multiples of what the points are read in.
SCALING_STEPS = (0.5, 1, 2, 4)


def benchmark_fit_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall-clock time of the standard fit, the fair fit and both objectives at
    several partition counts, over every stored centre set at once.

    The counts are multiples of the cluster's parallelism, or of the number of
    input partitions where that is larger, so tasks stay small at any size.

    Each partition count gets its own persisted copy of the valid points; the
    fits start from the stored centres (ten rounds) and the objectives score
    the fitted centres. Rows: ``partitions, step, millis, centre_sets, points,
    worst_phi`` (the largest fair objective over the centre sets, for the
    objective steps).
    """
    dep = Deployment(spark, base_dir)
    book = dep.book
    rows = []
    usual = max(spark.sparkContext.defaultParallelism, dep.valid.rdd.getNumPartitions())
    for parts in sorted({max(1, int(usual * step)) for step in SCALING_STEPS}):
        points = (
            packed(dep.valid.select("set_id", "features", "grp").repartition(parts))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        n = points.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        try:
            timed = {}
            start = time.perf_counter()
            standard = fit_lloyd(points, book, STANDARD, FIT_ROUNDS, STANDARD_TOL)
            timed["standard_fit"] = (time.perf_counter() - start, None)
            start = time.perf_counter()
            fair = fit_lloyd(points, book, FAIR, FIT_ROUNDS)
            timed["fair_fit"] = (time.perf_counter() - start, None)
            for step, fitted in (("standard_objective", standard), ("fair_objective", fair)):
                start = time.perf_counter()
                phis = [r.phi for r in fair_objective(cluster_stats(points, fitted.book)).collect()]
                timed[step] = (time.perf_counter() - start, max(phis) if phis else None)
        finally:
            points.unpersist()
        models = sum(len(ms) for ms in book.by_set.values())
        for step, (secs, phi) in timed.items():
            rows.append((parts, step, int(secs * 1000), models, n, phi))
    schema = "partitions int, step string, millis bigint, centre_sets int, points bigint, worst_phi double"
    return spark.createDataFrame(rows, schema)
