"""Jobs that help to choose, check and keep fitted centres.

They answer how many rounds and how many clusters a fit needs, whether its
input may be fitted at all, what changes between the standard and the fair
model, and how the fair model does on data that arrives later. As in the other
fits, all centre sets share each pass over the points.
"""

from __future__ import annotations

import sys
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.functions.kernels import Model, ModelBook
from equimeans.operators.assign import assign_nearest, cluster_stats
from equimeans.operators.stats import GROUPS, fair_objective, group_costs
from equimeans.plans.deployment import Deployment
from equimeans.plans.fit import FAIR, STANDARD, ZERO, fit_lloyd, group_reach, outcome_frame, settled, sub_book
from equimeans.plans.fit_jobs import FIT_ROUNDS, STANDARD_TOL, fit_centre_sets, paired_start, score_pairs
from equimeans.plans.line_jobs import ingest, store_name
from equimeans.sources.points import set_dims
from equimeans.workspace import output_path

# A round that lowers the fair objective by a smaller share than this does not improve it.
LEAST_GAIN = 1e-4


def _source(dep: Deployment, job: str) -> str:
    return f"{dep.fingerprint('points', 'point_sets', 'center_sets')}|{job}"


def settled_round(curve: list[float]) -> int | None:
    """The first round after which the objective stops improving, if ``curve`` reaches it."""
    return next((t for t, (now, then) in enumerate(pairwise(curve)) if settled(now, then, LEAST_GAIN)), None)


def fair_kmeans_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many fair rounds each centre set needs until its fair objective stops improving.

    Each centre set leaves the passes as soon as it has settled, and rounds go on
    until all have. Centre sets without A or B points have no row.
    """
    dep = Deployment(spark, base_dir)
    points = dep.fit_points(pack=True)
    try:
        source = _source(dep, "convergence")
        out = fit_lloyd(points, dep.book, FAIR, sys.maxsize, record=True, source=source, least_gain=LEAST_GAIN)
    finally:
        points.unpersist()
    curves: dict[int, list[float]] = {}
    for model_id, _step, phi, *_search in out.trace:
        if phi is not None:
            curves.setdefault(model_id, []).append(phi if phi >= ZERO else 0.0)
    rows = []
    for model_id, curve in curves.items():
        last = settled_round(curve)
        rows.append((model_id, last, curve[0], curve[last]))
    return spark.createDataFrame(
        rows, "center_set_id bigint, converged_round int, phi_start double, phi_converged double"
    )


def sweep_cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fair objectives of both models for 1, 2, 4, 8, ... clusters and the whole centre set.

    A fit with k clusters starts from the centre set's first k centres.
    """
    dep = Deployment(spark, base_dir)
    sweep = ModelBook()
    names: list[tuple[int, int]] = []
    for set_id, models in dep.book.by_set.items():
        for model in models:
            size = len(model.clusters)
            for k in [*(2**i for i in range(size.bit_length()) if 2**i < size), size]:
                sweep.add(set_id, Model(len(names), model.clusters[:k], model.centers[:k]))
                names.append((model.model_id, k))
    start, rules, origin = paired_start(sweep)
    points = dep.fit_points(pack=True)
    try:
        out = fit_lloyd(points, start, rules, FIT_ROUNDS, STANDARD_TOL, source=_source(dep, "sweep"))
        scores = score_pairs(points, out.book, origin)
    finally:
        points.unpersist()
    rows = [
        (*names[number], found[STANDARD][1], found[FAIR][1])
        for number, found in sorted(scores.items())
        if found[STANDARD][1] is not None
    ]
    return spark.createDataFrame(rows, "center_set_id bigint, k int, phi_standard double, phi_fair double")


def clustering_switch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and costs for each pair of clusters that a label's points have in the two models.

    The points pass through both assignments one after the other, so repeated
    point ids need no join and the only shuffle is the final count.
    """
    dep = Deployment(spark, base_dir)
    start, rules, origin = paired_start(dep.book)
    points = dep.fit_points(pack=True)
    try:
        out = fit_lloyd(points, start, rules, FIT_ROUNDS, STANDARD_TOL, source=_source(dep, "compare"))
    finally:
        points.unpersist()
    standard, fair = ModelBook(), ModelBook()
    for set_id, models in out.book.by_set.items():
        for model in models:
            centre_set, rule = origin[model.model_id]
            fitted = Model(centre_set, model.clusters, model.centers)
            # The second assignment takes the rows of one centre set as a point set of its own.
            if rule == STANDARD:
                standard.add(set_id, fitted)
            else:
                fair.add(centre_set, fitted)
    once = assign_nearest(dep.valid, standard, ["features", "grp"]).select(
        F.col("model_id").alias("set_id"),
        "features",
        "grp",
        F.col("cluster").alias("standard_cluster"),
        F.col("sq_dist").alias("standard_dist"),
    )
    twice = assign_nearest(once, fair, ["grp", "standard_cluster", "standard_dist"])
    return twice.groupBy(
        F.col("model_id").alias("center_set_id"), "grp", "standard_cluster", F.col("cluster").alias("fair_cluster")
    ).agg(
        F.count("*").alias("n"),
        F.avg("standard_dist").alias("cost_standard"),
        F.avg("sq_dist").alias("cost_fair"),
    )


def score_delivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costs of each delivered file's labels under the fair model of the stored points.

    ``model_cost`` is the cost of the stored points with the same label, null
    if there are none.
    """
    dep = Deployment(spark, base_dir)
    book = fit_centre_sets(dep, FAIR).book
    known = group_costs(cluster_stats(dep.valid, book)).select("model_id", "grp", F.col("cost").alias("model_cost"))
    scored = assign_nearest(ingest(dep), book, ["file_name", "grp"])
    per_file = scored.groupBy("model_id", "file_name", "grp").agg(
        F.count("*").alias("n"), F.avg("sq_dist").alias("cost")
    )
    return per_file.join(known, ["model_id", "grp"], "left").select(
        F.col("model_id").alias("center_set_id"), "file_name", "grp", "n", "cost", "model_cost"
    )


def input_checks(dep: Deployment) -> DataFrame:
    """``center_set_id, status, bad_rows``: whether every stored row of a centre set's points can be fitted.

    The status is the first check that fails for any row, or ``ok``.
    """
    features, grp = F.col("features"), F.col("grp")
    fails = {
        "null_features": features.isNull(),
        "wrong_dimension": ~F.coalesce(F.size(features) == F.col("dim"), F.lit(False)),
        "null_element": F.exists(features, lambda x: x.isNull()),
        "non_finite": F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))),
        "null_group": grp.isNull(),
        "stray_group": ~grp.isin(*GROUPS),
    }
    dims = set_dims(dep.point_sets)
    rows = dep.points.join(dims, "set_id").select(
        "set_id", *(F.coalesce(failed, F.lit(False)).alias(name) for name, failed in fails.items())
    )
    per_set = rows.groupBy("set_id").agg(
        F.count_if(F.greatest(*fails)).alias("bad"), *(F.max(name).alias(name) for name in fails)
    )
    status = F.when(F.col("known").isNull(), "unknown_set").when(F.col("bad").isNull(), "no_rows")
    for name in fails:
        status = status.when(F.col(name), name)
    return (
        dep.center_sets.select("center_set_id", "set_id")
        .distinct()
        .join(dims.select("set_id", F.lit(True).alias("known")), "set_id", "left")
        .join(per_set, "set_id", "left")
        .select(
            "center_set_id",
            status.otherwise("ok").alias("status"),
            F.when(F.col("known"), F.coalesce("bad", F.lit(0))).alias("bad_rows"),
        )
    )


def fit_checked_point_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fair fits of the centre sets whose every point is usable; the others are refused with a reason."""
    dep = Deployment(spark, base_dir)
    checked = input_checks(dep).collect()
    book = sub_book(dep.book, {r.center_set_id for r in checked if r.status == "ok"})
    found = {}
    if book.by_set:
        points = dep.fit_points(pack=True)
        try:
            out = fit_lloyd(points, book, FAIR, FIT_ROUNDS, source=_source(dep, "checked"))
            found = {r.model_id: r.phi for r in fair_objective(cluster_stats(points, out.book)).collect()}
        finally:
            points.unpersist()
    return spark.createDataFrame(
        [(r.center_set_id, r.status, r.bad_rows, found.get(r.center_set_id)) for r in checked],
        "center_set_id bigint, status string, bad_rows bigint, phi_fair double",
    )


# First day of the month (UTC, whatever the session's time zone) in which a point was loaded.
_LOADED_MONTH = "trunc(date_from_unix_date(cast(floor(unix_seconds(loaded_at) / 86400) as int)), 'MONTH') AS month"


def refresh_fair_model_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit the fair centres each month from the month before, on all points loaded so far.

    Each month's final centres are stored as a partition of the table
    ``monthly_fair_centres``; a rerun replaces the months that it fits.
    """
    dep = Deployment(spark, base_dir)
    path = output_path(spark, f"monthly_fair_centres/{store_name(base_dir)}")
    latest: dict[int, Model] = {}
    so_far: dict[int, int] = {}
    rows = []
    points = dep.fit_points(extra=(F.expr(_LOADED_MONTH),), pack=True)
    try:
        gained: dict = {}
        for r in points.groupBy("month", "set_id").agg(F.sum("n").alias("n")).collect():
            gained.setdefault(r.month, {})[r.set_id] = r.n
        for month in sorted(gained):
            book = ModelBook()
            for set_id, new in gained[month].items():
                so_far[set_id] = so_far.get(set_id, 0) + new
                for model in dep.book.by_set.get(set_id, []):
                    book.add(set_id, latest.get(model.model_id, model))
            if not book.by_set:
                continue
            loaded = points.where(F.col("month") <= F.lit(month))
            out = fit_lloyd(loaded, book, FAIR, FIT_ROUNDS, record=True, source=_source(dep, f"month {month}"))
            phis = {(model_id, step): phi for model_id, step, phi, *_search in out.trace}
            for set_id, models in out.book.by_set.items():
                for model in models:
                    latest[model.model_id] = model
                    before, after = (phis.get((model.model_id, t)) for t in (0, FIT_ROUNDS))
                    rows.append((model.model_id, month, gained[month][set_id], so_far[set_id], before, after))
            (
                outcome_frame(spark, out)
                .select(F.lit(month).alias("month"), F.col("model_id").alias("center_set_id"), "cluster", "center")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month")
                .parquet(path)
            )
    finally:
        points.unpersist()
    return spark.createDataFrame(
        rows, "center_set_id bigint, month date, n_new bigint, n bigint, phi_before double, phi_after double"
    )


#: Share of each group's points that the robust fit follows, in percent.
KEPT_PERCENT = 99


def fair_kmeans_without_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fair centres that a few extreme points cannot drag away.

    Every round moves the centres by the nearest 99 % of the A points and of
    the B points, chosen afresh over all points. The A and B points beyond the
    cut-offs of the final centres are stored per centre set in the table
    ``fair_outliers`` for review.
    """
    dep = Deployment(spark, base_dir)
    points = dep.fit_points(pack=True)
    try:
        out = fit_lloyd(points, dep.book, FAIR, FIT_ROUNDS, source=_source(dep, "robust"), keep_percent=KEPT_PERCENT)
        reach = group_reach(points, out.book, KEPT_PERCENT)
        limits = [(model_id, grp, limit) for model_id, by_grp in reach.items() for grp, limit in by_grp.items()]
        limits = spark.createDataFrame(limits, "model_id bigint, grp string, reach double")
        beyond = (
            assign_nearest(dep.valid, out.book, ["point_id", "grp"])
            .join(F.broadcast(limits), ["model_id", "grp"])
            .where("sq_dist > reach")
            .select(F.col("model_id").alias("center_set_id"), "point_id", "grp", "cluster", "sq_dist")
        )
        # One table for all centre sets: a set that no longer has outliers must not keep its old ones.
        beyond.write.mode("overwrite").parquet(dep.output_path("fair_outliers"))
    finally:
        points.unpersist()
    return outcome_frame(spark, out).select(F.col("model_id").alias("center_set_id"), "cluster", "center")
