"""Jobs over delivered point files: verdicts, reports, ingestion and the text comparison."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from equimeans.operators.counts import group_counts
from equimeans.plans.deployment import Deployment
from equimeans.plans.fit import fit_lloyd
from equimeans.plans.fit_jobs import FIT_ROUNDS, STANDARD_TOL, paired_start, score_pairs, store_by_centre_set
from equimeans.sources.lines import counted_lines, parse_lines
from equimeans.workspace import output_path


def _parsed(dep: Deployment) -> DataFrame:
    return parse_lines(dep.table("point_lines"), dep.point_sets)


def parse_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing row read as a labelled point, repeats and redeliveries included."""
    dep = Deployment(spark, base_dir)
    return _parsed(dep).select("set_id", "file_name", "line_no", "arrived_at", "valid", "features", "grp")


def validate_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every counted line (earliest delivery of each file position)."""
    dep = Deployment(spark, base_dir)
    return counted_lines(_parsed(dep)).select("file_name", "line_no", "set_id", "reason", "n_fields")


def line_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """N, NA and NB per set over counted valid lines."""
    dep = Deployment(spark, base_dir)
    valid = counted_lines(_parsed(dep)).where(F.col("valid"))
    return group_counts(valid, "set_id")


def landing_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, lines and invalid lines."""
    dep = Deployment(spark, base_dir)
    parsed = _parsed(dep)
    per_file = parsed.groupBy("file_name").agg(
        F.min("set_id").alias("set_id"),
        F.count_distinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count_distinct("line_no").alias("lines"),
    )
    invalid = (
        counted_lines(parsed)
        .groupBy("file_name")
        .agg(F.count_if(~F.col("valid")).alias("invalid_lines"))
    )
    return per_file.join(invalid, "file_name", "left").select(
        "file_name",
        "set_id",
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        "lines",
        F.coalesce(F.col("invalid_lines"), F.lit(0)).cast("bigint").alias("invalid_lines"),
    )


def store_name(base_dir: str) -> str:
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest(dep: Deployment) -> DataFrame:
    """Append newly delivered valid lines to the ingested points table and
    failing ones to the quarantine, then return the ingested points of this folder.

    Each file position is taken once, from its earliest delivery. Positions
    already in either table are skipped, so a rerun or a resumed run adds
    nothing twice, and a later redelivery of a file changes nothing.
    """
    spark = dep.spark
    name = store_name(dep.base_dir)
    points_path = output_path(spark, f"ingested/{name}/points")
    quarantine_path = output_path(spark, f"ingested/{name}/quarantine")
    counted = counted_lines(_parsed(dep))
    # Only history of files delivered now can collide, so the rest never enters the shuffle.
    delivered = counted.select("file_name").distinct()
    for path in (points_path, quarantine_path):
        seen = _read_or_none(spark, path)
        if seen is not None:
            relevant = seen.select("file_name", "line_no").join(delivered, "file_name", "left_semi")
            counted = counted.join(relevant, ["file_name", "line_no"], "left_anti")
    counted = counted.select("set_id", "file_name", "line_no", "arrived_at", "line", "reason", "features", "grp").persist()
    try:
        (
            counted.where(F.col("reason") != "valid")
            .select("set_id", "file_name", "line_no", "arrived_at", "line", "reason")
            .write.mode("append")
            .parquet(quarantine_path)
        )
        (
            counted.where(F.col("reason") == "valid")
            .select("set_id", "file_name", "line_no", "features", "grp", "arrived_at")
            .write.mode("append")
            .partitionBy("set_id")
            .parquet(points_path)
        )
    finally:
        counted.unpersist()
    stored = _read_or_none(spark, points_path)
    if stored is None:
        schema = "set_id bigint, file_name string, line_no bigint, features array<double>, grp string"
        return spark.createDataFrame([], schema)
    return stored.select(F.col("set_id").cast("bigint").alias("set_id"), "file_name", "line_no", "features", "grp")


def ingest_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delivered files into the stored points form, quarantining invalid lines."""
    return ingest(Deployment(spark, base_dir))


def compare_clusterings_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole comparison job starting from delivered text.

    Lines are validated and ingested first (failures go to quarantine); then,
    for every centre set whose set has ingested points, standard and fair
    centres are fitted from it in shared passes and both are scored by the
    fair objective over every label. One report row per centre set is stored.
    """
    dep = Deployment(spark, base_dir)
    ingested = ingest(dep)
    points = ingested.select("set_id", "features", "grp")
    target = spark.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < target:
        points = points.repartition(target)
    points = points.persist()
    try:
        counts = {r.set_id: r for r in group_counts(points, "set_id").collect()}
        start, rules, origin = paired_start(dep.book)
        source = f"{dep.fingerprint('point_lines', 'point_sets', 'center_sets')}|text_compare"
        out = fit_lloyd(points, start, rules, FIT_ROUNDS, STANDARD_TOL, source=source)
        scores = score_pairs(points, out.book, origin)
    finally:
        points.unpersist()
    rows = []
    for cs, set_id in sorted(dep.model_sets().items()):
        c = counts.get(set_id)
        if c is None:
            continue
        st = scores.get(cs, {}).get("standard", (None, None))
        fa = scores.get(cs, {}).get("fair", (None, None))
        rows.append((cs, set_id, c.n, c.n_a, c.n_b, st[0], fa[0]))
    schema = "center_set_id bigint, set_id bigint, n bigint, n_a bigint, n_b bigint, phi_standard double, phi_fair double"
    report = spark.createDataFrame(rows, schema)
    store_by_centre_set(report, "compare_clusterings_text", dep)
    return report
