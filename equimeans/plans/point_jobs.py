"""Jobs over stored points: validation, profiles, counts and projections.

Each job takes a Spark session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.operators import counts
from equimeans.plans.deployment import Deployment
from equimeans.sources.points import point_reason, stored_valid_points
from equimeans.sources.points import validate_points as point_verdicts
from equimeans.workspace import output_path

# Partitions for the points kept for repeated clustering passes.
PREPARE_PARTITIONS = 16
# Group kept by the group filter job.
FILTER_GROUP = "B"


def validate_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every stored row; rows that fail are written to a quarantine
    table with their reason, replacing the previous quarantine."""
    dep = Deployment(spark, base_dir)
    verdicts = dep.points.join(dep.dims, "set_id", "left")
    with_reason = verdicts.withColumn("reason", point_reason(F.col("features"), F.col("grp"), F.col("dim"))).drop("dim")
    (
        with_reason.where(F.col("reason") != "valid")
        .write.mode("overwrite")
        .parquet(output_path(spark, "quarantine/points"))
    )
    return point_verdicts(dep.points, dep.point_sets)


def point_set_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return counts.point_set_summary(dep.points, dep.point_sets)


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return counts.label_counts(dep.valid)


def group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return counts.group_counts(dep.valid, "set_id")


def project_features(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return counts.project_features(dep.valid)


def filter_group(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return counts.filter_group(dep.valid, FILTER_GROUP).select("point_id", "set_id", "features", "grp")


def prepare_points(spark: SparkSession, base_dir: str) -> DataFrame:
    dep = Deployment(spark, base_dir)
    return counts.prepare_points(stored_valid_points(dep.points, dep.point_sets), PREPARE_PARTITIONS)
