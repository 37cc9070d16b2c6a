"""Counting and profiling labelled points.

All counts are single hash aggregates with map-side partial aggregation, so a
set holding a large share of the rows adds no shuffle skew: each task sends at
most one partial row per key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equimeans.sources.points import point_reason, set_dims


def group_counts(points: DataFrame, by: str | list[str] = "set_id") -> DataFrame:
    """N, NA and NB per key: all rows, and rows labelled exactly 'A' or 'B'."""
    keys = [by] if isinstance(by, str) else list(by)
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("grp") == "A").alias("n_a"),
        F.count_if(F.col("grp") == "B").alias("n_b"),
    )


def total_group_counts(points: DataFrame) -> DataFrame:
    """One row of N, NA and NB over the whole table."""
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("grp") == "A").alias("n_a"),
        F.count_if(F.col("grp") == "B").alias("n_b"),
    )


def label_counts(points: DataFrame) -> DataFrame:
    """Points per set and exact label, so stray labels show up as their own rows."""
    return points.groupBy("set_id", "grp").agg(F.count(F.lit(1)).alias("n"))


def point_set_summary(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Rows, valid rows, A/B/other counts, invalid rows and distinct ids per stored set.

    One scan: rows are first aggregated per (set, point id), which spreads even
    a set holding most rows over many tasks, then per set, where the number of
    (set, id) groups with a non-null id is the number of distinct ids.
    """
    checked = points.join(set_dims(point_sets), "set_id", "left").select(
        "set_id",
        "point_id",
        "grp",
        (point_reason(F.col("features"), F.col("grp"), F.col("dim")) == "valid").alias("ok"),
    )
    per_id = checked.groupBy("set_id", "point_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("ok").alias("valid_rows"),
        F.count_if(F.col("ok") & (F.col("grp") == "A")).alias("n_a"),
        F.count_if(F.col("ok") & (F.col("grp") == "B")).alias("n_b"),
        F.count_if(F.col("ok") & ~F.col("grp").isin("A", "B")).alias("n_other"),
    )
    totals = per_id.groupBy("set_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "valid_rows", "n_a", "n_b", "n_other")],
        F.count("point_id").alias("distinct_ids"),
    )
    return totals.select(
        "set_id",
        "n_rows",
        "valid_rows",
        "n_a",
        "n_b",
        "n_other",
        (F.col("n_rows") - F.col("valid_rows")).alias("invalid_rows"),
        "distinct_ids",
    )


def project_features(points: DataFrame, keep: tuple[str, ...] = ("point_id", "set_id")) -> DataFrame:
    """Coordinates without labels, for label-blind clustering."""
    return points.select(*keep, "features")


def filter_group(points: DataFrame, group: str) -> DataFrame:
    """Points whose label equals ``group`` exactly (case, spaces and Unicode count)."""
    return points.where(F.col("grp") == F.lit(group))


def prepare_points(points: DataFrame, num_partitions: int) -> DataFrame:
    """Spread rows over ``num_partitions`` and keep them for repeated passes.

    Rows are unchanged; the round-robin repartition balances partitions even
    when one set dominates. The result is persisted in memory with spill to
    disk and materialised once.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    prepared = points.repartition(num_partitions).persist(StorageLevel.MEMORY_AND_DISK)
    prepared.count()
    return prepared
