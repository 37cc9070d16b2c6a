"""Stored labelled points: which rows can be clustered, and why the others cannot.

A point is usable when its set is in the catalogue, its feature array has
exactly the set's number of coordinates, every coordinate is a finite double
and its label is not null. Labels are compared as exact strings everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimeans.workspace import bounded_rows

# The point-set catalogue is a fixed list of sets; it is broadcast to every task.
CATALOGUE_MAX_ROWS = 100_000




def is_finite(x: Column) -> Column:
    """True for finite doubles; Spark orders NaN above infinity, so NaN fails too."""
    return x.isNotNull() & (F.abs(x) < F.lit(float("inf")))


def set_dims(point_sets: DataFrame) -> DataFrame:
    """``set_id, dim`` of the catalogue, checked small enough to broadcast."""
    dims = point_sets.select("set_id", "dim").where(F.col("set_id").isNotNull())
    bounded_rows(dims, CATALOGUE_MAX_ROWS, "point_sets")
    return F.broadcast(dims)


def point_reason(features: Column, grp: Column, dim: Column) -> Column:
    """First reason a stored point cannot be clustered, or ``'valid'``."""
    return (
        F.when(dim.isNull(), "unknown_set")
        .when(features.isNull(), "null_features")
        .when(F.size(features) != dim, "wrong_dimension")
        .when(F.exists(features, lambda x: x.isNull()), "null_element")
        .when(F.exists(features, lambda x: ~is_finite(x)), "non_finite")
        .when(grp.isNull(), "null_group")
        .otherwise("valid")
    )


def is_valid_point(features: Column, grp: Column, dim: Column) -> Column:
    return (
        dim.isNotNull()
        & features.isNotNull()
        & (F.size(features) == dim)
        & F.forall(features, is_finite)
        & grp.isNotNull()
    )


def validate_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Every stored row with its verdict: ``point_id, set_id, reason``."""
    joined = points.join(set_dims(point_sets), "set_id", "left")
    return joined.select(
        "point_id",
        "set_id",
        point_reason(F.col("features"), F.col("grp"), F.col("dim")).alias("reason"),
    )


def valid_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """The rows that can be clustered, with all their columns and the set's ``dim``.

    The catalogue is joined by broadcast, so the points are never shuffled and
    a hot set costs nothing extra. Repeated rows are kept: each counts.
    """
    joined = points.join(set_dims(point_sets), "set_id", "inner")
    return joined.where(is_valid_point(F.col("features"), F.col("grp"), F.col("dim")))


def stored_valid_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Valid points in the stored column layout."""
    cols = [c for c in ("point_id", "set_id", "features", "grp", "recorded_at", "loaded_at") if c in points.columns]
    return valid_points(points, point_sets).select(*cols)
