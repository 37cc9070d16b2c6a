"""Delivered point files: parsing ``x1,...,xD,label`` lines and judging them.

A line loses one trailing carriage return and is split on commas; the last
field is the label, kept exactly, and the others are coordinates. A coordinate
is optional spaces, an optional sign, ASCII digits with at most one decimal
point, an optional exponent and optional spaces. The checks, in order:

* ``unknown_set``: the line's set is not in the catalogue;
* ``wrong_dimension``: the number of coordinates differs from the set's dim;
* ``non_numeric``: a coordinate is neither such a number nor, in any case,
  a signed or unsigned ``nan``, ``inf`` or ``infinity``;
* ``non_finite``: one of those words, or a number beyond double range.

Everything is a Spark column expression, so parsing runs inside generated code
with the rest of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimeans.sources.points import set_dims

# A plain decimal or exponent number, with optional surrounding spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Words for non-finite values, any case, optionally signed.
SPECIAL_PATTERN = r"^(?i) *[+-]?(nan|inf|infinity) *\z"

REASONS = ("unknown_set", "wrong_dimension", "non_numeric", "non_finite", "valid")


def _body(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def split_fields(line: Column) -> Column:
    """Comma-separated fields after dropping one trailing carriage return."""
    return F.split(_body(line), ",", -1)


def _as_double(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _numeric(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def _finite(c: Column) -> Column:
    """Whether a number lies within double range; one that cannot be read does not."""
    return F.coalesce(F.abs(_as_double(c)) < F.lit(float("inf")), F.lit(False))


def _special(c: Column) -> Column:
    return c.rlike(SPECIAL_PATTERN)


def parse_lines(lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Every landing row with ``n_fields``, ``reason``, ``valid``, ``features`` and ``grp``.

    ``features`` and ``grp`` are null unless the line is valid.
    """
    dims = set_dims(point_sets)
    fields = split_fields(F.col("line"))
    with_fields = lines.join(dims, "set_id", "left").withColumn("fields", fields)
    n = F.size("fields")
    coords = F.slice("fields", 1, n - 1)
    reason = (
        F.when(F.col("dim").isNull(), "unknown_set")
        .when(F.size(coords) != F.col("dim"), "wrong_dimension")
        .when(F.exists(coords, lambda c: ~_numeric(c) & ~_special(c)), "non_numeric")
        .when(
            F.exists(coords, lambda c: _special(c) | ~_finite(c)),
            "non_finite",
        )
        .otherwise("valid")
    )
    parsed = with_fields.select(
        "*",
        n.cast("int").alias("n_fields"),
        reason.alias("reason"),
    )
    ok = F.col("reason") == "valid"
    return parsed.select(
        *[c for c in lines.columns],
        "n_fields",
        "reason",
        ok.alias("valid"),
        F.when(ok, F.transform(F.slice("fields", 1, F.col("n_fields") - 1), _as_double)).alias("features"),
        F.when(ok, F.element_at("fields", -1)).alias("grp"),
    )


def counted_lines(parsed: DataFrame) -> DataFrame:
    """One copy per ``(file_name, line_no)``: the earliest delivery, ties to the smaller line.

    Copies are compared within each task before they are shuffled, and no group
    is larger than the copies of one line.
    """
    rest = [c for c in parsed.columns if c not in ("file_name", "line_no", "arrived_at", "line", "set_id")]
    first = F.min(F.struct("arrived_at", "line", "set_id", *rest))
    return parsed.groupBy("file_name", "line_no").agg(first.alias("c")).select("file_name", "line_no", "c.*")
