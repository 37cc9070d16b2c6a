"""Headerless ``x1,...,xD,label`` text: writing points and reading them back.

Numbers are written with Spark's shortest round-trip spelling of a double
(for example ``0.1``, ``-2500.0`` or ``1.0E-5``), which the line parser reads
back to exactly the same value. Labels containing a comma or a line break
cannot be written in this format and are left out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.sources.lines import parse_lines, split_fields

#: Folders named in one statement.
PLACES_AT_ONCE = 1000


def writable(grp: Column) -> Column:
    return ~grp.contains(",") & ~grp.contains("\r") & ~grp.contains("\n")


def to_line(features: Column, grp: Column) -> Column:
    """``x1,...,xD,label`` for one point."""
    return F.concat_ws(",", F.transform(features, lambda x: x.cast("string")), grp)


def point_lines(points: DataFrame, keep: list[str]) -> DataFrame:
    """The writable points as text lines, with the ``keep`` columns."""
    return points.where(writable(F.col("grp"))).select(*keep, to_line(F.col("features"), F.col("grp")).alias("line"))


def write_lines(lines: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a ``line`` column as text folders, replacing earlier output."""
    writer = lines.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def _quoted(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def deliver_lines(lines: DataFrame, folders: dict[int, str], scratch: str) -> None:
    """Write the ``line`` column to the folder of each row's ``part``, replacing what was there.

    One job writes all folders: they are the locations of a table's partitions.
    The table exists for that job only, with ``scratch`` as its own folder.
    """
    spark = lines.sparkSession
    table = f"delivered_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} (value STRING, part BIGINT) USING text OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (part) LOCATION {_quoted(scratch)}"
    )
    try:
        places = [f"PARTITION (part = {part}) LOCATION {_quoted(folder)}" for part, folder in folders.items()]
        for first in range(0, len(places), PLACES_AT_ONCE):
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(places[first : first + PLACES_AT_ONCE])}")
        rows = lines.select(F.col("line").alias("value"), F.col("part").cast("bigint"))
        rows.write.insertInto(table, overwrite=True)
    finally:
        # The folders stay, as the table does not own them.
        spark.sql(f"DROP TABLE {table}")


def write_points(points: DataFrame, path: str) -> None:
    """Write ``features, grp`` rows as one headerless text folder, replacing earlier output."""
    write_lines(point_lines(points, []), path)


def read_points(spark: SparkSession, path: str, set_id: int = 0, dim: int | None = None) -> DataFrame:
    """Read a text file or folder as labelled points of one set, with verdicts.

    Returns the parsed rows (``valid``, ``reason``, ``features``, ``grp``) so
    callers can keep the valid ones and set the others aside. Without ``dim``
    the dimension is the most common number of coordinates, so ragged lines
    are rejected rather than mixed in.
    """
    raw = spark.read.text(path).select(
        F.lit(set_id).cast("bigint").alias("set_id"),
        F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("arrived_at"),
    )
    if dim is None:
        sizes = raw.select((F.size(split_fields(F.col("line"))) - 1).alias("d")).where(F.col("d") >= 1)
        common = sizes.groupBy("d").count().orderBy(F.desc("count"), "d").first()
        dim = int(common["d"]) if common else 1
    catalogue = spark.createDataFrame([(set_id, dim)], "set_id bigint, dim int")
    return parse_lines(raw, catalogue)
