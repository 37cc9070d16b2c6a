"""Lasting tables of delivered lines: points, quarantine and running counts.

Lines may land in any order and more than once. The copy of a file position
that counts is the earliest delivered, ties to the smaller line, so a copy
already taken can still give way to one that lands later. Every micro-batch
appends to four tables, each time in a folder of its own:

* ``points`` and ``quarantine``: the lines taken by this batch;
* ``replaced``: positions whose earlier taken copy gave way, with the batch that took it;
* ``counts``: what the batch changed in the number of lines per set and verdict.

A batch looks up only the parts of the tables that its own files fall into,
and writes only what it changes. A repeated batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.sources.lines import counted_lines
from equimeans.streaming.sinks import BATCH, batch_folder, read_log, write_batch

#: Parts that the tables are divided into by file name.
PARTS = 32

POSITION = ["file_name", "line_no"]
LINE_SCHEMA = (
    "set_id bigint, file_name string, line_no bigint, arrived_at timestamp, line string, "
    "reason string, features array<double>, grp string"
)
COUNT_SCHEMA = "set_id bigint, reason string, lines bigint"
_COLUMNS = [field.split()[0] for field in LINE_SCHEMA.split(", ")]


def _part() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(PARTS)).cast("int")


def current_lines(spark: SparkSession, base: str, name: str, before: int | None = None) -> DataFrame:
    """Lines of ``points`` or ``quarantine`` that count, after all batches or those before one."""
    taken = read_log(spark, f"{base}/{name}")
    if taken is None:
        return spark.createDataFrame([], f"{LINE_SCHEMA}, part int, {BATCH} int")
    replaced = read_log(spark, f"{base}/replaced")
    if before is not None:
        taken = taken.where(F.col(BATCH) < before)
        replaced = None if replaced is None else replaced.where(F.col(BATCH) < before)
    if replaced is None or replaced.isEmpty():
        return taken
    gone = replaced.select(*POSITION, F.col("taken_in").alias(BATCH))
    return taken.join(gone, [*POSITION, BATCH], "left_anti")


def current_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of counted lines per set and verdict, summed from what each batch changed."""
    changes = read_log(spark, f"{base}/counts")
    if changes is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return changes.groupBy("set_id", "reason").agg(F.sum("lines").alias("lines")).where("lines > 0")


def _order(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c) for c in ("arrived_at", "line", "set_id")])


def take_lines(parsed: DataFrame, base: str, batch: int) -> None:
    """Add the parsed lines of one micro-batch to the tables under ``base``."""
    spark = parsed.sparkSession
    landed = counted_lines(parsed.select(*_COLUMNS)).withColumn("part", _part()).persist()
    try:
        parts = [r.part for r in landed.select("part").distinct().collect()]
        held = current_lines(spark, base, "points", batch).unionByName(current_lines(spark, base, "quarantine", batch))
        held = held.where(F.col("part").isin(parts)).select(
            *POSITION,
            *[F.col(c).alias(f"held_{c}") for c in ("arrived_at", "line", "set_id", "reason")],
            F.col(BATCH).alias("taken_in"),
        )
        fresh = F.col("taken_in").isNull() | (_order() < _order("held_"))
        taken = landed.join(held, POSITION, "left").where(fresh).persist()
        try:
            # Rows of one part stay together unless they are too many for one file.
            rows = taken.select(*_COLUMNS, "part").hint("rebalance", "part")
            for name, chosen in (("points", F.col("reason") == "valid"), ("quarantine", F.col("reason") != "valid")):
                rows.where(chosen).write.mode("overwrite").partitionBy("part").parquet(batch_folder(f"{base}/{name}", batch))
            gone = taken.where(F.col("taken_in").isNotNull())
            write_batch(gone.select(*POSITION, "taken_in"), f"{base}/replaced", batch)
            change = taken.select("set_id", "reason", F.lit(1).alias("lines")).unionByName(
                gone.select(F.col("held_set_id").alias("set_id"), F.col("held_reason").alias("reason"), F.lit(-1).alias("lines"))
            )
            write_batch(change.groupBy("set_id", "reason").agg(F.sum("lines").alias("lines")), f"{base}/counts", batch)
        finally:
            taken.unpersist()
    finally:
        landed.unpersist()
