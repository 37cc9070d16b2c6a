"""Streaming jobs: points and delivered lines processed as they land.

Stored tables are read with Spark's file stream source, so new files dropped
into the folder are picked up by the next micro-batch. Every query keeps a
checkpoint under the shared checkpoint folder; a restarted query continues
from it, and the sinks (see ``sinks``) make replayed batches harmless.

Each job runs its query until all available input is processed
(``availableNow``) and returns the current result table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.operators.assign import assign_nearest
from equimeans.plans.deployment import Deployment
from equimeans.shipping import ship_package
from equimeans.sources.lines import parse_lines
from equimeans.sources.points import valid_points
from equimeans.streaming.line_tables import current_counts, current_lines, take_lines
from equimeans.streaming.sinks import latest_rows, upsert_log
from equimeans.workspace import output_path, work_dir

# Files taken per micro-batch, which bounds what a batch holds after a long pause.
FILES_PER_BATCH = 1000
# Points recorded this long before the latest recorded time are late and dropped by the hourly view.
HOURLY_LATENESS = "1 day"
# Layout of the queries' state and output; a new layout starts new checkpoints.
STATE_VERSION = 3


def _paths(spark: SparkSession, name: str, base_dir: str) -> tuple[str, str]:
    """Checkpoint and output folders of one stream over one input folder.

    The checkpoint is keyed by the output location too, so pointing the output
    elsewhere starts a fresh query instead of resuming one whose results live
    in the old place.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    out = output_path(spark, f"streams/v{STATE_VERSION}/{name}/{tag}/data")
    key = hashlib.sha1(f"{base_dir.rstrip('/')}|{out}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/equimeans/streams/v{STATE_VERSION}/{name}/{key}/checkpoint", out


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream one table as it grows in ``base_dir``: ``<name>.parquet``, a file or a
    folder of part files, and any ``<name>-<part>.parquet`` delivered later."""
    pattern = f"{base_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    schema = spark.read.parquet(pattern).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(pattern)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _valid_stream(dep: Deployment) -> DataFrame:
    return valid_points(table_stream(dep.spark, dep.base_dir, "points"), dep.point_sets)


def stream_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running N, NA and NB per set while points are loaded."""
    dep = Deployment(spark, base_dir)
    counts = _valid_stream(dep).groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("grp") == "A").alias("n_a"),
        F.count_if(F.col("grp") == "B").alias("n_b"),
    )
    ckpt, out = _paths(spark, "group_counts", base_dir)
    _run(counts.writeStream.outputMode("update").foreachBatch(upsert_log(out)), ckpt)
    return latest_rows(spark, out, ["set_id"], "set_id bigint, n bigint, n_a bigint, n_b bigint")


def stream_assign_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest centre of every arriving valid point in each centre set of its set,
    appended exactly once to a file sink."""
    dep = Deployment(spark, base_dir)
    ship_package(spark)
    assigned = assign_nearest(_valid_stream(dep), dep.book, ["point_id", "loaded_at"]).select(
        F.col("model_id").alias("center_set_id"), "point_id", "loaded_at", "cluster", "sq_dist"
    )
    ckpt, out = _paths(spark, "assign_points", base_dir)
    _run(assigned.writeStream.outputMode("append").format("parquet").option("path", out), ckpt)
    return spark.read.parquet(out).select("center_set_id", "point_id", "loaded_at", "cluster", "sq_dist")


def _label_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and sum of squared distances per centre set and label."""
    dep = Deployment(spark, base_dir)
    ship_package(spark)
    assigned = assign_nearest(_valid_stream(dep), dep.book, ["grp"])
    sums = assigned.groupBy(F.col("model_id").alias("center_set_id"), "grp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sq_sum")
    )
    ckpt, out = _paths(spark, "label_sums", base_dir)
    _run(sums.writeStream.outputMode("update").foreachBatch(upsert_log(out)), ckpt)
    return latest_rows(spark, out, ["center_set_id", "grp"], "center_set_id bigint, grp string, n bigint, sq_sum double")


def stream_group_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label's mean squared distance to every deployed centre set, kept current."""
    sums = _label_sums(spark, base_dir)
    return sums.select("center_set_id", "grp", "n", (F.col("sq_sum") / F.col("n")).alias("cost"))


def stream_fair_objective(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fair objective of every deployed centre set, kept current."""
    costs = stream_group_costs(spark, base_dir)
    return costs.groupBy("center_set_id").agg(
        F.max("cost").alias("phi"),
        F.max(F.when(F.col("grp").isin("A", "B"), F.col("cost"))).alias("phi_ab"),
    )


def stream_hourly_group_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of recording, centre set and label: points and mean squared distance.

    Event time is ``recorded_at``; points more than ``HOURLY_LATENESS`` behind
    the latest recorded time seen are dropped, and closed hours leave the state.
    Points without a recording time are not part of this view.
    """
    dep = Deployment(spark, base_dir)
    ship_package(spark)
    timed = _valid_stream(dep).where(F.col("recorded_at").isNotNull())
    assigned = assign_nearest(timed, dep.book, ["grp", "recorded_at"]).withWatermark("recorded_at", HOURLY_LATENESS)
    hourly = assigned.groupBy(
        F.window("recorded_at", "1 hour").alias("hour"), F.col("model_id").alias("center_set_id"), "grp"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sq_sum"))
    flat = hourly.select(
        F.col("hour.start").alias("hour_start"), "center_set_id", "grp", "n", "sq_sum"
    )
    ckpt, out = _paths(spark, "hourly_costs", base_dir)
    _run(flat.writeStream.outputMode("update").foreachBatch(upsert_log(out)), ckpt)
    latest = latest_rows(
        spark, out, ["hour_start", "center_set_id", "grp"], "hour_start timestamp, center_set_id bigint, grp string, n bigint, sq_sum double"
    )
    return latest.select("hour_start", "center_set_id", "grp", "n", (F.col("sq_sum") / F.col("n")).alias("cost"))


def _line_tables(spark: SparkSession, base_dir: str) -> str:
    """Take in newly landed lines; returns the folder of the lasting line tables."""
    dep = Deployment(spark, base_dir)
    parsed = parse_lines(table_stream(spark, base_dir, "point_lines"), dep.point_sets)
    ckpt, out = _paths(spark, "line_tables", base_dir)
    _run(parsed.writeStream.foreachBatch(lambda rows, batch: take_lines(rows, out, batch)), ckpt)
    return out


def stream_ingest_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid delivered lines, each file position once, loaded as files land."""
    lines = current_lines(spark, _line_tables(spark, base_dir), "points")
    return lines.select("set_id", "file_name", "line_no", "features", "grp")


def stream_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines that failed a check, set aside with the reason so that they can be repaired."""
    lines = current_lines(spark, _line_tables(spark, base_dir), "quarantine")
    return lines.select("file_name", "line_no", "set_id", "reason", "line")


def stream_validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of counted lines per set and verdict."""
    return current_counts(spark, _line_tables(spark, base_dir))
