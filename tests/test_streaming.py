"""Streaming jobs: files landing over time, restarts and agreement with batch results."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from equimeans.plans import centre_jobs, line_jobs, point_jobs
from equimeans.sources.lines import parse_lines
from equimeans.streaming import jobs
from equimeans.streaming.line_tables import current_counts, current_lines, take_lines


def _landing(spark, source_dir, table, parts):
    """A fresh landing folder with the catalogue tables and the first part of ``table``."""
    folder = tempfile.mkdtemp(prefix="equimeans-landing-")
    for name in ("point_sets", "center_sets"):
        shutil.copy(os.path.join(source_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    rows = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    pieces = rows.randomSplit([1.0] * parts, seed=5)
    return folder, pieces


def _land(piece, folder, table, i):
    scratch = tempfile.mkdtemp(prefix="equimeans-part-")
    piece.coalesce(1).write.mode("overwrite").parquet(scratch)
    (data,) = [f for f in os.listdir(scratch) if f.endswith(".parquet")]
    shutil.copy(os.path.join(scratch, data), os.path.join(folder, f"{table}-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_group_counts_survive_restarts(spark, sf_small):
    folder, pieces = _landing(spark, sf_small, "points", 2)
    _land(pieces[0], folder, "points", 1)
    first = {r.set_id: r.n for r in jobs.stream_group_counts(spark, folder).collect()}
    _land(pieces[1], folder, "points", 2)
    # A second start finds its checkpoint and adds only the new file.
    both = {r.set_id: (r.n, r.n_a, r.n_b) for r in jobs.stream_group_counts(spark, folder).collect()}
    again = {r.set_id: (r.n, r.n_a, r.n_b) for r in jobs.stream_group_counts(spark, folder).collect()}
    batch = {
        r.set_id: (r.n, r.n_a, r.n_b)
        for r in point_jobs.group_counts(spark, sf_small).collect()
    }
    assert both == batch and again == batch
    assert sum(first.values()) < sum(n for n, _, _ in batch.values())


def test_streamed_costs_match_batch(spark, sf_small):
    folder, pieces = _landing(spark, sf_small, "points", 3)
    for i, piece in enumerate(pieces):
        _land(piece, folder, "points", i)
    streamed = {(r.center_set_id, r.grp): (r.n, r.cost) for r in jobs.stream_group_costs(spark, folder).collect()}
    batch = {(r.center_set_id, r.grp): (r.n, r.cost) for r in centre_jobs.group_costs(spark, sf_small).collect()}
    assert streamed.keys() == batch.keys()
    for k, (n, cost) in batch.items():
        assert streamed[k][0] == n and streamed[k][1] == pytest.approx(cost, rel=1e-9, abs=1e-12)
    obj = {r.center_set_id: (r.phi, r.phi_ab) for r in jobs.stream_fair_objective(spark, folder).collect()}
    ref = {r.center_set_id: (r.phi, r.phi_ab) for r in centre_jobs.fair_objective(spark, sf_small).collect()}
    assert obj.keys() == ref.keys()
    for k, (phi, phi_ab) in ref.items():
        assert obj[k][0] == pytest.approx(phi, rel=1e-9)


def test_streamed_assignments_are_exactly_once(spark, sf_small):
    folder, pieces = _landing(spark, sf_small, "points", 2)
    _land(pieces[0], folder, "points", 1)
    jobs.stream_assign_points(spark, folder)
    _land(pieces[1], folder, "points", 2)
    streamed = jobs.stream_assign_points(spark, folder)
    batch = centre_jobs.assign_nearest(spark, sf_small)
    cols = ["center_set_id", "point_id", "cluster", "sq_dist"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_late_earlier_copy_replaces_taken_one(spark, sf_small):
    # Made-up deliveries: the same file position arrives twice, the earlier copy landing second.
    folder = tempfile.mkdtemp(prefix="equimeans-landing-")
    shutil.copy(os.path.join(sf_small, "point_sets.parquet"), os.path.join(folder, "point_sets.parquet"))
    set_id, dim = spark.read.parquet(os.path.join(sf_small, "point_sets.parquet")).where("dim = 2").select("set_id", "dim").first()
    schema = "set_id bigint, file_name string, line_no bigint, line string, arrived_at string"

    def lines(rows):
        return spark.createDataFrame(rows, schema).withColumn("arrived_at", F.to_timestamp("arrived_at"))

    _land(lines([(set_id, "f.csv", 1, "2.0,2.0,B", "2026-01-05 00:00:00"), (set_id, "f.csv", 2, "x,y,A", "2026-01-05 00:00:00")]), folder, "point_lines", 1)
    _land(lines([(set_id, "f.csv", 1, "1.0,1.0,A", "2026-01-02 00:00:00"), (set_id, "f.csv", 2, "3.0,3.0,A", "2026-01-09 00:00:00")]), folder, "point_lines", 2)
    got = {r.line_no: (r.features, r.grp) for r in jobs.stream_ingest_point_lines(spark, folder).collect()}
    assert got == {1: ([1.0, 1.0], "A")}
    counts = {r.reason: r.lines for r in jobs.stream_validation_counts(spark, folder).collect()}
    assert counts == {"valid": 1, "non_numeric": 1}


def test_repeated_batch_replaces_itself(spark, sf_small):
    # Made-up lines; the second batch is taken twice, as after a failure.
    base = tempfile.mkdtemp(prefix="equimeans-lines-")
    sets = spark.read.parquet(os.path.join(sf_small, "point_sets.parquet"))
    set_id = sets.where("dim = 2").first().set_id
    schema = "set_id bigint, file_name string, line_no bigint, line string, arrived_at string"

    def batch(rows):
        lines = spark.createDataFrame(rows, schema).withColumn("arrived_at", F.to_timestamp("arrived_at"))
        return parse_lines(lines, sets)

    take_lines(batch([(set_id, "f", 1, "2,2,B", "2026-01-05"), (set_id, "f", 2, "oops", "2026-01-05")]), base, 0)
    second = batch([(set_id, "f", 2, "3,3,A", "2026-01-04"), (set_id, "f", 1, "9,9,A", "2026-01-06"), (set_id, "g", 1, "4,4,A", "2026-01-06")])
    for _attempt in range(2):
        take_lines(second, base, 1)
        points = current_lines(spark, base, "points").select("file_name", "line_no", "features").collect()
        assert sorted(map(tuple, points)) == [("f", 1, [2.0, 2.0]), ("f", 2, [3.0, 3.0]), ("g", 1, [4.0, 4.0])]
        assert current_lines(spark, base, "quarantine").count() == 0
        assert [tuple(r) for r in current_counts(spark, base).collect()] == [(set_id, "valid", 3)]
    # Only what changed was written: the later copy of the first line was not.
    written = spark.read.parquet(f"{base}/points").where("batch_id = 1").select("file_name", "line_no").collect()
    assert sorted(map(tuple, written)) == [("f", 2), ("g", 1)]


def test_lines_in_any_order_match_batch(spark, sf_small):
    folder, _ = _landing(spark, sf_small, "point_lines", 1)
    # The newest deliveries land first, and the stream stops and starts again in between.
    ordered = spark.read.parquet(os.path.join(sf_small, "point_lines.parquet"))
    cuts = ordered.agg(F.percentile_approx("arrived_at", [0.3, 0.6])).first()[0]
    age = F.when(F.col("arrived_at") > cuts[1], 0).when(F.col("arrived_at") > cuts[0], 1).otherwise(2)
    for part in range(3):
        _land(ordered.where(age == part), folder, "point_lines", part)
        streamed = jobs.stream_ingest_point_lines(spark, folder)
    batch = line_jobs.ingest_point_lines(spark, sf_small)
    s = sorted((r.file_name, r.line_no, r.set_id, tuple(r.features), r.grp) for r in streamed.collect())
    b = sorted((r.file_name, r.line_no, r.set_id, tuple(r.features), r.grp) for r in batch.collect())
    assert s == b
    counts = {(r.set_id, r.reason): r.lines for r in jobs.stream_validation_counts(spark, folder).collect()}
    verdicts = line_jobs.validate_point_lines(spark, sf_small)
    assert counts == {(r.set_id, r.reason): r["count"] for r in verdicts.groupBy("set_id", "reason").count().collect()}
    failing = verdicts.where("reason != 'valid'").select("file_name", "line_no", "set_id", "reason").collect()
    quarantined = jobs.stream_line_quarantine(spark, folder).drop("line").collect()
    assert sorted(map(tuple, quarantined)) == sorted(map(tuple, failing))


def test_tables_stored_as_folders_are_streamed(spark, sf_small):
    folder, _ = _landing(spark, sf_small, "points", 1)
    spark.read.parquet(os.path.join(sf_small, "points.parquet")).repartition(3).write.parquet(f"{folder}/points.parquet")
    streamed = sorted(map(tuple, jobs.stream_group_counts(spark, folder).collect()))
    assert streamed == sorted(map(tuple, point_jobs.group_counts(spark, sf_small).collect()))


def test_hourly_view_drops_points_behind_the_watermark(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="equimeans-landing-")
    for name in ("point_sets", "center_sets"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    timed = spark.read.parquet(os.path.join(sf_small, "points.parquet")).where(F.col("recorded_at").isNotNull())
    latest = timed.agg(F.max("recorded_at")).first()[0]
    recent = timed.where(F.col("recorded_at") >= F.lit(latest) - F.expr("INTERVAL 2 DAYS"))
    old = timed.where(F.col("recorded_at") < F.lit(latest) - F.expr("INTERVAL 10 DAYS"))
    _land(recent, folder, "points", 1)
    first = jobs.stream_hourly_group_costs(spark, folder).agg(F.sum("n")).first()[0]
    _land(old, folder, "points", 2)
    after = jobs.stream_hourly_group_costs(spark, folder)
    # The old points arrive after the watermark passed them, so no hour gains points.
    assert after.agg(F.sum("n")).first()[0] == first
    assert after.where(F.col("hour_start") < F.lit(latest) - F.expr("INTERVAL 10 DAYS")).count() == 0
    assert first > 0
