"""A folder of stored tables and the derived inputs that most jobs share."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.functions.kernels import ModelBook
from equimeans.operators.assign import collect_book, packed, usable_centres
from equimeans.sources.points import set_dims, valid_points
from equimeans.sources.tables import read_table
from equimeans.workspace import files_fingerprint, output_path


# Collected centre sets, per Spark application and identity of the input files.
_BOOKS: dict[tuple[str, str], ModelBook] = {}
_BOOKS_LOCK = threading.Lock()


class Deployment:
    """Lazily read tables of one folder: points, catalogue, centre sets, requests."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def output_path(self, name: str) -> str:
        """Where a job keeps its table ``name`` for this folder."""
        folder = hashlib.sha1(self.base_dir.encode()).hexdigest()[:12]
        return output_path(self.spark, f"{name}/{folder}")

    @cached_property
    def point_sets(self) -> DataFrame:
        return self.table("point_sets")

    @cached_property
    def points(self) -> DataFrame:
        return self.table("points")

    @cached_property
    def dims(self) -> DataFrame:
        return set_dims(self.point_sets)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid stored points with all their columns and ``dim``."""
        return valid_points(self.points, self.point_sets)

    @cached_property
    def center_sets(self) -> DataFrame:
        return self.table("center_sets")

    @cached_property
    def centre_models(self) -> DataFrame:
        """Applicable centre sets as ``model_id, set_id, cluster, center``;
        the model id is the centre set id."""
        raw = self.center_sets.select(
            F.col("center_set_id").alias("model_id"), "set_id", "cluster", "center"
        )
        return usable_centres(raw, self.dims)

    @cached_property
    def book(self) -> ModelBook:
        """The applicable centre sets, collected once per application and input files."""
        key = (self.spark.sparkContext.applicationId, self.fingerprint("center_sets", "point_sets"))
        with _BOOKS_LOCK:
            if key not in _BOOKS:
                _BOOKS[key] = collect_book(self.centre_models)
            return _BOOKS[key]

    def fingerprint(self, *names: str) -> str:
        """Identity of this folder's input files for the named tables."""
        return "\n".join(files_fingerprint(self.spark, self.table(n)) for n in names)

    def model_sets(self) -> dict[int, int]:
        """Point set of each applicable centre set."""
        return {m.model_id: s for s, ms in self.book.by_set.items() for m in ms}

    def model_info(self) -> DataFrame:
        """``center_set_id, set_id, k`` of each applicable centre set."""
        rows = [(m.model_id, s, int(m.centers.shape[0])) for s, ms in self.book.by_set.items() for m in ms]
        return self.spark.createDataFrame(rows, "center_set_id bigint, set_id bigint, k int")

    def cluster_list(self) -> DataFrame:
        """``model_id, cluster`` for every cluster of every applicable centre set."""
        rows = [(m.model_id, int(c)) for ms in self.book.by_set.values() for m in ms for c in m.clusters]
        return self.spark.createDataFrame(rows, "model_id bigint, cluster int")

    def fit_points(self, num_partitions: int | None = None, extra: Sequence[Column] = (), pack: bool = False) -> DataFrame:
        """Valid ``set_id, features, grp`` and ``extra`` columns, persisted for repeated passes.

        Input with fewer partitions than the cluster's parallelism (or than
        ``num_partitions``) is spread round-robin first, so a large set read
        from a few files still uses every core. Within each partition rows are
        sorted by set (no shuffle), so the nearest-centre tasks handle long
        runs of one set at a time. ``pack`` gives blocks of points, which fits and
        cluster statistics read faster, apart by the ``extra`` columns. The caller unpersists.
        """
        pts = self.valid.select("set_id", "features", "grp", *extra)
        target = num_partitions or self.spark.sparkContext.defaultParallelism
        if pts.rdd.getNumPartitions() < target:
            pts = pts.repartition(target)
        # Rows of one set next to each other: each Arrow batch then spans few sets.
        pts = packed(pts, pts.columns[3:]) if pack else pts.sortWithinPartitions("set_id")
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
        pts.count()
        return pts
