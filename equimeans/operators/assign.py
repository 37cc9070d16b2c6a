"""Nearest-centre assignment and the one-pass cluster statistics built on it.

Centres are model state: K x D values per centre set, independent of the
number of points. They are size-checked, collected once and broadcast; the
points are never shuffled for assignment. Every centre set of a point set is
evaluated in the same pass over that set's points.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equimeans.functions.kernels import (
    Model,
    ModelBook,
    assign_batches,
    distance_count_batches,
    pack_batches,
    partial_stats_batches,
)
from equimeans.shipping import ship_package
from equimeans.sources.points import is_finite
from equimeans.workspace import stored

# Upper bound on centre coordinates shipped to tasks (8 bytes each: 400 MB).
MAX_CENTRE_VALUES = 50_000_000

LONG_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("grp", T.StringType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
    ]
)


BLOCK_SCHEMA = "set_id bigint, n int, matrix binary, codes binary, labels array<string>"
COUNT_SCHEMA = "model_id bigint, grp string, sq_dist double, n bigint"


def usable_centres(centres: DataFrame, dims: DataFrame) -> DataFrame:
    """Centre sets whose every centre is finite, has its point set's dimension
    and whose clusters are distinct; other sets cannot be applied.

    ``centres`` has ``model_id, set_id, cluster, center``; ``dims`` has ``set_id, dim``.
    """
    joined = centres.join(F.broadcast(dims), "set_id", "left")
    ok_row = (
        F.col("dim").isNotNull()
        & F.col("center").isNotNull()
        & F.col("cluster").isNotNull()
        & (F.size("center") == F.col("dim"))
        & F.forall("center", is_finite)
    )
    verdict = joined.groupBy("model_id").agg(
        F.min(F.when(ok_row, 1).otherwise(0)).alias("ok"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cluster").alias("clusters"),
        F.countDistinct("set_id").alias("sets"),
    )
    good = verdict.where((F.col("ok") == 1) & (F.col("rows") == F.col("clusters")) & (F.col("sets") == 1))
    return centres.join(good.select("model_id"), "model_id", "left_semi")


def collect_book(centres: DataFrame) -> ModelBook:
    """Collect ``model_id, set_id, cluster, center`` into a ``ModelBook`` after a size check."""
    total = centres.agg(F.coalesce(F.sum(F.size("center")), F.lit(0))).first()[0]
    if total > MAX_CENTRE_VALUES:
        raise ValueError(f"{total} centre values exceed the broadcast bound of {MAX_CENTRE_VALUES}")
    rows = centres.select("model_id", "set_id", "cluster", "center").collect()
    return book_from_rows((r.model_id, r.set_id, r.cluster, r.center) for r in rows)


def book_from_rows(rows: Iterable[tuple[int, int, int, list[float]]]) -> ModelBook:
    grouped: dict[int, tuple[int, list[tuple[int, list[float]]]]] = {}
    for model_id, set_id, cluster, center in rows:
        grouped.setdefault(int(model_id), (int(set_id), []))[1].append((int(cluster), center))
    book = ModelBook()
    for model_id in sorted(grouped):
        set_id, members = grouped[model_id]
        members.sort(key=lambda m: m[0])
        book.add(
            set_id,
            Model(
                model_id=model_id,
                clusters=np.array([m[0] for m in members], dtype=np.int32),
                centers=np.array([m[1] for m in members], dtype=np.float64),
            ),
        )
    return book


def centres_frame(spark: SparkSession, book: ModelBook) -> DataFrame:
    """The centres of a book as ``model_id, set_id, cluster, center``."""
    rows = [
        (m.model_id, set_id, int(c), [float(v) for v in vec])
        for set_id, models in book.by_set.items()
        for m in models
        for c, vec in zip(m.clusters, m.centers)
    ]
    schema = "model_id bigint, set_id bigint, cluster int, center array<double>"
    return spark.createDataFrame(rows, schema)


def _source(points: DataFrame, book: ModelBook, extra: Iterable[str]) -> DataFrame:
    """The needed columns of the points of sets that have models. Batch input
    is sorted by set within each partition (no shuffle), so the kernels see
    long runs of one set per Arrow batch."""
    cols = ["set_id", "features"] + [c for c in extra if c not in ("set_id", "features")]
    src = points.select(*cols).where(F.col("set_id").isin(book.set_ids()))
    return src if points.isStreaming else src.sortWithinPartitions("set_id")


def assign_nearest(
    points: DataFrame,
    book: ModelBook,
    passthrough: Iterable[str] = ("point_id",),
    exact: bool = True,
) -> DataFrame:
    """One row per point and model of its set: ``passthrough..., model_id, cluster, sq_dist``.

    ``exact=True`` ranks centres by directly summed squared differences, so
    ties (identical centres) go to the lowest cluster. ``exact=False`` ranks by
    one matrix product per batch, for large K x D, where only a near-tie within
    rounding error may resolve either way; the reported distance is exact.
    """
    passthrough = list(passthrough)
    spark = points.sparkSession
    ship_package(spark)
    src = _source(points, book, passthrough)
    handle = spark.sparkContext.broadcast(book)
    fields = [src.schema[c] for c in passthrough] + [
        T.StructField("model_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("sq_dist", T.DoubleType()),
    ]

    def run(batches):
        yield from assign_batches(batches, handle.value, passthrough, exact)

    return src.mapInArrow(run, T.StructType(fields))


def sum_vectors(df: DataFrame, keys: list[str], vectors: list[str], scalars: list[str]) -> DataFrame:
    """Element-wise sums of array columns per key, with plain sums of scalars.

    Arrays are exploded by position and summed with an ordinary hash aggregate,
    then reassembled; the data here is already partially aggregated.
    """
    zipped = F.arrays_zip(*[F.col(v) for v in vectors]).alias("z")
    exploded = df.select(*keys, *scalars, F.posexplode(zipped).alias("j", "z"))
    per_dim = exploded.groupBy(*keys, "j").agg(
        *[F.sum(F.when(F.col("j") == 0, F.col(s))).alias(s) for s in scalars],
        *[F.sum(F.col("z")[v]).alias(v) for v in vectors],
    )
    parts = F.array_sort(F.collect_list(F.struct("j", *vectors)))
    return (
        per_dim.groupBy(*keys)
        .agg(*[F.max(s).alias(s) for s in scalars], parts.alias("parts"))
        .select(*keys, *scalars, *[F.col("parts")[v].alias(v) for v in vectors])
    )


def is_packed(points: DataFrame) -> bool:
    return "matrix" in points.columns


def packed(points: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """``set_id, features, grp`` as blocks of points, for cluster statistics that are taken many times.

    Spark hands a persisted block to a task as it is, where single points are
    converted one by one in every pass. The points of a set must have equal dimensions.
    Blocks can be selected by the columns named in ``by``, which all points of a block share.
    """
    ship_package(points.sparkSession)
    by = list(by)
    rows = points.select("set_id", "features", "grp", *by).sortWithinPartitions("set_id", *by)
    schema = T.StructType([*T.StructType.fromDDL(BLOCK_SCHEMA), *(rows.schema[name] for name in by)])
    return rows.mapInArrow(lambda batches: pack_batches(batches, by), schema)


def _blocks_or_points(points: DataFrame, book: ModelBook) -> DataFrame:
    if is_packed(points):
        return points.where(F.col("set_id").isin(book.set_ids()))
    return _source(points, book, ["grp"])


def distance_counts(
    points: DataFrame, book: ModelBook, exact: bool = True, bins: dict[int, dict[str, float]] | None = None
) -> DataFrame:
    """Per model, label A or B and squared distance to the nearest centre, the number of points: ``n``.

    Distances are rounded down to narrow bins. ``bins`` names a bin per model and
    label whose distances stay exact; those below are then -1, those above infinite.
    A sum is given per task, so equal distances come more than once.
    """
    spark = points.sparkSession
    ship_package(spark)
    handle = spark.sparkContext.broadcast(book)

    def run(batches):
        yield from distance_count_batches(batches, handle.value, exact, bins)

    return _blocks_or_points(points, book).mapInArrow(run, COUNT_SCHEMA)


def long_stats(
    points: DataFrame,
    book: ModelBook,
    exact: bool = True,
    reach: dict[int, dict[str, float]] | None = None,
    merged: bool = False,
) -> DataFrame:
    """Cluster statistics in long form: ``model_id, cluster, grp, j, a, b``.

    Row ``j = -1`` has the count (``a``) and the sum of squared distances to
    the centre (``b``); row ``j >= 0`` has coordinate j's sum over the points
    (``a``) and over point minus centre (``b``). One pass over the points:
    tasks assign and pre-aggregate their points, and a single hash aggregate
    finishes, so the shuffle carries at most a few rows per task, key and
    coordinate. The result is model-sized. ``reach`` leaves out the points of a
    model and label that lie beyond a squared distance. ``merged`` counts all
    labels but A and B as ``other``. The points may be ``packed``.
    """
    spark = points.sparkSession
    ship_package(spark)
    src = _blocks_or_points(points, book)
    handle = spark.sparkContext.broadcast(book)

    def run(batches):
        yield from partial_stats_batches(batches, handle.value, exact, reach or {}, merged)

    partial = src.mapInArrow(run, LONG_SCHEMA)
    return partial.groupBy("model_id", "cluster", "grp", "j").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def cluster_stats(points: DataFrame, book: ModelBook, exact: bool = True) -> DataFrame:
    """Per model, cluster and exact label: ``n``, ``vec_sum`` (sum of points),
    ``shift_sum`` (sum of point minus centre) and ``sq_sum`` (sum of squared
    distances to the centre).

    Everything the clustering needs follows from these sums: means, the
    scatter around each group mean (``sq_sum - |shift_sum|^2 / n``, stable
    because it is taken around the nearby centre), group costs and the fair
    objective.
    """
    long = long_stats(points, book, exact)
    parts = F.array_sort(F.collect_list(F.when(F.col("j") >= 0, F.struct("j", "a", "b"))))
    wide = long.groupBy("model_id", "cluster", "grp").agg(
        F.max(F.when(F.col("j") == -1, F.col("a"))).cast("bigint").alias("n"),
        F.max(F.when(F.col("j") == -1, F.col("b"))).alias("sq_sum"),
        parts.alias("parts"),
    )
    return wide.select(
        "model_id",
        "cluster",
        "grp",
        "n",
        F.col("parts.a").alias("vec_sum"),
        F.col("parts.b").alias("shift_sum"),
        "sq_sum",
    )


def stored_cluster_stats(points: DataFrame, book: ModelBook, exact: bool = True) -> DataFrame:
    """``cluster_stats`` computed now and stored, for queries that read them more than once."""
    return stored(cluster_stats(points, book, exact), "cluster-stats")
