"""Exact distance cut-offs: how far the nearest share of a group's points reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rank error of the first bounds is at most one part in this many.
ACCURACY = 10_000


def cut_offs(distances: DataFrame, percent: int) -> DataFrame:
    """Per ``model_id, grp``: the smallest ``sq_dist`` within which at least ``percent`` % of the rows lie.

    Spark's quantile sketch gives two distances that the cut-off lies between.
    The distances from one to the other, about 4 in 10,000, are then counted
    exactly; those below need only their number. Small groups are counted whole.
    The input is read twice, so pass it persisted.

    Where the distances are counted already, with a column ``n``, they are read
    once and only their counts are put in order.
    """
    key = ["model_id", "grp"]
    if "n" in distances.columns:
        counted = distances.groupBy(*key, "sq_dist").agg(F.sum("n").alias("n"))
        whole = F.sum("n").over(Window.partitionBy(*key))
        return _reached(counted.withColumn("rank", F.floor((whole * percent + 99) / 100)))
    share, slack = percent / 100, 2 / ACCURACY
    near = F.percentile_approx("sq_dist", [max(share - slack, 0.0), min(share + slack, 1.0)], ACCURACY)
    sketched = F.col("n") > ACCURACY
    bounds = (
        distances.groupBy(*key)
        .agg(F.count("*").alias("n"), near.alias("near"), F.max("sq_dist").alias("farthest"))
        .select(
            *key,
            F.floor((F.col("n") * percent + 99) / 100).alias("rank"),
            F.when(sketched, F.col("near")[0]).otherwise(0.0).alias("low"),
            F.when(sketched, F.col("near")[1]).otherwise(F.col("farthest")).alias("high"),
        )
    )
    # Everything below the lower bound is one value, which the tasks add up before the shuffle.
    counted = (
        distances.join(F.broadcast(bounds), key)
        .where("sq_dist <= high")
        .groupBy(*key, "rank", F.when(F.col("sq_dist") >= F.col("low"), F.col("sq_dist")).otherwise(-1.0).alias("sq_dist"))
        .agg(F.count("*").alias("n"))
    )
    return _reached(counted)


def _reached(counted: DataFrame) -> DataFrame:
    """Per ``model_id, grp``: the smallest ``sq_dist`` at which the counts ``n`` add up to ``rank``."""
    key = ["model_id", "grp"]
    within = F.sum("n").over(Window.partitionBy(*key).orderBy("sq_dist"))
    return (
        counted.withColumn("within", within).where("within >= rank").groupBy(*key).agg(F.min("sq_dist").alias("cut_off"))
    )
