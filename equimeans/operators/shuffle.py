"""Random permutation of rows within groups, with consecutive positions.

Rows are ordered by a hash of a seed and their content, so the order repeats
for a seed and does not depend on partitioning. Positions are given without a
window over the group: a range-partitioned sort spreads even a group that
holds a third of all rows over many tasks, and each row's position is its
offset within its task plus the sizes of the group's slices in earlier tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equimeans.workspace import stored


def permute(df: DataFrame, group: str, seed: int, content: list[str], pos: str = "pos") -> DataFrame:
    """``df`` with ``pos``: a random permutation of 0..n-1 within each ``group``.

    ``content`` columns feed the hash; rows equal in all of them are
    interchangeable, so their relative order does not matter. The sorted rows
    are stored in the shared folder, so their order stays the same when a task is run again.
    """
    keyed = df.withColumn("_order", F.xxhash64(F.lit(seed), *[F.col(c) for c in content]))
    ordered = keyed.repartitionByRange(group, "_order").sortWithinPartitions(group, "_order")
    ordered = ordered.withColumn("_task", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    ordered = stored(ordered, "shuffled")
    slices = ordered.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Range partitions hold contiguous runs of groups, so there are at most
    # (tasks + groups) slices: small enough to broadcast whatever the row count.
    placed = ordered.join(F.broadcast(offsets.select(group, "_task", "_offset", "_first")), [group, "_task"])
    return placed.withColumn(pos, F.col("_offset") + F.col("_local") - F.col("_first")).drop(
        "_order", "_task", "_local", "_offset", "_first"
    )
