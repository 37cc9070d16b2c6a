"""Idempotent sinks for streaming queries.

A micro-batch can be replayed after a failure. Every sink here writes a batch
to a folder named by its batch id and overwrites that folder, so a replay
replaces the first attempt instead of adding to it. Together with the query's
checkpoint, results are exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def batch_folder(path: str, epoch_id: int) -> str:
    return f"{path}/{BATCH}={epoch_id:012d}"


def write_batch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, epoch_id))


def upsert_log(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for an update-mode aggregation: each batch's
    changed rows are logged under its batch id."""

    def write(df: DataFrame, epoch_id: int) -> None:
        write_batch(df, path, epoch_id)

    return write


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_rows(spark: SparkSession, path: str, keys: list[str], empty_schema: str) -> DataFrame:
    """Current value of every key: the row from the latest batch that changed it."""
    log = read_log(spark, path)
    if log is None:
        return spark.createDataFrame([], empty_schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, "v.*")
