"""Intermediate tables in the shared checkpoint folder.

A staged table is written once and read back, so later steps neither repeat
its work nor depend on the executors that made it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from equimeans.workspace import work_dir


def staged_path(df: DataFrame, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{work_dir(df.sparkSession)}/equimeans-llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the stored table."""
    path = staged_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
