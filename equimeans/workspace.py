"""Where jobs keep checkpoints and the tables they write.

Everything goes under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage so that any executor or a restarted driver
can read it. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "equimeans.output.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally when it is missing."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder on shared storage"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="equimeans-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Folder of a written table: ``equimeans.output.dir`` or the checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{work_dir(spark)}/equimeans"
    return f"{base.rstrip('/')}/{name}"


def new_path(spark: SparkSession, name: str) -> str:
    """A new folder name for an intermediate table in the shared checkpoint folder."""
    return f"{work_dir(spark)}/equimeans/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and return the table as stored.

    What reads it repeats none of its work, and it outlives the executors that made it.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> int:
    """Count a table that must stay small, failing loudly when it does not.

    Used before a table is broadcast or collected, so that neither grows with
    the data unnoticed.
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to broadcast it")
    return n


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder this library wrote earlier in the same run, on any Hadoop file system."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def write_small_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file from the driver: to a temporary name, then renamed into place."""
    hpath, fs = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    fs.delete(hpath, False)
    fs.rename(tmp, hpath)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver, atomically."""
    write_small_bytes(spark, path, text.encode("utf-8"))


def read_small_file(spark: SparkSession, path: str) -> str:
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, or nothing when it does not exist."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def files_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """Identity of the files behind a scan: paths, sizes and modification times.

    Used to key resumable work, so that a changed input is never resumed from
    state computed on the old one. Each folder is listed once, whatever the
    number of files in it.
    """
    folders: dict[str, set[str]] = {}
    for path in df.inputFiles():
        folder, _slash, name = unquote(path).rpartition("/")
        folders.setdefault(folder, set()).add(name)
    parts = []
    for folder, names in folders.items():
        hpath, fs = _fs(spark, folder)
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name in names:
                parts.append(f"{folder}/{name}|{st.getLen()}|{st.getModificationTime()}")
    return "\n".join(sorted(parts))
