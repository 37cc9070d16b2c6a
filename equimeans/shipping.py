"""Make this package importable by Python workers.

Tasks that run NumPy kernels unpickle functions from this package. When the
package is not installed on the executors, it is zipped once per Spark
context into the shared checkpoint folder (named by its content, so repeated
runs reuse it) and distributed with ``addPyFile``, the programmatic
``--py-files``.
"""

from __future__ import annotations

import hashlib
import io
import os
import threading
import zipfile

from pyspark.sql import SparkSession

from equimeans.workspace import list_names, work_dir, write_small_bytes

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def _archive() -> bytes:
    pkg = _package_dir()
    root = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in sorted(os.walk(pkg)):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, root), date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as src:
                        zf.writestr(info, src.read())
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg = _package_dir()
        if "site-packages" in pkg or "dist-packages" in pkg:
            _SHIPPED.add(key)
            return
        data = _archive()
        folder = f"{work_dir(spark)}/equimeans/pyfiles/{hashlib.sha1(data).hexdigest()[:16]}"
        if "equimeans.zip" not in list_names(spark, folder):
            write_small_bytes(spark, f"{folder}/equimeans.zip", data)
        sc.addPyFile(f"{folder}/equimeans.zip")
        _SHIPPED.add(key)
