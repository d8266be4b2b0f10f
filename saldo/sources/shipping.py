"""Making this package importable by the Python workers of a session.

Operators that run Python inside tasks (the workbook decoder) need the package on
every executor.  When it is not installed there, a zip of it is added to the
session with ``SparkContext.addPyFile``, once per session.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[int, str]] = set()


def _zip_package(package_dir: str, target: str) -> str:
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Add a zip of ``package_dir`` (default: this package) to the session."""
    package_dir = package_dir or os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    # Only the driver reads this folder: addPyFile sends the zip to the executors.
    folder = tempfile.mkdtemp(prefix="saldo-pyfiles-")
    zipped = _zip_package(package_dir, os.path.join(folder, os.path.basename(package_dir) + ".zip"))
    spark.sparkContext.addPyFile(zipped)
    _SHIPPED.add(key)
