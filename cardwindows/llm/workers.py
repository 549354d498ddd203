"""Python code on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

ARCHIVE = "cardwindows-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, whether or not it is installed there.

    Sends its source files once per Spark context.
    """
    context = spark.sparkContext
    if any(os.path.basename(path) == ARCHIVE for path in context.listFiles):
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="package-")), ARCHIVE)
    with zipfile.ZipFile(archive, "w") as target:
        for path in sorted(package.rglob("*.py")):
            target.write(path, path.relative_to(package.parent))
    context.addPyFile(archive)
