"""Making this package importable in the executors' Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Send the package's source files to the executors, once per application,
    so that jobs run on clusters where it is not installed."""
    context = spark.sparkContext
    if getattr(context, "_marketlens_shipped", False) or not PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="marketlens-package-")) / "marketlens_package.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(PACKAGE.rglob("*.py")):
            out.write(path, path.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
    context._marketlens_shipped = True
