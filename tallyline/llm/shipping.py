"""Making this package importable where Python functions run."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tallyline

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per application.

    A package that itself came as a zip file (``--py-files``) is there already.
    """
    folder, sc = Path(tallyline.__file__).parent, spark.sparkContext
    if sc.applicationId in _SHIPPED or not folder.is_dir():
        return
    target = Path(tempfile.mkdtemp(prefix="tallyline-package-")) / "tallyline.zip"
    with zipfile.ZipFile(target, "w") as out:
        for path in sorted(folder.rglob("*.py")):
            out.write(path, path.relative_to(folder.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
