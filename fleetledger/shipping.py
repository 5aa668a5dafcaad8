"""Make this package importable by the Python workers of a session."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from fleetledger.folders import write_bytes
from fleetledger.workspace import new_scratch_path

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors via shared storage, once per SparkContext.

    Operators that run Python in tasks call this, so the package need not be installed on executors.
    Does nothing if the package was imported from an archive, which ``spark-submit`` has already
    distributed.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'source')}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)
