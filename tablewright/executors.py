"""Distribute this package to the executors for the few steps that run Python workers."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tablewright.sources.storage import Location
from tablewright.workspace import create_scratch_dir

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        target = Location(spark, create_scratch_dir(spark)) / f"{package_dir.name}.zip"
        target.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(
            target.file_system.makeQualified(target.hadoop_path).toString()
        )
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
