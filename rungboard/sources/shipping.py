"""Distribute the package so that it can be imported by the executors' Python workers."""

import io
from importlib import resources
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from rungboard.sources import files
from rungboard.sources.scratch import new_scratch_path

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors via shared storage, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    pending = [("rungboard", resources.files("rungboard"))]
    with ZipFile(zip_buffer, "w") as archive:
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark)}.zip"
    files.create_file_atomically(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
