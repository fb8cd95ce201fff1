"""Distribute this library to the executors so Python workers can import it without installing it."""

from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from vitalake import filesystem
from vitalake.scratch import scratch_path

# IDs of the applications the library has already been shipped to.
_shipped_apps: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library source and register it with ``addPyFile``, once per application."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        with ZipFile(buffer := BytesIO(), "w") as archive:
            _add_sources(archive, files(__package__), __package__)
        archive_dir = scratch_path(spark, "library")
        filesystem.write_bytes(
            spark, path := f"{archive_dir}/{__package__}-source.zip", buffer.getvalue()
        )
        filesystem.discard(spark, archive_dir, at_exit=True)
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_apps.add(spark.sparkContext.applicationId)


def _add_sources(archive: ZipFile, source_dir: Traversable, prefix: str) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
