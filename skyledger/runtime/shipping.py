"""Distribute the library to executors that do not have it installed."""

import io
import weakref
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from skyledger.runtime.files import to_qualified_uri, make_unique_path, write_bytes
from skyledger.runtime.scratch import get_checkpoint_dir

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package's sources and distribute them to the Python workers, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files("skyledger"), "skyledger")
    path = f"{make_unique_path(get_checkpoint_dir(spark), 'skyledger')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(to_qualified_uri(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
