"""Plain files that tasks write to and read from the shared folder.

Tasks open files by URI with Arrow's file systems, so the shared folder may be a mounted disk or an
object store.  Each attempt of a task writes files under names of its own and returns the names;
a table keeps those of the attempts that counted.  Files that a lost attempt leaves are not in it.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mixlens.session import shared_path


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a fresh folder below the shared root."""
    path = shared_path(spark, name)
    return path if ":/" in path else f"file://{path}"


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """A file opened for reading at any place."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def spread(places: DataFrame) -> DataFrame:
    """Rows that name files or parts of files, in about as many tasks as rows.

    The rows are short but each is much work, so Spark must not put them together by their size.
    """
    return places.repartition(max(1, min(places.count(), 10_000)), *places.columns)
