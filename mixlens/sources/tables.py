"""Reading the ledger tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mixlens import schemas

# Table name -> declared schema, for the six tables the jobs read.
DECLARED = {
    "ledger_entries": schemas.LEDGER,
    "external_entries": schemas.EXTERNAL,
    "ledger_archive": schemas.ARCHIVE,
    "app_users": schemas.USERS,
    "transfer_requests": schemas.REQUESTS,
    "feature_catalog": schemas.CATALOG,
}


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def _column_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names in each file's footer, once for each set of names."""
    found = set()
    for batch in batches:
        for path in batch.column("path").to_pylist():
            scheme, _, rest = path.partition(":")
            # Hadoop writes file:/folder and s3a://bucket where Arrow expects file:///folder and s3://bucket.
            uri = f"{scheme.replace('s3a', 's3')}://{quote(rest.removeprefix('//'))}"
            system, name = fs.FileSystem.from_uri(uri)
            found.add(tuple(sorted(pq.read_schema(name, filesystem=system).names)))
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.string()))], names=["columns"])


def verify_schema(spark: SparkSession, path: str, schema) -> None:
    """Fail when any file under ``path`` has other columns or types than declared.

    ``mergeSchema`` reads every footer in a distributed job, so a file with
    more columns or other types shows in the merged schema or makes the merge
    fail.  A file that lacks a column doesn't, so a second job compares the
    column names of each file.  Its tasks open the footers with Arrow.
    """
    try:
        actual = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:  # conflicting types in different files
        raise SchemaMismatch(f"{path}: files disagree on their schema: {error}") from error
    found = {f.name: f.dataType for f in actual.fields}
    wanted = {f.name: f.dataType for f in schema.fields}
    if found != wanted:
        raise SchemaMismatch(f"{path}: expected {wanted}, found {found}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    for row in files.mapInArrow(_column_sets, "columns array<string>").distinct().collect():
        if lacking := wanted.keys() - set(row["columns"]):
            raise SchemaMismatch(f"{path}: a file lacks the columns {sorted(lacking)}")


def read_table(spark: SparkSession, path: str, schema, verify: bool = False) -> DataFrame:
    """Read Parquet with a declared schema (no inference); optionally check the files first."""
    if verify:
        verify_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder, as lazy DataFrames."""

    ledger: DataFrame
    external: DataFrame
    archive: DataFrame
    users: DataFrame
    requests: DataFrame
    catalog: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, verify: bool = False) -> "Tables":
        def read(name: str) -> DataFrame:
            return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", DECLARED[name], verify)

        return cls(
            ledger=read("ledger_entries"),
            external=read("external_entries"),
            archive=read("ledger_archive"),
            users=read("app_users"),
            requests=read("transfer_requests"),
            catalog=read("feature_catalog"),
        )
