"""A table that grows by batches without rewriting what is stored, and without ever more files to read.

Batches are numbered from 1, and each writes one part.  The part of an odd number holds that batch alone; others also take in
the parts before them, as many as the number has factors of two: part 6 holds batches 5 and 6, part 8 all of 1 to 8.  So the
table after any batch is the merge of a few parts, at most one per binary digit of its number, and a row is rewritten only
as often as the number of batches doubles.

A part depends on the batch and on earlier parts alone.  A batch that runs again replaces its own part, and so
counts once.  ``merge`` must give the same result whether rows are merged at once or in steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parts_up_to(number: int) -> list[int]:
    """The parts that together hold the batches from 1 to ``number``."""
    parts = []
    while number:
        parts.append(number)
        number &= number - 1
    return parts


class BatchLog:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], partition: str | None = None):
        self.spark, self.folder, self.schema, self.merge, self.partition = spark, folder.rstrip("/"), schema, merge, partition

    def _parts(self, numbers: list[int]) -> DataFrame:
        if not numbers:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.folder}/batch={n}" for n in numbers]
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*paths).select(self.schema.names)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def add(self, rows: DataFrame, number: int) -> None:
        """Store batch ``number``; all earlier ones must be there."""
        taken_in = [n for n in parts_up_to(number - 1) if n > number & (number - 1)]
        part = self._typed(self.merge(self._typed(rows).unionByName(self._parts(taken_in))))
        writer = part.write.mode("overwrite")
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(f"{self.folder}/batch={number}")

    def read(self, number: int | None = None, where: F.Column | None = None) -> DataFrame:
        """The table after batch ``number``, or after the last one.  ``where`` may name the partition column, to read less."""
        rows = self._parts(parts_up_to(self.last() if number is None else number))
        return self._typed(self.merge(rows if where is None else rows.where(where)))

    def last(self) -> int:
        """The number of the last batch that is stored completely."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        root = path(self.folder)
        store = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(root):
            return 0
        names = [status.getPath().getName() for status in store.listStatus(root)]
        numbers = sorted((int(name.partition("=")[2]) for name in names if name.startswith("batch=")), reverse=True)
        return next((n for n in numbers if store.exists(path(f"{self.folder}/batch={n}/_SUCCESS"))), 0)
