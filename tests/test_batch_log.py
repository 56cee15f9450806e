"""Tables that grow by batches, on small rows made up for the tests."""

import os

from pyspark.sql import functions as F

from mixlens import schemas
from mixlens.sources.batch_log import BatchLog, parts_up_to

SCHEMA = schemas.StructType([schemas.StructField("key", schemas.LongType()), schemas.StructField("n", schemas.LongType())])


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_batches_add_up_and_a_repeated_one_counts_once(spark, scratch):
    log = BatchLog(spark, f"{scratch}/sums", SCHEMA, lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))
    assert log.last() == 0 and log.read().isEmpty()
    want = {}
    for number in range(1, 10):
        batch = [(number % 3, number), (7, 1)] if number != 5 else []  # a batch may be empty
        for key, n in batch:
            want[key] = want.get(key, 0) + n
        before = files(f"{scratch}/sums")
        rows = spark.createDataFrame(batch, SCHEMA)
        log.add(rows, number)
        if number in (4, 9):
            log.add(rows, number)  # as after a stop between storing the batch and noting it
        assert before.items() <= files(f"{scratch}/sums").items()  # nothing stored earlier was touched
        assert log.last() == number and {r["key"]: r["n"] for r in log.read().collect()} == want


def test_few_parts_hold_all_batches():
    assert parts_up_to(6) == [6, 4] and parts_up_to(8) == [8]
    assert max(len(parts_up_to(n)) for n in range(1, 1024)) == 10
