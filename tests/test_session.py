"""Tables stored between steps, and the memory that their rows need on the way."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from returnflow.session import BATCH_BYTES, numbered, stored, work_dir


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([len(batch)]), "bytes": pa.array([batch.nbytes])})

    texts = spark.range(0, 2_000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").agg(F.sum("rows"), F.max("bytes")).first()
    assert found[0] == 2_000 and found[1] < 5 << 20
    assert spark.conf.get(BATCH_BYTES, None) is None


def test_rows_of_files_are_numbered_without_python_workers(spark):
    path = work_dir(spark, "numbered-files")
    spark.range(0, 100, 1, 4).write.parquet(path)
    rows = numbered(spark.read.parquet(path))
    assert "ExistingRDD" not in rows._jdf.queryExecution().toString()
    assert rows.select("place").distinct().count() == 100
    assert sorted(r.id for r in rows.select("row.id").collect()) == list(range(100))
