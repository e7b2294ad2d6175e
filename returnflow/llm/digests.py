"""Hashes of long sequences of texts that Spark keeps in order.

A hash over a whole group needs the group's texts one after the other, but never
together: each task reads its sorted rows and holds one hash state at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = hashlib.sha256().hexdigest()


def joined_sha256(rows: DataFrame, group: str, order: str, text: str, separator: str) -> DataFrame:
    """``group`` and ``sha256``, the hash of its texts in order, joined by ``separator``.

    The hash is lower-case hex of the UTF-8 bytes.  Null texts count as empty;
    a null ``group`` is a group of its own.
    """
    kind = rows.select(group).schema.add("sha256", "string")
    between = separator.encode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, of = None, None
        done: list[tuple] = []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            keys, hashes = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(hashes)], [group, "sha256"])

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or key != of:
                    if state is not None:
                        done.append((of, state.hexdigest()))
                    state, of = hashlib.sha256(), key
                else:
                    state.update(between)
                state.update(text.as_buffer())
            if len(done) > 10_000:
                yield batch_of(done)
                done = []
        if state is not None:
            yield batch_of([*done, (of, state.hexdigest())])

    in_order = rows.select(group, order, F.coalesce(text, F.lit("")).cast("string").alias("text")).repartition(group)
    return in_order.sortWithinPartitions(group, order).select(group, "text").mapInArrow(read, kind)
