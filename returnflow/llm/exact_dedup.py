"""Exact deduplication by Grace hashing.

Texts are dealt by content hash to partitions, and each task keeps the texts
it has seen in an open-addressing table (a Python dict, which compares whole
contents after the hash).  When a table is full, texts it does not hold yet
spill, together with all their later copies; the spilled records form a table
in the shared folder and are partitioned again by another hash, until none are
left.  So memory has a fixed bound, whatever a partition holds.

Copies are counted once per task before they are dealt, so a text that makes up
a third of all rows reaches its partition as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import numbered, stored
from .bloom import without

TABLE_BYTES = 64 << 20
_KIND = "text string, keep_id long, keep_row long, copies long, spilled boolean"


def _tables(table_bytes: int, spill: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Collapse equal texts in tables of a bounded size.

    With ``spill``, texts that come too late for the full table are passed on
    as spilled; without, the full table is emitted and a new one begun.
    """

    def rows(found: list[tuple], spilled: bool) -> pa.RecordBatch:
        texts, ids, places, copies = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()), *(pa.array(c, pa.int64()) for c in (ids, places, copies)), pa.array([spilled] * len(found))],
            ["text", "keep_id", "keep_row", "copies", "spilled"],
        )

    def emit(table: dict) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for text, (keep, row, copies) in table.items():
            block.append((text, keep, row, copies))
            size += len(text)
            if size > 4 << 20 or len(block) == 10_000:
                yield rows(block, False)
                block, size = [], 0
        if block:
            yield rows(block, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, tuple[int | None, int, int]] = {}
        held = 0
        for batch in batches:
            late = []
            for text, keep, row, copies in zip(*(c.to_pylist() for c in batch.columns)):
                seen = table.get(text)
                if seen:
                    if keep == seen[0]:
                        row = min(row, seen[1])
                    elif keep is None or seen[0] is not None and seen[0] > keep:
                        keep, row = seen[:2]
                    table[text] = (keep, row, seen[2] + copies)
                elif spill and table and held + len(text) > table_bytes:
                    late.append((text, keep, row, copies))
                else:
                    table[text] = (keep, row, copies)
                    held += len(text) + 100
            if late:
                yield rows(late, True)
            if not spill and held > table_bytes:
                yield from emit(table)
                table, held = {}, 0
        yield from emit(table)

    return run


def copy_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES, row: Column | None = None) -> DataFrame:
    """``text_sha256``, ``keep_id``, ``keep_row``, ``group_size``: one row per distinct text.

    Null texts count as empty.  ``keep_id`` is the largest ``doc_id`` of the
    text's rows, null if none has one.  ``keep_row`` is the smallest ``row``, a
    number of each row, among those that have this ``doc_id``.
    """
    records = docs.select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("keep_id"),
        (F.lit(0) if row is None else row).cast("long").alias("keep_row"), F.lit(1).cast("long").alias("copies"),
    )
    records = records.mapInArrow(_tables(table_bytes // 8, spill=False), _KIND).drop("spilled")
    done: list[DataFrame] = []
    level = 0
    while True:
        dealt = records.repartition(F.xxhash64("text", F.lit(level))).mapInArrow(_tables(table_bytes, spill=True), _KIND)
        level_rows = stored(
            dealt.select(
                F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "keep_row", F.col("copies").alias("group_size"),
                "spilled", F.when(F.col("spilled"), F.col("text")).alias("text"),
            ),
            "copy-groups",
        )
        done.append(level_rows.where("not spilled").select("text_sha256", "keep_id", "keep_row", "group_size"))
        records = level_rows.where("spilled").select("text", "keep_id", "keep_row", F.col("group_size").alias("copies"))
        if records.isEmpty():
            break
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: its text's group and whether the row stays.

    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal when identical; null counts as empty.  The row with the
    largest ``doc_id`` stays, and rows that repeat it stay with it.  Rows
    without a ``doc_id`` go if another row of their group has one, else stay.
    An empty table gives an empty result; other columns are not read.
    """
    groups = copy_groups(docs, table_bytes).where("group_size > 1").withColumnRenamed("text_sha256", "sha")
    hashed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    )
    alone = F.col("group_size").isNull()
    return hashed.join(groups, F.col("text_sha256") == F.col("sha"), "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256",
    )


def without_exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row of ``docs`` for each distinct text, all columns unchanged.

    The row with the largest ``doc_id`` stays, one without only if none has any;
    of rows that repeat it, the first.  Null texts count as empty.
    """
    rows = numbered(docs)
    groups = copy_groups(rows.select("place", "row.doc_id", "row.text"), table_bytes, F.col("place")).where("group_size > 1")
    hashed = rows.select("place", F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    gone = stored(hashed.join(groups, "text_sha256").where("place != keep_row").select("place"), "dropped-copies")
    return without(rows, "place", gone).select("row.*")
