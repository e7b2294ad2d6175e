"""Tables that a stream keeps current, stored as one folder per micro-batch.

Each micro-batch writes its own rows to its own folder and touches nothing
else, so the bytes written follow the batch, not the table.  Reading the table
takes the latest row per key over all folders.  A batch that was interrupted at
any point is replayed under the same number and replaces its own folder, so the
table ends the same as without the interruption.

Every so many batches the rows so far are merged into one new folder beside the
table, from which readers start.  A folder counts once Spark has marked it
complete, so readers see either the old or the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnflow.operators.history import latest_per

BASE = -1
MERGE_EVERY = 16


def complete(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``n`` of the complete folders ``name=n`` under ``folder``, in order."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    path = path_of(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(p.getName()[len(name) + 1 :]) for p in found if p.getName().startswith(f"{name}=") and files.exists(path_of(p, "_SUCCESS")))


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Store a micro-batch's rows; ``BASE`` holds the rows before the first."""
    rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def batch_rows(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The stored rows that decide the table's state, of batches before ``before`` if given."""
    known = lambda folder, name: [n for n in complete(spark, folder, name) if before is None or n < before]
    merged = known(f"{table_path}-merged", "upto")[-1:]
    later = [n for n in known(table_path, "batch") if not merged or n > merged[0]]
    return spark.read.parquet(*(f"{table_path}-merged/upto={n}" for n in merged), *(f"{table_path}/batch={n}" for n in later))


def latest_rows(spark: SparkSession, table_path: str, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """The row with the largest ``order`` per ``keys``; rows with NULL order lose to any other.

    Hardly any key repeats within a batch, so rows are dealt out by key at once:
    grouping them before that as well would sort them all for nothing.
    """
    return latest_per(batch_rows(spark, table_path).repartition(*keys), keys, order, payload)


def merge_batches(spark: SparkSession, table_path: str, batch_id: int, keys: list[str], order: list[str], payload: list[str]) -> None:
    """Before every ``MERGE_EVERY``-th batch, merge the rows of the batches before it."""
    if batch_id and batch_id % MERGE_EVERY == 0:
        rows = latest_per(batch_rows(spark, table_path, before=batch_id), keys, order, payload)
        rows.write.mode("overwrite").parquet(f"{table_path}-merged/upto={batch_id - 1}")


def write_version(rows: DataFrame, table_path: str, version: int) -> None:
    """Store a whole small table beside its earlier versions."""
    rows.write.mode("overwrite").parquet(f"{table_path}/version={version}")


def newest_version(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The newest complete version; readers keep an older one while the next is written."""
    return spark.read.parquet(f"{table_path}/version={[n for n in complete(spark, table_path, 'version') if before is None or n < before][-1]}")
