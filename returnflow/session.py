"""Spark session settings and the shared working folder.

Jobs that cut lineage (``checkpoint()``), keep streaming progress or store
intermediate tables need a folder that every executor can reach.  On a
cluster that folder is whatever the cluster names in ``spark.checkpoint.dir``;
the library reads it from the session and never invents a machine-local one
there.  Only a local-mode session without the setting (tests, a laptop) gets
a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit the library's plans: adaptive execution re-plans joins
# from runtime sizes (broadcasting a side only when its measured size is under
# the threshold), coalesces small shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen change ids, per-claim winners) lives in RocksDB,
    # off the JVM heap and spilling to local disk, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Batch jobs do not need the Python call site recorded for every
    # DataFrame call (an extra round trip to the JVM each time).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "returnflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given.  On a cluster, size ``spark.sql.shuffle.partitions`` so that one
    partition holds about 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    local = tempfile.mkdtemp(prefix="returnflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand rows to Python in batches of 4 MB, unless the session sets a size.

    Executor and Python worker each hold a batch of every running task, and
    Spark's default of 64 MB is much for texts.  No result depends on the size.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and return its scan.

    Later steps read the table instead of repeating the work behind it, prune
    its columns, and survive the loss of the executors that computed it.  Its
    size estimate is that of its files; ``checkpoint()`` keeps the estimate of
    the plan, which in a loop of joins grows without bound.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that nothing will read again.

    Anything computed from them must have been stored or written before.
    """
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame) -> DataFrame:
    """``row``, a struct of all columns, and ``place``, a number that no other row has.

    Every step sees the same numbers.  Rows read straight from files are numbered
    by file and place in it; others are stored with their numbers.
    """
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation":
        file = F.col("_metadata.file_path").alias("file")
        # Spark's driver lists the files anyway, so their names are small enough to send along.
        names = sorted(r.file for r in df.select(file).distinct().collect())
        # An Arrow table becomes rows without Python workers on the executors.
        files = df.sparkSession.createDataFrame(pa.table({"number": pa.array(range(len(names)), pa.int64()), "file": pa.array(names, pa.string())}))
        rows = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), file, F.col("_metadata.row_index").alias("at"))
        return rows.join(F.broadcast(files), "file").select("row", (F.shiftleft("number", 40) + F.col("at")).alias("place"))
    return stored(df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), F.monotonically_increasing_id().alias("place")), "numbered-rows")
