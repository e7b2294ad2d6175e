"""Streaming jobs over delivered files.

Each job reads a folder that delivery systems add files to, processes the
files in arrival order (``maxFilesPerTrigger`` bounds a micro-batch) and
records its progress in a checkpoint folder, so a stopped job restarts where
it left off without skipping or repeating a file.  ``available_now`` runs the
job until the files present at start are done and then stops, which suits
scheduled runs; without it the job keeps waiting for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnflow.functions.columns import utc_date
from returnflow.operators.changes import DELETE, OTHER, op_kind
from returnflow.operators.history import latest_per, type2_versions
from returnflow.operators.shape import collapse_copies
from returnflow.plans.dashboard import SUMS, claim_measures, dashboard, province_sums
from returnflow.plans.profiles import HISTORY_COLUMNS, PROFILE_COLUMNS
from returnflow.sources import csv_lines
from returnflow.sources.tables import CLAIM_COLUMNS, source_schema
from returnflow.streaming.batches import BASE, batch_rows, latest_rows, merge_batches, newest_version, write_batch, write_version

CLAIM_NAMES = [n for n, _ in CLAIM_COLUMNS]
CHANGE_ORDER = ["changed_at", "change_id"]
CHANGE_PAYLOAD = ["kind"] + [c for c in CLAIM_NAMES if c != "claim_id"]
VERSION_KEY = ["client_id", "effective_date"]
VERSION_ORDER = ["recorded_at", "update_id"]


def _reader(spark: SparkSession, landing: str, schema_name: str, max_files: int):
    return (
        spark.readStream.schema(source_schema(schema_name))
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- claim changes

def claim_change_stream(
    spark: SparkSession,
    landing: str,
    base_claims: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current claims table up to date from change files.

    The table keeps, per claim, the deciding change so far (latest change
    time, then change id) or the base row; a delete stays as a tombstone so
    that an older upsert arriving later cannot revive the claim.
    """
    # Reading the table takes one row per claim anyway, so copies need not be collapsed here.
    base = base_claims.select(
        "claim_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
        F.lit("upsert").alias("kind"), *[c for c in CLAIM_NAMES if c != "claim_id"],
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            write_batch(base, table_path, BASE)
        merge_batches(spark, table_path, batch_id, ["claim_id"], CHANGE_ORDER, CHANGE_PAYLOAD)
        changes = batch.withColumn("kind", op_kind(F.col("op"))).where(F.col("kind") != OTHER)
        write_batch(latest_per(changes, ["claim_id"], CHANGE_ORDER, CHANGE_PAYLOAD), table_path, batch_id)

    stream = _reader(spark, landing, "ww_claim_changes", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def current_claims_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current claims (deleted claims left out) from the table the stream maintains."""
    latest = latest_rows(spark, table_path, ["claim_id"], CHANGE_ORDER, CHANGE_PAYLOAD)
    return latest.where(F.col("kind") != DELETE).select(CLAIM_NAMES)


# ---------------------------------------------------------------- profile history

def client_profile_history_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the type-2 client profile history from update files.

    The table keeps each batch's updates, one per client and effective date
    (the update recorded last wins).  Validity ranges follow from the versions
    when the table is read, so an update recorded late splits the version it
    falls into without rewriting it.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, table_path, batch_id, VERSION_KEY, VERSION_ORDER, PROFILE_COLUMNS)
        write_batch(latest_per(batch, VERSION_KEY, VERSION_ORDER, PROFILE_COLUMNS), table_path, batch_id)

    stream = _reader(spark, landing, "client_profile_updates", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def profile_history_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The history rows of the table the profile stream maintains."""
    versions = latest_rows(spark, table_path, VERSION_KEY, VERSION_ORDER, PROFILE_COLUMNS)
    return type2_versions(versions.withColumnRenamed("effective_date", "valid_from"), "client_id", "valid_from").select(HISTORY_COLUMNS)


# ---------------------------------------------------------------- daily change counts

def claim_events_daily_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct changes and claims per day of change and kind of operation.

    Two streaming de-duplications (by change id, and by day, kind and claim)
    keep their seen keys in the checkpointed state store, so a redelivered
    change is never counted twice, also across restarts; no watermark is
    set, so a change counts in its own day however late it arrives.  The
    per-day result is small; each batch writes it whole, as a new version.
    """
    stream = _reader(spark, landing, "ww_claim_changes", max_files_per_trigger).select(
        utc_date(F.col("changed_at")).alias("change_date"), op_kind(F.col("op")).alias("op_kind"), "change_id",
        "claim_id",
    )
    changes = stream.dropDuplicates(["change_id"]).select("change_date", "op_kind", F.lit("changes").alias("measure"))
    claims = stream.dropDuplicates(["change_date", "op_kind", "claim_id"]).select(
        "change_date", "op_kind", F.lit("claims").alias("measure"))
    counts = changes.unionByName(claims).groupBy("change_date", "op_kind", "measure").count()

    def write_result(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table_path, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_result)
    return _start(writer, checkpoint, available_now)


def daily_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """``change_date``, ``op_kind``, ``changes``, ``claims`` from the stream's result table."""
    counts = newest_version(spark, table_path)
    return counts.groupBy("change_date", "op_kind").agg(
        F.sum(F.when(F.col("measure") == "changes", F.col("count"))).cast("long").alias("changes"),
        F.sum(F.when(F.col("measure") == "claims", F.col("count"))).cast("long").alias("claims"),
    ).na.fill(0, ["changes", "claims"])


# ---------------------------------------------------------------- provincial dashboard

def province_dashboard_stream(
    spark: SparkSession,
    landing: str,
    base_claims: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a dashboard of current claims per province up to date from change files.

    A change that decides its claim takes the claim's old measures out of the old
    province's sums and puts the new ones in; a change older than the deciding
    one, or delivered again, does nothing.  Each batch stores the changes that
    decided, with the measures they replace, and a new version of the sums.  Both
    follow from earlier batches alone, so a replayed batch writes the same again.
    """
    measures = ["province", *SUMS]
    payload = ["kind", *measures]
    claims = f"{table_path}/claims"
    base = collapse_copies(base_claims.select(CLAIM_NAMES), "claim_id").select(
        "claim_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
        F.lit("upsert").alias("kind"), *claim_measures(),
    )

    def signed(rows: DataFrame, side: str, sign: int) -> DataFrame:
        counted = rows.where(F.col(f"{side}kind") != DELETE)
        return counted.select(F.col(f"{side}province").alias("province"), *((F.col(f"{side}{c}") * sign).alias(c) for c in SUMS))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            write_batch(base, claims, BASE)
            write_version(province_sums(batch_rows(spark, claims, before=0)), f"{table_path}/sums", BASE)
        merge_batches(spark, claims, batch_id, ["claim_id"], CHANGE_ORDER, payload)
        changes = batch.withColumn("kind", op_kind(F.col("op"))).where(F.col("kind") != OTHER)
        latest = latest_per(changes.select("claim_id", *CHANGE_ORDER, "kind", *claim_measures()), ["claim_id"], CHANGE_ORDER, payload)
        named = batch_rows(spark, claims, before=batch_id).join(latest.select("claim_id"), "claim_id", "left_semi")
        old = latest_per(named, ["claim_id"], CHANGE_ORDER, payload)
        old = old.select("claim_id", *(F.col(c).alias(f"old_{c}") for c in [*CHANGE_ORDER, *payload]))
        newer = F.col("old_changed_at").isNull() | (F.struct(*CHANGE_ORDER) > F.struct(*(f"old_{c}" for c in CHANGE_ORDER)))
        write_batch(latest.join(old, "claim_id", "left").where(newer), claims, batch_id)
        decided = spark.read.parquet(f"{claims}/batch={batch_id}")
        sums = newest_version(spark, f"{table_path}/sums", before=batch_id)
        write_version(
            province_sums(sums.unionByName(signed(decided, "", 1)).unionByName(signed(decided, "old_", -1))), f"{table_path}/sums", batch_id
        )

    stream = _reader(spark, landing, "ww_claim_changes", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def province_dashboard_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The dashboard as of the newest complete batch."""
    return dashboard(newest_version(spark, f"{table_path}/sums"))


# ---------------------------------------------------------------- claim files

def claims_csv_stream_ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse claim file lines as files arrive, into valid and quarantined rows.

    The file sink commits each batch's files in its own log, so a restarted
    job never writes a file's rows twice; rows land under ``status=valid``
    and ``status=quarantined``.
    """
    stream = _reader(spark, landing, "ww_claims_csv", max_files_per_trigger)
    parsed = csv_lines.parse_claim_lines(stream)
    writer = parsed.writeStream.format("parquet").option("path", table_path).partitionBy("status")
    return _start(writer, checkpoint, available_now)


def ingested_claims(spark: SparkSession, table_path: str) -> DataFrame:
    """The valid typed claim rows written by the file stream."""
    return csv_lines.valid_claims(spark.read.parquet(table_path))


def ingested_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return csv_lines.quarantine(spark.read.parquet(table_path))


__all__ = [
    "claim_change_stream",
    "claim_events_daily_stream",
    "claims_csv_stream_ingest",
    "client_profile_history_stream",
    "current_claims_table",
    "daily_counts_table",
    "ingested_claims",
    "ingested_quarantine",
    "profile_history_table",
    "province_dashboard_stream",
    "province_dashboard_table",
]
