"""WARC archives: writing pages with revisits, and reading archives in parallel.

A WARC file is a chain of records, each a header that gives its length, so the
next record's start is only known from the one before.  To read one file in
many tasks, Spark splits it at the text that begins every record.  Each piece is
a candidate: its header gives the offset of the record after it.  Pointer
jumping along these links from the start of the file keeps the records that can
be reached, so a payload that itself holds the text of a WARC record stays part
of its own record.

Spark writes and splits the files, so they can lie in any store it reads.  A
record that takes up its whole piece is cut out where it is read; payloads are
only shuffled for the few records that span several pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored, work_dir
from .bloom import blocks_for, bloom_filter, may_hold

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
LEAST_BYTES = 100


def write_archive(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least ``least_bytes`` bytes the smallest ``page_id`` is a
    response and the others are revisits of it, without a body.  Pages without
    an id are responses.  A null url gives an empty target; blanks and control
    characters in urls are percent-encoded.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"))
    large = F.col("bytes") >= least_bytes
    groups = stored(
        rows.where(large & F.col("page_id").isNotNull()).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1").select("digest", "first"),
        "repeated-payloads",
    )
    blocks = blocks_for(groups.count())
    repeated = large & may_hold(F.col("digest"), bloom_filter(groups.select("digest"), blocks).scalar(), blocks)
    rows = rows.where(~repeated).withColumn("first", F.lit(None).cast("long")).unionByName(rows.where(repeated).join(groups, "digest", "left"))
    again = F.col("first").isNotNull() & (F.col("page_id") != F.col("first"))
    url = F.coalesce("url", F.lit(""))
    for sign in [chr(c) for c in range(33)]:
        url = F.replace(url, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    named = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(GAP))
    block = F.when(again, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    header = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), named("page_id"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), named("first"))).otherwise(F.lit("")),
        F.lit("WARC-Target-URI: "), url, F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(GAP),
    )
    rows.select(F.concat(header, block).alias("value")).write.option("lineSep", GAP).text(path)


def _field(header: Column, name: str) -> Column:
    return F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def _pieces(spark: SparkSession, path: str, columns: dict[str, Column]) -> DataFrame:
    """The texts between the magic of all files, each with a ``key``.

    The key is the file, the start of the block that Spark read the piece with,
    and the bytes of that block's pieces before it.
    """
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("length"), *(c.alias(name) for name, c in columns.items()),
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sofar = None, 0
        for batch in batches:
            within = np.empty(len(batch), np.int64)
            for i, (file, part, length) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if (file, part) != block:
                    block, sofar = (file, part), 0
                within[i] = sofar
                sofar += length
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(within)], [*batch.schema.names, "within"])

    placed = rows.mapInArrow(place, rows.select("*", F.lit(0).cast("long").alias("within")).schema)
    return placed.select(F.struct("file", "part", "within").alias("key"), "length", *columns)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    ``file``, ``type``, ``record_id``, ``refers_to`` and ``target_uri`` (null
    where the header has none), ``digest`` as declared, and ``block``, the
    record's whole content.  Anything that no chain of records from the start of
    its file reaches is not a record.
    """
    header = F.substring_index("value", GAP, 1)
    body_at = (len(MAGIC) + F.octet_length(header) + len(GAP)).cast("long")
    size = _field(header, "Content-Length").try_cast("long")
    pieces = stored(_pieces(spark, path, {"body_at": body_at, "size": size}), "warc-pieces")
    # The pieces and the magic between them make up the file, so lengths add up to offsets.
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("key.file", "key.part").agg(F.sum("length").alias("length"))
    parts = parts.select("file", "part", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    links = pieces.select("key.file", "key.part", "key", "length", "body_at", "size").join(parts, ["file", "part"]).select(
        "file", "key", (F.col("before") + F.col("key.within") - len(MAGIC)).alias("offset"), "length", "body_at", "size",
    ).withColumn("next", F.col("offset") + F.col("body_at") + F.col("size") + len(GAP))
    links = stored(links, "warc-links")

    hops = links.where("size is not null and offset >= 0").select("file", "offset", "next")
    reached = stored(hops.where("offset = 0").select("file", "offset"), "warc-reached")
    hops = stored(hops.join(hops.select("file", F.col("offset").alias("next")), ["file", "next"], "left_semi"), "warc-hops")
    while not hops.isEmpty():
        reached = stored(
            reached.unionByName(reached.join(hops, ["file", "offset"]).select("file", F.col("next").alias("offset"))), "warc-reached"
        )
        further = hops.select("file", F.col("offset").alias("next"), F.col("next").alias("further"))
        hops = stored(hops.join(further, ["file", "next"]).select("file", "offset", F.col("further").alias("next")), "warc-hops")

    # Pieces that are not a whole record: parts of the record before them, or no part of any.
    owner = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    starts = reached.withColumn("record", F.lit(True))
    others = stored(
        links.join(starts, ["file", "offset"], "left").where("record is null or next != offset + length").select(
            "key", F.col("offset").alias("at"), F.last(F.when(F.col("record"), F.struct("offset", "body_at", "size")), ignorenulls=True).over(owner).alias("of")
        ),
        "warc-parts",
    )
    blocks = blocks_for(others.count())
    part = may_hold(F.col("key"), bloom_filter(others.select("key"), blocks).scalar(), blocks)
    found = _pieces(spark, path, {"header": header, "value": F.col("value").cast("binary"), "body_at": body_at, "size": size})
    checked = stored(found.where(part).join(others, "key", "left"), "warc-checked")
    whole = found.where(~part).unionByName(checked.where("at is null").select(*found.columns)).select(
        "key.file", "header", F.substring(F.col("value"), F.col("body_at") - len(MAGIC) + 1, F.col("size")).alias("block")
    )
    magic = F.lit(MAGIC).cast("binary")
    joined = F.aggregate(
        F.array_sort(F.collect_list(F.struct("at", "value"))), F.lit(b"").cast("binary"), lambda sofar, p: F.concat(sofar, magic, p["value"])
    )
    split = checked.where("of is not null").groupBy("key.file", "of").agg(F.min_by("header", "at").alias("header"), joined.alias("bytes")).select(
        "file", "header", F.substring(F.col("bytes"), F.col("of.body_at") + 1, F.col("of.size")).alias("block")
    )
    known = lambda name: F.nullif(_field(F.col("header"), name), F.lit(""))
    return whole.unionByName(split).select(
        "file", known("WARC-Type").alias("type"), known("WARC-Record-ID").alias("record_id"), known("WARC-Refers-To").alias("refers_to"),
        known("WARC-Target-URI").alias("target_uri"), known("WARC-Payload-Digest").alias("digest"), "block",
    )


def archived_payloads(records: DataFrame) -> DataFrame:
    """The full payload's size and digest of each record of archived pages.

    ``page_id``, ``payload_bytes``, ``payload_digest`` (lower-case hex SHA-256),
    ``record_type`` and ``refers_to``.  A revisit has those of the response that
    it refers to.
    """
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    http = F.substring_index(F.col("block").cast("string"), GAP, 1)
    payload = F.substring(F.col("block"), F.octet_length(http) + len(GAP) + 1, F.octet_length("block"))
    own = stored(
        records.select(page("record_id").alias("page_id"), page("refers_to").alias("refers_to"), F.col("type").alias("record_type"), "digest",
                       F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload, 256).alias("sha")),
        "warc-payloads",
    )
    first = own.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "digest", F.col("bytes").alias("first_bytes"), F.col("sha").alias("first_sha")
    ).distinct()
    full = own.where("refers_to is not null").join(first, ["refers_to", "digest"], "left").select(
        "page_id", F.coalesce("first_bytes", "bytes").alias("bytes"), F.coalesce("first_sha", "sha").alias("sha"), "record_type", "refers_to"
    )
    return own.where("refers_to is null").select(full.columns).unionByName(full).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("sha").alias("payload_digest"), "record_type", "refers_to"
    )


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return f"{work_dir(spark, 'warc')}/archive"
