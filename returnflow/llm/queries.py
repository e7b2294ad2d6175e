"""The operators applied to whole tables: one function (spark, root) per job.

``root`` holds the Parquet tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html).  Every job reads all rows and
whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_dedup, jaccard_join, mixing, neighbours, online_packing, packing, personal_data, quality, warc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third, by its id's CRC."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and ``label`` of the quality labels that may be learned from."""
    return _table(spark, root, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of 1.5 times the documents' words, no document more than twice.

    Sources weigh 5, 2 and 1 in turn.  ``taken`` counts the words that the mix
    takes of each document, repeats included.
    """
    docs = _table(spark, root, "documents")
    plan = mixing.mixing_plan(docs, mixing.cycled_weights(docs), share=1.5, repeats=2)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return jaccard_join.linked_components(_table(spark, root, "documents"), size=3, percent=90)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all vectors."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labels not held out."""
    scores = quality.quality_scores(_table(spark, root, "documents"), training_labels(spark, root))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of identical texts and the one that stays."""
    return exact_dedup.exact_copies(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and read back, with what each holds."""
    folder = warc.archive_folder(spark)
    warc.write_archive(_table(spark, root, "pages"), folder)
    return warc.archived_payloads(warc.read_archive(spark, folder))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens.

    Shows where each piece lies, with a checksum of its ids in place of them.
    """
    pieces = packing.token_pieces(_table(spark, root, "documents"))
    return packing.packed_tokens(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def streamed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens as they stream by.

    Shows where each piece lies, with a checksum of its ids in place of them.
    """
    pieces = online_packing.packed_online(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = personal_data.personal_spans(_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
