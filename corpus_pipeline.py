"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and works on all rows that the one before
it kept; the runner stores its result and reads it back for the next.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnflow.llm import exact_dedup, jaccard_join, mixing, packing, quality, queries
from returnflow.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, queries.training_labels(spark, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group linked by 0.8 of their five-word shingles."""
    return jaccard_join.one_per_component(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources 5 to 2 to 1, no document more than twice."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs), share=1.5, repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into token pieces and pack them, token ids included."""
    return packing.packed_tokens(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
