"""Turns a table of documents into training tokens, in five stages.

Quality rules reject poor documents; lines that many documents share are
removed; of near-duplicates one stays; sources are mixed to their weights; the
mixture is encoded to token ids and decoded again as proof. Each stage's result
is written as Parquet to the session's shared scratch folder before the next
one reads it, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm.line_dedup import drop_frequent_lines
from kinship.llm.mixing import repeat_documents
from kinship.llm.near_dedup import keep_one_of_each
from kinship.llm.quality import judge_documents
from kinship.llm.subwords import round_trip
from kinship.operators.sieve import without
from kinship.sources.scratch import materialize


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules. One without an id gets one made from its source and text."""
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("source", "text"), 1)))
    rejected = materialize(judge_documents(docs).filter("not kept").select("doc_id"), "rejected")
    return without(docs, rejected, "doc_id")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that ten or more documents hold, near-duplicates counted as one. Copies are left to the next stage."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    stripped = drop_frequent_lines(docs, spare_copies=True, beside=others)
    return stripped.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("kept_text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's share of the mixture takes them."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document of the mixture."""
    return round_trip(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", remove_shared_lines),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
