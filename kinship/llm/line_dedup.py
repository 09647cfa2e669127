"""Removal of lines that many documents share: navigation, licences, notices.

Lines are exploded as 64-bit hashes of their normalised form, so the text is
not shuffled to count them, and a line found in a third of all documents is
summed before the shuffle. The positions of frequent lines then meet their
document again, whose other lines are put back together in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.lines import line_key, text_lines
from kinship.llm.near_dedup import near_duplicates
from kinship.sources.scratch import materialize


def drop_frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                        min_chars: int = 1, spare_copies: bool = False, beside: Sequence[str] = ()) -> DataFrame:
    """``(id, n_lines, n_dropped, kept_text)``: each document without the lines found in ``min_docs`` documents or more.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line shorter than ``min_chars`` in that form always stays. Copies of one
    document share all their lines, and would all be emptied; with ``spare_copies``
    a group of near-duplicates (see ``near_dedup.near_duplicates``) counts as one
    document, which leaves copies to document deduplication. A null or
    empty text is one empty line. Every row counts as a document, also a repeated
    one; rows with a null id are left out. An empty table gives no rows. Columns
    named in ``beside`` are returned too; no others are read, so they may have any name.
    """
    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"), *[F.col(c).alias(f"_beside{i}") for i, c in enumerate(beside)]).filter("_id is not null")
    keys = data.select("_id", F.transform(text_lines(F.col("_text")), line_key).alias("keys"))
    hashed = keys.select("_id", F.transform("keys", lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k))).alias("hashes"))
    places = hashed.select("_id", F.posexplode("hashes").alias("at", "hash")).filter("hash is not null")
    counts = hashed.select(F.explode(F.array_distinct("hashes")).alias("hash")).filter("hash is not null").groupBy("hash").agg(F.count("*").alias("n"))
    gone = places.join(counts.filter(F.col("n") >= min_docs).select("hash"), "hash")
    if spare_copies:
        gone = materialize(gone, "common-lines")
        groups = near_duplicates(data, "_id", "_text").select("_id", "group_id").distinct()
        held = gone.select("_id", "hash").distinct().join(groups, "_id").select("hash", "group_id").distinct()
        gone = gone.join(held.groupBy("hash").agg(F.count("*").alias("n")).filter(F.col("n") >= min_docs).select("hash"), "hash")
    gone = gone.groupBy("_id").agg(F.collect_set("at").alias("gone"))

    others = [f"_beside{i}" for i in range(len(beside))]
    lines = data.join(gone, "_id", "left").select("_id", *others, text_lines(F.col("_text")).alias("lines"),
                                                  F.coalesce(F.sort_array("gone"), F.array().cast("array<int>")).alias("gone"))
    # What stays lies between one dropped line and the next.
    cuts = lines.select("_id", *others, "lines", F.size("lines").alias("n"), F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines"))).alias("cuts"))
    between = F.transform(F.sequence(F.lit(0), F.size("cuts") - 2),
                          lambda i: F.slice("lines", F.get("cuts", i) + 2, F.get("cuts", i + 1) - F.get("cuts", i) - 1))
    return cuts.select(F.col("_id").alias(id_col), F.col("n").cast("long").alias("n_lines"),
                       (F.size("cuts") - 2).cast("long").alias("n_dropped"), F.array_join(F.flatten(between), "\n").alias("kept_text"),
                       *[F.col(o).alias(c) for o, c in zip(others, beside)])


def strip_documents(spark, base: str) -> DataFrame:
    """Per document of ``documents``: lines, dropped lines, and the SHA-256 of the text left."""
    out = drop_frequent_lines(spark.read.parquet(f"{base}/documents.parquet"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
