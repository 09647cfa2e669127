"""Quality rules for documents, with boilerplate found by line frequency.

Rules on the text itself reject documents that are short or repeat themselves.
Then lines are counted across documents: a line that many documents of one host
hold is boilerplate. A document that has lost most of its words once such lines
are gone is depleted, and is rejected.

Copies of one document share all their lines too. A group of near copies therefore
counts as one document, and removing copies is left to deduplication. Pages that are
nearly all template look like near copies of each other. What tells them apart is what
is left without the frequent lines: a copy's is an altered line of the document that it
copies, a page's is text of its own. Pages count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.llm.copies import copy_groups, run_hashes, sketch
from kinship.llm.lines import SPACE, WORD, line_key, text_lines, word_count
from kinship.operators.sieve import likely
from kinship.sources.scratch import materialize

MARKS = 4  # hashes by which an altered line is known
SYMBOL = r"[#*$%&|<>]"


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document with the measures of its text and the hashes and lengths of its lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.struct(F.col(host_col).cast("string")).alias("host"), text.alias("text"))
    data = data.filter("_id is not null").select("*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), text_lines(F.col("text")).alias("lines"))
    worded = F.filter("lines", lambda x: F.btrim(x, F.lit(SPACE)) != "")
    data = data.select("_id", "host", "text", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       worded.alias("lines"), run_hashes(F.col("words")).alias("triples"))
    # Equal triples lie side by side once sorted; their places then tell how many words they cover.
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    data = data.select("*", F.when(repeats, F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("sorted"))

    def twice(x: Column, i: Column) -> Column:
        return (x["h"] == F.get("sorted", i - 1)["h"]) | (x["h"] == F.get("sorted", i + 1)["h"])

    data = data.withColumn("sketch", sketch(F.col("triples"))).drop("triples").select("*", F.sort_array(F.transform(F.filter("sorted", lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"])).alias("places")).drop("sorted")
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate("places", start, lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return data.select("_id", F.monotonically_increasing_id().alias("_row"), "host", "sketch", "n_words", "word_chars", F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                       F.transform("lines", lambda x: F.struct(F.xxhash64(line_key(x)).alias("hash"), word_count(x).cast("int").alias("n"))).alias("lines"))


def line_marks(line: Column) -> Column:
    """The least few hashes of the line's three-word runs; an altered line keeps some of them."""
    words = F.array(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)))  # split once, not once per run
    return F.slice(F.get(F.transform(words, lambda w: sketch(run_hashes(w))), F.lit(0)), 1, MARKS)


def pages_of_their_own(texts: DataFrame, common: DataFrame, groups: DataFrame, min_docs: int) -> DataFrame:
    """``(_row)`` of the members of near-copy ``groups(_row, _id, copy_of)`` that are pages with text of their own on a shared template.

    A line that isn't ``common`` is a member's own if it has no mark of any line of the group's first document. In a group of
    pages most members consist of own text, common lines aside; in a group of copies few do.
    Only the members' ``texts(_id, text)`` are split into lines again.
    """
    large = groups.groupBy("copy_of").agg(F.count("*").alias("size")).filter(F.col("size") >= min_docs)
    members = materialize(groups.join(large.select("copy_of"), "copy_of"), "large-groups")
    lines = likely(texts, members, "_id").join(members, "_id").select("_row", "copy_of", F.explode(text_lines(F.col("text"))).alias("x")).filter(F.btrim("x", F.lit(SPACE)) != "")
    lines = materialize(lines.select("_row", "copy_of", F.xxhash64(line_key(F.col("x"))).alias("hash"), word_count(F.col("x")).alias("n"), line_marks(F.col("x")).alias("marks")), "marked-lines")
    first = lines.filter(F.col("_row") == F.col("copy_of")).select("copy_of", F.explode("marks").alias("mark")).distinct()
    rest = materialize(lines.join(common.select("_row", "hash"), ["_row", "hash"], "left_anti"), "other-lines")
    altered = rest.select("_row", "hash", "copy_of", F.explode("marks").alias("mark")).join(first, ["copy_of", "mark"], "left_semi").select("_row", "hash", F.lit(0).alias("own")).distinct()
    words = rest.join(altered, ["_row", "hash"], "left").groupBy("_row").agg((F.sum(F.col("n") * F.coalesce("own", F.lit(1))) * 2 > F.sum("n")).alias("own"))
    judged = materialize(members.join(words, "_row", "left").select("_row", "copy_of", F.coalesce("own", F.lit(False)).alias("own")), "judged")
    pages = judged.groupBy("copy_of").agg((F.count_if("own") * 2 > F.count("*")).alias("pages")).filter("pages").select("copy_of")
    return judged.filter("own").join(pages, "copy_of", "left_semi").select("_row")


def boilerplate(docs: DataFrame, texts: DataFrame, min_docs: int) -> DataFrame:
    """``(_row, n)``: the size of each line that at least ``min_docs`` documents of its host hold, near copies counted once.

    ``docs`` has a unique ``_row``, ``host``, ``sketch`` and ``lines``, an array of ``{hash, n}`` with each line's size. ``texts(_id, text)`` are the whole documents.
    """
    counts = docs.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash")).groupBy("host", "hash").agg(F.count("*").alias("docs"))
    every = docs.select("_row", "host", F.explode("lines").alias("x")).select("_row", "host", "x.hash", "x.n")
    common = every.join(counts.filter(F.col("docs") >= min_docs).drop("docs"), ["host", "hash"])
    common = materialize(common.groupBy("_row", "host", "hash").agg(F.sum("n").alias("n")), "common-lines")
    holders = common.select("_row").distinct()
    sketches = likely(docs.select("_row", "sketch"), holders, "_row").join(holders, "_row", "left_semi")
    groups = materialize(copy_groups(sketches.withColumnRenamed("_row", "_id")).withColumnRenamed("_id", "_row"), "copies")
    alone = pages_of_their_own(texts, common, groups.join(docs.select("_row", "_id"), "_row"), min_docs).withColumn("alone", F.lit(True))
    groups = groups.join(alone, "_row", "left").select("_row", F.when(F.col("alone"), F.col("_row")).otherwise(F.col("copy_of")).alias("copy_of"))
    held = common.join(groups, "_row").select("host", "hash", "copy_of").distinct().groupBy("host", "hash").agg(F.count("*").alias("docs"))
    return common.join(held.filter(F.col("docs") >= min_docs), ["host", "hash"]).select("_row", "n")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", min_words: int = 50,
                    max_repeated: float = 0.5, line_docs: int = 20, max_depleted: float = 0.5) -> DataFrame:
    """Measures and verdict per document.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``max_repeated`` of them in three-word runs that the text repeats. ``kept``
    is false for those, and for documents of which more than the share
    ``max_depleted`` is boilerplate: lines that at least ``line_docs``
    documents of the same host hold, where near copies count as one, but pages on a shared template do not.
    ``n_boilerplate_words`` counts the words of such lines.

    A null text has no words and is rejected. Documents with a null host form a
    host of their own. Rows with a null id are left out, repeated rows give repeated
    results, and an empty table gives no rows. Only the three named columns
    are read, so other columns may have any name.
    """
    measured = materialize(_measured(docs, id_col, text_col, host_col), "measured")
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text")).filter("_id is not null")
    lost = boilerplate(measured, texts, line_docs).groupBy("_row").agg(F.sum("n").alias("lost"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost_words = F.coalesce("lost", F.lit(0)).cast("long")
    return (measured.drop("host", "lines", "sketch").join(lost, "_row", "left")
            .select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (lost_words <= max_depleted * F.col("n_words"))).alias("kept"), lost_words.alias("n_boilerplate_words")))


def rate_documents(spark, base: str) -> DataFrame:
    """Measures and verdict for every document of ``documents``."""
    return judge_documents(spark.read.parquet(f"{base}/documents.parquet"))
