"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
patterns. They are the protected entities. A second step estimates from the whole
corpus which ordinary words reveal them: where a word shares documents with the same
entity again and again, in documents that are not copies of each other, and
hardly stands anywhere else, reading the word tells who is meant. Such words, mostly
names, are personal data too, wherever they stand.

Everything is built-in column functions, joins and grouped sums. Patterns use
possessive quantifiers, so that long runs of digits or letters cost linear time
and no stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.llm.copies import copy_groups, run_hashes, sketch
from kinship.llm.lines import WORD
from kinship.operators.sieve import likely, without
from kinship.sources.scratch import materialize

_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
#: Kind, pattern, and a cheap test that a text must pass to be searched. The look-behinds only spare attempts
#: inside a run of characters that has already been tried from its start.
PATTERNS = [
    ("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    ("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13}(?:[\x20-]?[0-9])*+", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
]
TERM = "term"
KINDS = [k for k, _, _ in PATTERNS] + [TERM]
_NAME = r"\p{L}{3,}+"
_OCTET = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))).otherwise(d.cast("int")))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0
    return (F.when(kind == 1, F.forall(F.split(match, r"\."), lambda p: p.rlike(_OCTET)))
            .when(kind == 2, F.when(n.between(14, 19), luhn).otherwise(False)).when(kind == 3, n.between(10, 15)).otherwise(True))


def _matches(text: Column, kind: int, pattern: str, hint: str) -> Column:
    """Every match with the text between it and the one before."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    rows = F.transform(found, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("nth"), x["gap"].alias("gap"), x["match"].alias("match")))
    return F.when(text.rlike(hint), rows)


def _placed(rows: DataFrame) -> DataFrame:
    """Matches with their ``start`` and ``end`` in characters, from the lengths of all that comes before."""
    before = Window.partitionBy("_id", "kind").orderBy("nth")
    end = F.sum(F.length("gap") + F.coalesce(F.length("match"), F.lit(0))).over(before)
    return rows.withColumn("end", end.cast("int")).filter("match is not null").withColumn("start", F.col("end") - F.length("match"))


def find_entities(texts: DataFrame) -> DataFrame:
    """``(_id, kind, start, end, match)`` for personal data in ``texts(_id, _text)``."""
    each = [F.coalesce(_matches(F.col("_text"), k, p, hint), F.array().cast("array<struct<kind:int,nth:int,gap:string,match:string>>")) for k, (_, p, hint) in enumerate(PATTERNS)]
    rows = texts.select("_id", F.explode(F.concat(*each)).alias("x")).select("_id", "x.*")
    return _placed(rows).filter(_valid(F.col("kind"), F.col("match"))).select("_id", "kind", "start", "end", "match")


def _names(text: Column) -> Column:
    """The distinct words of a text, in lower case only once they are cut out: that of some letters has two characters."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_NAME), F.lit(0))), F.lower))


def _words(text: Column) -> Column:
    """The distinct lower-case words of a text outside its addresses; the other entities have no letters."""
    plain = F.when(text.rlike("@"), F.regexp_replace(text, PATTERNS[0][1], " ")).otherwise(text)
    return _names(plain)


def revealing_terms(texts: DataFrame, entities: DataFrame, min_support: int, min_disclosure: float, min_bits: float) -> DataFrame:
    """``(term)``: lower-case words that disclose a protected entity.

    A word that shares at least ``min_support`` documents with an entity is a
    candidate, wherever in them the two stand. Its disclosure is the share of all its
    documents that hold the entity, and it must raise the entity's probability by
    ``min_bits`` bits (their pointwise mutual information). Near copies count as one
    document throughout. So a corpus of fewer than ``min_support * 2 ** min_bits``
    unrelated documents (320 by default) has no such words.
    """
    worded = texts.select("_id", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("words"))
    sketched = materialize(worded.select("_id", sketch(run_hashes(F.col("words"))).alias("sketch")), "sketches")
    groups = materialize(copy_groups(sketched), "groups")
    total = groups.select("copy_of").distinct().count()
    held = entities.select("_id", F.lower("match").alias("entity")).distinct().join(groups, "_id")
    often = held.select("entity", "copy_of").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    # An entity in fewer documents lacks support; in more, no word can add min_bits.
    often = often.filter((F.col("n_entity") >= min_support) & (F.log2(F.lit(total) / F.col("n_entity")) >= min_bits))
    held = materialize(held.join(often, "entity"), "entities")
    most = held.agg(F.max("n_entity")).first()[0] or 0

    copied = groups.join(groups.groupBy("copy_of").agg(F.count("*").alias("n")).filter("n > 1").select("copy_of"), "copy_of")
    copied = materialize(copied.select("_id", "copy_of"), "copied")
    alone = without(texts, copied, "_id").select(F.explode(_words(F.col("_text"))).alias("term"))
    several = likely(texts, copied, "_id").join(copied, "_id").select("copy_of", F.explode(_words(F.col("_text"))).alias("term")).distinct()
    counted = alone.union(several.select("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    # Words in too many documents for any entity go before words and entities are paired.
    counted = counted.filter((F.col("n_term") >= min_support) & (F.lit(most) / F.col("n_term") >= min_disclosure))

    holders = held.select("_id").distinct()
    words = likely(texts, holders, "_id").join(holders, "_id").select("_id", F.explode(_words(F.col("_text"))).alias("term")).join(counted, "term")
    pairs = words.join(held, "_id").filter(F.col("n_entity") / F.col("n_term") >= min_disclosure)
    pairs = pairs.select("entity", "term", "n_entity", "n_term", "copy_of").distinct().groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n"))
    share = F.col("n") / F.col("n_term")
    bits = F.log2(share * total / F.col("n_entity"))
    return pairs.filter((F.col("n") >= min_support) & (share >= min_disclosure) & (bits >= min_bits)).select("term").distinct()


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_support: int = 5, min_disclosure: float = 0.8,
                      min_bits: float = 6.0) -> DataFrame:
    """``(id, spans)`` for every document: its personal data as ``{start, kind, end}`` in order, counted in characters, end exclusive.

    ``kind`` is a place in ``KINDS``. Spans of one kind never overlap; those of two
    kinds may. See ``revealing_terms`` for the thresholds. A null or empty text has no
    spans. Ids must be unique but for repeated rows, which give repeated results; rows
    with a null id are left out, and an empty table gives no rows. Only the id and
    text columns are read, so other columns may have any name.
    """
    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).filter("_id is not null")
    texts = data.dropDuplicates(["_id"]) if _repeats(data) else data
    entities = materialize(find_entities(texts), "entities")
    terms = materialize(revealing_terms(texts, entities, min_support, min_disclosure, min_bits), "terms")
    spans = entities.select("_id", "start", "kind", "end")
    if not terms.isEmpty():
        holders = materialize(texts.select("_id", F.explode(_names(F.col("_text"))).alias("term")).join(terms, "term").select("_id").distinct(), "holders")
        every = _matches(F.col("_text"), len(PATTERNS), _NAME, ".")
        found = _placed(likely(texts, holders, "_id").join(holders, "_id").select("_id", F.explode(every).alias("x")).select("_id", "x.*"))
        spans = spans.union(found.withColumn("term", F.lower("match")).join(terms, "term").select("_id", "start", "kind", "end"))
    spans = spans.groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return (data.select("_id").join(spans, "_id", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("spans")))


def _repeats(data: DataFrame) -> bool:
    return not data.groupBy("_id").count().filter("count > 1").isEmpty()


def mask_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds) -> DataFrame:
    """``docs`` with personal data generalised to its kind, such as ``<email>``, and revealing words removed."""
    spans = find_private_data(docs, id_col, text_col, **thresholds).dropDuplicates([id_col]).select(F.col(id_col).alias("_id"), F.col("spans").alias("_spans"))
    rows = spans.select("_id", F.explode("_spans").alias("s"))
    reached = F.coalesce(F.max("s.end").over(Window.partitionBy("_id").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = rows.withColumn("from", reached).groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("s.start", "s.kind", "s.end", "from"))).alias("_s"), F.max("s.end").alias("_last"))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS[:-1]], F.lit(""))
    text = F.col(text_col)

    def piece(x: Column) -> Column:
        kept = F.substring(text, x["from"] + 1, F.greatest(F.lit(0), x["start"] - x["from"]))
        return F.concat(kept, F.when(x["start"] >= x["from"], F.get(names, x["kind"])).otherwise(""))

    masked = F.concat(F.array_join(F.transform("_s", piece), ""), F.substring(text, F.col("_last") + 1, F.length(text)))
    out = docs.join(pieces, F.col(id_col) == F.col("_id"), "left")
    return out.select(*[F.when(F.col("_last").isNotNull(), masked).otherwise(text).alias(c) if c == text_col else F.col(c) for c in docs.columns])


def describe_private_data(spark, base: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts per kind, a digest of what patterns found, and all spans."""
    out = find_private_data(spark.read.parquet(f"{base}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:-1])]
    return out.select("doc_id", *counts, F.sha2(written(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
