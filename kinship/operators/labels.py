"""Similarity labels from stored fetches: triage, extraction, name resolution, pairs.

Pages and API responses were fetched elsewhere and stored as rows. These jobs
classify each stored fetch, pick the fetch that finishes a band, extract its
similar-band edges and turn edges into the pair tables that training and
evaluation consume. HTML parsing runs in ``mapInArrow`` (a small per-page
helper, no shuffle); JSON is parsed JVM-side as a variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.functions.text import name_key, strip_space
from kinship.operators import htmlparse

PAIR_COLUMNS = ["band_id_a", "band_id_b", "score"]
PAGE_BYTES = 4 << 20  # about how much page text a Python process is sent at once


# ---------------------------------------------------------------- triage

def triage_pages(pages: DataFrame, markers: list[str] = vocab.CHALLENGE_MARKERS) -> DataFrame:
    """``(fetch_id, band_id, class)``: ``retry`` for a non-200 status or a
    bot-challenge body (case-sensitive markers), else ``ok``."""
    challenged = F.lit(False)
    for m in markers:
        challenged = challenged | F.coalesce(F.col("body").contains(m), F.lit(False))
    cls = F.when((F.col("status") != 200) | challenged, F.lit("retry")).otherwise(F.lit("ok"))
    return pages.select("fetch_id", "band_id", cls.alias("class"))


def _is_object(v):
    """True when a variant holds a JSON object (cheap: reads only its top level)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _artist_list(v):
    return F.try_variant_get(v, "$.similarartists.artist", "variant")


def api_class(status, v):
    """Class of one API response from its status and parsed body ``v`` (see ``triage_api``).

    ``v`` must be a column already holding ``try_parse_json(body)``, so the body
    is parsed once however often the class refers to it.
    """
    is_object = _is_object(v)
    has_err = is_object & F.try_variant_get(v, "$.error", "variant").isNotNull()
    err29 = F.coalesce(F.try_variant_get(v, "$.error", "double") == 29, F.lit(False))
    artists = _artist_list(v)
    arr = F.try_variant_get(artists, "$", "array<variant>")
    as_text = F.try_variant_get(artists, "$", "string")
    empty = (artists.isNull() | F.coalesce(F.is_variant_null(artists), F.lit(False))
             | F.coalesce(F.array_size(arr) == 0, F.lit(False))
             | (arr.isNull() & ~_is_object(artists) & F.coalesce(as_text == "", F.lit(False))))
    return (F.when((status == 429) | (status >= 500) | F.coalesce(has_err & err29, F.lit(False)), "retry")
            .when(status != 200, "not_found")
            .when(v.isNull(), "not_found")
            .when(has_err, "not_found")
            .when(~is_object, "not_found")
            .when(empty, "empty")
            .otherwise("ok"))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Distinct stored responses with the body parsed once into variant ``v``.

    A repeated key is valid JSON, and its last value counts; Spark accepts that by a
    session setting, which this turns on.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    distinct = responses.select("fetch_id", "band_id", "status", "body").distinct()
    return distinct.select("fetch_id", "band_id", "status", F.try_parse_json("body").alias("v"))


def triage_api(responses: DataFrame) -> DataFrame:
    """``(fetch_id, band_id, class)`` per distinct stored API response.

    ``retry``: status 429, 5xx, or body error 29. ``not_found``: other non-200
    statuses, other body errors, bodies that are not JSON. ``empty``: no
    artist list, or an empty string or empty list. Otherwise ``ok``.
    """
    parsed = parsed_responses(responses)
    return parsed.select("fetch_id", "band_id", api_class(F.col("status"), F.col("v")).alias("class"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer
    partitions than that (a small input file); otherwise leave it as read."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


# ---------------------------------------------------------------- html pages

def html_edges(pages: DataFrame, link_pattern: str = vocab.PAGE_LINK_PATTERN) -> DataFrame:
    """Edges listed in every stored page with status 200 and a body:
    ``(fetch_id, band_id, similar_band_id, similar_band_name, score)``.

    One pass of ``mapInArrow`` over Arrow batches; pages never move between
    tasks, so a page-heavy band is spread over its input partitions. A batch is
    limited by its bytes, since ten thousand pages, Spark's usual batch, can be any size;
    that limit is a session setting, which this makes.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PAGE_BYTES))
    src = spread(pages.filter((F.col("status") == 200) & F.col("body").isNotNull())
                 .select("fetch_id", "band_id", "body"))
    return src.mapInArrow(htmlparse.batch_parser(link_pattern), htmlparse.EDGE_SCHEMA)


def finishing_page_fetches(pages: DataFrame) -> DataFrame:
    """The fetch that finishes each band: its first ``ok`` fetch by ``fetch_id``.

    A partial ``min`` aggregate, so a band fetched many times is combined
    before the shuffle.
    """
    ok = triage_pages(pages).filter(F.col("class") == "ok")
    return ok.groupBy("band_id").agg(F.min("fetch_id").alias("fetch_id"))


def finished_page_edges(pages: DataFrame) -> DataFrame:
    """Edges of every finished band, as page ingestion leaves them:
    ``(band_id, similar_band_id, similar_band_name, score)``.

    Equal to the final table of ``streaming.ingest.ingest_page_labels`` over
    the same fetches read in ``fetch_id`` order.
    """
    first = finishing_page_fetches(pages).select("fetch_id")
    chosen = pages.join(first, "fetch_id", "left_semi")
    return html_edges(chosen).select("band_id", "similar_band_id", "similar_band_name", "score")


def page_link_ids(texts: DataFrame, text_col: str, id_col: str = "band_id",
                  pattern: str = vocab.PAGE_LINK_PATTERN) -> DataFrame:
    """Rows whose ``text_col`` holds an in-page band link, with the id of its first match."""
    ext = F.regexp_extract(F.col(text_col), pattern, 1)
    return texts.filter(F.col(text_col).rlike(pattern)).withColumn(id_col, ext.try_cast("bigint")) \
        .filter(F.col(id_col).isNotNull())


# ---------------------------------------------------------------- API responses

_NUMERIC_TEXT = r"^[+-]?(([0-9](_?[0-9])*)?\.?[0-9](_?[0-9])*([eE][+-]?[0-9]+)?|[0-9]+\.|(?i:nan|inf|infinity))$"


def _text_field(elem, name):
    """(value, bad) of a string field: absent gives "", JSON null or a non-string is bad."""
    raw = F.try_variant_get(elem, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    bad = raw.isNotNull() & (F.is_variant_null(raw) | ~kind.startswith("STRING"))
    val = F.when(raw.isNull(), F.lit("")).otherwise(strip_space(F.try_variant_get(raw, "$", "string")))
    return val, bad


def _match_field(elem):
    """(value, bad) of the match score: a number, numeric text or a boolean; absent is 0."""
    raw = F.try_variant_get(elem, "$.match", "variant")
    kind = F.schema_of_variant(raw)
    text = strip_space(F.try_variant_get(raw, "$", "string"))
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    from_text = F.regexp_replace(text, "_", "").try_cast("double")
    val = (F.when(raw.isNull(), F.lit(0.0))
           .when(numeric, F.try_variant_get(raw, "$", "double"))
           .when(kind == "BOOLEAN", F.try_variant_get(raw, "$", "boolean").cast("double"))
           .when(kind.startswith("STRING") & text.rlike(_NUMERIC_TEXT), from_text))
    return val, raw.isNotNull() & val.isNull()


def _element_fields(elem):
    """(name, mbid, match, bad) of one list element that is a JSON object."""
    name, bad_name = _text_field(elem, "name")
    mbid, bad_mbid = _text_field(elem, "mbid")
    match, bad_match = _match_field(elem)
    return name, mbid, match, bad_name | bad_mbid | bad_match


def json_edges(responses: DataFrame) -> DataFrame:
    """Entries of every distinct API response classed ``ok``:
    ``(fetch_id, band_id, position, name, match, mbid)``.

    Non-object list elements are skipped; names and mbids are trimmed and
    default to ""; match defaults to 0 and is rounded to 6 decimals. A null
    name or mbid, or an unparsable match, anywhere in a response discards the
    whole response; that check runs over the response's own array, so no
    shuffle is needed. Entries with an empty name are dropped.
    """
    parsed = parsed_responses(responses)
    ok = parsed.filter(api_class(F.col("status"), F.col("v")) == "ok").select(
        "fetch_id", "band_id", F.try_variant_get(_artist_list(F.col("v")), "$", "array<variant>").alias("arr"))
    spoiled = F.exists("arr", lambda e: _is_object(e) & _element_fields(e)[3])
    clean = ok.filter(~F.coalesce(spoiled, F.lit(False)))
    exploded = clean.select("fetch_id", "band_id", F.posexplode("arr").alias("position", "elem"))
    objects = exploded.filter(_is_object(F.col("elem")))
    name, mbid, match, _ = _element_fields(F.col("elem"))
    rows = objects.select("fetch_id", "band_id", F.col("position").cast("int"),
                          name.alias("name"), F.bround(match, 6).alias("match"), mbid.alias("mbid"))
    return rows.filter(F.col("name") != "")


def resolve_names(edges: DataFrame, index: DataFrame) -> DataFrame:
    """``(fetch_id, band_id, similar_name, similar_band_id, match_score)``: each
    neighbour name looked up by its trimmed, lower-cased key; unmatched stay null.

    The name index has one row per distinct name, so the left join never
    multiplies edges.
    """
    e = edges.select("fetch_id", "band_id", "position", F.col("name").alias("similar_name"),
                     F.col("match").alias("match_score"), name_key("name").alias("name_key"))
    j = e.join(index.select("name_key", F.col("band_id").alias("similar_band_id")), "name_key", "left")
    return j.select("fetch_id", "band_id", "similar_name", "similar_band_id", "match_score", "position")


def finishing_api_fetches(responses: DataFrame) -> DataFrame:
    """The fetch that finishes each band: its first fetch by ``fetch_id``, whatever its class."""
    return responses.groupBy("band_id").agg(F.min("fetch_id").alias("fetch_id"))


def finished_api_edges(responses: DataFrame, index: DataFrame) -> DataFrame:
    """Held-out edges as API ingestion leaves them:
    ``(band_id, band_name, similar_name, similar_band_id, match_score)``.

    Equal to the final table of ``streaming.ingest.ingest_api_labels`` over the
    same responses read in ``fetch_id`` order.
    """
    first = finishing_api_fetches(responses).select("fetch_id")
    chosen = responses.join(first, "fetch_id", "left_semi")
    sent = chosen.select("fetch_id", "band_name").distinct()
    resolved = resolve_names(json_edges(chosen), index)
    return resolved.join(sent, "fetch_id").select(
        "band_id", "band_name", "similar_name", "similar_band_id", "match_score")


# ---------------------------------------------------------------- pairs

def edges_as_pairs(edges: DataFrame, source: str = "band_id", target: str = "similar_band_id",
                   score: str = "score") -> DataFrame:
    return edges.select(F.col(source).alias("band_id_a"), F.col(target).alias("band_id_b"),
                        F.col(score).cast("double").alias("score"))


def filter_min_score(pairs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Keeps ``score >= min_score`` only when the threshold is positive; at 0 or
    below every row survives, null and negative scores included."""
    if min_score > 0:
        return pairs.filter(F.col("score") >= F.lit(float(min_score)))
    return pairs


def valid_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Pairs whose two ends both have a vector; repeats and self-edges stay.

    Two semi joins against the id column only, so edges are never multiplied.
    """
    ids = vectors.select("band_id")
    return (pairs.join(ids.withColumnRenamed("band_id", "band_id_a"), "band_id_a", "left_semi")
            .join(ids.withColumnRenamed("band_id", "band_id_b"), "band_id_b", "left_semi")
            .select(*PAIR_COLUMNS))


def heldout_pairs(api_edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """Resolved held-out edges with both ends having vectors, in the pair schema."""
    pairs = edges_as_pairs(api_edges.filter(F.col("similar_band_id").isNotNull()),
                           "band_id", "similar_band_id", "match_score")
    return valid_pairs(pairs, vectors)


def heldout_top_k(api_edges: DataFrame, k: int = 10) -> DataFrame:
    """Per band, the distinct resolved ids among its ``k`` best-scored rows
    (score descending, then id); repeats are removed only after the cut."""
    resolved = api_edges.filter(F.col("similar_band_id").isNotNull())
    w = Window.partitionBy("band_id").orderBy(F.desc_nulls_last("match_score"), F.asc("similar_band_id"))
    top = resolved.select("band_id", "similar_band_id", F.row_number().over(w).alias("r")).filter(F.col("r") <= k)
    return top.select("band_id", "similar_band_id").distinct()


def pair_endpoints(pairs: DataFrame) -> DataFrame:
    """Distinct bands at either end of a pair."""
    return (pairs.select(F.col("band_id_a").alias("band_id"))
            .union(pairs.select(F.col("band_id_b").alias("band_id"))).distinct())


def truth_sets(pairs: DataFrame) -> DataFrame:
    """``(band_id, targets, n_targets)``: sorted distinct targets per source."""
    t = pairs.groupBy(F.col("band_id_a").alias("band_id")).agg(
        F.sort_array(F.collect_set("band_id_b")).alias("targets"))
    return t.select("band_id", "targets", F.size("targets").cast("bigint").alias("n_targets"))


def attach_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` with the vectors of their two ends as ``anchor`` and ``positive``."""
    v = vectors.select("band_id", "features")
    return (pairs.join(v.select(F.col("band_id").alias("band_id_a"), F.col("features").alias("anchor")), "band_id_a")
            .join(v.select(F.col("band_id").alias("band_id_b"), F.col("features").alias("positive")), "band_id_b"))


def pair_features(pairs: DataFrame, vectors: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Training examples ``(band_id_a, band_id_b, anchor, positive)`` for each
    pair passing the score filter; the score filters but is not kept."""
    return attach_vectors(filter_min_score(pairs, min_score), vectors).select("band_id_a", "band_id_b", "anchor", "positive")
