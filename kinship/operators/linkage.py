"""Record linkage from catalogue bands to registry artists through band-page urls.

Every "first"/"preferred" choice is a ``min`` over a struct whose leading
fields encode the preference. That is an aggregate with map-side partial
aggregation, so a band id repeated on a third of all links is combined before
the shuffle instead of being sorted inside one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.functions.text import extract_id, name_key, spaced_name_key


def extract_url_ids(urls: DataFrame, pattern: str = vocab.LINKAGE_URL_PATTERN,
                    id_col: str = "ma_band_id") -> DataFrame:
    """``(url_id, <id_col>)`` for every url matching ``pattern`` (case-sensitive search)."""
    return (urls.select("url_id", extract_id("url", pattern).alias(id_col))
            .filter(F.col(id_col).isNotNull()))


def keep_first_link(url_ids: DataFrame, links: DataFrame) -> DataFrame:
    """The registry link with the lowest ``link_id`` per extracted band id."""
    j = url_ids.join(links.select("link_id", "artist_id", "url_id"), "url_id")
    first = j.groupBy("ma_band_id").agg(F.min(F.struct("link_id", "artist_id", "url_id")).alias("f"))
    return first.select("ma_band_id", "f.link_id", "f.artist_id", "f.url_id")


def prefer_name_match(first_links: DataFrame, artists: DataFrame, catalog: DataFrame) -> DataFrame:
    """One catalogue line per linked band: a line whose lower-cased name equals the
    lower-cased registry name (lowest ``line_no`` among them), else the lowest line.

    Returns ``ma_band_id, line_no, band_name, name_match, mbid, mb_name``.
    """
    j = (first_links.select("ma_band_id", "artist_id")
         .join(artists.select("artist_id", "mbid", "mb_name"), "artist_id")
         .join(catalog.select(F.col("band_id").alias("ma_band_id"), "line_no", "band_name"), "ma_band_id"))
    match = F.coalesce(F.lower("band_name") == F.lower("mb_name"), F.lit(False))
    best = j.groupBy("ma_band_id").agg(
        F.min(F.struct((~match).alias("miss"), F.col("line_no"), F.col("band_name"),
                       F.col("mbid"), F.col("mb_name"))).alias("b"))
    return best.select("ma_band_id", "b.line_no", "b.band_name", (~F.col("b.miss")).alias("name_match"),
                       "b.mbid", "b.mb_name")


def link_bands(urls: DataFrame, links: DataFrame, artists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Linkage table ``(ma_band_id, ma_name, mbid, mb_name)``, one row per band.

    The first link per band id is chosen before the artist join, so a band
    whose first link names no artist is not linked.
    """
    first = keep_first_link(extract_url_ids(urls), links)
    chosen = prefer_name_match(first, artists, catalog)
    return chosen.select("ma_band_id", F.col("band_name").alias("ma_name"), "mbid", "mb_name")


def match_by_name(catalog: DataFrame, artists: DataFrame, linkage: DataFrame) -> DataFrame:
    """``(ma_band_id, ma_name, mbid, mb_name, evidence)``: bands and artists that share a name, and neither shares one with anyone else.

    ``evidence`` compares with the links that urls give: ``confirmed`` if the linkage holds
    the pair, ``contradicted`` if it links either to another, else ``new``.

    A name that several bands or several artists bear rules all of them out, so it is met as one
    row with its least and greatest bearer; bands and artists are never paired through it.
    """
    bands = catalog.select(F.col("band_id").alias("who"), F.col("band_name").alias("name"), spaced_name_key("band_name").alias("key"))
    acts = artists.select(F.col("mbid").alias("who"), F.col("mb_name").alias("name"), spaced_name_key("mb_name").alias("key"))

    def bearers(rows: DataFrame, side: str) -> DataFrame:
        return rows.filter("key is not null").groupBy("key").agg(F.min("who").alias(side), F.max("who").alias(f"{side}_last"), F.min("name").alias(f"{side}_name"))

    names = bearers(bands, "band").join(bearers(acts, "act"), "key").withColumn("crowded", (F.col("band") < F.col("band_last")) | (F.col("act") < F.col("act_last")))
    crowded = names.filter("crowded").select("key")
    pairs = names.filter("not crowded").groupBy("band", "act").agg(F.min(F.struct("band_name", "act_name")).alias("names"))
    # Either side has at most as many partners as it has names, which are few.
    partners = [F.count(F.lit(1)).over(Window.partitionBy(side)) for side in ("band", "act")]
    pairs = pairs.select("*", partners[0].alias("acts"), partners[1].alias("bands")).filter("acts = 1 and bands = 1")
    for side, rows in (("band", bands), ("act", acts)):
        pairs = pairs.join(rows.join(crowded, "key").select(F.col("who").alias(side)), side, "left_anti")

    linked = linkage.select(F.col("ma_band_id").alias("band"), F.col("mbid").alias("linked"))
    taken = linkage.select(F.col("mbid").alias("act"), F.lit(True).alias("taken")).distinct()
    evidence = F.when(F.col("linked") == F.col("act"), "confirmed").when(F.col("linked").isNotNull() | F.col("taken").isNotNull(), "contradicted").otherwise("new")
    return (pairs.join(linked, "band", "left").join(taken, "act", "left")
            .select(F.col("band").alias("ma_band_id"), F.col("names.band_name").alias("ma_name"), F.col("act").alias("mbid"), F.col("names.act_name").alias("mb_name"), evidence.alias("evidence")))


def name_match_precision(matches: DataFrame) -> DataFrame:
    """``(n_new, confirmed, contradicted, precision)``: how far matches by name can be trusted, judged by those that urls decide."""
    counts = matches.agg(*[F.count_if(F.col("evidence") == e).alias(n) for n, e in (("n_new", "new"), ("confirmed", "confirmed"), ("contradicted", "contradicted"))])
    decided = F.col("confirmed") + F.col("contradicted")
    return counts.withColumn("precision", F.when(decided > 0, F.col("confirmed") / decided))


def lookup_names(linkage: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe name: the lowest linked band id whose catalogue name equals it
    ignoring case, else the lowest whose registry name does, else null."""
    by_ma = linkage.groupBy(F.lower("ma_name").alias("k")).agg(F.min("ma_band_id").alias("id_ma"))
    by_mb = linkage.groupBy(F.lower("mb_name").alias("k")).agg(F.min("ma_band_id").alias("id_mb"))
    p = probes.select("probe", F.lower("probe").alias("k"))
    out = p.join(by_ma, "k", "left").join(by_mb, "k", "left")
    found = F.coalesce("id_ma", "id_mb")
    return out.select("probe", found.alias("ma_band_id"), found.isNotNull().alias("found"))


def rank_by_popularity(linkage: DataFrame, releases: DataFrame, n: int = 10000) -> DataFrame:
    """Linked bands by release count (descending, then id); the first ``n`` with
    their 1-based position. A top-n sort: Spark keeps n rows per task."""
    counts = releases.groupBy(F.col("band_id").alias("ma_band_id")).agg(F.count(F.lit(1)).alias("n_releases"))
    bands = linkage.select("ma_band_id").distinct().join(counts, "ma_band_id", "left").select(
        "ma_band_id", F.coalesce("n_releases", F.lit(0)).cast("bigint").alias("n_releases"))
    top = bands.orderBy(F.desc("n_releases"), F.asc("ma_band_id")).limit(n)
    # Ranks a bounded (top-n) result; a single partition is fine at that size.
    w = Window.orderBy(F.desc("n_releases"), F.asc("ma_band_id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "ma_band_id", "n_releases")


def bands_by_name(probes: DataFrame, index: DataFrame) -> DataFrame:
    """``(probe, band_id)`` of the probes that resolve through the name index, trimmed and lower-cased."""
    return probes.select("probe", name_key("probe").alias("name_key")).join(index, "name_key").drop("name_key")


def similar_for_names(probes: DataFrame, index: DataFrame, knn: DataFrame, names: DataFrame) -> DataFrame:
    """The recommender as a user calls it: per probe name, its band's neighbours.

    Each probe resolves through the name index (trimmed, lower-cased); a probe
    that does not resolve, or whose band has no vector, gives no rows. Output
    ``(probe, band_id, rank, similar_band_id, similar_band_name, cosine_similarity)``.
    """
    j = bands_by_name(probes, index).join(knn.withColumnRenamed("source_band_id", "band_id"), "band_id")
    j = j.join(names.select(F.col("band_id").alias("predicted_band_id"), F.col("band_name").alias("similar_band_name")),
               "predicted_band_id", "left")
    return j.select("probe", "band_id", "rank", F.col("predicted_band_id").alias("similar_band_id"),
                    "similar_band_name", "cosine_similarity")
