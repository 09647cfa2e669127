"""Catalogue cleaning: typed ids, blank names, genres by line order, name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions import genres as G
from kinship.functions import vocab
from kinship.functions.text import has_visible_char, name_key, parse_id


def conform_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalogue lines ``(line_no, band_id, band_name, genre)``.

    ``band_id`` is parsed from dirty text (see ``parse_id``); lines whose id
    does not parse are dropped. Repeated ids stay as separate lines.
    """
    return (raw.select("line_no", parse_id("band_id").alias("band_id"), "band_name", "genre")
            .filter(F.col("band_id").isNotNull()))


def drop_blank_names(catalog: DataFrame) -> DataFrame:
    """Lines whose name holds at least one non-white-space character."""
    return catalog.filter(has_visible_char("band_name")).select("line_no", "band_id", "band_name")


def latest_genre(catalog: DataFrame, skip_empty: bool) -> DataFrame:
    """Genre of each band id taken from its last line (highest ``line_no``).

    With ``skip_empty`` lines with a null or empty genre are dropped first; a
    genre of spaces is kept. One partial aggregation, so a band repeated on
    many lines never gathers in one task.
    """
    src = catalog
    if skip_empty:
        src = src.filter(F.col("genre").isNotNull() & (F.col("genre") != ""))
    return src.groupBy("band_id").agg(F.max_by("genre", "line_no").alias("genre"))


def name_index(named: DataFrame) -> DataFrame:
    """First band id (lowest ``line_no``) per stripped, lower-cased name."""
    return (named.groupBy(name_key("band_name").alias("name_key"))
            .agg(F.min_by("band_id", "line_no").alias("band_id")))


def genre_tags(genres: DataFrame, synonyms: dict[str, str] | None = None) -> DataFrame:
    """``(band_id, tags)`` from a ``(band_id, genre)`` table."""
    return genres.select("band_id", G.genre_tags("genre", synonyms).alias("tags"))


def coarse_genres(genres: DataFrame, n_keywords: int = 26) -> DataFrame:
    kws = vocab.COARSE_KEYWORDS[:n_keywords]
    return genres.select("band_id", G.coarse_genre("genre", kws).alias("coarse"))


def base_genres(genres: DataFrame) -> DataFrame:
    return genres.select("band_id", G.base_genre("genre").alias("base"))
