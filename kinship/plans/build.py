"""Jobs from raw dumps to band features and vectors, each ``(spark, base) -> DataFrame``.

``base`` is the folder that holds the input tables (``<base>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions import genres as G
from kinship.functions import vocab
from kinship.functions.vectors import l2_normalize as unit_length
from kinship.operators import catalog as C
from kinship.operators import features as FE
from kinship.operators import linkage as LK
from kinship.operators import recordings as R
from kinship.operators import reports as RP
from kinship.operators import labels as L
from kinship.plans import derive as D
from kinship.sources.tables import read_table, scan_measurements as _scan


# ---------------------------------------------------------------- catalogue

def conform_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue lines with a parsable band id, typed: ``(line_no, band_id, band_name, genre)``."""
    return D.catalog(spark, base)


def drop_blank_names(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue lines whose name has a visible character."""
    return C.drop_blank_names(D.catalog(spark, base))


def name_index(spark: SparkSession, base: str) -> DataFrame:
    """First band id per trimmed, lower-cased name: ``(name_key, band_id)``."""
    return D.name_index(spark, base)


def latest_genre(spark: SparkSession, base: str, skip_empty: bool = True) -> DataFrame:
    """Genre of each band id from its last catalogue line (empty genres skipped first)."""
    return D.genres(spark, base, skip_empty)


def latest_genre_all(spark: SparkSession, base: str) -> DataFrame:
    """Genre of each band id from its last catalogue line, empty genres included."""
    return D.genres(spark, base, False)


def tokenize_genre_tags(spark: SparkSession, base: str) -> DataFrame:
    """Genre tags per band: split on "/", trimmed, mapped through the synonyms."""
    return C.genre_tags(D.genres(spark, base, True))


def genre_multi_hot(spark: SparkSession, base: str) -> DataFrame:
    """Fifty genre indicators per band with a genre."""
    tags = C.genre_tags(D.genres(spark, base, True))
    return tags.select("band_id", G.multi_hot("tags").alias("genre"))


def coarse_genre(spark: SparkSession, base: str, n_keywords: int = 26) -> DataFrame:
    """Broad genre per band by the first keyword found in its first listed genre."""
    return C.coarse_genres(D.genres(spark, base, False), n_keywords)


def coarse_genre_short(spark: SparkSession, base: str) -> DataFrame:
    """Broad genre per band with the 20-keyword list used by coarse purity."""
    return coarse_genre(spark, base, 20)


def base_genre(spark: SparkSession, base: str) -> DataFrame:
    """Base genre per band: first listed genre without qualifiers or one leading adjective."""
    return C.base_genres(D.genres(spark, base, False))


# ---------------------------------------------------------------- linkage

def extract_url_ids(spark: SparkSession, base: str) -> DataFrame:
    """Band ids in registry urls by the linkage pattern: ``(url_id, ma_band_id)``."""
    return D.url_ids(spark, base)


def extract_page_link_ids(spark: SparkSession, base: str) -> DataFrame:
    """Band ids in url texts by the one-segment in-page link pattern: ``(url_id, band_id)``."""
    urls = read_table(spark, base, "mb_url", ["url_id", "url"])
    return L.page_link_ids(urls, "url").select("url_id", "band_id")


def keep_first_link(spark: SparkSession, base: str) -> DataFrame:
    """The first registry link (lowest link_id) per extracted band id."""
    return D.first_links(spark, base).select("ma_band_id", "link_id", "artist_id", "url_id")


def prefer_name_match(spark: SparkSession, base: str) -> DataFrame:
    """Chosen catalogue line per linked band, preferring a case-insensitive name match."""
    artists = read_table(spark, base, "mb_artist", ["artist_id", "mbid", "mb_name"])
    chosen = LK.prefer_name_match(D.first_links(spark, base), artists, D.catalog(spark, base))
    return chosen.select("ma_band_id", "line_no", "band_name", "name_match")


def link_bands_to_registry(spark: SparkSession, base: str) -> DataFrame:
    """The linkage table ``(ma_band_id, ma_name, mbid, mb_name)``."""
    return D.linkage(spark, base)


def link_bands_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Bands and registry artists with a name that no other band or artist shares, checked against the links by url."""
    return LK.match_by_name(D.catalog(spark, base), read_table(spark, base, "mb_artist", ["mbid", "mb_name"]), D.linkage(spark, base))


def trace_missing_bands(spark: SparkSession, base: str) -> DataFrame:
    """For every catalogue band the step at which it drops out on the way to recommendations, with its number of releases."""
    steps = {"band_page": D.url_ids(spark, base).select("ma_band_id"), "registry_link": D.linkage(spark, base).select("ma_band_id"),
             "recordings": D.band_recordings(spark, base).select("ma_band_id"), "measurements": D.band_features(spark, base).select("ma_band_id"),
             "complete_features": D.complete_features(spark, base).select("ma_band_id")}
    return RP.trace_losses(D.catalog(spark, base), steps, read_table(spark, base, "band_releases", ["band_id"]))


def bridge_recordings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (band, recording) pairs through artist and credit."""
    return D.band_recordings(spark, base)


def rank_by_popularity(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    """Linked bands by release count, the first ``n`` with their position."""
    releases = read_table(spark, base, "band_releases", ["band_id"])
    return LK.rank_by_popularity(D.linkage(spark, base), releases, n)


# ---------------------------------------------------------------- measurements

def scan_measurements(spark: SparkSession, base: str) -> DataFrame:
    """The rhythm family pruned to its three measurements plus the offset, NaN as null."""
    return _scan(spark, base, "rhythm", ["bpm", "danceability", "onset_rate"])


def restrict_to_linked_recordings(spark: SparkSession, base: str) -> DataFrame:
    """Low-level measurement rows of recordings bridged to a linked band (semi join)."""
    rows = read_table(spark, base, "ab_lowlevel")
    keys = D.band_recordings(spark, base).select("recording_mbid")
    return R.restrict_to_keys(rows, keys, "mbid", "recording_mbid")


def earliest_submission(spark: SparkSession, base: str) -> DataFrame:
    """The earliest whole submission row per recording of the tonal family."""
    tonal = read_table(spark, base, "ab_tonal")
    return R.earliest_submission(tonal, ["key_key", "key_scale", "key_strength", "tuning_frequency"])


def merge_measurement_families(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per bridged recording present in all three families."""
    return D.recording_features(spark, base).select(
        "mbid", *vocab.FAMILY_COLUMNS["lowlevel"], *vocab.FAMILY_COLUMNS["rhythm"], *vocab.FAMILY_COLUMNS["tonal"])


def group_means(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean per band of each numeric measurement over its matched recordings."""
    return FE.group_means(D.band_rows(spark, base))


def group_modes(spark: SparkSession, base: str) -> DataFrame:
    """Most common key and scale per band, each on its own, ties to the smallest."""
    return FE.group_modes(D.band_rows(spark, base))


def build_band_features(spark: SparkSession, base: str) -> DataFrame:
    """The band feature table: counts, means and modes per band with a matched recording."""
    return D.band_features(spark, base)


def drop_incomplete_bands(spark: SparkSession, base: str) -> DataFrame:
    """Band feature rows with all nine features present."""
    return D.complete_features(spark, base)


# ---------------------------------------------------------------- vectors

def fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of the seven numeric features: ``(position, feature, mean, scale)``."""
    return FE.scaler_table(FE.fit_scaler(D.complete_features(spark, base))).select(
        F.col("position").cast("int"), "feature", "mean", "scale")


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of the seven numeric features per complete band."""
    complete = D.complete_features(spark, base)
    z = FE.standardize(complete, FE.fit_scaler(complete))
    return z.select("ma_band_id", *vocab.NUMERIC_FEATURES)


def one_hot_key(spark: SparkSession, base: str) -> DataFrame:
    """Twelve pitch-class indicators per complete band."""
    return D.complete_features(spark, base).select("ma_band_id", FE.one_hot("key_key").alias("key_onehot"))


def scale_flag(spark: SparkSession, base: str, ignore_case: bool = False) -> DataFrame:
    """Major-scale flag per complete band (case-sensitive by default)."""
    return D.complete_features(spark, base).select(
        "ma_band_id", FE.binary_flag("key_scale", ignore_case=ignore_case).alias("scale_major"))


def scale_flag_ignore_case(spark: SparkSession, base: str) -> DataFrame:
    """Major-scale flag per complete band, ignoring case."""
    return scale_flag(spark, base, True)


def build_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Standardized 70-wide vectors ``(band_id, features)`` of complete bands."""
    return D.vectors(spark, base)


def build_model_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The training variant of the vectors: single precision, case-insensitive
    major flag, genre block always present."""
    return D.vectors_and_scaler(spark, base, model_path=True)[0]


def l2_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every vector at unit length; zero vectors unchanged."""
    return D.vectors(spark, base).select("band_id", unit_length("features").alias("features"))


def attach_names(spark: SparkSession, base: str) -> DataFrame:
    """Display name of every vector band from the feature table, default ``Unknown``."""
    return D.band_names(spark, base)
