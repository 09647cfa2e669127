"""The workload's derived tables over the raw input tables.

Every function takes a ``SparkSession`` and the folder that holds the input
tables, and returns a DataFrame. Light steps stay lazy plans, so Catalyst
prunes columns and pushes filters into the scans. The pipeline's stage tables
(linkage, band recordings, recording features, band features, vectors, edges)
are each computed once per Spark application and input folder and written as
Parquet below ``spark.checkpoint.dir``: later jobs read the written table
instead of re-planning the whole upstream, lineage is cut, and the loss of an
executor never forces a recomputation from the raw dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.operators import catalog as C
from kinship.operators import features as FE
from kinship.operators import labels as L
from kinship.operators import linkage as LK
from kinship.operators import neighbours as N
from kinship.operators import recordings as R
from kinship.sources.scratch import materialize
from kinship.sources.tables import SCHEMAS, read_table


_STAGES: dict[tuple[str, str, str], DataFrame] = {}


def stage(spark: SparkSession, base: str, name: str, build) -> DataFrame:
    """The stage table ``name`` for ``base``: built by ``build()`` and checkpointed
    on first use in this application, then reused."""
    key = (spark.sparkContext.applicationId, base, name)
    df = _STAGES.get(key)
    if df is None:
        df = materialize(build(), f"stage-{name}")
        _STAGES[key] = df
    return df


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """Typed catalogue lines ``(line_no, band_id, band_name, genre)``."""
    return C.conform_catalog(read_table(spark, base, "band_catalog", ["line_no", "band_id", "band_name", "genre"]))


def url_ids(spark: SparkSession, base: str) -> DataFrame:
    return LK.extract_url_ids(read_table(spark, base, "mb_url", ["url_id", "url"]))


def first_links(spark: SparkSession, base: str) -> DataFrame:
    links = read_table(spark, base, "mb_artist_url", ["link_id", "artist_id", "url_id"])
    return LK.keep_first_link(url_ids(spark, base), links)


def linkage(spark: SparkSession, base: str) -> DataFrame:
    """``(ma_band_id, ma_name, mbid, mb_name)``, one row per linked band."""
    return stage(spark, base, "linkage", lambda: build_linkage(spark, base))


def build_linkage(spark: SparkSession, base: str) -> DataFrame:
    artists = read_table(spark, base, "mb_artist", ["artist_id", "mbid", "mb_name"])
    chosen = LK.prefer_name_match(first_links(spark, base), artists, catalog(spark, base))
    return chosen.select("ma_band_id", F.col("band_name").alias("ma_name"), "mbid", "mb_name")


def band_recordings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``(ma_band_id, recording_mbid)``."""
    return stage(spark, base, "band_recordings", lambda: R.bridge_recordings(
        linkage(spark, base),
        read_table(spark, base, "mb_artist", ["artist_id", "mbid"]),
        read_table(spark, base, "mb_credit_name", ["artist_credit_id", "artist_id"]),
        read_table(spark, base, "mb_recording", ["artist_credit_id", "recording_mbid"])))


def family(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All declared columns of one measurement family (``lowlevel``, ``rhythm``, ``tonal``)."""
    return read_table(spark, base, f"ab_{name}")


def tie_columns(name: str) -> list[str]:
    """Columns of a family read for the feature merge: its wanted features and any
    column that precedes one of them in table order, since submissions tied on
    the offset are ordered by the value columns in table order."""
    declared = [c for c in SCHEMAS[f"ab_{name}"] if c not in ("mbid", "submission_offset")]
    wanted = vocab.FAMILY_COLUMNS[name]
    last = max(declared.index(c) for c in wanted)
    return ["mbid", "submission_offset"] + declared[:last + 1]


def recording_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per bridged recording present in all three families."""
    return stage(spark, base, "recording_features", lambda: build_recording_features(spark, base))


def build_recording_features(spark: SparkSession, base: str) -> DataFrame:
    keys = band_recordings(spark, base).select("recording_mbid").distinct()
    fams = []
    for name in ("lowlevel", "rhythm", "tonal"):
        fams.append(read_table(spark, base, f"ab_{name}", tie_columns(name)))
    return R.merge_families(*fams, keys=keys)


def band_rows(spark: SparkSession, base: str) -> DataFrame:
    return FE.band_rows(band_recordings(spark, base), recording_features(spark, base))


def band_features(spark: SparkSession, base: str) -> DataFrame:
    """The band feature table (counts, means, modes, name) per band with a matched recording."""
    return stage(spark, base, "band_features", lambda: FE.entity_features(
        band_recordings(spark, base), recording_features(spark, base), linkage(spark, base)))


def complete_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.drop_incomplete(band_features(spark, base)).select(
        "ma_band_id", *vocab.BAND_FEATURE_COLUMNS)


def genres(spark: SparkSession, base: str, skip_empty: bool) -> DataFrame:
    """``(band_id, genre)`` from each band's last catalogue line."""
    return C.latest_genre(catalog(spark, base), skip_empty)


def vectors_and_scaler(spark: SparkSession, base: str, model_path: bool = False):
    """Vectors and the one-row scaler that standardized them, both written once;
    the vectors are built against the written scaler.

    ``model_path`` selects the training variant: single precision, a
    case-insensitive major flag and an always-present genre block.
    """
    tag = "model_" if model_path else ""
    precision = "float" if model_path else "double"
    scaler = stage(spark, base, tag + "scaler", lambda: FE.fit_scaler(
        FE.drop_incomplete(band_features(spark, base)), precision=precision))
    vecs = stage(spark, base, tag + "vectors", lambda: FE.build_vectors(
        band_features(spark, base), genres(spark, base, skip_empty=True), precision=precision,
        ignore_case_scale=model_path, genre_always=model_path, scaler=scaler)[0])
    return vecs, scaler


def vectors(spark: SparkSession, base: str) -> DataFrame:
    """``(band_id, features array<double>)``: standardized 70-wide vectors."""
    return vectors_and_scaler(spark, base)[0]


def pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "similar_pages", ["fetch_id", "band_id", "status", "body"])


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "similar_api", ["fetch_id", "band_id", "band_name", "status", "body"])


def page_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges of every band finished by page ingestion."""
    return stage(spark, base, "page_edges", lambda: L.finished_page_edges(pages(spark, base)))


def page_pairs(spark: SparkSession, base: str) -> DataFrame:
    return L.edges_as_pairs(page_edges(spark, base))


def valid_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Page edges whose two ends both have a vector, as ``(band_id_a, band_id_b, score)``."""
    return stage(spark, base, "valid_pairs", lambda: L.valid_pairs(page_pairs(spark, base), vectors(spark, base)))


def neighbours(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Exact cosine top-``k`` of every vector band (the baseline recommender)."""
    return stage(spark, base, f"knn_{k}", lambda: N.knn_all(vectors(spark, base), k))


def name_index(spark: SparkSession, base: str) -> DataFrame:
    return C.name_index(C.drop_blank_names(catalog(spark, base)))


def api_edges(spark: SparkSession, base: str) -> DataFrame:
    """Held-out edges of every band finished by API ingestion."""
    return stage(spark, base, "api_edges",
                 lambda: L.finished_api_edges(api_responses(spark, base), name_index(spark, base)))


def band_names(spark: SparkSession, base: str) -> DataFrame:
    """``(band_id, band_name)`` for every vector band, from the feature table, default ``Unknown``."""
    names = band_features(spark, base).select(F.col("ma_band_id").alias("band_id"), "ma_name")
    v = vectors(spark, base).select("band_id")
    return v.join(names, "band_id", "left").select(
        "band_id", F.coalesce("ma_name", F.lit("Unknown")).alias("band_name"))
