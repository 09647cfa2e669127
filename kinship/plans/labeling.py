"""Jobs over the stored similar-artist fetches: triage, extraction, ingestion,
label pairs and splits. Each is ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinship.operators import catalog as C
from kinship.operators import labels as L
from kinship.operators import linkage as LK
from kinship.operators import reports as RP
from kinship.operators import splits as S
from kinship.plans import derive as D
from kinship.sources.scratch import new_scratch
from kinship.sources.tables import read_table, table_path
from kinship.streaming import ingest as I


def triage_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each stored page fetch classed ``ok`` or ``retry``."""
    return L.triage_pages(D.pages(spark, base))


def triage_api(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct stored API response classed ``ok``, ``empty``, ``not_found`` or ``retry``."""
    return L.triage_api(D.api_responses(spark, base))


def html_edges(spark: SparkSession, base: str) -> DataFrame:
    """Similar-band edges listed in every stored page with status 200."""
    return L.html_edges(D.pages(spark, base))


def json_edges(spark: SparkSession, base: str) -> DataFrame:
    """Similar-artist entries of every distinct API response classed ``ok``."""
    return L.json_edges(D.api_responses(spark, base))


def resolve_neighbour_names(spark: SparkSession, base: str) -> DataFrame:
    """API neighbour names mapped to catalogue band ids through the name index."""
    r = L.resolve_names(L.json_edges(D.api_responses(spark, base)), D.name_index(spark, base))
    return r.select("fetch_id", "band_id", "similar_name", "similar_band_id", "match_score")


def ingest_page_labels(spark: SparkSession, base: str) -> DataFrame:
    """Run page ingestion as a stream over the stored fetches into a fresh
    scratch folder and return the ingested edge table."""
    out = new_scratch(spark, "page-labels")
    I.ingest_page_labels(spark, table_path(base, "similar_pages"), os.path.join(out, "table"),
                         os.path.join(out, "checkpoint"))
    return I.read_edges(spark, os.path.join(out, "table"))


def ingest_api_labels(spark: SparkSession, base: str) -> DataFrame:
    """Run API ingestion as a stream over the stored responses into a fresh
    scratch folder and return the held-out edge table."""
    out = new_scratch(spark, "api-labels")
    I.ingest_api_labels(spark, table_path(base, "similar_api"), os.path.join(out, "table"),
                        os.path.join(out, "checkpoint"), D.name_index(spark, base))
    return I.read_edges(spark, os.path.join(out, "table"), I.API_EDGE_SCHEMA)


def page_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges of every band finished by page ingestion (batch form)."""
    return D.page_edges(spark, base)


def finished_page_bands(spark: SparkSession, base: str) -> DataFrame:
    return L.finishing_page_fetches(D.pages(spark, base)).select("band_id")


def finished_api_bands(spark: SparkSession, base: str) -> DataFrame:
    return L.finishing_api_fetches(D.api_responses(spark, base)).select("band_id")


def filter_min_score(spark: SparkSession, base: str, min_score: float = 0.0) -> DataFrame:
    """Page edges as pairs, kept by a minimum score that applies only when positive."""
    return L.filter_min_score(D.page_pairs(spark, base), min_score)


def filter_min_score_50(spark: SparkSession, base: str) -> DataFrame:
    """Page edges as pairs with score at least 50."""
    return filter_min_score(spark, base, 50.0)


def valid_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Page edges whose two ends both have a vector."""
    return D.valid_pairs(spark, base)


def pair_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bands at either end of a valid pair."""
    return L.pair_endpoints(D.valid_pairs(spark, base))


def heldout_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Resolved held-out edges with both ends having vectors, as pairs."""
    return L.heldout_pairs(D.api_edges(spark, base), D.vectors(spark, base))


def heldout_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per band, distinct resolved neighbours among its ``k`` best API scores."""
    return L.heldout_top_k(D.api_edges(spark, base), k)


def pending_work(spark: SparkSession, base: str, limit: int = 10000) -> DataFrame:
    """Catalogue candidates in line order, limited first, then those not finished
    by API ingestion removed: ``(position, band_id, band_name)``."""
    named = C.drop_blank_names(D.catalog(spark, base))
    first = named.orderBy("line_no").limit(limit)
    left = first.join(finished_api_bands(spark, base), "band_id", "left_anti")
    # Ranks at most ``limit`` rows: the candidate list was bounded above.
    w = Window.orderBy("line_no")
    return left.select(F.row_number().over(w).cast("bigint").alias("position"), "band_id", "band_name")


def fetch_work_list(spark: SparkSession, base: str, n: int = 10000, candidates: int = 10000) -> DataFrame:
    """Most-released linked bands whose pages are not yet finished, in candidate order."""
    releases = read_table(spark, base, "band_releases", ["band_id"])
    cand = LK.rank_by_popularity(D.linkage(spark, base), releases, candidates)
    done = finished_page_bands(spark, base).withColumnRenamed("band_id", "ma_band_id")
    left = cand.join(done, "ma_band_id", "left_anti").orderBy("position").limit(n)
    w = Window.orderBy("position")
    return left.select(F.row_number().over(w).cast("bigint").alias("position"), "ma_band_id", "n_releases")


def ingest_progress(spark: SparkSession, base: str, secs_per_item: float = 3.5) -> DataFrame:
    """Page ingestion progress over the linked bands."""
    cand = D.linkage(spark, base).select(F.col("ma_band_id").alias("band_id"))
    return RP.ingest_progress(cand, finished_page_bands(spark, base), D.page_edges(spark, base), secs_per_item)


def edge_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size and score range of the extracted page edges."""
    return RP.edge_stats(D.page_edges(spark, base))


def heldout_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size of the held-out edges and how many names resolved."""
    return RP.heldout_stats(D.api_edges(spark, base))


def most_recommended(spark: SparkSession, base: str) -> DataFrame:
    """Bands named most often as similar on the pages."""
    return RP.most_recommended(D.page_edges(spark, base))


def top_edges(spark: SparkSession, base: str) -> DataFrame:
    """The five best-scored page edges of every source band."""
    return RP.top_edges(D.page_edges(spark, base))


def pair_stats(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree and score statistics of the valid pairs."""
    return RP.pair_stats(D.valid_pairs(spark, base))


# ---------------------------------------------------------------- splits

def collapse_rare_strata(spark: SparkSession, base: str) -> DataFrame:
    """Coarse-genre stratum per source band, rare strata merged into ``Other``."""
    sources = D.valid_pairs(spark, base).select(F.col("band_id_a").alias("band_id")).distinct()
    return S.collapse_rare(S.source_strata(sources, D.genres(spark, base, False)))


def split_label_pairs(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Valid pairs split by source band, stratified by coarse genre."""
    return D.stage(spark, base, f"splits_{seed}",
                   lambda: S.split_stratified(D.valid_pairs(spark, base), D.genres(spark, base, False), seed))


def split_random(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """All page edges split by source band without strata: floor 70%, floor 15%, rest."""
    return S.split_random(D.page_pairs(spark, base), seed=seed)


def split_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Sources shared between each two splits (zero for a correct split)."""
    return S.split_leakage(split_label_pairs(spark, base))


def split_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per split and in total: pairs, share, sources, targets and out-degrees."""
    return RP.split_stats(split_label_pairs(spark, base))


def truth_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct targets per source of the test pairs."""
    test = split_label_pairs(spark, base).filter(F.col("split") == "test")
    return L.truth_sets(L.filter_min_score(test, 0.0))


def training_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Usable pairs per split, warnings, batch size and go/no-go."""
    return RP.training_readiness(split_label_pairs(spark, base), D.vectors(spark, base))
