"""Each job against its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from kinship.plans import build, labeling, modeling, retrieval
from kinship.plans import statements as S
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

CASES = [
    ("conform_catalog", build.conform_catalog, S.CONFORM_CATALOG),
    ("drop_blank_names", build.drop_blank_names, S.DROP_BLANK_NAMES),
    ("extract_url_ids", build.extract_url_ids, S.EXTRACT_URL_IDS),
    ("extract_page_link_ids", build.extract_page_link_ids, S.EXTRACT_PAGE_LINK_IDS),
    ("keep_first_link", build.keep_first_link, S.KEEP_FIRST_LINK),
    ("prefer_name_match", build.prefer_name_match, S.PREFER_NAME_MATCH),
    ("link_bands_to_registry", build.link_bands_to_registry, S.LINK_BANDS_TO_REGISTRY),
    ("bridge_recordings", build.bridge_recordings, S.BRIDGE_RECORDINGS),
    ("linkage_coverage", retrieval.linkage_coverage, S.LINKAGE_COVERAGE),
    ("restrict_to_linked_recordings", build.restrict_to_linked_recordings, S.RESTRICT_TO_LINKED_RECORDINGS),
    ("earliest_submission", build.earliest_submission, S.EARLIEST_SUBMISSION),
    ("merge_measurement_families", build.merge_measurement_families, S.MERGE_MEASUREMENT_FAMILIES),
    ("group_means", build.group_means, S.GROUP_MEANS),
    ("group_modes", build.group_modes, S.GROUP_MODES),
    ("build_band_features", build.build_band_features, S.BUILD_BAND_FEATURES),
    ("drop_incomplete_bands", build.drop_incomplete_bands, S.DROP_INCOMPLETE_BANDS),
    ("coverage_funnel", retrieval.coverage_funnel, S.COVERAGE_FUNNEL),
    ("feature_profile", retrieval.feature_profile, S.FEATURE_PROFILE),
    ("fit_scaler", build.fit_scaler, S.FIT_SCALER),
    ("top_values", retrieval.top_values, S.TOP_VALUES),
    ("rank_by_popularity", build.rank_by_popularity, S.RANK_BY_POPULARITY),
    ("name_index", build.name_index, S.NAME_INDEX),
    ("latest_genre", build.latest_genre, S.LATEST_GENRE),
    ("latest_genre_all", build.latest_genre_all, S.LATEST_GENRE_ALL),
    ("triage_pages", labeling.triage_pages, S.TRIAGE_PAGES),
    ("scan_measurements", build.scan_measurements, S.SCAN_MEASUREMENTS),
    ("tokenize_genre_tags", build.tokenize_genre_tags, S.TOKENIZE_GENRE_TAGS),
    ("genre_multi_hot", build.genre_multi_hot, S.GENRE_MULTI_HOT),
    ("coarse_genre", build.coarse_genre, S.COARSE_GENRE),
    ("coarse_genre_short", build.coarse_genre_short, S.COARSE_GENRE_SHORT),
    ("base_genre", build.base_genre, S.BASE_GENRE),
    ("standardize", build.standardize, S.STANDARDIZE),
    ("one_hot_key", build.one_hot_key, S.ONE_HOT_KEY),
    ("scale_flag", build.scale_flag, S.SCALE_FLAG),
    ("scale_flag_ignore_case", build.scale_flag_ignore_case, S.SCALE_FLAG_IGNORE_CASE),
    ("build_feature_vectors", build.build_feature_vectors, S.BUILD_FEATURE_VECTORS),
    ("l2_normalize", build.l2_normalize, S.L2_NORMALIZE),
    ("vector_profile", retrieval.vector_profile, S.VECTOR_PROFILE),
    ("pairwise_cosine", retrieval.pairwise_cosine, S.PAIRWISE_COSINE),
    ("similarity_stats", retrieval.similarity_stats, S.SIMILARITY_STATS),
    ("knn_all", retrieval.knn_all, S.KNN_ALL),
    ("pending_work", labeling.pending_work, S.PENDING_WORK),
    ("fetch_work_list", labeling.fetch_work_list, S.FETCH_WORK_LIST),
    ("triage_api", labeling.triage_api, S.TRIAGE_API),
    ("json_edges", labeling.json_edges, S.JSON_EDGES),
    ("resolve_neighbour_names", labeling.resolve_neighbour_names, S.RESOLVE_NEIGHBOUR_NAMES),
    ("ingest_api_labels", labeling.ingest_api_labels, S.INGEST_API_LABELS),
    ("heldout_top_k", labeling.heldout_top_k, S.HELDOUT_TOP_K),
    ("heldout_stats", labeling.heldout_stats, S.HELDOUT_STATS),
    ("heldout_pairs", labeling.heldout_pairs, S.HELDOUT_PAIRS),
    ("attach_names", build.attach_names, S.ATTACH_NAMES),
    ("embedding_audit", modeling.embedding_audit, S.EMBEDDING_AUDIT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    con = duck(base)
    assert_same(rows_of_spark(job(spark, base)), rows_of_sql(con, sql))
