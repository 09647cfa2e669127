r"""Reference SQL of what the jobs return, for DuckDB over the raw input tables
registered as views under their table names.

Each constant restates one job's result declaratively and independently of
its Spark plan, for tests that compare the two. Shared steps are named
``WITH`` fragments. White space is stripped with a Unicode class that matches
Java's ``(?U)\s``.
"""

from __future__ import annotations

WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"

CATALOG_CTE = rf"""
catalog_raw AS (
  SELECT line_no, regexp_replace(band_id, '^{WS}+|{WS}+$', '', 'g') AS s, band_name, genre
  FROM band_catalog),
catalog AS (
  SELECT line_no,
    CASE WHEN regexp_matches(s, '^[+-]?[0-9]+$') THEN TRY_CAST(s AS BIGINT)
         WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(s AS DOUBLE)) AND abs(TRY_CAST(s AS DOUBLE)) < 9.2e18
         THEN CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT) END AS band_id,
    band_name, genre
  FROM catalog_raw)"""

LINKAGE_CTE = CATALOG_CTE + r""",
url_ids AS (
  SELECT url_id, TRY_CAST(regexp_extract(url, 'metal-archives\.example/bands?/.+/(\d+)', 1) AS BIGINT) AS ma_band_id
  FROM mb_url WHERE regexp_matches(url, 'metal-archives\.example/bands?/.+/(\d+)')),
first_links AS (
  SELECT ma_band_id, link_id, artist_id, url_id FROM (
    SELECT u.ma_band_id, l.link_id, l.artist_id, l.url_id,
           row_number() OVER (PARTITION BY u.ma_band_id ORDER BY l.link_id) AS rn
    FROM url_ids u JOIN mb_artist_url l USING (url_id)
    WHERE u.ma_band_id IS NOT NULL) WHERE rn = 1),
chosen AS (
  SELECT * FROM (
    SELECT f.ma_band_id, c.line_no, c.band_name, a.mbid, a.mb_name,
           coalesce(lower(c.band_name) = lower(a.mb_name), false) AS name_match,
           row_number() OVER (PARTITION BY f.ma_band_id
                              ORDER BY coalesce(lower(c.band_name) = lower(a.mb_name), false) DESC, c.line_no) AS rn
    FROM first_links f JOIN mb_artist a USING (artist_id)
    JOIN catalog c ON c.band_id = f.ma_band_id) WHERE rn = 1),
linkage AS (SELECT ma_band_id, band_name AS ma_name, mbid, mb_name FROM chosen)"""

BRIDGE_CTE = LINKAGE_CTE + r""",
band_rec AS (
  SELECT DISTINCT k.ma_band_id, r.recording_mbid
  FROM linkage k JOIN mb_artist a ON a.mbid = k.mbid
  JOIN mb_credit_name cn ON cn.artist_id = a.artist_id
  JOIN mb_recording r ON r.artist_credit_id = cn.artist_credit_id)"""

FEATURES_CTE = BRIDGE_CTE + r""",
keys AS (SELECT DISTINCT recording_mbid AS mbid FROM band_rec),
ll AS (
  SELECT mbid, average_loudness, dynamic_complexity, mfcc_zero_mean FROM (
    SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY submission_offset NULLS LAST,
      average_loudness NULLS LAST, dynamic_complexity NULLS LAST, mfcc_zero_mean NULLS LAST) AS rn
    FROM ab_lowlevel WHERE mbid IN (SELECT mbid FROM keys)) WHERE rn = 1),
rh AS (
  SELECT mbid, bpm, danceability, onset_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY submission_offset NULLS LAST,
      bpm NULLS LAST, danceability NULLS LAST, onset_rate NULLS LAST) AS rn
    FROM ab_rhythm WHERE mbid IN (SELECT mbid FROM keys)) WHERE rn = 1),
tn AS (
  SELECT mbid, key_key, key_scale, tuning_frequency FROM (
    SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY submission_offset NULLS LAST,
      key_key NULLS LAST, key_scale NULLS LAST, key_strength NULLS LAST, tuning_frequency NULLS LAST) AS rn
    FROM ab_tonal WHERE mbid IN (SELECT mbid FROM keys)) WHERE rn = 1),
rec_feat AS (SELECT * FROM ll JOIN rh USING (mbid) JOIN tn USING (mbid)),
rows_ AS (SELECT b.ma_band_id, f.* FROM band_rec b JOIN rec_feat f ON f.mbid = b.recording_mbid),
means AS (
  SELECT ma_band_id, count(*) AS n_ab_matched,
    avg(CASE WHEN isnan(average_loudness) THEN NULL ELSE average_loudness END) AS average_loudness,
    avg(CASE WHEN isnan(bpm) THEN NULL ELSE bpm END) AS bpm,
    avg(CASE WHEN isnan(danceability) THEN NULL ELSE danceability END) AS danceability,
    avg(CASE WHEN isnan(dynamic_complexity) THEN NULL ELSE dynamic_complexity END) AS dynamic_complexity,
    avg(CASE WHEN isnan(mfcc_zero_mean) THEN NULL ELSE mfcc_zero_mean END) AS mfcc_zero_mean,
    avg(CASE WHEN isnan(onset_rate) THEN NULL ELSE onset_rate END) AS onset_rate,
    avg(CASE WHEN isnan(tuning_frequency) THEN NULL ELSE tuning_frequency END) AS tuning_frequency
  FROM rows_ GROUP BY ma_band_id),
key_mode AS (
  SELECT ma_band_id, key_key FROM (
    SELECT ma_band_id, key_key, row_number() OVER (PARTITION BY ma_band_id ORDER BY count(*) DESC, key_key) AS rn
    FROM rows_ WHERE key_key IS NOT NULL GROUP BY ma_band_id, key_key) WHERE rn = 1),
scale_mode AS (
  SELECT ma_band_id, key_scale FROM (
    SELECT ma_band_id, key_scale, row_number() OVER (PARTITION BY ma_band_id ORDER BY count(*) DESC, key_scale) AS rn
    FROM rows_ WHERE key_scale IS NOT NULL GROUP BY ma_band_id, key_scale) WHERE rn = 1),
n_rec AS (SELECT ma_band_id, count(*) AS n_recordings FROM band_rec GROUP BY ma_band_id),
band_features AS (
  SELECT m.ma_band_id, k.ma_name, n.n_recordings, m.n_ab_matched, m.average_loudness, m.bpm, m.danceability,
         m.dynamic_complexity, km.key_key, sm.key_scale, m.mfcc_zero_mean, m.onset_rate, m.tuning_frequency
  FROM means m JOIN n_rec n USING (ma_band_id) LEFT JOIN linkage k USING (ma_band_id)
  LEFT JOIN key_mode km USING (ma_band_id) LEFT JOIN scale_mode sm USING (ma_band_id)),
complete AS (
  SELECT ma_band_id, average_loudness, bpm, danceability, dynamic_complexity, key_key, key_scale,
         mfcc_zero_mean, onset_rate, tuning_frequency
  FROM band_features
  WHERE average_loudness IS NOT NULL AND bpm IS NOT NULL AND danceability IS NOT NULL
    AND dynamic_complexity IS NOT NULL AND mfcc_zero_mean IS NOT NULL AND onset_rate IS NOT NULL
    AND tuning_frequency IS NOT NULL AND key_key IS NOT NULL AND key_scale IS NOT NULL)"""

CONFORM_CATALOG = "WITH " + CATALOG_CTE + "\nSELECT line_no, band_id, band_name, genre FROM catalog WHERE band_id IS NOT NULL"

DROP_BLANK_NAMES = "WITH " + CATALOG_CTE + rf"""
SELECT line_no, band_id, band_name FROM catalog
WHERE band_id IS NOT NULL AND band_name IS NOT NULL AND regexp_matches(band_name, '[^\t\n\x0b\f\r\x{{85}}\p{{Z}}]')"""

EXTRACT_URL_IDS = "WITH " + LINKAGE_CTE + "\nSELECT url_id, ma_band_id FROM url_ids WHERE ma_band_id IS NOT NULL"

EXTRACT_PAGE_LINK_IDS = r"""
SELECT url_id, TRY_CAST(regexp_extract(url, '/bands?/[^/]+/(\d+)', 1) AS BIGINT) AS band_id
FROM mb_url WHERE regexp_matches(url, '/bands?/[^/]+/(\d+)')"""

KEEP_FIRST_LINK = "WITH " + LINKAGE_CTE + "\nSELECT ma_band_id, link_id, artist_id, url_id FROM first_links"

PREFER_NAME_MATCH = "WITH " + LINKAGE_CTE + "\nSELECT ma_band_id, line_no, band_name, name_match FROM chosen"

LINK_BANDS_TO_REGISTRY = "WITH " + LINKAGE_CTE + "\nSELECT ma_band_id, ma_name, mbid, mb_name FROM linkage"

BRIDGE_RECORDINGS = "WITH " + BRIDGE_CTE + "\nSELECT ma_band_id, recording_mbid FROM band_rec"

LINKAGE_COVERAGE = "WITH " + LINKAGE_CTE + r"""
SELECT t.total, m.matched, CASE WHEN t.total > 0 THEN 100.0 * m.matched / t.total END AS percent,
  CASE WHEN m.matched >= 30000 THEN 'sufficient' WHEN m.matched >= 15000 THEN 'marginal' ELSE 'low' END AS verdict
FROM (SELECT count(*) AS total FROM catalog WHERE band_id IS NOT NULL) t,
     (SELECT count(*) AS matched FROM linkage) m"""

RESTRICT_TO_LINKED_RECORDINGS = "WITH " + BRIDGE_CTE + r"""
SELECT * FROM ab_lowlevel WHERE mbid IN (SELECT recording_mbid FROM band_rec)"""

EARLIEST_SUBMISSION = r"""
SELECT mbid, submission_offset, key_key, key_scale, key_strength, tuning_frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY submission_offset NULLS LAST,
    key_key NULLS LAST, key_scale NULLS LAST, key_strength NULLS LAST, tuning_frequency NULLS LAST) AS rn
  FROM ab_tonal) WHERE rn = 1"""

MERGE_MEASUREMENT_FAMILIES = "WITH " + FEATURES_CTE + r"""
SELECT mbid, average_loudness, dynamic_complexity, mfcc_zero_mean, bpm, danceability, onset_rate,
       key_key, key_scale, tuning_frequency FROM rec_feat"""

GROUP_MEANS = "WITH " + FEATURES_CTE + r"""
SELECT ma_band_id, average_loudness, bpm, danceability, dynamic_complexity, mfcc_zero_mean, onset_rate,
       tuning_frequency FROM means"""

GROUP_MODES = "WITH " + FEATURES_CTE + r"""
SELECT m.ma_band_id, km.key_key, sm.key_scale FROM means m
LEFT JOIN key_mode km USING (ma_band_id) LEFT JOIN scale_mode sm USING (ma_band_id)"""

BUILD_BAND_FEATURES = "WITH " + FEATURES_CTE + "\nSELECT * FROM band_features"

DROP_INCOMPLETE_BANDS = "WITH " + FEATURES_CTE + "\nSELECT * FROM complete"

COVERAGE_FUNNEL = "WITH " + FEATURES_CTE + r"""
SELECT l.linked, r.with_recordings, f.with_features, m.recordings_matched,
  CASE WHEN l.linked > 0 THEN 100.0 * r.with_recordings / l.linked END AS pct_with_recordings,
  CASE WHEN l.linked > 0 THEN 100.0 * f.with_features / l.linked END AS pct_with_features,
  CASE WHEN f.with_features >= 20000 THEN 'excellent' WHEN f.with_features >= 10000 THEN 'good'
       WHEN f.with_features >= 5000 THEN 'marginal' ELSE 'low' END AS verdict
FROM (SELECT count(DISTINCT ma_band_id) AS linked FROM linkage) l,
     (SELECT count(DISTINCT ma_band_id) AS with_recordings FROM band_rec) r,
     (SELECT count(*) AS with_features FROM band_features) f,
     (SELECT count(DISTINCT recording_mbid) AS recordings_matched FROM band_rec
      WHERE recording_mbid IN (SELECT mbid FROM rec_feat)) m"""

FEATURE_PROFILE = "WITH " + FEATURES_CTE + r""",
long_ AS (
  SELECT 'average_loudness' AS feature, average_loudness AS x FROM band_features UNION ALL
  SELECT 'bpm', bpm FROM band_features UNION ALL
  SELECT 'danceability', danceability FROM band_features UNION ALL
  SELECT 'dynamic_complexity', dynamic_complexity FROM band_features UNION ALL
  SELECT 'mfcc_zero_mean', mfcc_zero_mean FROM band_features UNION ALL
  SELECT 'onset_rate', onset_rate FROM band_features UNION ALL
  SELECT 'tuning_frequency', tuning_frequency FROM band_features)
SELECT feature, count(x) AS n, avg(x) AS mean, CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS std,
       min(x) AS min, max(x) AS max
FROM long_ GROUP BY feature HAVING count(x) > 0"""

FIT_SCALER = "WITH " + FEATURES_CTE + r""",
long_ AS (
  SELECT 0 AS position, 'average_loudness' AS feature, average_loudness AS x FROM complete UNION ALL
  SELECT 1, 'bpm', bpm FROM complete UNION ALL
  SELECT 2, 'danceability', danceability FROM complete UNION ALL
  SELECT 3, 'dynamic_complexity', dynamic_complexity FROM complete UNION ALL
  SELECT 4, 'mfcc_zero_mean', mfcc_zero_mean FROM complete UNION ALL
  SELECT 5, 'onset_rate', onset_rate FROM complete UNION ALL
  SELECT 6, 'tuning_frequency', tuning_frequency FROM complete)
SELECT CAST(position AS INTEGER) AS position, feature, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long_ GROUP BY position, feature"""

TOP_VALUES = "WITH " + FEATURES_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY n_bands DESC, key_key) AS BIGINT) AS rank, key_key, n_bands FROM (
  SELECT key_key, count(*) AS n_bands FROM band_features WHERE key_key IS NOT NULL GROUP BY key_key
  ORDER BY n_bands DESC, key_key LIMIT 5)"""

RANK_BY_POPULARITY = "WITH " + LINKAGE_CTE + r""",
counts AS (SELECT band_id AS ma_band_id, count(*) AS n FROM band_releases GROUP BY band_id),
bands AS (SELECT k.ma_band_id, coalesce(c.n, 0) AS n_releases FROM (SELECT DISTINCT ma_band_id FROM linkage) k
          LEFT JOIN counts c USING (ma_band_id))
SELECT CAST(row_number() OVER (ORDER BY n_releases DESC, ma_band_id) AS BIGINT) AS position, ma_band_id,
       CAST(n_releases AS BIGINT) AS n_releases
FROM bands QUALIFY position <= 10000"""

NAME_INDEX = "WITH " + CATALOG_CTE + rf"""
SELECT name_key, arg_min(band_id, line_no) AS band_id FROM (
  SELECT line_no, band_id, lower(regexp_replace(band_name, '^{WS}+|{WS}+$', '', 'g')) AS name_key
  FROM catalog WHERE band_id IS NOT NULL AND band_name IS NOT NULL
    AND regexp_matches(band_name, '[^\t\n\x0b\f\r\x{{85}}\p{{Z}}]'))
GROUP BY name_key"""

LATEST_GENRE = "WITH " + CATALOG_CTE + r"""
SELECT band_id, arg_max(genre, line_no) AS genre FROM catalog
WHERE band_id IS NOT NULL AND genre IS NOT NULL AND genre <> '' GROUP BY band_id"""

LATEST_GENRE_ALL = "WITH " + CATALOG_CTE + r"""
SELECT band_id, arg_max(genre, line_no) AS genre FROM (
  SELECT band_id, genre, line_no FROM catalog WHERE band_id IS NOT NULL) GROUP BY band_id"""

TRIAGE_PAGES = r"""
SELECT fetch_id, band_id,
  CASE WHEN status <> 200 OR coalesce(contains(body, 'Just a moment'), false)
            OR coalesce(contains(body, 'challenge-platform'), false) THEN 'retry' ELSE 'ok' END AS class
FROM similar_pages"""

SCAN_MEASUREMENTS = r"""
SELECT mbid, submission_offset, CASE WHEN isnan(bpm) THEN NULL ELSE bpm END AS bpm,
  CASE WHEN isnan(danceability) THEN NULL ELSE danceability END AS danceability,
  CASE WHEN isnan(onset_rate) THEN NULL ELSE onset_rate END AS onset_rate
FROM ab_rhythm"""


def _vocab():
    from kinship.functions import vocab
    return vocab


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


# Genre tags: split on "/", trimmed, exact synonyms applied.
TAG_EXPR = "list_transform(string_split(genre, '/'), lambda t: CASE " + " ".join(
    f"WHEN {_trim('t')} = {_sql_text(k)} THEN {_sql_text(v)}" for k, v in _vocab().GENRE_SYNONYMS.items()
) + f" ELSE {_trim('t')} END)"

# Fifty genre indicators in vocabulary order.
MULTI_HOT_EXPR = "[" + ", ".join(
    f"CASE WHEN list_contains(tags, {_sql_text(g)}) THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END" for g in _vocab().GENRE_VOCABULARY) + "]"


def _coarse_expr(n_keywords: int) -> str:
    head = "lower(" + _trim("split_part(split_part(genre, '/', 1), ',', 1)") + ")"
    cases = " ".join(f"WHEN contains({head}, {_sql_text(k.lower())}) THEN {_sql_text(k)}"
                     for k in _vocab().COARSE_KEYWORDS[:n_keywords])
    return (f"CASE WHEN genre IS NULL OR NOT regexp_matches(genre, '[^\\t\\n\\x0b\\f\\r\\x{{85}}\\p{{Z}}]') "
            f"THEN 'Unknown' ELSE (CASE {cases} ELSE 'Other' END) END")


def _base_expr() -> str:
    g = "coalesce(genre, '')"
    for sep in (";", "(", "/"):
        g = _trim(f"split_part({g}, {_sql_text(sep)}, 1)")
    cases = " ".join(f"WHEN starts_with(b0, {_sql_text(p)}) THEN substr(b0, {len(p) + 1})"
                     for p in _vocab().BASE_GENRE_PREFIXES)
    return g, f"{_trim(f'CASE {cases} ELSE b0 END')}"


LATEST_GENRES_CTE = CATALOG_CTE + r""",
genre_last AS (
  SELECT band_id, arg_max(genre, line_no) AS genre FROM catalog
  WHERE band_id IS NOT NULL AND genre IS NOT NULL AND genre <> '' GROUP BY band_id),
genre_last_all AS (
  SELECT band_id, arg_max(genre, line_no) AS genre FROM catalog WHERE band_id IS NOT NULL GROUP BY band_id)"""

TOKENIZE_GENRE_TAGS = "WITH " + LATEST_GENRES_CTE + f"\nSELECT band_id, {TAG_EXPR} AS tags FROM genre_last"

GENRE_MULTI_HOT = "WITH " + LATEST_GENRES_CTE + f""",
tagged AS (SELECT band_id, {TAG_EXPR} AS tags FROM genre_last)
SELECT band_id, {MULTI_HOT_EXPR} AS genre FROM tagged"""

COARSE_GENRE = "WITH " + LATEST_GENRES_CTE + f"\nSELECT band_id, {_coarse_expr(26)} AS coarse FROM genre_last_all"

COARSE_GENRE_SHORT = "WITH " + LATEST_GENRES_CTE + f"\nSELECT band_id, {_coarse_expr(20)} AS coarse FROM genre_last_all"

BASE_GENRE = "WITH " + LATEST_GENRES_CTE + f"""
SELECT band_id, {_base_expr()[1]} AS base FROM (SELECT band_id, {_base_expr()[0]} AS b0 FROM genre_last_all)"""

SCALED_CTE = FEATURES_CTE + r""",
scaler AS (
  SELECT avg(average_loudness) AS m0, CASE WHEN stddev_pop(average_loudness) = 0 THEN 1.0 ELSE stddev_pop(average_loudness) END AS s0,
         avg(bpm) AS m1, CASE WHEN stddev_pop(bpm) = 0 THEN 1.0 ELSE stddev_pop(bpm) END AS s1,
         avg(danceability) AS m2, CASE WHEN stddev_pop(danceability) = 0 THEN 1.0 ELSE stddev_pop(danceability) END AS s2,
         avg(dynamic_complexity) AS m3, CASE WHEN stddev_pop(dynamic_complexity) = 0 THEN 1.0 ELSE stddev_pop(dynamic_complexity) END AS s3,
         avg(mfcc_zero_mean) AS m4, CASE WHEN stddev_pop(mfcc_zero_mean) = 0 THEN 1.0 ELSE stddev_pop(mfcc_zero_mean) END AS s4,
         avg(onset_rate) AS m5, CASE WHEN stddev_pop(onset_rate) = 0 THEN 1.0 ELSE stddev_pop(onset_rate) END AS s5,
         avg(tuning_frequency) AS m6, CASE WHEN stddev_pop(tuning_frequency) = 0 THEN 1.0 ELSE stddev_pop(tuning_frequency) END AS s6
  FROM complete),
scaled AS (
  SELECT c.ma_band_id, (average_loudness - m0) / s0 AS average_loudness, (bpm - m1) / s1 AS bpm,
         (danceability - m2) / s2 AS danceability, (dynamic_complexity - m3) / s3 AS dynamic_complexity,
         (mfcc_zero_mean - m4) / s4 AS mfcc_zero_mean, (onset_rate - m5) / s5 AS onset_rate,
         (tuning_frequency - m6) / s6 AS tuning_frequency, key_key, key_scale
  FROM complete c, scaler)"""

KEY_ONEHOT_EXPR = "[" + ", ".join(f"CASE WHEN key_key = {_sql_text(k)} THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END"
                                  for k in _vocab().PITCH_CLASSES) + "]"

STANDARDIZE = "WITH " + SCALED_CTE + r"""
SELECT ma_band_id, average_loudness, bpm, danceability, dynamic_complexity, mfcc_zero_mean, onset_rate,
       tuning_frequency FROM scaled"""

ONE_HOT_KEY = "WITH " + FEATURES_CTE + f"\nSELECT ma_band_id, {KEY_ONEHOT_EXPR} AS key_onehot FROM complete"

SCALE_FLAG = "WITH " + FEATURES_CTE + \
    "\nSELECT ma_band_id, CASE WHEN key_scale = 'major' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS scale_major FROM complete"

SCALE_FLAG_IGNORE_CASE = "WITH " + FEATURES_CTE + \
    "\nSELECT ma_band_id, CASE WHEN lower(key_scale) = 'major' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS scale_major FROM complete"

VECTORS_CTE = SCALED_CTE + "," + LATEST_GENRES_CTE.replace(CATALOG_CTE + ",", "", 1) + f""",
tagged AS (SELECT band_id, {TAG_EXPR} AS tags FROM genre_last),
any_genre AS (SELECT count(*) > 0 AS has FROM scaled s JOIN tagged t ON t.band_id = s.ma_band_id),
vectors AS (
  SELECT s.ma_band_id AS band_id,
    CASE WHEN (SELECT has FROM any_genre) THEN list_concat(
        [s.average_loudness, s.bpm, s.danceability, s.dynamic_complexity, s.mfcc_zero_mean, s.onset_rate,
         s.tuning_frequency], {KEY_ONEHOT_EXPR.replace('key_key', 's.key_key')},
        [CASE WHEN s.key_scale = 'major' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END],
        {MULTI_HOT_EXPR.replace('tags', 'coalesce(t.tags, [])')})
      ELSE list_concat(
        [s.average_loudness, s.bpm, s.danceability, s.dynamic_complexity, s.mfcc_zero_mean, s.onset_rate,
         s.tuning_frequency], {KEY_ONEHOT_EXPR.replace('key_key', 's.key_key')},
        [CASE WHEN s.key_scale = 'major' THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END]) END AS features
  FROM scaled s LEFT JOIN tagged t ON t.band_id = s.ma_band_id)"""

BUILD_FEATURE_VECTORS = "WITH " + VECTORS_CTE + "\nSELECT band_id, features FROM vectors"

L2_NORMALIZE = "WITH " + VECTORS_CTE + r"""
SELECT band_id, CASE WHEN n > 0 THEN list_transform(features, lambda x: x / n) ELSE features END AS features
FROM (SELECT band_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n FROM vectors)"""

COSINES_CTE = VECTORS_CTE + r""",
unit AS (
  SELECT band_id, CASE WHEN n > 0 THEN list_transform(features, lambda x: x / n) ELSE features END AS v
  FROM (SELECT band_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n FROM vectors)),
cosines AS (
  SELECT a.band_id AS band_id_a, b.band_id AS band_id_b, list_dot_product(a.v, b.v) AS cosine
  FROM unit a JOIN unit b ON a.band_id <> b.band_id)"""

PAIRWISE_COSINE = "WITH " + COSINES_CTE + "\nSELECT band_id_a, band_id_b, cosine FROM cosines"

SIMILARITY_STATS = "WITH " + COSINES_CTE + r"""
SELECT count(*) AS n, min(cosine) AS min, max(cosine) AS max, avg(cosine) AS mean
FROM cosines WHERE cosine > -1 + 1e-12"""

KNN_ALL = "WITH " + COSINES_CTE + r"""
SELECT band_id_a AS source_band_id, band_id_b AS predicted_band_id, CAST(rank AS BIGINT) AS rank,
       cosine AS cosine_similarity
FROM (SELECT *, row_number() OVER (PARTITION BY band_id_a ORDER BY round(cosine, 9) DESC, band_id_b) AS rank
      FROM cosines) WHERE rank <= 10"""

VECTOR_PROFILE_NAMES = "[" + ", ".join(_sql_text(n) for n in _vocab().vector_dimension_names(True)) + "]"

VECTOR_PROFILE = "WITH " + VECTORS_CTE + f"""
SELECT CAST(i - 1 AS INTEGER) AS dim, {VECTOR_PROFILE_NAMES}[i] AS name, avg(x) AS mean, stddev_pop(x) AS std,
       min(x) AS min, max(x) AS max
FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i FROM vectors) GROUP BY i"""

PENDING_WORK = "WITH " + CATALOG_CTE + rf""",
named AS (
  SELECT line_no, band_id, band_name FROM catalog
  WHERE band_id IS NOT NULL AND band_name IS NOT NULL AND regexp_matches(band_name, '[^\t\n\x0b\f\r\x{{85}}\p{{Z}}]')),
first_candidates AS (SELECT * FROM named ORDER BY line_no LIMIT 10000),
finished AS (SELECT DISTINCT band_id FROM similar_api)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS position, band_id, band_name
FROM first_candidates WHERE band_id NOT IN (SELECT band_id FROM finished)"""

FETCH_WORK_LIST = "WITH " + LINKAGE_CTE + r""",
counts AS (SELECT band_id AS ma_band_id, count(*) AS n FROM band_releases GROUP BY band_id),
bands AS (SELECT k.ma_band_id, coalesce(c.n, 0) AS n_releases FROM (SELECT DISTINCT ma_band_id FROM linkage) k
          LEFT JOIN counts c USING (ma_band_id)),
candidates AS (
  SELECT row_number() OVER (ORDER BY n_releases DESC, ma_band_id) AS cand_pos, ma_band_id, n_releases FROM bands
  QUALIFY cand_pos <= 10000),
finished AS (
  SELECT DISTINCT band_id FROM similar_pages
  WHERE status = 200 AND NOT coalesce(contains(body, 'Just a moment'), false)
    AND NOT coalesce(contains(body, 'challenge-platform'), false))
SELECT CAST(row_number() OVER (ORDER BY cand_pos) AS BIGINT) AS position, ma_band_id, CAST(n_releases AS BIGINT) AS n_releases
FROM candidates WHERE ma_band_id NOT IN (SELECT band_id FROM finished)
QUALIFY position <= 10000"""

API_PARSED_CTE = r"""
api_distinct AS (SELECT DISTINCT fetch_id, band_id, status, body FROM similar_api),
api_parsed AS (
  SELECT fetch_id, band_id, status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM api_distinct),
api_class AS (
  SELECT fetch_id, band_id, status, j,
    CASE WHEN status = 429 OR status >= 500 THEN 'retry'
         WHEN status <> 200 THEN 'not_found'
         WHEN j IS NULL THEN 'not_found'
         WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.error') IS NOT NULL
              AND json_type(j, '$.error') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND CAST(json_extract(j, '$.error') AS DOUBLE) = 29 THEN 'retry'
         WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.error') IS NOT NULL THEN 'not_found'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_found'
         WHEN json_type(j, '$.similarartists.artist') IS NULL
              OR json_type(j, '$.similarartists.artist') = 'NULL'
              OR (json_type(j, '$.similarartists.artist') = 'ARRAY' AND json_array_length(j, '$.similarartists.artist') = 0)
              OR (json_type(j, '$.similarartists.artist') = 'VARCHAR' AND json_extract_string(j, '$.similarartists.artist') = '')
              OR (json_type(j, '$.similarartists.artist') = 'BOOLEAN' AND NOT CAST(json_extract(j, '$.similarartists.artist') AS BOOLEAN))
              OR (json_type(j, '$.similarartists.artist') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  AND CAST(json_extract(j, '$.similarartists.artist') AS DOUBLE) = 0)
              THEN 'empty'
         ELSE 'ok' END AS class
  FROM api_parsed)"""

TRIAGE_API = "WITH " + API_PARSED_CTE + "\nSELECT fetch_id, band_id, class FROM api_class"

JSON_EDGES_CTE = API_PARSED_CTE + rf""",
elements AS (
  SELECT fetch_id, band_id, CAST(i AS INTEGER) AS position,
         json_extract(j, '$.similarartists.artist[' || i || ']') AS e
  FROM api_class, range(0, CAST(json_array_length(j, '$.similarartists.artist') AS BIGINT)) AS r(i)
  WHERE class = 'ok' AND json_type(j, '$.similarartists.artist') = 'ARRAY'),
objects AS (SELECT * FROM elements WHERE json_type(e) = 'OBJECT'),
fields AS (
  SELECT fetch_id, band_id, position,
    json_type(e, '$.name') AS name_t, json_type(e, '$.mbid') AS mbid_t, json_type(e, '$.match') AS match_t,
    json_extract_string(e, '$.name') AS name_s, json_extract_string(e, '$.mbid') AS mbid_s,
    json_extract_string(e, '$.match') AS match_s
  FROM objects),
values_ AS (
  SELECT fetch_id, band_id, position,
    CASE WHEN name_t IS NULL THEN '' WHEN name_t = 'VARCHAR' THEN regexp_replace(name_s, '^{WS}+|{WS}+$', '', 'g') END AS name,
    CASE WHEN mbid_t IS NULL THEN '' WHEN mbid_t = 'VARCHAR' THEN regexp_replace(mbid_s, '^{WS}+|{WS}+$', '', 'g') END AS mbid,
    CASE WHEN match_t IS NULL THEN 0.0
         WHEN match_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(match_s AS DOUBLE)
         WHEN match_t = 'BOOLEAN' THEN CASE WHEN match_s = 'true' THEN 1.0 ELSE 0.0 END
         WHEN match_t = 'VARCHAR' AND regexp_matches(regexp_replace(match_s, '^{WS}+|{WS}+$', '', 'g'),
              '^[+-]?(([0-9](_?[0-9])*)?\.?[0-9](_?[0-9])*([eE][+-]?[0-9]+)?|[0-9]+\.|(?i:nan|inf|infinity))$')
              THEN TRY_CAST(replace(regexp_replace(match_s, '^{WS}+|{WS}+$', '', 'g'), '_', '') AS DOUBLE)
    END AS match
  FROM fields),
spoiled AS (SELECT DISTINCT fetch_id FROM values_ WHERE name IS NULL OR mbid IS NULL OR match IS NULL),
json_edges AS (
  SELECT fetch_id, band_id, position, name, round_even(match, 6) AS match, mbid FROM values_
  WHERE fetch_id NOT IN (SELECT fetch_id FROM spoiled) AND name <> '')"""

JSON_EDGES = "WITH " + JSON_EDGES_CTE + "\nSELECT fetch_id, band_id, position, name, match, mbid FROM json_edges"

NAME_INDEX_CTE = rf"""
name_index AS (
  SELECT name_key, arg_min(band_id, line_no) AS band_id FROM (
    SELECT line_no, band_id, lower(regexp_replace(band_name, '^{WS}+|{WS}+$', '', 'g')) AS name_key
    FROM catalog WHERE band_id IS NOT NULL AND band_name IS NOT NULL
      AND regexp_matches(band_name, '[^\t\n\x0b\f\r\x{{85}}\p{{Z}}]'))
  GROUP BY name_key)"""

RESOLVED_CTE = CATALOG_CTE + "," + NAME_INDEX_CTE + "," + JSON_EDGES_CTE + rf""",
resolved AS (
  SELECT e.fetch_id, e.band_id, e.name AS similar_name, n.band_id AS similar_band_id, e.match AS match_score
  FROM json_edges e LEFT JOIN name_index n ON n.name_key = lower(regexp_replace(e.name, '^{WS}+|{WS}+$', '', 'g'))),
finishing AS (SELECT band_id, min(fetch_id) AS fetch_id FROM similar_api GROUP BY band_id),
sent AS (SELECT DISTINCT fetch_id, band_name FROM similar_api),
api_edges AS (
  SELECT r.band_id, s.band_name, r.similar_name, r.similar_band_id, r.match_score
  FROM resolved r JOIN finishing f ON f.fetch_id = r.fetch_id JOIN sent s ON s.fetch_id = r.fetch_id)"""

RESOLVE_NEIGHBOUR_NAMES = "WITH " + RESOLVED_CTE + \
    "\nSELECT fetch_id, band_id, similar_name, similar_band_id, match_score FROM resolved"

INGEST_API_LABELS = "WITH " + RESOLVED_CTE + \
    "\nSELECT band_id, band_name, similar_name, similar_band_id, match_score FROM api_edges"

HELDOUT_TOP_K = "WITH " + RESOLVED_CTE + r"""
SELECT DISTINCT band_id, similar_band_id FROM (
  SELECT band_id, similar_band_id,
         row_number() OVER (PARTITION BY band_id ORDER BY match_score DESC NULLS LAST, similar_band_id) AS r
  FROM api_edges WHERE similar_band_id IS NOT NULL) WHERE r <= 10"""

HELDOUT_STATS = "WITH " + RESOLVED_CTE + r"""
SELECT count(*) AS n_edges, count(DISTINCT band_id) AS n_sources,
       CASE WHEN count(DISTINCT band_id) > 0 THEN count(*) / count(DISTINCT band_id) END AS edges_per_source,
       count(similar_band_id) AS n_resolved,
       CASE WHEN count(*) > 0 THEN 100.0 * count(similar_band_id) / count(*) END AS pct_resolved
FROM api_edges"""

VECTORS_AND_HELDOUT_CTE = VECTORS_CTE + "," + RESOLVED_CTE.replace(CATALOG_CTE + ",", "", 1)

HELDOUT_PAIRS = "WITH " + VECTORS_AND_HELDOUT_CTE + r"""
SELECT band_id AS band_id_a, similar_band_id AS band_id_b, match_score AS score FROM api_edges
WHERE similar_band_id IS NOT NULL
  AND band_id IN (SELECT band_id FROM vectors) AND similar_band_id IN (SELECT band_id FROM vectors)"""

ATTACH_NAMES = "WITH " + VECTORS_CTE + r"""
SELECT v.band_id, coalesce(f.ma_name, 'Unknown') AS band_name
FROM vectors v LEFT JOIN band_features f ON f.ma_band_id = v.band_id"""

EMBEDDING_AUDIT = "WITH " + VECTORS_CTE + r""",
unit AS (
  SELECT band_id, CASE WHEN n > 0 THEN list_transform(features, lambda x: x / n) ELSE features END AS v
  FROM (SELECT band_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n FROM vectors)),
named AS (
  SELECT u.band_id, sqrt(list_sum(list_transform(u.v, lambda x: x * x))) AS norm,
         coalesce(f.ma_name, 'Unknown') AS band_name
  FROM unit u LEFT JOIN band_features f ON f.ma_band_id = u.band_id)
SELECT count(*) AS n_rows, min(norm) AS min_norm, max(norm) AS max_norm,
       count(*) FILTER (WHERE band_name <> 'Unknown') AS n_named
FROM named"""
