"""Hand-worked cases for genres, scaling, linkage, roll-up, neighbours and metrics."""

from __future__ import annotations

import pytest

from kinship.functions import genres as G
from kinship.functions import vocab
from kinship.operators import features as FE
from kinship.operators import linkage as LK
from kinship.operators import neighbours as N
from kinship.operators import recordings as R

GENRE_CASES = [
    ("Black/Death Metal", [0, 1], "Black", "Black", "Black"),
    ("Melodic Death/Thrash Metal", [2, 4], "Death", "Death", "Death"),
    ("Thrash Metal (early); Groove Metal (later)", [], "Thrash", "Thrash", "Thrash Metal"),
    ("Doom Metal, Ambient", [], "Doom", "Doom", "Doom Metal, Ambient"),
    ("Blackened Death Metal", [36], "Death", "Death", "Blackened Death Metal"),
    ("Deathcore", [18], "Death", "Death", "Deathcore"),
    ("Post-Metal", [28], "Post", "Other", "Metal"),
    ("Technical Brutal Death Metal", [], "Death", "Death", "Brutal Death Metal"),
    ("", [], "Unknown", "Unknown", ""),
    (None, [], "Unknown", "Unknown", ""),
    ("  \t ", [], "Unknown", "Unknown", ""),
]


def test_three_genre_readings(spark):
    df = spark.createDataFrame([(i, g) for i, (g, *_rest) in enumerate(GENRE_CASES)], "i int, genre string")
    out = df.select("i", G.multi_hot(G.genre_tags("genre")).alias("hot"),
                    G.coarse_genre("genre").alias("c26"),
                    G.coarse_genre("genre", vocab.COARSE_KEYWORDS_SHORT).alias("c20"),
                    G.base_genre("genre").alias("base")).collect()
    for r in out:
        g, positions, c26, c20, base = GENRE_CASES[r["i"]]
        if g is not None:
            assert [i for i, x in enumerate(r["hot"]) if x == 1.0] == positions, g
        assert (r["c26"], r["c20"], r["base"]) == (c26, c20, base), g


def test_tags_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("Black/ Death /Black",), ("Rock/Crossover",)], "genre string")
    got = [r[0] for r in df.select(G.genre_tags("genre")).collect()]
    assert got == [["Black Metal", "Death Metal", "Black Metal"], ["Hard Rock", "Crossover Thrash"]]


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([(i, float(i), 5.0) for i in (1, 2, 3)], "ma_band_id bigint, x double, y double")
    scaler = FE.fit_scaler(df, ["x", "y"])
    got = sorted((r["x"], r["y"]) for r in FE.standardize(df, scaler, cols=["x", "y"]).collect())
    assert [round(a, 6) for a, _ in got] == [-1.224745, 0.0, 1.224745]
    assert all(b == 0.0 for _, b in got)


def test_linkage_prefers_name_match_and_drops_dangling_first_link(spark):
    host = "https://www.metal-archives.example"
    urls = spark.createDataFrame([(1, f"{host}/bands/Alpha/10"), (2, f"{host}/bands/Beta/20"),
                                  (3, f"{host}/bands/Beta/20#x"), (4, f"{host}/Bands/Gamma/30")], "url_id bigint, url string")
    links = spark.createDataFrame([(1, 100, 1), (2, 999, 2), (3, 200, 3), (4, 300, 4)],
                                  "link_id bigint, artist_id bigint, url_id bigint")
    artists = spark.createDataFrame([(100, "m-a", "Alpha"), (200, "m-b", "Beta"), (300, "m-c", "Gamma")],
                                    "artist_id bigint, mbid string, mb_name string")
    catalog = spark.createDataFrame([(1, 10, "Wrong"), (2, 10, "ALPHA"), (3, 20, "Beta"), (4, 30, "Gamma")],
                                    "line_no bigint, band_id bigint, band_name string")
    got = [tuple(r) for r in LK.link_bands(urls, links, artists, catalog).collect()]
    assert got == [(10, "ALPHA", "m-a", "Alpha")]


def test_roll_up_earliest_submission_and_modes(spark):
    band_rec = spark.createDataFrame([(10, "r1"), (10, "r2"), (10, "r3")], "ma_band_id bigint, recording_mbid string")
    low = spark.createDataFrame([("r1", 0, 1.0, 1.0, 1.0), ("r2", 0, 2.0, 2.0, 2.0), ("r3", 0, 3.0, 3.0, 3.0)],
                                "mbid string, submission_offset bigint, average_loudness double, "
                                "dynamic_complexity double, mfcc_zero_mean double")
    rhy = spark.createDataFrame([("r1", 2, 999.0, 0.5, 1.0), ("r1", 1, 100.0, 0.5, 1.0), ("r2", 0, 140.0, 0.5, 1.0),
                                 ("r3", 0, 1.0, 1.0, 1.0)],
                                "mbid string, submission_offset bigint, bpm double, danceability double, onset_rate double")
    ton = spark.createDataFrame([("r1", 0, "E", "minor", 440.0), ("r2", None, "A", "minor", 440.0)],
                                "mbid string, submission_offset bigint, key_key string, key_scale string, "
                                "tuning_frequency double")
    feats = R.merge_families(low, rhy, ton)
    link = spark.createDataFrame([(10, "Ten", "m", "Ten")], "ma_band_id bigint, ma_name string, mbid string, mb_name string")
    r = FE.entity_features(band_rec, feats, link).first()
    assert (r["n_recordings"], r["n_ab_matched"], r["bpm"], r["key_key"], r["key_scale"]) == (3, 2, 120.0, "A", "minor")


def test_top_k_worked_example(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0]), (5, [-1.0, 0.0])],
                               "band_id bigint, features array<double>")
    got = [(r["predicted_band_id"], round(r["cosine_similarity"], 6))
           for r in N.knn_all(df, 3).filter("source_band_id = 1").orderBy("rank").collect()]
    assert got == [(2, 0.6), (3, 0.0), (4, 0.0)]


@pytest.fixture
def metric_tables(spark):
    knn = spark.createDataFrame([(1, 2, 1), (1, 3, 2), (2, 1, 1), (2, 3, 2), (3, 1, 1), (3, 2, 2)],
                                "source_band_id bigint, predicted_band_id bigint, rank bigint")
    truth = spark.createDataFrame([(1, 3), (1, 4), (1, 5), (2, 1), (3, 5), (3, 5)], "band_id_a bigint, band_id_b bigint")
    queries = spark.createDataFrame([(1,), (2,), (3,), (4,)], "band_id bigint")
    return knn, truth, queries
