"""Properties: results do not depend on partitioning; a stored model embeds the same."""

from __future__ import annotations

import os

import numpy as np
from kinship.operators import features as FE
from kinship.operators import linkage as LK
from kinship.operators import recordings as R
from kinship.operators.catalog import conform_catalog
from kinship.sources.tables import read_table
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _inputs(spark, base, parts):
    def t(name, cols=None):
        df = read_table(spark, base, name, cols)
        return df.repartition(parts) if parts else df
    return t


def test_linkage_and_features_ignore_partitioning(spark):
    base = data_dir("odd")
    results = []
    for parts in (None, 7):
        t = _inputs(spark, base, parts)
        catalog = conform_catalog(t("band_catalog", ["line_no", "band_id", "band_name", "genre"]))
        linkage = LK.link_bands(t("mb_url", ["url_id", "url"]), t("mb_artist_url"), t("mb_artist"), catalog)
        bridge = R.bridge_recordings(linkage, t("mb_artist"), t("mb_credit_name"), t("mb_recording"))
        keys = bridge.select("recording_mbid").distinct()
        feats = R.merge_families(t("ab_lowlevel", ["mbid", "submission_offset", "average_loudness",
                                                  "dynamic_complexity", "mfcc_zero_mean"]),
                                 t("ab_rhythm", ["mbid", "submission_offset", "bpm", "danceability", "onset_rate"]),
                                 t("ab_tonal"), keys=keys)
        band = FE.entity_features(bridge, feats, linkage)
        results.append((_rows(linkage), _rows(band)))
    assert results[0][0] == results[1][0]
    a, b = results[0][1], results[1][1]
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4]
        assert all((p == q) or (isinstance(p, float) and abs(p - q) < 1e-9) for p, q in zip(x[4:], y[4:]))
