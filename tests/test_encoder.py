"""Encoder arithmetic, batching, noise and a short training run."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kinship.operators import encoder as E
from kinship.plans import modeling
from tests.conftest import data_dir


def _pairs(spark, n, dim=3, repeat=2):
    rows = []
    for i in range(n):
        for _ in range(repeat if i % 5 == 0 else 1):
            rows.append((i, i + 1, [float(i), 1.0, -1.0][:dim], [1.0, float(i), 0.5][:dim]))
    return spark.createDataFrame(rows, "band_id_a bigint, band_id_b bigint, anchor array<double>, positive array<double>")


def test_assign_batches_evaluation_and_training(spark):
    pairs = _pairs(spark, 40)
    n = pairs.count()
    ev = E.assign_batches(pairs.select("band_id_a", "band_id_b"), 7, 0, training=False).collect()
    sizes = {}
    for r in ev:
        sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
    assert sum(sizes.values()) == n and max(sizes) == (n - 1) // 7
    assert all(v == 7 for k, v in sizes.items() if k < max(sizes))
    order = sorted(ev, key=lambda r: (r["band_id_a"], r["band_id_b"]))
    assert [r["batch"] for r in order] == sorted(r["batch"] for r in order)
    tr = E.assign_batches(pairs.select("band_id_a", "band_id_b"), 7, 3, training=True, seed=5).collect()
    tsize = {}
    for r in tr:
        tsize[r["batch"]] = tsize.get(r["batch"], 0) + 1
    assert len(tr) == (n // 7) * 7 and all(v == 7 for v in tsize.values())


def test_add_noise_statistics(spark):
    rows = [(i, i, [0.0] * 40, [1.0] * 40) for i in range(200)]
    ex = spark.createDataFrame(rows, "band_id_a bigint, band_id_b bigint, anchor array<double>, positive array<double>")
    a = E.add_noise(ex, 0.01, seed=3, epoch=1)
    noise = []
    for r in a.collect():
        noise.extend(r["anchor"])
        noise.extend(x - 1.0 for x in r["positive"])
    noise = np.array(noise)
    assert abs(noise.mean()) < 5 * 0.01 / math.sqrt(noise.size)
    assert abs(noise.std() - 0.01) < 0.05 * 0.01
    again = sorted(tuple(r["anchor"][:3]) for r in E.add_noise(ex, 0.01, seed=3, epoch=1).collect())
    assert again == sorted(tuple(r["anchor"][:3]) for r in a.collect())


def test_noise_is_drawn_for_whole_blocks_of_vectors():
    keys, places = np.repeat(np.arange(3000, dtype=np.uint64), 70), np.tile(np.arange(70, dtype=np.uint64), 3000)
    draws = E.normal_draws(keys, places)
    assert np.array_equal(draws[700:1400], E.normal_draws(keys[700:1400], places[700:1400]))
    assert abs(draws.mean()) < 5 / math.sqrt(draws.size) and abs(draws.std() - 1) < 0.01
    assert abs((np.abs(draws) > 2).mean() - 0.0455) < 0.003
    table = draws.reshape(3000, 70)
    between = np.corrcoef(table, rowvar=False)[np.triu_indices(70, 1)]
    assert np.abs(between).max() < 0.1 and abs(np.corrcoef(table[:-1].ravel(), table[1:].ravel())[0, 1]) < 0.015


def test_noise_depends_on_the_pair_and_leaves_nulls(spark):
    rows = [(i, i, [0.0] * (i % 4), [1.0, None, 1.0]) for i in range(40)] + [(None, 7, None, []), (3, 3, [0.0] * 3, [1.0, None, 1.0])]
    ex = spark.createDataFrame(rows, "band_id_a bigint, band_id_b bigint, anchor array<float>, positive array<float>")
    one, other = (sorted(map(str, E.add_noise(x, 0.01, seed=3, epoch=1).collect())) for x in (ex.coalesce(1), ex.repartition(7)))
    assert one == other and len(one) == 42
    got = E.add_noise(ex, 0.01, seed=3, epoch=1).collect()
    lone = [r for r in got if r["band_id_a"] is None]
    assert [(r["anchor"], r["positive"]) for r in lone] == [(None, [])]
    assert all(r["positive"][1] is None and len(r["anchor"]) == r["band_id_a"] % 4 for r in got if r["band_id_a"] is not None)
    drawn = [x for r in got for x in (r["anchor"] or []) + [y - 1 for y in r["positive"] if y is not None]]
    assert len({round(x, 12) for x in drawn}) == len(drawn) and 0 < max(map(abs, drawn)) < 0.07


def test_empty_validation_is_an_error(spark):
    train = _pairs(spark, 10)
    empty = train.limit(0)
    with pytest.raises(ValueError):
        E.fit_encoder(train, empty, 3, split=None, hidden=4, embed=2, batch_size=4, max_epochs=1)


def test_batches_are_whole_across_frames():
    import pandas as pd
    rows = pd.DataFrame({"shard": [0] * 7 + [2] * 5, "batch": [0] * 4 + [3] * 3 + [2] * 5, "x": range(12)})
    for size in (1, 3, 5, 12):
        frames = (rows.iloc[i:i + size] for i in range(0, 12, size))
        assert [(s, b["x"].tolist()) for s, b in E._whole_batches(frames)] == [(0, [0, 1, 2, 3]), (0, [4, 5, 6]), (2, [7, 8, 9, 10, 11])]


def test_loss_is_the_same_whether_vectors_join_before_or_after_batching(spark):
    base = data_dir("odd")
    ready = E.contrastive_loss(E.assign_batches(modeling.pair_features(spark, base), 256), 0.07).first()
    late = modeling.contrastive_loss(spark, base).first()
    assert late["n_batches"] == ready["n_batches"] and late["loss"] == pytest.approx(ready["loss"], rel=1e-9)


def test_shards_train_in_tasks_of_their_own(spark):
    dealt = spark.range(400).selectExpr("cast(id % 4 as int) as shard")
    spread = E.deal_shards(dealt, modeling.SHARDS).select("shard", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(spread) == len({r["task"] for r in spread}) == modeling.SHARDS == 4
