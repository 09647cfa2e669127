"""Encoder jobs: examples, batches, loss, training, embedding, evaluation and
export, each ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions import mlp
from kinship.functions import vocab
from kinship.functions.vectors import l2_normalize
from kinship.operators import encoder as E
from kinship.operators import labels as L
from kinship.operators import metrics as M
from kinship.operators import neighbours as N
from kinship.operators import reports as RP
from kinship.plans import derive as D
from kinship.plans import labeling as LB
from kinship.plans import retrieval as RT
from kinship.sources import files
from kinship.sources.scratch import materialize, new_scratch
from kinship.sources.training_state import history_frame, load_progress, save_progress

EMBED_DIM = 32


def pair_features(spark: SparkSession, base: str) -> DataFrame:
    """Anchor and positive vectors of every valid pair passing the score filter."""
    return L.pair_features(D.valid_pairs(spark, base), D.vectors(spark, base), 0.0)


def add_noise(spark: SparkSession, base: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Training examples with N(0, 0.01^2) noise on every dimension of both vectors."""
    return E.add_noise(pair_features(spark, base), 0.01, seed, epoch).select(
        "band_id_a", "band_id_b", "anchor", "positive")


def assign_batches(spark: SparkSession, base: str, size: int = 256, training: bool = False,
                   epoch: int = 0) -> DataFrame:
    """Training pairs dealt into batches of ``size`` (input order in evaluation)."""
    return E.assign_batches(pair_features(spark, base).select("band_id_a", "band_id_b"), size, epoch,
                            training).select("band_id_a", "band_id_b", "epoch", "batch")


def assign_batches_small(spark: SparkSession, base: str) -> DataFrame:
    """Training pairs in batches of 7, evaluation order."""
    return assign_batches(spark, base, 7)


def assign_batches_training(spark: SparkSession, base: str) -> DataFrame:
    """Training pairs reshuffled into full batches of 256 for epoch 1."""
    return assign_batches(spark, base, 256, True, 1)


def contrastive_loss(spark: SparkSession, base: str, temperature: float = 0.07) -> DataFrame:
    """In-batch InfoNCE over evaluation batches of 256 unit-length pairs."""
    # Batches are dealt from ids alone, and vectors join them only then.
    batched = E.assign_batches(D.valid_pairs(spark, base).select("band_id_a", "band_id_b"), 256, 0, training=False)
    return E.contrastive_loss(L.attach_vectors(batched, D.vectors(spark, base)), temperature, normalize=True)


def standin_params(input_dim: int = 70) -> dict:
    split = E.GENRE_SPLIT if input_dim > E.GENRE_SPLIT else None
    return mlp.standin_params(input_dim, split)


def encode_bands(spark: SparkSession, base: str) -> DataFrame:
    """32-wide unit embedding per band through the encoder with the stand-in weights."""
    vec = D.vectors(spark, base)
    return E.encode(vec, standin_params(_width(vec)))


def _width(vectors: DataFrame) -> int:
    row = vectors.select(F.size("features").alias("w")).first()
    return 70 if row is None else int(row["w"])


def export_wide(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in embeddings with names as one float column per dimension, written
    as headered text; returns the wide rows read back."""
    wide = files.to_wide(encode_bands(spark, base), D.band_names(spark, base), EMBED_DIM)
    path = new_scratch(spark, "wide")
    files.write_wide(wide, path)
    return files.read_wide_rows(spark, path, EMBED_DIM)


def pgvector_script(spark: SparkSession, base: str) -> DataFrame:
    """The vector-database load script of the stand-in embeddings, as numbered lines."""
    return files.pgvector_lines(encode_bands(spark, base), D.band_names(spark, base), EMBED_DIM)


def embedding_audit(spark: SparkSession, base: str) -> DataFrame:
    """Norm range and named rows of the unit-length vectors with display names."""
    emb = D.vectors(spark, base).select("band_id", l2_normalize("features").alias("embedding"))
    return RP.embedding_audit(emb, D.band_names(spark, base))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Metric table of the raw-feature baseline against the stand-in encoder."""
    baseline = RT.evaluate_neighbours(spark, base)
    emb = encode_bands(spark, base).withColumnRenamed("embedding", "features")
    enc_knn = N.knn_queries(RT._queries(spark, base), emb, 10)
    encoder = RT.evaluate_with(spark, base, enc_knn)
    return M.compare_models({"baseline": baseline, "encoder": encoder})


# ---------------------------------------------------------------- training

_TRAINED: dict = {}
SHARDS = 4  # models trained side by side and averaged after each epoch


def _examples(spark: SparkSession, base: str, split: str, vectors: DataFrame) -> DataFrame:
    pairs = LB.split_label_pairs(spark, base).filter(F.col("split") == split).select("band_id_a", "band_id_b", "score")
    return L.pair_features(L.valid_pairs(pairs, vectors), vectors, 0.0)


def _training_data(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, int]:
    """Training and validation examples and the width of their vectors."""
    vec = D.vectors_and_scaler(spark, base, model_path=True)[0]
    return _examples(spark, base, "train", vec), _examples(spark, base, "val", vec), _width(vec)


def trained_encoder(spark: SparkSession, base: str, shards: int = SHARDS, seed: int = 42):
    """``(params, history, vectors, optimizer)`` of the encoder trained on the training
    split with early stopping on the validation split; trained once per
    application and input folder."""
    key = (spark.sparkContext.applicationId, base, shards, seed)
    got = _TRAINED.get(key)
    if got is None:
        vec = D.vectors_and_scaler(spark, base, model_path=True)[0]
        params, history, adam = E.fit_encoder(*_training_data(spark, base), shards=shards, seed=seed)
        got = (params, history, vec, adam)
        _TRAINED[key] = got
    return got


def train_band_encoder(spark: SparkSession, base: str) -> DataFrame:
    """Train the two-branch encoder; returns the epoch history."""
    return history_frame(spark, trained_encoder(spark, base)[1])


def train_band_encoder_history(spark: SparkSession, base: str) -> DataFrame:
    """The training history, one row per epoch, written beside the trained model and read back."""
    path = new_scratch(spark, "trained")
    save_trained(spark, base, path)
    return files.load_model(spark, path)[2].withColumnRenamed("lr", "learning_rate")


def resume_band_encoder(spark: SparkSession, base: str, seed: int = 42, stop_after: int = 5) -> DataFrame:
    """Validation losses of a training without a stop beside those of one that ended after
    ``stop_after`` epochs, was saved, and was carried on from its files."""
    unbroken = trained_encoder(spark, base, seed=seed)[1]
    train, val, width = _training_data(spark, base)
    path = new_scratch(spark, "stopped")
    save_progress(spark, path, E.run_epochs(train, val, width, shards=SHARDS, seed=seed, stop_after=stop_after), width)
    resumed = E.run_epochs(train, val, width, shards=SHARDS, seed=seed, progress=load_progress(spark, path, width)).history
    left = history_frame(spark, unbroken).select("epoch", F.col("lr").alias("learning_rate"), "val_loss")
    right = history_frame(spark, resumed).select("epoch", F.col("lr").alias("_rate"), F.col("val_loss").alias("resumed_val_loss"))
    return left.join(right, "epoch", "full").select(
        "epoch", F.coalesce("learning_rate", "_rate").alias("learning_rate"), "val_loss", "resumed_val_loss")


def encoder_stability(spark: SparkSession, base: str) -> DataFrame:
    """Lowest validation loss of three trainings, and how far their neighbour lists agree with the first one's.

    The second differs from the first in its seed alone, which shows what chance changes;
    the third trains four shards side by side."""
    rows, reference = [], None
    for shards, seed in ((1, 42), (1, 43), (4, 42)):
        params, history, vec, _ = trained_encoder(spark, base, shards, seed)
        embedded = E.encode(vec, params).withColumnRenamed("embedding", "features")
        lists = materialize(N.knn_all(embedded, 10), "encoder-neighbours")
        reference = lists if reference is None else reference
        rows.append(M.list_agreement(lists, reference).select(
            F.lit(shards).alias("shards"), F.lit(seed).alias("seed"), F.lit(min(h[3] for h in history)).alias("val_loss"), "agreement"))
    return rows[0].union(rows[1]).union(rows[2])


def recommend_similar_bands(spark: SparkSession, base: str) -> DataFrame:
    """The ten most similar bands for every band by the trained encoder, with both names."""
    near = N.knn_all(band_embeddings(spark, base).withColumnRenamed("embedding", "features"), 10)
    names = D.band_names(spark, base)
    other = names.select(F.col("band_id").alias("similar_band_id"), F.col("band_name").alias("similar_band_name"))
    named = near.select(F.col("source_band_id").alias("band_id"), "rank", F.col("predicted_band_id").alias("similar_band_id"), "cosine_similarity")
    return (named.join(names, "band_id", "left").join(other, "similar_band_id", "left")
            .select("band_id", "band_name", "rank", "similar_band_id", "similar_band_name", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine_similarity")).alias("cosine_similarity")))


def band_embeddings(spark: SparkSession, base: str) -> DataFrame:
    params, _, vec, _ = trained_encoder(spark, base)
    return E.encode(vec, params)


def evaluate_band_encoder(spark: SparkSession, base: str) -> DataFrame:
    """Embed all bands with the trained encoder, retrieve top-10 for the test
    anchors and score capped recall, MRR, base purity and held-out agreement."""
    emb = band_embeddings(spark, base).withColumnRenamed("embedding", "features")
    splits = LB.split_label_pairs(spark, base)
    test = splits.filter(F.col("split") == "test")
    knn = N.knn_queries(test.select(F.col("band_id_a").alias("band_id")), emb, 10)
    queries = test.select(F.col("band_id_a").alias("band_id")).distinct()
    held = L.heldout_top_k(D.api_edges(spark, base), 10)
    base_g = RT._base_genres(spark, base)
    return M.evaluate_neighbours(queries, knn, test, base_g, held, 10)


def export_band_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every band's learned embedding with its name as wide columns; the SQL load
    script is written beside it. Returns the wide rows."""
    emb = band_embeddings(spark, base)
    names = D.band_names(spark, base)
    out = new_scratch(spark, "export")
    wide = files.to_wide(emb, names, EMBED_DIM)
    files.write_wide(wide, os.path.join(out, "wide"))
    files.write_script(files.pgvector_lines(emb, names, EMBED_DIM), os.path.join(out, "load_sql"))
    return wide


def save_trained(spark: SparkSession, base: str, path: str) -> tuple[dict, int]:
    """Save the trained encoder with its optimizer's moments, so that training can go on from it.
    Returns the stored arrays and the width of the vectors."""
    params, history, vec, adam = trained_encoder(spark, base)
    width = _width(vec)
    meta = {"input_dim": width, "hidden_dim": 64, "embed_dim": EMBED_DIM, "optimizer_steps": adam.get("t", 0),
            "n_audio_dims": E.GENRE_SPLIT if width > E.GENRE_SPLIT else None,
            "feature_names": vocab.vector_dimension_names(width > E.GENRE_SPLIT)}
    arrays = params | {f"optimizer.{k}": v for k, v in adam.items() if k != "t"}
    files.save_model(spark, path, arrays, meta, history_frame(spark, history))
    return arrays, width


def model_store_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save the trained encoder with optimizer state, metadata and history, load it back with
    a width check, and return ``(name, n_values, max_abs_diff)`` per stored array."""
    path = new_scratch(spark, "model")
    arrays, width = save_trained(spark, base, path)
    loaded, _, _ = files.load_model(spark, path, expect_input_dim=width)
    rows = [(k, int(v.size), float(np.max(np.abs(v - loaded[k]))) if v.size else 0.0) for k, v in sorted(arrays.items())]
    return spark.createDataFrame(rows, "name string, n_values bigint, max_abs_diff double")
