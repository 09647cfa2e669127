"""The contrastive band encoder as Spark jobs.

* ``encode`` embeds every band: weights travel in a broadcast and Arrow
  batches go through the NumPy forward pass in ``mapInPandas``; no shuffle.
* ``contrastive_loss`` scores batches of pairs: one group per batch, bounded
  by the batch size, so no group grows with the data.
* ``run_epochs`` trains by model averaging: each epoch deals whole batches to
  ``shards`` models; each runs Adam over its batches, one at a time, from the
  same state; the driver averages the returned parameters, moments and batch-norm
  statistics weighted by batch count. One shard is plain sequential training.
  Only parameters (about 15 thousand numbers) and scalars reach the driver.
"""

from __future__ import annotations

import math
from itertools import groupby
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from kinship.functions import mlp
from kinship.operators.ordering import global_positions
from kinship.operators.splits import ranked
from kinship.sources.scratch import materialize
from kinship.sources.training_state import Progress

GENRE_SPLIT = 20
NOISE_ROWS = 1 << 10  # vectors that get their noise at once


# ---------------------------------------------------------------- batches

def with_occurrence(pairs: DataFrame) -> DataFrame:
    """Adds ``occurrence``, distinct among rows that repeat the same (a, b) pair.

    Exact copies are counted by an aggregate (partial aggregation, so a pair
    repeated on a third of all rows is combined before the shuffle) and
    expanded again, numbered 1..m; rows of one pair that differ in other
    columns are told apart by a hash of those columns in the high bits.
    """
    cols = pairs.columns
    others = [c for c in cols if c not in ("band_id_a", "band_id_b")]
    counted = pairs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    variant = (F.pmod(F.xxhash64(*[F.col(c) for c in others]), F.lit(1 << 20)) if others
               else F.lit(0).cast("bigint"))
    expanded = counted.select(*cols, variant.alias("_v"), F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_i"))
    return expanded.select(*cols, (F.col("_v") * F.lit(1 << 32) + F.col("_i")).alias("occurrence"))


def assign_batches(pairs: DataFrame, size: int = 256, epoch: int = 0, training: bool = False,
                   seed: int = 0, n_rows: int | None = None) -> DataFrame:
    """``pairs`` with ``epoch`` and ``batch``.

    Evaluation: input order (band_id_a, band_id_b, occurrence), batch =
    (position - 1) div size, the short last batch kept. Training: a seeded
    permutation per epoch; rows beyond the last full batch are dropped
    (``n_rows``, the row count, is counted when not given).
    """
    p = pairs if "occurrence" in pairs.columns else with_occurrence(pairs)
    if training:
        # A seeded permutation: ranks by a hash of (seed, epoch, pair), computed
        # inside hash buckets with bucket offsets; deterministic, so nothing
        # needs to be written to keep positions stable.
        keyed = p.withColumn("_k", F.concat_ws(":", "band_id_a", "band_id_b", "occurrence"))
        pos = ranked(keyed, None, "_k", seed, f"batches-{epoch}").drop("_k")
        n = p.count() if n_rows is None else n_rows
        keep = (n // size) * size
        pos = pos.filter(F.col("pos") <= keep)
    else:
        pos = global_positions(p, [F.col("band_id_a"), F.col("band_id_b"), F.col("occurrence")])
    return pos.select("*", F.lit(epoch).cast("int").alias("epoch"),
                      F.floor((F.col("pos") - 1) / size).cast("bigint").alias("batch")).drop("pos")


def normal_draws(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A standard normal draw for each pair of a 64-bit key and a place, always the same one.

    Key and place are mixed to 64 random bits. Their halves are two uniform numbers,
    which Box-Muller turns into a normal one.
    """
    x = keys + (places + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    first, second = (x >> np.uint64(32)) + 0.5, (x & np.uint64(0xFFFFFFFF)) + 0.5
    return np.sqrt(-2 * np.log(first * 2.0 ** -32)) * np.cos(second * (2 * math.pi * 2.0 ** -32))


def _noisy(vectors: pa.ListArray, keys: np.ndarray, std: float) -> pa.ListArray:
    """``vectors`` with noise on every element; nulls stay."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    flat = vectors.flatten().cast(pa.float64())
    places = np.arange(len(flat)) - np.repeat(ends - lengths, lengths)
    values = flat.to_numpy(zero_copy_only=False) + std * normal_draws(np.repeat(keys, lengths), places.astype(np.uint64))
    missing = flat.is_null().to_numpy(zero_copy_only=False) if flat.null_count else None
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values, mask=missing), mask=vectors.is_null() if vectors.null_count else None)


def add_noise(examples: DataFrame, std: float = 0.01, seed: int = 0, epoch: int = 0,
              cols: tuple[str, ...] = ("anchor", "positive")) -> DataFrame:
    """Independent N(0, std^2) draws added to every element of ``cols``.

    Spark hashes (seed, epoch, pair, occurrence, side) to one key per vector, and NumPy
    draws from it for all elements at once: repeatable, independent of partitioning.
    """
    ex = examples if "occurrence" in examples.columns else with_occurrence(examples)
    others = [c for c in ex.columns if c not in cols]
    keys = [F.xxhash64(F.lit(seed), F.lit(epoch), "band_id_a", "band_id_b", "occurrence", F.lit(side)).alias(f"_key{side}") for side in range(len(cols))]
    schema = StructType([ex.schema[c] for c in others] + [StructField(c, ArrayType(DoubleType())) for c in cols])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, NOISE_ROWS):
                part = batch.slice(start, NOISE_ROWS)
                columns, drawn = part.columns[:len(others)], part.columns[len(others):]
                noisy = [_noisy(v, k.to_numpy().view(np.uint64), std) for v, k in zip(drawn[:len(cols)], drawn[len(cols):])]
                yield pa.RecordBatch.from_arrays([*columns, *noisy], [*others, *cols])

    return ex.select(*others, *cols, *keys).mapInArrow(run, schema)


# ---------------------------------------------------------------- inference

def _split_of(params: dict) -> int | None:
    return params["a.w"].shape[1] if "b.w" in params else None


def encode(vectors: DataFrame, params: dict, col: str = "features", batch_rows: int = 1024) -> DataFrame:
    """``(band_id, embedding array<float>)`` through the encoder in inference mode."""
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast(params)
    split = _split_of(params)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = bc.value
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                if part.empty:
                    continue
                x = np.vstack(part[col].to_numpy()).astype(np.float64)
                e, _, _ = mlp.forward(p, x, split, training=False)
                yield pd.DataFrame({"band_id": part["band_id"].to_numpy(dtype=np.int64),
                                    "embedding": list(e.astype(np.float32))})

    return vectors.select("band_id", col).mapInPandas(run, "band_id bigint, embedding array<float>")


def _batch_loss(temperature: float, normalize: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        a = np.vstack(pdf["anchor"].to_numpy()).astype(np.float64)
        b = np.vstack(pdf["positive"].to_numpy()).astype(np.float64)
        if normalize:
            a = a / np.maximum(np.linalg.norm(a, axis=1, keepdims=True), mlp.NORM_FLOOR)
            b = b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), mlp.NORM_FLOOR)
        loss, _, _ = mlp.info_nce(a, b, temperature)
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "loss": [loss], "n": [len(pdf)]})
    return run


def batch_losses(batched: DataFrame, temperature: float = 0.07, normalize: bool = False) -> DataFrame:
    """``(batch, loss, n)`` per batch of ``(batch, anchor, positive)`` rows."""
    return batched.select("batch", "anchor", "positive").groupBy("batch").applyInPandas(
        _batch_loss(temperature, normalize), "batch bigint, loss double, n bigint")


def contrastive_loss(batched: DataFrame, temperature: float = 0.07, normalize: bool = True) -> DataFrame:
    """``(n_batches, loss)``: the unweighted mean of in-batch InfoNCE over batches."""
    return batch_losses(batched, temperature, normalize).agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("loss").alias("loss"))


def _embed_pairs(params: dict, temperature: float):
    split = _split_of(params)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        a = np.vstack(pdf["anchor"].to_numpy()).astype(np.float64)
        b = np.vstack(pdf["positive"].to_numpy()).astype(np.float64)
        ea, _, _ = mlp.forward(params, a, split)
        eb, _, _ = mlp.forward(params, b, split)
        loss, _, _ = mlp.info_nce(ea, eb, temperature)
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "loss": [loss]})
    return run


def model_loss(batched: DataFrame, params: dict, temperature: float = 0.07) -> float | None:
    """Mean over batches of the encoder's InfoNCE loss in inference mode (a scalar)."""
    per = batched.select("batch", "anchor", "positive").groupBy("batch").applyInPandas(
        _embed_pairs(params, temperature), "batch bigint, loss double")
    row = per.agg(F.avg("loss").alias("loss")).collect()[0]
    return None if row["loss"] is None else float(row["loss"])


# ---------------------------------------------------------------- training

_STATE_SCHEMA = "shard int, name string, values array<double>, n_batches bigint"


def _whole_batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """``(shard, rows)`` of one training batch after another, from rows sorted by shard and batch."""
    rest = None
    for pdf in frames:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        if pdf.empty:
            continue
        key = pdf[["shard", "batch"]].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for start, end in zip(np.r_[0, cuts[:-1]], cuts) if len(cuts) else []:
            yield int(key[start, 0]), pdf.iloc[start:end]
        rest = pdf.iloc[cuts[-1] if len(cuts) else 0:]  # its batch may go on in the next frame
    if rest is not None:
        yield int(rest["shard"].iloc[0]), rest


def _train_shards(params: dict, adam: dict, lr: float, temperature: float, dropout: float, seed: int, epoch: int):
    """``mapInPandas`` body: each shard runs through its batches, holding one at a time, and returns its state."""
    split = _split_of(params)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, group in groupby(_whole_batches(frames), key=lambda x: x[0]):
            p = {k: v.copy() for k, v in params.items()}
            st = {k: (v.copy() if isinstance(v, np.ndarray) else v) for k, v in adam.items()}
            rng = np.random.default_rng([seed, epoch, shard])
            batches = 0
            loss_sum = 0.0
            for _, grp in group:
                a = np.vstack(grp["anchor"].to_numpy()).astype(np.float64)
                b = np.vstack(grp["positive"].to_numpy()).astype(np.float64)
                ea, ca, sa = mlp.forward(p, a, split, training=True, dropout=dropout, rng=rng)
                mlp.update_running(p, sa)
                eb, cb, sb = mlp.forward(p, b, split, training=True, dropout=dropout, rng=rng)
                mlp.update_running(p, sb)
                loss, dea, deb = mlp.info_nce(ea, eb, temperature)
                loss_sum += loss
                ga = mlp.backward(p, ca, dea)
                gb = mlp.backward(p, cb, deb)
                mlp.adam_step(p, {k: ga[k] + gb[k] for k in ga}, st, lr)
                batches += 1
            rows = [(shard, k, v.ravel(), batches) for k, v in p.items()]
            rows += [(shard, "adam." + k, v.ravel(), batches) for k, v in st.items() if k != "t"]
            rows.append((shard, "adam.t", [float(st.get("t", 0))], batches))
            rows.append((shard, "metric.train_loss", [loss_sum / batches], batches))
            yield pd.DataFrame(rows, columns=["shard", "name", "values", "n_batches"])
    return run


def average_states(states: DataFrame, before: dict) -> tuple[dict, dict, dict]:
    """Batch-weighted mean of the shards' parameters, moments and batch-norm
    statistics, reduced by a Spark aggregate per array element; one copy of the
    model reaches the driver however many shards there are. The Adam step count
    is the largest of the shards'. Metrics (the mean training loss of the
    epoch's batches) are averaged the same way. Arrays take their shapes from the
    parameters ``before`` the epoch."""
    cells = states.select("name", F.col("n_batches").cast("double").alias("w"), F.posexplode("values").alias("i", "x"))
    means = cells.groupBy("name", "i").agg((F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("x"), F.max("x").alias("mx"))
    params, adam, metrics = {}, {}, {}
    table = means.toArrow().to_pandas().sort_values(["name", "i"])
    for name, grp in table.groupby("name", sort=False):
        values = grp["x"].to_numpy(dtype=np.float64)
        if name == "adam.t":
            adam["t"] = int(round(float(grp["mx"].iloc[0])))
        elif name.startswith("metric."):
            metrics[name[7:]] = float(values[0])
        elif name.startswith("adam."):
            adam[name[5:]] = values.reshape(before[name[7:]].shape)  # adam.m.<parameter>, adam.v.<parameter>
        else:
            params[name] = values.reshape(before[name].shape)
    return params, adam, metrics


def deal_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` in as many partitions as there are values of ``shard``, each in one of its own."""
    return rows.repartitionById(shards, F.col("shard"))


def run_epochs(train_examples: DataFrame, val_examples: DataFrame, input_dim: int, *,
               split: int | None = GENRE_SPLIT, hidden: int = 64, embed: int = 32, dropout: float = 0.2,
               lr: float = 1e-3, batch_size: int = 256, max_epochs: int = 100, patience: int = 10,
               temperature: float = 0.07, noise: float = 0.01, shards: int = 1, seed: int = 0,
               progress: Progress | None = None, stop_after: int | None = None) -> Progress:
    """Train the encoder epoch by epoch and return where it stands at the end.

    ``train_examples`` and ``val_examples`` are ``(band_id_a, band_id_b, anchor,
    positive)``. Each epoch: noise, a seeded reshuffle into full batches, one
    job over ``shards`` groups, parameter averaging, then the validation loss
    in inference mode. Only a strictly lower validation loss is progress;
    ``patience`` epochs without it stop training. An empty validation set is an error.

    ``progress`` carries on a training that was stopped, with the same data and
    settings: noise, batches and dropout depend on the seed and the epoch alone, so the
    outcome is that of a training without a stop. ``stop_after`` ends this run early,
    after the epoch of that number.

    Batches have ``batch_size`` pairs, or all pairs if there are fewer; fewer than
    two training pairs are an error. ``shards`` is the number of models trained side
    by side and averaged after each epoch. It never depends on the data: one shard is
    plain sequential training, and more shards take less time on a cluster. A shard
    reads its batches one at a time, so its size is no matter of memory.
    """
    if split is not None and split >= input_dim:
        split = None
    if progress is None:
        start = (mlp.init_params(input_dim, split, hidden, embed, seed), {})
        progress = Progress(latest=start, best=start, history=[])
    train = materialize(with_occurrence(train_examples), "train-examples")
    n_train = train.count()
    if n_train < 2:
        raise ValueError("training needs at least two pairs to tell apart")
    val_batched = materialize(assign_batches(val_examples, batch_size, 0, training=False), "val-batches")
    if val_batched.isEmpty():
        raise ValueError("the validation set is empty: training cannot select an epoch")
    last = max_epochs if stop_after is None else min(stop_after, max_epochs)
    while len(progress.history) < last and progress.stale_epochs < patience:
        epoch = len(progress.history) + 1
        rate = mlp.cosine_lr(epoch, lr, 1e-6, max_epochs)
        batched = assign_batches(train, min(batch_size, n_train), epoch, training=True, seed=seed, n_rows=n_train)
        dealt = add_noise(batched, noise, seed, epoch).withColumn("shard", F.pmod(F.col("batch"), F.lit(shards)).cast("int"))
        ordered = deal_shards(dealt, shards).sortWithinPartitions("shard", "batch", "band_id_a", "band_id_b", "occurrence")
        states = ordered.mapInPandas(_train_shards(*progress.latest, rate, temperature, dropout, seed, epoch), _STATE_SCHEMA)
        params, adam, metrics = average_states(states, progress.latest[0])
        val_loss = model_loss(val_batched, params, temperature)
        progress = progress.after(params, adam, rate, metrics["train_loss"], val_loss)
    return progress


def fit_encoder(train_examples: DataFrame, val_examples: DataFrame, input_dim: int, **settings):
    """``(params, history, optimizer)`` of a whole training, as of its best epoch. Settings as in ``run_epochs``."""
    done = run_epochs(train_examples, val_examples, input_dim, **settings)
    return done.best[0], done.history, done.best[1]
