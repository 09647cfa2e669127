"""Near-duplicate embeddings by cross-polytope hashing, with every candidate pair verified.

A hash rotates a vector (random signs and a fast Hadamard transform, three
times) and names the axis it then lies closest to. Two such names, taken
together with the label, make a bucket. Each vector also visits the buckets of
its next closest axes (multiprobe), so that two vectors with a cosine of 0.98
miss each other in all tables less than once in ten thousand times.

Equal vectors are compared once, as one vector with a count. Buckets are
compared in tiles of bounded size by one matrix product each. A tile returns
sums of links and one representative per connected set, never the pairs; a pair
that meets in several buckets is counted only in the first of them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.components import connected_components
from kinship.llm.wordhash import mix
from kinship.sources.scratch import materialize

TABLES, AXES, PROBES = 4, 2, 3
TILE = 512  # vectors on each side of a tile


@lru_cache(maxsize=8)
def _signs(width: int) -> np.ndarray:
    return np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, AXES, 3, width))


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of two."""
    width = x.shape[1]
    for s in signs:
        x = x * s
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
        x = x / np.sqrt(width)
    return x


def bucket_keys(x: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` bucket keys for each row of ``x``, mixed with the row's ``salt``."""
    x = np.pad(x, ((0, 0), (0, (1 << max(1, (x.shape[1] - 1).bit_length())) - x.shape[1])))
    out = []
    for table, signs in enumerate(_signs(x.shape[1])):
        nearest, probes = [], []
        for axis in range(AXES):
            y = rotate(x, signs[axis])
            best = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :PROBES]
            value = np.take_along_axis(y, best, 1)
            names = (2 * best + (value > 0)).astype(np.uint64)
            nearest.append(names[:, 0])
            probes += [(np.abs(value[:, 0]) - np.abs(value[:, k]), axis, names[:, k]) for k in range(1, names.shape[1])]
        order = np.argsort(np.stack([gap for gap, _, _ in probes], 1), axis=1, kind="stable")[:, :PROBES - 1]
        for probe in range(-1, order.shape[1]):
            key = salt + np.uint64(table + 1)
            for axis in range(AXES):
                name = nearest[axis]
                if probe >= 0:  # one axis gives way to its next best
                    other = np.stack([np.where(a == axis, n, nearest[axis]) for _, a, n in probes], 1)
                    name = np.take_along_axis(other, order[:, probe:probe + 1], 1)[:, 0]
                key = mix(key) + name
            out.append(mix(key))
    return np.stack(out, 1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hash(batches):
    for batch in batches:
        width = np.asarray(batch.column("width"))
        for w in np.unique(width):  # vectors of different widths never meet
            part = batch.filter(pa.array(width == w))
            x = _matrix(part.column("vector"))
            x /= np.abs(x).max(axis=1, keepdims=True)
            salt = mix(part.column("label").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) + np.uint64(w)
            keys = bucket_keys(x / np.linalg.norm(x, axis=1, keepdims=True), salt).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("rep"), lists], ["rep", "keys"])


def bucket_links(x: np.ndarray, copies: np.ndarray, keys: np.ndarray, bucket: int, side: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a bucket, its links that are counted here, and the first vector it is connected to.

    Vectors on the two sides of a tile are compared across only; ``side`` is all
    zero in a tile that is compared with itself.
    """
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(x))
    while linked.any():
        lower = np.minimum(root, np.where(linked, root[None, :], len(x)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    earlier = np.where(keys < bucket, keys, bucket).ravel()
    member = np.repeat(np.arange(len(x)), keys.shape[1])
    order = np.argsort(earlier, kind="stable")
    earlier, member = earlier[order], member[order]
    for group in np.split(member, np.flatnonzero(earlier[1:] != earlier[:-1]) + 1)[:-1] if earlier[0] < bucket else []:
        if len(group) > 1:  # these meet in an earlier bucket too
            linked[np.ix_(group, group)] = False
    return linked @ copies, root


def _tile(table: pa.Table, least: float) -> pa.Table:
    table = table.sort_by("bucket")
    bucket, side, copies, rep = (table.column(c).to_numpy() for c in ("bucket", "side", "copies", "rep"))
    out = []
    cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = table.slice(a, b - a)
        x = _matrix(part.column("vector"))
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        keys = part.column("keys").combine_chunks().flatten().to_numpy().reshape(b - a, -1)
        links, root = bucket_links(x, copies[a:b], keys, bucket[a], side[a:b], least)
        some = np.flatnonzero((links > 0) | (root != np.arange(b - a)))
        out.append((rep[a:b][some], links[some], rep[a:b][root[some]]))
    rep, links, root = (np.concatenate(x) for x in zip(*out))
    return pa.table({"rep": pa.array(rep), "links": pa.array(links.astype(np.int64)), "root": pa.array(root)})


def link_embeddings(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every vector.

    Two vectors are linked if they have the same label and a cosine of ``least`` or
    more. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id that links reach, and ``kept`` marks the vector with that id.
    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, link with nothing; so do vectors of different widths.
    A repeated row counts as another vector. An empty table gives no rows. Only the
    three named columns are read, so other columns may have any name.
    """
    data = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    data = data.withColumn("vector", F.when(usable, F.transform("vector", lambda v: v + 0.0)))  # -0.0 becomes 0.0
    key = [F.xxhash64("label", "vector").alias("h1"), F.xxhash64("vector", "label").alias("h2")]
    ids = materialize(data.select("id", "label", "vector", *key), "vectors")
    copies = ids.filter("vector is not null").groupBy("h1", "h2").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    copies = materialize(copies.withColumn("width", F.size("vector")), "distinct")
    hashed = materialize(copies.select("rep", "label", "vector", "width").mapInArrow(_hash, "rep long, keys array<long>"), "keys")

    places = hashed.select("rep", "keys", F.explode(F.array_distinct("keys")).alias("bucket"))
    sizes = places.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    places = places.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("size") / TILE).cast("int"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    bins = int(copies.count()) // TILE + 1
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, part).alias("i"), F.greatest(x, part).alias("j")))
    small = F.array(F.struct(F.pmod("bucket", F.lit(bins)).cast("int").alias("i"), F.lit(-1).alias("j")))
    tiles = places.select("rep", "keys", "bucket", part.alias("part"), F.explode(F.when(F.col("parts") == 1, small).otherwise(pairs)).alias("t"))
    tiles = tiles.select("rep", "keys", "bucket", F.when(F.col("t.j") < 0, F.lit(0)).otherwise(F.col("bucket")).alias("t0"), F.col("t.i").alias("t1"), F.col("t.j").alias("t2"),
                         ((F.col("t.j") >= 0) & (F.col("t.i") < F.col("t.j")) & (F.col("part") == F.col("t.j"))).cast("int").alias("side"))
    found = tiles.join(copies.select("rep", "copies", "vector"), "rep").groupBy("t0", "t1", "t2").applyInArrow(lambda t: _tile(t, least), "rep long, links long, root long")
    found = materialize(found, "links")

    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = (copies.select("h1", "h2", "rep", "copies").join(links, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
             .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    out = ids.select("id", F.when(F.col("vector").isNotNull(), F.col("h1")).alias("h1"), "h2").join(named, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def link_vectors(spark, base: str) -> DataFrame:
    """Links and components of all vectors of ``embeddings``."""
    return link_embeddings(spark.read.parquet(f"{base}/embeddings.parquet"))
