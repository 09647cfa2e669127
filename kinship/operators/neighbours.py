"""Exact and approximate cosine nearest neighbours over array-column vectors.

Exact top-k is quadratic, so it is tiled: queries and corpus are hashed into
blocks, each query block meets each corpus block in one task, and a ranking
window merges the tiles. Blocks are as large as leaves the cluster enough tiles,
so a vector is copied no more often than that takes; inside a task a tile is
multiplied in slices, and only the k best columns of each row are kept. Before that,
each vector is compared with a few that lie near it, which tells what cosine its k
nearest reach at least; so nearly all others are dismissed by one comparison. No N x N
table is ever materialised, and nothing but a few queries passes through the
driver. Ranking inside tiles and in the merge uses the same total order, so the
result equals a brute-force sort.

The approximate route partitions the corpus into inverted lists by cosine
k-means and searches only the probed lists of each query: an equi-join on the
list id instead of a product over everything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kinship.functions.vectors import l2_normalize
from kinship.sources.scratch import materialize

KNN_SCHEMA = "source_band_id bigint, predicted_band_id bigint, rank bigint, cosine_similarity double"
_TILE_SCHEMA = "source_band_id bigint, predicted_band_id bigint, cosine_similarity double, rank_score double"
# Cosines are compared after rounding to this many places, then by id, so that
# float noise never reorders equal scores.
RANK_DECIMALS = 9
BLOCK = 1 << 17  # the most rows of a block: about 75 MB of 70-wide vectors
SLICE = 1 << 10  # rows of either block that are multiplied at once: their cosines fit a core's cache
WAITING = 1 << 19  # candidates that are ranked at once
FEW_QUERIES = 1 << 12  # queries that may be sent to every task
PIVOTS = 1 << 11  # the most vectors that the others are ordered by before exact search
SEEDING = 1 << 15  # about how many vectors the first centroids are fitted on
BORDER = 1 << 17  # the most vectors between inverted lists that are settled at once


def unit_vectors(vectors: DataFrame, col: str = "features") -> DataFrame:
    """``(band_id, v)`` with each vector scaled to unit length (zero stays zero)."""
    return vectors.select("band_id", l2_normalize(col).cast("array<double>").alias("v"))


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / max(1, block_rows)))


def best_columns(keyed: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's ``k`` highest values, ascending; of equal values the first columns count."""
    n = keyed.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), keyed.shape)
    picked = np.argpartition(keyed, n - k, axis=1)[:, n - k:]
    least = np.take_along_axis(keyed, picked[:, :1], axis=1)
    # Where more columns reach the least value than there is room for, the partition chose among them at random.
    for row in np.flatnonzero((keyed >= least).sum(axis=1) > k):
        above, equal = (np.flatnonzero(test) for test in (keyed[row] > least[row], keyed[row] == least[row]))
        picked[row] = np.concatenate([above, equal[:k - len(above)]])
    return np.sort(picked, axis=1)


def _true_places(mask: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for a mask with few true cells: eight are looked at in one."""
    flat = mask.ravel()
    if flat.size % 8:
        return np.flatnonzero(flat)
    words = np.flatnonzero(flat.view(np.uint64))
    i, j = np.nonzero(flat.reshape(-1, 8)[words])
    return 8 * words[i] + j


def _above(values: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every value above its row's ``least``, ordered by both."""
    if values.dtype == np.float32:  # numbers of one precision compare faster; rounding ``least`` down loses no value
        least = np.nextafter(least.astype(np.float32), np.float32(-np.inf))
    some = np.flatnonzero(np.fmax.reduce(values, axis=1) > least)
    if len(some) < len(least) // 4:
        rows, columns = np.nonzero(values[some] > least[some, None])
        return some[rows], columns
    if values.flags.c_contiguous:
        return np.divmod(_true_places(values > least[:, None]), values.shape[1])
    columns, rows = np.divmod(_true_places(values.T > least), values.shape[0])
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order]


class Nearest:
    """The ``k`` best candidates so far for each of some vectors, by rounded cosine and then by id.

    Each vector meets its candidates in ascending order of id. So one that only reaches
    the ``least`` cosine held, once there are ``k``, comes too late. ``floor`` is a cosine
    below that of each vector's ``k`` nearest, where one is known.
    """

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.k = ids, k
        self.held = [np.full((len(ids), k), -np.inf), np.zeros((len(ids), k)), np.zeros((len(ids), k), np.int64)]
        self.least = np.full(len(ids), -np.inf) if floor is None else floor.copy()
        self.waiting, self.count = [], 0

    def add(self, rows: slice, cosines: np.ndarray, others: np.ndarray) -> None:
        """Consider the vectors ``others`` for ``rows``, whose cosines with them are given."""
        i, j = _above(np.round(cosines, RANK_DECIMALS), self.least[rows])
        self._enter(rows.start + i, cosines[i, j], others[j])

    def add_close(self, rows: slice, mine: np.ndarray, near: np.ndarray, others: np.ndarray, theirs: np.ndarray) -> None:
        """Consider ``others`` for ``rows`` with the help of their cosines ``near`` in single precision.

        These tell which few pairs may count, and only for them is the cosine taken from the vectors in full.
        """
        i, j = _above(near, self._bound(rows, near, others) - _slack(mine.shape[1]))
        if len(i) > near.size // 32:  # many equal vectors
            self.add(rows, mine @ theirs.T, others)
        else:
            self._enter(rows.start + i, np.einsum("ij,ij->i", mine[i], theirs[j]), others[j])

    def _bound(self, rows: slice, near: np.ndarray, others: np.ndarray) -> np.ndarray:
        """What a cosine must reach at least to be among the ``k`` best: the highest values of ``k`` groups of columns reach it."""
        least, groups = self.least[rows], 4 * self.k
        width = near.shape[1] // groups
        if width < 2 or np.isfinite(least).all():
            return least
        if np.isin(others, self.ids[rows]).any():
            near = np.where(self.ids[rows, None] == others, -np.inf, near)
        best = np.ascontiguousarray(near[:, :groups * width]).reshape(len(near), groups, width).max(axis=2)
        return np.maximum(least, np.partition(best, groups - self.k, axis=1)[:, groups - self.k])

    def _enter(self, rows: np.ndarray, cosines: np.ndarray, others: np.ndarray) -> None:
        """Take candidates in. Where ``k`` cosines are known to be reached, they wait until there are many."""
        self.waiting.append((rows, cosines, others))
        self.count += len(rows)
        if self.count > WAITING or len(rows) and not np.isfinite(self.least[rows]).all():
            self.settle()

    def settle(self) -> None:
        """Keep the best of the candidates that wait and those held."""
        if not self.count:
            return
        rows, cosines, others = (np.concatenate(x) for x in zip(*self.waiting))
        self.waiting, self.count = [], 0
        keyed = np.round(cosines, RANK_DECIMALS)
        real = (keyed > self.least[rows]) & (self.ids[rows] != others)
        at = np.unique(rows[real])
        old = np.isfinite(self.held[0][at])
        rows = np.concatenate([np.repeat(at, old.sum(axis=1)), rows[real]])
        both = [np.concatenate([held[at][old], new[real]]) for held, new in zip(self.held, (keyed, cosines, others))]
        order = np.lexsort((both[2], -both[0], rows))
        rows = rows[order]
        _, first, size = np.unique(rows, return_index=True, return_counts=True)
        place = np.arange(len(rows)) - np.repeat(first, size)
        best = place < self.k
        for held, values in zip(self.held, both):
            held[rows[best], place[best]] = values[order][best]
        self.least[at] = np.maximum(self.least[at], self.held[0][at].min(axis=1))

    def joined(self, other: Nearest) -> Nearest:
        """The best of both for the same vectors, whatever the order of their candidates."""
        self.settle()
        other.settle()
        both = [np.concatenate(x, axis=1) for x in zip(self.held, other.held)]
        order = np.argsort(both[2], axis=1, kind="stable")
        both = [np.take_along_axis(x, order, axis=1) for x in both]
        best = best_columns(both[0], self.k)
        self.held = [np.take_along_axis(x, best, axis=1) for x in both]
        self.least = self.held[0].min(axis=1)
        return self

    def table(self) -> pa.Table:
        self.settle()
        keyed, cosines, others = self.held
        real = np.isfinite(keyed)
        return pa.table({"source_band_id": np.repeat(self.ids, real.sum(axis=1)), "predicted_band_id": others[real],
                         "cosine_similarity": cosines[real], "rank_score": keyed[real]})


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.empty((0, 0))


def _sorted_block(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The ids of ``rows(band_id, v)`` in ascending order, their vectors as a matrix, and their ``floor`` if they have one."""
    ids = rows.column("band_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    floor = rows.column("floor").to_numpy()[order] if "floor" in rows.schema.names else None
    return ids[order], _matrix(rows.column("v"))[order], floor


def _slices(n: int) -> list[slice]:
    return [slice(start, start + SLICE) for start in range(0, n, SLICE)]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, SLICE):
        yield batch.slice(start, SLICE)


def _slack(width: int) -> float:
    """More than single precision can err in the product of two unit vectors of ``width`` numbers."""
    return (width + 8) * 2.0 ** -23


def _compare(left: np.ndarray, right: np.ndarray, rows: slice, others: slice, ahead: Nearest, right_ids: np.ndarray, back: Nearest | None = None) -> None:
    """Consider the vectors ``others`` of ``right`` for ``rows`` of ``left``, and the other way round for ``back``."""
    mine, theirs = left[rows], right[others]
    near = mine.astype(np.float32) @ theirs.astype(np.float32).T
    ahead.add_close(rows, mine, near, right_ids[others], theirs)
    if back is not None:
        back.add_close(others, theirs, near.T, ahead.ids[rows], mine)


def _tile_top_k(k: int):
    """The ``k`` nearest rows of one block for each row of another."""
    def run(q: pa.Table, c: pa.Table) -> pa.Table:
        (qids, qm, floor), (cids, cm, _) = _sorted_block(q), _sorted_block(c)
        found = Nearest(qids, k, floor)
        for rows in _slices(len(qids)):
            for others in _slices(len(cids)):
                _compare(qm, cm, rows, others, found, cids)
        return found.table()
    return run


def with_floor(u: DataFrame, k: int, n: int) -> DataFrame:
    """``u(band_id, v)``, of ``n`` rows, with ``floor``: a cosine below that of the ``k`` nearest other rows, or -infinity.

    Rows are ordered by the one of up to ``PIVOTS`` vectors that they are most similar to, and
    compared with the rows beside them. Any ``k`` rows show what the nearest ones reach at least;
    the nearer they are, the fewer pairs are left to look at.
    """
    count = min(PIVOTS, n // SLICE)
    if count < 2:
        return u.withColumn("floor", F.lit(-math.inf))
    pivots = np.array([r["v"] for r in u.orderBy(F.xxhash64("band_id"), "band_id").limit(count).select("v").collect()], np.float32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                nearest = np.argmax(_matrix(part.column("v")).astype(np.float32) @ pivots.T, axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(nearest)], ["band_id", "v", "pivot"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                ids, x = part.column("band_id").to_numpy(), _matrix(part.column("v")).astype(np.float32)
                floor = np.full(len(ids), -np.inf)
                if len(ids) > k:
                    near = x @ x.T
                    near[(ids[:, None] == ids) | np.isnan(near)] = -np.inf
                    floor = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k].astype(np.float64) - _slack(x.shape[1])
                yield pa.RecordBatch.from_arrays([part.column("band_id"), part.column("v"), pa.array(floor)], ["band_id", "v", "floor"])

    schema = "band_id bigint, v array<double>"
    placed = u.select("band_id", "v").mapInArrow(place, schema + ", pivot bigint")
    return placed.repartition("pivot").sortWithinPartitions("pivot").select("band_id", "v").mapInArrow(compare, schema + ", floor double")


def rank_neighbours(candidates: DataFrame, k: int, *beside: str) -> DataFrame:
    """Keep the first ``k`` candidates per source by (rounded cosine desc, id asc),
    with a 1-based rank. Tiles have ranked by the same rounded value, so each needs to
    return no more than ``k`` candidates, however many tie. Columns named in ``beside`` are kept.
    A per-source ranking window with a group limit."""
    w = Window.partitionBy("source_band_id").orderBy(
        F.desc("rank_score"), F.asc("predicted_band_id"))
    ranked = candidates.drop("rank").select("*", F.row_number().over(w).alias("rank")).filter(F.col("rank") <= k)
    return ranked.select("source_band_id", "predicted_band_id", F.col("rank").cast("bigint"), "cosine_similarity", *beside)


def _tile_rows(df: DataFrame, n: int, block_rows: int | None) -> int:
    """How many blocks ``n`` rows are cut into: few, but enough that pairs of blocks occupy every core of the cluster twice."""
    if block_rows:
        return _block_count(n, block_rows)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(_block_count(n, BLOCK), min(math.ceil(2 * math.sqrt(cores)), _block_count(n, SLICE)))


def knn_tiled(queries: DataFrame, corpus: DataFrame, k: int = 10, block_rows: int | None = None) -> DataFrame:
    """Exact cosine top-k of each query row against the corpus; a band is no neighbour of itself.

    Both inputs are ``(band_id, v)`` with unit-length ``v``. ``queries`` may have a ``floor``:
    neighbours are then needed only above that cosine. Block counts come
    from two row counts (scalars on the driver); every other step is
    distributed.
    """
    queries, corpus = materialize(queries, "query-vectors"), materialize(corpus, "unit-vectors")
    nq = _tile_rows(queries, queries.count(), block_rows)
    nc = _tile_rows(corpus, corpus.count(), block_rows)
    qb = F.pmod(F.xxhash64("band_id"), F.lit(nq)).cast("int")
    cb = F.pmod(F.xxhash64("band_id"), F.lit(nc)).cast("int")
    q = queries.select(qb.alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(nc - 1))).alias("cb"),
                       F.col("band_id").alias("band_id"), F.col("v").alias("v"), *[c for c in queries.columns if c == "floor"])
    c = corpus.select(F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("qb"), cb.alias("cb"),
                      F.col("band_id").alias("band_id"), F.col("v").alias("v"))
    tiles = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInArrow(_tile_top_k(k), _TILE_SCHEMA)
    return rank_neighbours(tiles, k)


def _symmetric_tile(k: int):
    """The nearest rows of two blocks in each other, both ways from one product; equal blocks meet themselves."""
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if key[0] == key[1]:
            return _tile_top_k(k)(left, left)
        (lids, lm, lfloor), (rids, rm, rfloor) = _sorted_block(left), _sorted_block(right)
        ahead, back = Nearest(lids, k, lfloor), Nearest(rids, k, rfloor)
        for rows in _slices(len(lids)):
            for others in _slices(len(rids)):
                _compare(lm, rm, rows, others, ahead, rids, back)
        return pa.concat_tables([ahead.table(), back.table()])
    return run


def _self_tiles(u: DataFrame, nb: int) -> tuple[GroupedData, GroupedData]:
    """Both sides of the tiles (i, j), i <= j, of ``u`` hashed into ``nb`` blocks by ``band_id``; tiles (i, i) have no right side.

    A vector is copied to ``nb`` tiles, and every pair of blocks meets once.
    """
    x = u.withColumn("b", F.pmod(F.xxhash64("band_id"), F.lit(nb)).cast("int"))
    left = x.select(F.col("b").alias("lo"), F.explode(F.sequence(F.col("b"), F.lit(nb - 1))).alias("hi"), *u.columns)
    lower = F.when(F.col("b") > 0, F.sequence(F.lit(0), F.col("b") - 1)).otherwise(F.array().cast("array<int>"))
    right = x.select(F.explode(lower).alias("lo"), F.col("b").alias("hi"), *[F.col(c).alias(c) for c in u.columns])
    return left.groupBy("lo", "hi"), right.groupBy("lo", "hi")


def knn_self_tiled(u: DataFrame, k: int = 10, block_rows: int | None = None) -> DataFrame:
    """Exact top-k of every row of ``u`` against all other rows, with symmetric tiles.

    Each tile of two blocks ranks both ways (i against j and j against i) from one matrix product.
    """
    n = u.count()
    left, right = _self_tiles(materialize(with_floor(u, k, n), "search-floors"), _tile_rows(u, n, block_rows))
    return rank_neighbours(left.cogroup(right).applyInArrow(_symmetric_tile(k), _TILE_SCHEMA), k)


def knn_all(vectors: DataFrame, k: int = 10, block_rows: int | None = None) -> DataFrame:
    """Top-k neighbours of every band by cosine; a band never lists itself."""
    return knn_self_tiled(materialize(unit_vectors(vectors), "unit-vectors"), k, block_rows)


def _knn_few(queries: list, corpus: DataFrame, k: int) -> DataFrame:
    """Top-k of a few queries: every task compares them with its own share of the corpus and returns ``k`` candidates each."""
    qids, qm = np.array([r["band_id"] for r in queries], np.int64), np.array([r["v"] for r in queries], np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            (cids, cm, _), merged = _sorted_block(batch), Nearest(qids, k)
            if found is not None:  # what is below the best so far can't count, but an equal cosine with a lower id can
                merged.least = np.nextafter(found.least, -np.inf)
            for rows in _slices(len(qids)):
                for others in _slices(len(cids)):
                    _compare(qm, cm, rows, others, merged, cids)
            found = merged if found is None else found.joined(merged)
        if found is not None:
            yield from found.table().to_batches()

    return rank_neighbours(corpus.mapInArrow(run, _TILE_SCHEMA), k)


def knn_queries(query_ids: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int | None = None) -> DataFrame:
    """Top-k neighbours of the distinct query ids that have vectors, against all bands.

    Up to ``FEW_QUERIES`` queries are sent to all tasks, and the corpus stays where it is. More of them are searched in tiles.
    """
    u = unit_vectors(vectors)
    q = materialize(u.join(query_ids.select("band_id").distinct(), "band_id", "left_semi"), "queries")
    few = q.limit(FEW_QUERIES + 1).collect()
    if not few:
        return q.sparkSession.createDataFrame([], KNN_SCHEMA)
    if len(few) <= FEW_QUERIES:
        return _knn_few(few, u, k)
    corpus = materialize(with_floor(u, k, u.count()), "search-floors")
    return knn_tiled(corpus.join(q.select("band_id"), "band_id", "left_semi"), corpus.drop("floor"), k, block_rows)


def changed_lists(served: DataFrame, known: DataFrame, new: DataFrame, k: int = 10) -> DataFrame:
    """The neighbour lists that the vectors ``new`` add to, or change in, the lists ``served`` for the vectors ``known``.

    A known band's list changes only if a new band is among its ``k`` nearest, which the old list and
    the nearest new bands decide. So known vectors are compared with new ones alone, not with each other again,
    and only new ones about as near as the last of a full list are looked at.
    """
    last = served.filter(F.col("rank") == k).select(F.col("source_band_id").alias("band_id"), (F.col("cosine_similarity") - 10.0 * 10.0 ** -RANK_DECIMALS).alias("floor"))
    queries = unit_vectors(known).join(last, "band_id", "left").select("band_id", "v", F.coalesce("floor", F.lit(-math.inf)).alias("floor"))
    candidates = knn_tiled(queries, unit_vectors(new), k).withColumn("new", F.lit(True)).union(served.select(*_columns(KNN_SCHEMA), F.lit(False)))
    candidates = candidates.withColumn("rank_score", F.bround("cosine_similarity", RANK_DECIMALS))
    old = rank_neighbours(candidates, k, "new")
    touched = old.filter("new").select("source_band_id").distinct()
    own = knn_queries(new, known.select("band_id", "features").union(new.select("band_id", "features")), k)
    return old.drop("new").join(touched, "source_band_id", "left_semi").select(*_columns(KNN_SCHEMA)).union(own)


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _tile_cosines(a: pa.Table, b: pa.Table) -> pa.Table:
    """The cosines of every row of ``a`` with every other band of ``b``."""
    if not len(a) or not len(b):
        return pa.table({"band_id_a": pa.array([], pa.int64()), "band_id_b": pa.array([], pa.int64()), "cosine": pa.array([], pa.float64())})
    left, right = a.column("band_id_a").to_numpy(), b.column("band_id_b").to_numpy()
    va, vb = _matrix(a.column("v")), _matrix(b.column("v"))
    cosines = va @ vb.T
    i, j = np.nonzero(left[:, None] != right[None, :])
    return pa.table({"band_id_a": left[i], "band_id_b": right[j], "cosine": cosines[i, j]})


def pairwise_cosine(vectors: DataFrame, block_rows: int = 1024) -> DataFrame:
    """Cosine of every ordered pair of different bands (0 with a zero vector).

    Quadratic by definition. Both sides are hashed into blocks and replicated
    across the other side's block ids, so every group is one bounded tile of about
    ``block_rows`` x ``block_rows`` pairs, computed as one matrix product.
    """
    u = unit_vectors(vectors)
    n = _block_count(u.count(), block_rows)
    blk = F.pmod(F.xxhash64("band_id"), F.lit(n)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    a = u.select(blk.alias("ba"), every.alias("bb"), F.col("band_id").alias("band_id_a"), F.col("v").alias("v")).groupBy("ba", "bb")
    b = u.select(every.alias("ba"), blk.alias("bb"), F.col("band_id").alias("band_id_b"), F.col("v").alias("v")).groupBy("ba", "bb")
    return a.cogroup(b).applyInArrow(_tile_cosines, "band_id_a bigint, band_id_b bigint, cosine double")


def similarity_stats(cosines: DataFrame, floor: float = -1.0, tol: float = 1e-12) -> DataFrame:
    """``(n, min, max, mean)`` of cosines strictly above ``floor`` (within ``tol``)."""
    kept = cosines.filter(F.col("cosine") > F.lit(floor + tol))
    return kept.agg(F.count(F.lit(1)).alias("n"), F.min("cosine").alias("min"),
                    F.max("cosine").alias("max"), F.avg("cosine").alias("mean"))


def _highest(near: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> float:
    """The highest cosine of ``mine`` and ``theirs`` in full, found with the help of their cosines ``near`` in single precision."""
    i, j = np.nonzero(near >= near.max() - 2 * _slack(mine.shape[1]))
    if len(i) > near.size // 32:  # many equal vectors
        return float((mine @ theirs.T).max())
    return float(np.einsum("ij,ij->i", mine[i], theirs[j]).max())


def _tile_stats(lo: float):
    """Count, sum, lowest and highest of the cosines above ``lo`` of different bands in two blocks, both ways; equal blocks meet themselves."""
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        same = key[0] == key[1]
        a_ids, a, _ = _sorted_block(left)
        b_ids, b, _ = (a_ids, a, None) if same else _sorted_block(right)
        n, total, low, high = 0, 0.0, math.inf, -math.inf
        slack = _slack(a.shape[1])
        for rows in _slices(len(a)):
            for others in _slices(len(b)):
                mine, theirs = a[rows], b[others]
                near = mine.astype(np.float32) @ theirs.astype(np.float32).T
                if near.min() > lo + slack and not (same and np.isin(a_ids[rows], b_ids[others]).any()):
                    # All cosines count, so their sum is the product of the vectors' sums.
                    n, total = n + near.size, total + float(mine.sum(axis=0) @ theirs.sum(axis=0))
                    if near.max() > high - slack:
                        high = max(high, _highest(near, mine, theirs))
                    if near.min() < low + slack:
                        low = min(low, -_highest(-near, -mine, theirs))
                    continue
                cosines = mine @ theirs.T
                cosines = cosines[(a_ids[rows, None] != b_ids[others]) & (cosines > lo)]
                if cosines.size:
                    n, total, low, high = n + cosines.size, total + float(cosines.sum()), min(low, float(cosines.min())), max(high, float(cosines.max()))
        times = 1 if same else 2
        return pa.table({"n": [times * n], "s": [times * total], "mn": [low if n else None], "mx": [high if n else None]},
                        pa.schema([("n", pa.int64()), ("s", pa.float64()), ("mn", pa.float64()), ("mx", pa.float64())]))
    return run


def similarity_stats_tiled(vectors: DataFrame, floor: float = -1.0, tol: float = 1e-12, block_rows: int | None = None) -> DataFrame:
    """``similarity_stats`` of all off-diagonal cosines, from symmetric tiles:
    each pair of blocks is reduced to count, sum, lowest and highest before the shuffle,
    and counted once for each direction of the ordered pairs."""
    u = materialize(unit_vectors(vectors), "unit-vectors")
    left, right = _self_tiles(u, _tile_rows(u, u.count(), block_rows))
    parts = left.cogroup(right).applyInArrow(_tile_stats(floor + tol), "n bigint, s double, mn double, mx double")
    total = F.sum("n")
    return parts.agg(total.alias("n"), F.min("mn").alias("min"), F.max("mx").alias("max"), F.when(total > 0, F.sum("s") / total).alias("mean"))


# ---------------------------------------------------------------- inverted lists

def _assign_batches_fn(centroids: np.ndarray):
    """``mapInPandas`` body: each unit vector's most similar list (ties to the lower one)."""
    def run(batches):
        for pdf in batches:
            if not pdf.empty:
                best = np.argmax(np.vstack(pdf["v"].to_numpy()).astype(np.float64) @ centroids.T, axis=1)
                yield pd.DataFrame({"band_id": pdf["band_id"].to_numpy(dtype=np.int64), "list": best.astype(np.int32)})
    return run


def _lloyd_pass(previous: np.ndarray | None, current: np.ndarray, far: int):
    """``mapInPandas`` body of one k-means round over unit vectors.

    Per partition: the vector sum and count of each list under ``current``,
    how many vectors changed list since ``previous``, and the ``far`` vectors
    least similar to their list (candidates to re-seed empty lists).
    """
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.vstack(pdf["v"].to_numpy()).astype(np.float64)
            sims = m @ current.T
            best = np.argmax(sims, axis=1)
            cos = sims[np.arange(len(best)), best]
            changed = 0 if previous is None else int((np.argmax(m @ previous.T, axis=1) != best).sum())
            rows = [("changed", -1, changed, [], 0.0, 0)]
            for l in np.unique(best):
                sel = best == l
                rows.append(("sum", int(l), int(sel.sum()), m[sel].sum(axis=0).tolist(), 0.0, 0))
            ids = pdf["band_id"].to_numpy(dtype=np.int64)
            for i in np.lexsort((ids, cos))[:far]:
                rows.append(("far", int(best[i]), 0, m[i].tolist(), float(cos[i]), int(ids[i])))
            yield pd.DataFrame(rows, columns=["kind", "list", "n", "v", "cos", "band_id"])
    return run


_PASS_SCHEMA = "kind string, list int, n bigint, v array<double>, cos double, band_id bigint"


def _round_summary(parts: DataFrame, far: int):
    """(changed, {list: (count, sum vector)}, re-seeding candidates) of one round.

    Sums are reduced per (list, dimension) by an aggregate, and the change
    count, list sizes, sums and the ``far`` candidates come back in one
    collect, so the driver receives one centroid table, not one row per
    partition."""
    empty_v = F.lit(None).cast("array<double>")
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    changed = parts.filter(F.col("kind") == "changed").agg(F.sum("n").cast("double").alias("x")).select(
        F.lit("changed").alias("kind"), F.lit(-1).alias("list"), F.lit(-1).alias("d"), "x", empty_v.alias("v"),
        null_d.alias("cos"), null_l.alias("band_id"))
    sums = parts.filter(F.col("kind") == "sum")
    counts = sums.groupBy("list").agg(F.sum("n").cast("double").alias("x")).select(
        F.lit("count").alias("kind"), "list", F.lit(-1).alias("d"), "x", empty_v.alias("v"),
        null_d.alias("cos"), null_l.alias("band_id"))
    cells = (sums.select("list", F.posexplode("v").alias("d", "x")).groupBy("list", "d").agg(F.sum("x").alias("x"))
             .select(F.lit("cell").alias("kind"), "list", F.col("d").cast("int").alias("d"), "x", empty_v.alias("v"),
                     null_d.alias("cos"), null_l.alias("band_id")))
    cands = (parts.filter(F.col("kind") == "far").orderBy("cos", "band_id").limit(far)
             .select(F.lit("far").alias("kind"), "list", F.lit(-1).alias("d"), null_d.alias("x"), "v", "cos",
                     "band_id"))
    rows = changed.unionByName(counts).unionByName(cells).unionByName(cands).collect()
    n_changed = int(sum(r["x"] or 0 for r in rows if r["kind"] == "changed"))
    sizes = {r["list"]: int(r["x"]) for r in rows if r["kind"] == "count"}
    vecs: dict[int, dict[int, float]] = {}
    for r in rows:
        if r["kind"] == "cell":
            vecs.setdefault(r["list"], {})[r["d"]] = r["x"]
    totals = {l: (sizes[l], np.array([vecs[l][d] for d in range(len(vecs[l]))])) for l in sizes}
    candidates = sorted((r for r in rows if r["kind"] == "far"), key=lambda r: (r["cos"], r["band_id"]))
    return n_changed, totals, candidates


def _centres(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The unit mean of each list, or what it was ``before`` if its vectors cancel out."""
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(length > 0, sums / np.where(length > 0, length, 1), before)


def _leads(x: np.ndarray, cents: np.ndarray, room: np.ndarray) -> np.ndarray:
    """By how much each vector's list leads the next one, as a multiple of the ``room`` of the two lists.

    A cosine changes no more than the centroid moves. So a vector stays in its list
    while every centroid moves less than that multiple of its own room.
    """
    sims = x @ cents.T
    own = np.argmax(sims, axis=1)
    leads = (sims[np.arange(len(x)), own][:, None] - sims) / (room[own][:, None] + room)
    leads[np.arange(len(x)), own] = np.inf
    return leads.min(axis=1)


def _settle_border(vectors: DataFrame, cents: np.ndarray, sums: np.ndarray, most: int) -> np.ndarray:
    """Centroids after as many k-means rounds as only vectors on the border between lists can take part in.

    ``sums`` are the lists' vector sums under ``cents``. Late rounds move few
    centroids, and so little that most vectors can't change their list. Such rounds need
    only the others, ``most`` of them at most, which one task goes through again and
    again, and give what rounds over all vectors would.
    """
    first = _centres(sums, cents)
    moved = np.linalg.norm(first - cents, axis=1)
    room = moved + moved.max() / 64
    steps = 2.0 ** np.arange(1, 13)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leads = np.sort(_leads(_matrix(batch.column("v")), cents, room))
                yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(np.searchsorted(leads, steps))], ["step", "n"])

    def border(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_leads(_matrix(batch.column("v")), cents, room) < reach))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_matrix(b.column("v")) for b in batches if b.num_rows]
        if not parts:
            return
        x = np.concatenate(parts)

        def members(own: np.ndarray) -> np.ndarray:
            order = np.argsort(own, kind="stable")
            lists, starts = np.unique(own[order], return_index=True)
            total = np.zeros_like(cents)
            total[lists] = np.add.reduceat(x[order], starts, axis=0)
            return total

        own, now = np.argmax(x @ cents.T, axis=1), first
        others = sums - members(own)
        while (np.linalg.norm(now - cents, axis=1) < reach * room).all():
            new = np.argmax(x @ now.T, axis=1)
            if (new == own).all():
                break
            own, now = new, _centres(others + members(new), now)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(now))), pa.array(now.tolist(), pa.list_(pa.float64()))], ["list", "v"])

    v = vectors.select("v")
    sizes = v.mapInArrow(count, "step double, n bigint").groupBy("step").agg(F.sum("n").alias("n")).collect()
    reach = max((r["step"] for r in sizes if r["n"] <= most), default=0.0)
    if not reach:
        return first
    found = v.mapInArrow(border, "v array<double>").repartition(1).mapInArrow(settle, "list bigint, v array<double>").collect()
    return np.array([r["v"] for r in sorted(found, key=lambda r: r["list"])]) if found else first


def _seed_centroids(nonzero: DataFrame, k: int, seed: int) -> np.ndarray:
    """Starting centroids from MLlib's cosine k-means (k-means|| seeding and
    cheap RDD iterations), topped up with the vectors of smallest seeded hash
    when it returns fewer than ``k`` centres. Of a large table it sees about
    ``SEEDING`` vectors, chosen by hash, which is enough to start from."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    part = F.pmod(F.xxhash64("band_id"), F.lit(max(1, nonzero.count() // SEEDING))) == 0
    feats = nonzero.filter(part).select(array_to_vector("v").alias("features"))
    cents: list[np.ndarray] = []
    if k > 1:
        model = KMeans(k=k, distanceMeasure="cosine", seed=seed, maxIter=50).fit(feats)
        cents = [np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]
        cents = [c / np.linalg.norm(c) for c in cents if np.linalg.norm(c) > 0]
    if len(cents) < k:
        h = F.md5(F.concat(F.lit(f"{seed}:ivf:"), F.col("band_id").cast("string")))
        extra = nonzero.orderBy(h, "band_id").limit(k - len(cents)).collect()
        cents += [np.asarray(r["v"], dtype=np.float64) for r in extra]
    return np.vstack(cents[:k])


def fit_ivf(vectors: DataFrame, lists: int = 100, max_iter: int = 300, seed: int = 42):
    """Spherical k-means to a fixed point: ``(assignment, centroids)``.

    ``assignment`` is ``(band_id, list)``, all-zero vectors in list -1.
    Centroids start from MLlib's cosine k-means. Each exact round
    assigns every vector to its most similar centroid (ties to the lower list)
    in one pass, and aggregates list sums, the number of vectors that changed
    list and re-seeding candidates; each centroid moves to the unit mean of
    its members and an empty list is re-seeded with the vector least similar
    to its own centroid. Rounds stop when no vector changes list, so the
    assignment and centroids are a fixed point. The more vectors, the more rounds
    that takes; late ones go over the vectors between lists alone. Only centroids,
    counts and a few candidates reach the driver.
    """
    u = unit_vectors(vectors)
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    nonzero = materialize(u.filter(norm > 0), "ivf-vectors")
    zero = u.filter(~(norm > 0)).select("band_id", F.lit(-1).cast("int").alias("list"))
    n = nonzero.count()
    if n == 0:
        return zero, np.zeros((0, 0))
    k = min(lists, n)
    cents = _seed_centroids(nonzero, k, seed)
    previous = None
    for _round in range(max_iter):
        parts = nonzero.mapInPandas(_lloyd_pass(previous, cents, k), _PASS_SCHEMA).persist()
        changed, sums, far = _round_summary(parts, k)
        parts.unpersist()
        totals = np.zeros_like(cents)
        for l, (_, s) in sums.items():
            totals[l] = s
        new = _centres(totals, cents)
        empty = [l for l in range(k) if sums.get(l, (0, None))[0] == 0]
        # With fewer distinct vectors than lists, nothing is left to seed an empty list with.
        exhausted = all(r["cos"] > 1 - 1e-12 for r in far[:len(empty)])
        if previous is not None and changed == 0 and exhausted:
            cents = new
            break
        if previous is not None and 0 < changed < n // 50 and not empty:
            new = _settle_border(nonzero, cents, totals, min(BORDER, n // 4))
        for l, r in zip(empty, far):
            new[l] = np.asarray(r["v"], dtype=np.float64)
        previous, cents = cents, new
    else:
        raise RuntimeError(f"no fixed point of the inverted lists after {max_iter} rounds")
    final = nonzero.mapInPandas(_assign_batches_fn(cents), "band_id bigint, list int")
    return final.select("band_id", "list").union(zero), cents


def _cells(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` unit vectors, or fewer, that spread over the unit vectors ``x``: a small spherical k-means."""
    points = np.unique(x, axis=0)
    if len(points) <= count:
        return points
    points = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(x @ points.T, axis=1)
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        points = np.where(length > 0, sums / np.where(length > 0, length, 1), points)
    return points


def list_cells(u: DataFrame, assignment: DataFrame, cells: int = 8, sample: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """``(lists, points)``: for each list up to ``cells`` points that spread over its members, sorted by list.

    They are fitted where the list's vectors lie, on its ``sample`` members with the least hashes.
    """
    def fit(key: tuple, members: pa.Table) -> pa.Table:
        points = _cells(_matrix(members.column("v")), cells)
        return pa.table({"list": pa.array([key[0].as_py()] * len(points), pa.int32()), "point": pa.array(points.tolist(), pa.list_(pa.float64()))})

    w = Window.partitionBy("list").orderBy(F.xxhash64("band_id"), "band_id")
    members = u.join(assignment.filter("list >= 0"), "band_id").withColumn("n", F.row_number().over(w)).filter(F.col("n") <= sample)
    found = members.select("list", "v").groupBy("list").applyInArrow(fit, "list int, point array<double>").toArrow().sort_by("list")
    return found.column("list").to_numpy(), _matrix(found.column("point"))


def list_order(vectors: DataFrame, assignment: DataFrame, probes: int, cells: int = 8) -> DataFrame:
    """``(band_id, list, place)``: the ``probes`` lists each band searches, best first, from place 1.

    Lists have two levels: a list is as near as the nearest of its ``cells``. They show
    how far a list reaches, which its centroid alone does not, so the lists that hold a
    band's neighbours come first. However large the table, a band is compared with
    ``cells`` points per list to choose its lists, and only they pass through the driver.
    """
    u = unit_vectors(vectors)
    lists, points = list_cells(u, assignment, cells)
    if not len(lists):
        return u.select("band_id", F.lit(0).alias("list"), F.lit(1).alias("place")).limit(0)
    names, starts = np.unique(lists, return_index=True)
    take = min(probes, len(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                near = np.maximum.reduceat(_matrix(part.column("v")) @ points.T, starts, axis=1)
                order = np.argsort(-near, axis=1, kind="stable")[:, :take]
                columns = [np.repeat(part.column("band_id").to_numpy(), take), names[order].ravel(), np.tile(np.arange(1, take + 1, dtype=np.int32), len(order))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["band_id", "list", "place"])

    return u.mapInArrow(run, "band_id bigint, list int, place int")


def knn_ivf(vectors: DataFrame, assignment: DataFrame, k: int = 10, probes: int = 1, block_rows: int = 8192) -> DataFrame:
    """Approximate top-k: each query searches only its ``probes`` nearest lists
    (all-zero vectors, list -1, are searched only when every list is probed).

    Both the members of a list and the queries that probe it are split into blocks
    of ``block_rows`` by that list's own counts, so a popular list is many tiles of
    bounded size. Returned cosines are exact for their pairs.
    """
    u = unit_vectors(vectors)
    n_lists = assignment.filter("list >= 0").select("list").distinct().count()
    q = list_order(vectors, assignment, probes).select("band_id", "list")
    if probes >= n_lists:
        q = q.union(u.select("band_id", F.lit(-1).cast("int").alias("list")))
    q = materialize(q, "ivf-probes")
    blocks = F.ceil(F.count("*") / F.lit(block_rows)).cast("int")
    # One row per list, of which there are as many as the caller asked for.
    plan = F.broadcast(q.groupBy("list").agg(blocks.alias("nq")).join(assignment.groupBy("list").agg(blocks.alias("nc")), "list"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("band_id"), F.col(own)).cast("int").alias(own + "_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other + "_block")
        return rows.join(u, "band_id").join(plan, "list").select("list", block, every, F.col("band_id").alias("band_id"), F.col("v").alias("v"))

    key = ["list", "nq_block", "nc_block"]
    tiles = dealt(q, "nq", "nc").groupBy(*key).cogroup(dealt(assignment, "nc", "nq").groupBy(*key)).applyInArrow(_tile_top_k(k), _TILE_SCHEMA)
    return rank_neighbours(tiles, k)


def ivf_recall(vectors: DataFrame, assignment: DataFrame, exact: DataFrame, probes: tuple[int, ...] = (1, 2, 5, 10, 20, 50)) -> DataFrame:
    """``(probes, recall, compared_share)`` of ``knn_ivf`` against the neighbours in ``exact``.

    A neighbour is found as soon as its list is probed, so one ordering of the lists
    per band answers every probe count, up to the number of lists. All-zero vectors
    count as always probed. Fewer than two bands give no rows.
    """
    n_lists, n = assignment.filter("list >= 0").select("list").distinct().count(), assignment.count()
    counts = sorted({p for p in probes if p < n_lists} | {n_lists})
    if n < 2 or not n_lists:
        return assignment.sparkSession.createDataFrame([], "probes int, recall double, compared_share double")
    order = materialize(list_order(vectors, assignment, n_lists), "ivf-order")
    always = assignment.select("band_id", F.lit(-1).alias("list"), F.lit(0).alias("place"))
    order = order.union(always)
    per = F.explode(F.array(*map(F.lit, counts))).alias("probes")
    found = (exact.select(F.col("source_band_id").alias("band_id"), F.col("predicted_band_id").alias("other"))
             .join(assignment.select(F.col("band_id").alias("other"), "list"), "other").join(order, ["band_id", "list"]).select("band_id", "place", per)
             .groupBy("probes", "band_id").agg(F.avg((F.col("place") <= F.col("probes")).cast("double")).alias("recall")))
    sizes = assignment.groupBy("list").agg(F.count("*").alias("size"))
    own = assignment.select("band_id", F.col("list").alias("own"))
    shares = (order.join(F.broadcast(sizes), "list").join(own, "band_id").select("place", (F.col("size") - (F.col("list") == F.col("own")).cast("int")).alias("others"), per)
              .filter("place <= probes").groupBy("probes").agg((F.sum("others") / F.lit(n * (n - 1))).alias("compared_share")))
    return found.groupBy("probes").agg((F.sum("recall") / F.lit(n)).alias("recall")).join(shares, "probes").select("probes", "recall", "compared_share")
