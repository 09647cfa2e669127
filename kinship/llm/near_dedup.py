"""Near-duplicate documents by Order MinHash, verified by banded alignment.

1. Every text gets its Order MinHash sketches (see ``order_minhash``). Exact
   copies share one representative from here on.
2. Texts that share a sketch are candidates. Candidates are linked through the
   smallest id that holds the sketch, never as all pairs, and form clusters.
3. Clusters are dealt into tiles of a few hundred texts. A tile counts the
   k-mers that its texts share and aligns those that can be similar enough.
   A large cluster is first split into tiles that all hold its first text,
   which joins ordinary groups of copies at a cost in proportion to their size.
   Only if such a cluster still falls apart are the holders of each sketch
   compared with each other, so that no link between two of its texts is missed
   and texts that chance has chained together cost no more than their number.
4. The verified links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.components import connected_components
from kinship.llm.order_minhash import aligned_similarity, sketches, text_kmers
from kinship.llm.wordhash import mix, slice_hashes, text_chunks, word_hashes
from kinship.operators.sieve import likely, without
from kinship.sources.scratch import materialize

TILE = 256  # texts in a tile
_COLUMNS = 1 << 14  # k-mers counted at once in a tile


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_chunks(batch, "_text"):
            words, offsets = word_hashes(part.column("_text"))
            whole = slice_hashes(words, offsets[:-1], offsets[1:]), slice_hashes(mix(words), offsets[:-1], offsets[1:])
            rows = [sketches(x) for x in text_kmers(words, offsets)]
            bounds = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), *(pa.array(x.view(np.int64)) for x in whole), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rows).view(np.int64)))],
                ["_id", "h1", "h2", "n", "keys"])


def shared_kmers(texts: list[np.ndarray]) -> np.ndarray:
    """How many k-mers each two texts have in common."""
    counts = np.zeros((len(texts), len(texts)), np.float32)
    values, column, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    renumber = np.cumsum(times > 1) - 1  # a k-mer of one text only is never shared
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    row, column = row[times[column] > 1], renumber[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(texts), min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        counts += held @ held.T
    return counts


def _links(table: pa.Table, least: float) -> pa.Table:
    """Verified links of one tile, as many as it takes to connect its similar texts."""
    ids = table.column("_id").to_numpy()
    texts = []
    for part in text_chunks(table, "_text"):
        texts += text_kmers(*word_hashes(part.column("_text")))
    size = np.array([len(x) for x in texts], np.float32)
    shared = shared_kmers(texts)
    similar = np.triu(shared >= least * (size[:, None] + size[None, :] - shared) - 1e-3, 1) & (shared > 0)
    root, out = np.arange(len(ids)), []
    for a, b in np.argwhere(similar):
        if root[a] != root[b] and aligned_similarity(texts[a], texts[b], least):
            root[root == root[b]] = root[a]
            out.append((ids[a], ids[b]))
    return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([x for _, x in out], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``(id, group_id, kept)`` for every document: the smallest id of its group, and whether it is that document.

    Two texts are linked when they are equal word for word, or when their best
    alignment covers at least ``similarity`` of their five-word runs. Groups are
    what links connect. Documents with a null or wordless text stay alone, texts
    of fewer than five words only match exact copies, repeated rows give repeated
    results, rows with a null id are left out, and an empty table gives no rows.
    Only the id and text columns are read, so other columns may have any name.
    """
    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).filter("_id is not null")
    sketched = materialize(data.mapInArrow(_sketch, "_id long, h1 long, h2 long, n long, keys array<long>"), "sketches")

    # Exact copies share their smallest id; wordless texts are no copies of each other.
    copy = [F.col("h1"), F.col("h2"), F.when(F.col("n") == 0, F.col("_id"))]
    firsts = sketched.groupBy(*[c.alias(f"c{i}") for i, c in enumerate(copy)]).agg(F.min("_id").alias("first"), F.first("keys").alias("keys"))
    firsts = materialize(firsts, "texts")
    same = [F.col(f"c{i}").eqNullSafe(c) if i == 2 else F.col(f"c{i}") == c for i, c in enumerate(copy)]

    held = firsts.select(F.col("first").alias("_id"), F.explode("keys").alias("key"))
    leader = held.groupBy("key").agg(F.min("_id").alias("leader"), F.max("_id").alias("last")).filter("leader < last")
    stars = held.join(leader, "key").filter("_id <> leader").select(F.col("leader").alias("a"), F.col("_id").alias("b"))
    clusters = materialize(connected_components(stars).select(F.col("id").alias("_id"), F.col("component").alias("cluster")), "clusters")

    size = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    texts = likely(data, clusters, "_id").join(clusters.join(size, "cluster"), "_id").dropDuplicates(["_id"])
    texts = materialize(texts.select("*", F.ceil(F.col("size") / TILE).cast("int").alias("parts")), "candidates")
    bins = int(texts.count() // TILE) + 1
    part = F.pmod(F.xxhash64("_id"), F.col("parts")).cast("int")
    # Small clusters share a tile; every tile of a large one holds the cluster's first text.
    alone = texts.filter("parts = 1").select(F.lit(-1).cast("long").alias("t0"), F.pmod(F.xxhash64("cluster"), F.lit(bins)).cast("int").alias("t1"), F.lit(0).alias("t2"), "_id", "_text")
    everywhere = F.when(F.col("_id") == F.col("cluster"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    split = texts.filter("parts > 1").select(F.col("cluster").alias("t0"), F.explode(everywhere).alias("t1"), F.lit(0).alias("t2"), "_id", "_text")
    links = materialize(_verify(alone.union(split), similarity), "links")

    large = texts.filter("parts > 1")
    if not large.isEmpty():
        joined = large.select("_id", "cluster").join(connected_components(links).withColumnRenamed("id", "_id"), "_id", "left")
        members = materialize(joined.select("_id", "cluster", F.coalesce("component", "_id").alias("now")), "members")
        sketched_members = likely(firsts.select(F.col("first").alias("_id"), "keys"), members, "_id").select("_id", F.explode("keys").alias("key"))
        tiles = _tiles_apart(sketched_members, members)
        links = links.union(materialize(_verify(tiles.join(large.select("_id", "_text"), "_id"), similarity), "links"))

    groups = connected_components(links)
    named = firsts.join(groups, F.col("first") == F.col("id"), "left").select("c0", "c1", "c2", F.coalesce("component", "first").alias("group_id"))
    return (sketched.select("_id", "h1", "h2", "n").join(named, same[0] & same[1] & same[2])
            .select(F.col("_id").alias(id_col), "group_id", (F.col("_id") == F.col("group_id")).alias("kept")))


def _tiles_apart(held: DataFrame, members: DataFrame) -> DataFrame:
    """``(t0, t1, t2, _id)``: tiles where texts of a cluster meet that may be similar but aren't linked so far.

    ``held(_id, key)`` are the texts' sketches and ``members(_id, cluster, now)`` the
    clusters with the linked group that each text is in by now. Similar texts share
    a sketch, so the holders of each sketch are compared if they are of several
    groups, once for all sketches with the same holders. Where that would copy more
    texts than comparing everything in the cluster, this is done instead.
    """
    ends = F.count("*").alias("n"), F.min("now").alias("low"), F.max("now").alias("high")
    parts = F.ceil(F.col("n") / TILE).cast("int")
    copies = F.sum(F.col("n") * F.greatest(F.lit(1), parts - 1))
    apart = materialize(members.groupBy("cluster").agg(*ends).filter("low < high").select("cluster", "n"), "apart")
    open_members = members.join(apart.select("cluster"), "cluster")
    sketched = materialize(held.join(open_members, "_id").select("_id", "cluster", "key", "now"), "sketched")
    shared = sketched.groupBy("cluster", "key").agg(*ends, F.bit_xor(F.xxhash64("_id")).alias("holders")).filter("low < high")
    shared = materialize(shared.groupBy("cluster", "n", "holders").agg(F.min("key").alias("key")), "shared")
    cost = shared.groupBy("cluster").agg(copies.alias("by_key")).join(apart.groupBy("cluster").agg(copies.alias("in_full")), "cluster")
    full = cost.filter("by_key > in_full").select("cluster")

    by_key = sketched.join(shared.join(full, "cluster", "left_anti").select("cluster", "key", "n"), ["cluster", "key"]).select(F.col("key").alias("t0"), "_id", "n")
    in_full = members.join(apart.join(full, "cluster"), "cluster").select(F.col("cluster").alias("t0"), "_id", "n")
    met = materialize(by_key.union(in_full).withColumn("parts", parts), "met")
    bins = int(met.filter("parts = 1").count() // TILE) + 1
    part = F.pmod(F.xxhash64("_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, part).alias("i"), F.greatest(x, part).alias("j")))
    small = met.filter("parts = 1").select(F.lit(-1).cast("long").alias("t0"), F.pmod(F.xxhash64("t0"), F.lit(bins)).cast("int").alias("t1"), F.lit(0).alias("t2"), "_id")
    crossed = met.filter("parts > 1").select("t0", "_id", F.explode(F.filter(pairs, lambda p: p["i"] < p["j"])).alias("p"))
    return small.distinct().union(crossed.select("t0", "p.i", "p.j", "_id"))


def _verify(tiles: DataFrame, similarity: float) -> DataFrame:
    return tiles.groupBy("t0", "t1", "t2").applyInArrow(lambda table: _links(table, similarity), "a long, b long")


def group_documents(spark, base: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each near-duplicate group, once even if its row is repeated."""
    rows = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    copies = materialize(rows.filter("not kept or rows > 1"), "copies")
    repeated = copies.filter("kept").select("doc_id")
    once = likely(docs, repeated, "doc_id").join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return without(docs, copies, "doc_id").union(once)
