"""The prefix trie of conversations: what a cache of shared beginnings would save.

Conversations that begin with the same turns share the nodes of a trie. It is built
by whole-sequence collapse. Equal conversations become one sequence with a weight
and a list of those that end there, so a conversation repeated a million times is
spelled out once. A sequence that is a proper prefix of another is no leaf; an
anti-join finds the others. Weighted sums over the prefixes of all sequences then
give every node's figures.

A prefix is known by the sum of the hashes of its turns and their places. Running
sums are taken within cells of a thousand turns and then over the cells, so a
conversation of any length is never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.llm.lines import word_count
from kinship.llm.lookup import look_up
from kinship.sources.scratch import materialize

CELL_BITS = 10  # places of a cell differ in these low bits only
LANES = 4  # 32-bit hashes that are summed for a prefix


def running_sums(rows: DataFrame, group: str, place: str, values: dict[str, Column], ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a running sum for each of ``values``, within ``group`` in the order of ``place``, nulls first, then of ``ties``."""
    cell = F.coalesce(F.shiftright(F.col(place).cast("long"), CELL_BITS), F.lit(-1 << 62))
    rows = rows.select("*", cell.alias("_cell"), *[v.alias(f"_own_{n}") for n, v in values.items()])
    cells = rows.groupBy(group, "_cell").agg(*[F.sum(f"_own_{n}").alias(n) for n in values])
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(group, "_cell", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in values])
    inside = Window.partitionBy(group, "_cell").orderBy(F.col(place).asc_nulls_first(), *ties).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", *[F.sum(f"_own_{n}").over(inside).alias(f"_upto_{n}") for n in values]).join(cells, [group, "_cell"])
    kept = [c for c in rows.columns if c != "_cell" and not c.startswith("_own_")]
    return summed.select(*kept, *[(F.col(f"_upto_{n}") + F.col(f"_before_{n}")).alias(n) for n in values])


def number_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, at, role, text)``: the turns of each conversation counted from 1, in the order of ``turn``.

    A null ``turn`` comes first, and equal ones are ordered by role and text. A null role or
    text becomes empty, rows with a null ``conv_id`` are left out, and repeated rows are turns of their own.
    """
    turns = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return running_sums(turns, "conv_id", "turn", {"at": F.lit(1).cast("long")}, ["role", "text"]).select("conv_id", "at", "role", "text")


def _node(at: Column, lanes: Sequence[Column]) -> Column:
    """A prefix's 128-bit name, from its length and the sums of its turns' hashes."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), at, *lanes)), 16, "0") for seed in range(2)])


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, node, parent, words, before)`` per turn: the prefix it ends, that without it, its words, and those before it."""
    hashes = [F.xxhash64(F.lit(seed), "at", "role", "text") for seed in range(LANES // 2)]
    lanes = {f"h{2 * i + half}": F.shiftrightunsigned(h, 32) if half else h.bitwiseAND(F.lit(0xFFFFFFFF)) for i, h in enumerate(hashes) for half in range(2)}
    turns = turns.select("conv_id", "at", word_count(F.col("text")).alias("words"), *[v.alias(f"own_{n}") for n, v in lanes.items()])
    sums = running_sums(turns, "conv_id", "at", {n: F.col(f"own_{n}") for n in lanes} | {"upto": F.col("words")})
    return sums.select("conv_id", "at", _node(F.col("at"), [F.col(n) for n in lanes]).alias("node"),
                       _node(F.col("at") - 1, [F.col(n) - F.col(f"own_{n}") for n in lanes]).alias("parent"), "words", (F.col("upto") - F.col("words")).alias("before"))


def _digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` for ``ends(node, conv_id)``: the hash of a node's ids, ascending and joined by commas.

    The list is read in slices and never held as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != last:
                    if last is not None:
                        done.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _digest_rows(done)
        if last is not None:
            yield _digest_rows([(last, state.hexdigest())])

    slices = ends.groupBy("node", F.shiftright("conv_id", 14).alias("slice")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return slices.repartition("node").sortWithinPartitions("node", "slice").select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in range(2)], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) to whole ones.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; see ``number_turns`` for their order and
    for nulls. ``members(conv_id)`` may add conversations without turns. Columns: ``conv_id``, the node's smallest
    member; ``depth``; ``parent_conv_id``; ``n_convs``, how many conversations begin so; ``n_children``;
    ``n_leaves``, childless nodes in its subtree; ``saved_tokens``, the words that needn't be read again if every node
    of the subtree is read once; ``ends_sha256``, the hash of the sorted ids of conversations that end there.
    An empty table gives no rows, and other columns may have any name.
    """
    prefixes = materialize(_prefixes(number_turns(conversations)), "prefixes")
    everyone = prefixes.select("conv_id") if members is None else prefixes.select("conv_id").union(members.select(F.col("conv_id").cast("long")).filter("conv_id is not null"))
    root = _node(F.lit(0).cast("long"), [F.lit(0).cast("long")] * LANES)

    # Whole conversations, collapsed: equal ones are one sequence, named by its first member.
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("at", "node", (F.col("before") + F.col("words")).alias("total"))).alias("x"))
    ends = materialize(everyone.distinct().join(whole, "conv_id", "left").select(
        "conv_id", F.coalesce("x.node", root).alias("node"), F.coalesce("x.at", F.lit(0)).alias("length"), F.coalesce("x.total", F.lit(0)).alias("total")), "ends")
    sequences = materialize(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("length").alias("length"), F.max("total").alias("total")), "sequences")

    # Their prefixes, with the root as the first of each.
    one = sequences.select("conv_id", "weight", "length")
    start = one.select("conv_id", F.lit(0).cast("long").alias("at"), root.alias("node"), F.lit(None).cast("string").alias("parent"),
                       F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("before"), "weight", "length")
    paths = materialize(prefixes.join(one, "conv_id").select(start.columns).union(start), "paths")
    inner = paths.filter("at < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = materialize(paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("at").alias("depth"), F.max("parent").alias("parent"),
                                                  F.sum("weight").alias("n_convs"), F.max("before").alias("before")), "nodes")
    # A node belongs to the sequence that names it. On its path those are the nodes from some depth on,
    # so one number per sequence tells which words it adds to the trie: those after ``shared``.
    shared = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"))
    about = sequences.select("conv_id", "total").join(shared, "conv_id", "left").join(leaves, "conv_id", "left")
    read = F.col("weight") * (F.col("total") - F.col("before"))
    added = F.col("total") - F.greatest("before", F.coalesce("shared", "total"))
    sums = paths.join(about, "conv_id").groupBy("node").agg(F.sum(read - added).alias("saved_tokens"), F.count("leaf").alias("n_leaves"))

    children = nodes.filter("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    figures = nodes.join(sums, "node").join(children, "node", "left").join(_digests(ends), "node", "left")
    return look_up(figures, parents, "parent", "conv_id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
