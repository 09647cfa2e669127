"""Leak-free train / validation / test splits of label pairs by source band.

Only sources are kept apart: every pair follows its source, while a target
or the reverse edge may land in another split. Membership is decided by a
seeded hash, ``md5("<seed>:<stage>:<id>")``, so a split is repeatable,
independent of partitioning and reproducible in any SQL engine. Exact counts
come from ranks, and ranks never need one partition: rows are bucketed by a
prefix of the hash, ranked inside ``(stratum, bucket)`` and offset by the
running counts of earlier buckets, a table of at most strata x 4096 rows.
Only per-stratum counts (bounded by the keyword list) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.functions import genres as G
from kinship.functions import vocab
from kinship.sources.scratch import materialize

SPLITS = ("train", "val", "test")
_BUCKET_CHARS = 3


def seeded_hash(key, seed: int, stage: str):
    return F.md5(F.concat(F.lit(f"{seed}:{stage}:"), key.cast("string")))


def ranked(df: DataFrame, group: str | None, key: str, seed: int, stage: str) -> DataFrame:
    """``df`` with ``pos``: the 1-based rank of ``key`` by seeded hash within ``group``.

    Distributed: ranks inside ``(group, hash bucket)`` plus the row counts of
    earlier buckets of the same group.
    """
    g = F.col(group) if group else F.lit("")
    h = seeded_hash(F.col(key), seed, stage)
    x = df.select("*", g.alias("_g"), h.alias("_h"), F.substring(h, 1, _BUCKET_CHARS).alias("_b"))
    counts = x.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_g", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_g", "_b").orderBy("_h", key)
    r = x.join(F.broadcast(offsets), ["_g", "_b"]).select(
        "*", (F.col("_off") + F.row_number().over(inner)).alias("pos"))
    return r.drop("_g", "_h", "_b", "_off")


def source_strata(sources: DataFrame, genres: DataFrame, n_keywords: int = 26) -> DataFrame:
    """``(band_id, stratum)``: coarse genre of each source's last genre; none is ``Unknown``."""
    kws = vocab.COARSE_KEYWORDS[:n_keywords]
    j = sources.select("band_id").join(genres.select("band_id", "genre"), "band_id", "left")
    return j.select("band_id", G.coarse_genre("genre", kws).alias("stratum"))


def collapse_rare(strata: DataFrame, min_count: int = 2) -> DataFrame:
    """Strata with fewer than ``min_count`` members become ``Other``."""
    counts = strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("_c"))
    j = strata.join(F.broadcast(counts), "stratum")
    return j.select("band_id", F.when(F.col("_c") < min_count, F.lit("Other"))
                    .otherwise(F.col("stratum")).alias("stratum"))


def _counts(strata: DataFrame) -> dict[str, int]:
    return {r["stratum"]: int(r["c"]) for r in strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("c")).collect()}


def largest_remainder(counts: dict[str, int], take: int) -> dict[str, int]:
    """Per-stratum quotas proportional to ``counts`` summing to ``take``; leftover
    units go to the largest remainders, ties to the larger stratum, then by name."""
    n = sum(counts.values())
    exact = {s: take * c / n for s, c in counts.items()}
    quota = {s: math.floor(v) for s, v in exact.items()}
    left = take - sum(quota.values())
    for s in sorted(counts, key=lambda s: (-(exact[s] - quota[s]), -counts[s], s))[:left]:
        quota[s] += 1
    return quota


def _stratifiable(counts: dict[str, int], take: int) -> bool:
    n = sum(counts.values())
    return min(counts.values()) >= 2 and take >= len(counts) and n - take >= len(counts)


def _take(strata: DataFrame, take: int, stratified: bool, seed: int, stage: str,
          counts: dict[str, int] | None = None) -> DataFrame:
    """``(band_id, picked)``: ``take`` members chosen by seeded hash, per-stratum
    quotas when ``stratified`` (from ``counts`` when already known)."""
    if stratified:
        quotas = largest_remainder(counts if counts is not None else _counts(strata), take)
        qt = strata.sparkSession.createDataFrame(list(quotas.items()), "stratum string, quota bigint")
        r = ranked(strata, "stratum", "band_id", seed, stage).join(F.broadcast(qt), "stratum")
        return r.select("band_id", (F.col("pos") <= F.col("quota")).alias("picked"))
    r = ranked(strata, None, "band_id", seed, stage)
    return r.select("band_id", (F.col("pos") <= take).alias("picked"))


def assign_sources(strata: DataFrame, seed: int = 42, holdout: float = 0.3) -> DataFrame:
    """``(band_id, split)`` for every source of ``strata`` (``band_id, stratum``).

    Fewer than 3 sources: all train. Fewer than 10: one each to validation and
    test. Otherwise ``h = ceil(holdout * n)`` are held out in a stratified first
    stage and ``ceil(h / 2)`` of them go to test in a second stage; rare strata
    are collapsed before each stage, and a stage that cannot be stratified
    (a one-member stratum, or a side smaller than the number of strata) is
    drawn without strata, as is the second stage whenever the first was.
    """
    n = strata.count()
    if n < 3:
        return strata.select("band_id", F.lit("train").alias("split"))
    if n < 10:
        r = ranked(strata, None, "band_id", seed, "small")
        return r.select("band_id", F.when(F.col("pos") == 1, "val").when(F.col("pos") == 2, "test")
                        .otherwise("train").alias("split"))
    h = math.ceil(holdout * n)
    s1 = collapse_rare(strata)
    c1 = _counts(s1)
    strat1 = _stratifiable(c1, h)
    first = materialize(_take(s1, h, strat1, seed, "holdout", c1), "split-holdout")
    held = s1.join(first.filter("picked").select("band_id"), "band_id", "left_semi")
    n_test = math.ceil(h / 2)
    s2 = collapse_rare(held)
    c2 = _counts(s2)
    strat2 = strat1 and _stratifiable(c2, n_test)
    second = _take(s2, n_test, strat2, seed, "test", c2)
    return (first.join(second.withColumnRenamed("picked", "to_test"), "band_id", "left")
            .select("band_id", F.when(~F.col("picked"), "train").when(F.col("to_test"), "test")
                    .otherwise("val").alias("split")))


def split_stratified(pairs: DataFrame, genres: DataFrame, seed: int = 42) -> DataFrame:
    """Every pair with the split of its source, stratified by coarse genre.

    ``genres`` is ``(band_id, genre)`` of each band's last catalogue line
    (empty genres not skipped). The pair-to-source join is a sort-merge join
    that adaptive execution splits when one source owns a large share of pairs.
    """
    sources = pairs.select(F.col("band_id_a").alias("band_id")).distinct()
    strata = materialize(source_strata(sources, genres), "strata")
    assigned = assign_sources(strata, seed)
    return pairs.join(assigned.withColumnRenamed("band_id", "band_id_a"), "band_id_a") \
        .select("band_id_a", "band_id_b", "score", "split")


def split_random(pairs: DataFrame, train: float = 0.7, val: float = 0.15, seed: int = 42) -> DataFrame:
    """Unstratified split of sources: ``int(n * train)`` train, ``int(n * val)``
    validation, the rest test, in binary floating point; pairs follow sources."""
    sources = pairs.select(F.col("band_id_a").alias("band_id")).distinct()
    n = sources.count()
    n_train = int(n * train)
    n_val = int(n * val)
    r = ranked(sources, None, "band_id", seed, "random")
    split = F.when(F.col("pos") <= n_train, "train").when(F.col("pos") <= n_train + n_val, "val").otherwise("test")
    assigned = r.select(F.col("band_id").alias("band_id_a"), split.alias("split"))
    return pairs.join(assigned, "band_id_a").select("band_id_a", "band_id_b", "score", "split")


def split_leakage(split_pairs: DataFrame) -> DataFrame:
    """``(pair, shared)``: sources present in both splits of each two; one pass
    of per-source flags."""
    flags = split_pairs.groupBy("band_id_a").agg(
        *[F.max((F.col("split") == s).cast("int")).alias(s) for s in SPLITS])
    a = flags.agg(F.count_if((F.col("train") == 1) & (F.col("val") == 1)).alias("train_val"),
                  F.count_if((F.col("train") == 1) & (F.col("test") == 1)).alias("train_test"),
                  F.count_if((F.col("val") == 1) & (F.col("test") == 1)).alias("val_test"))
    return a.select(F.inline(F.array(*[F.struct(F.lit(p).alias("pair"), F.col(p).cast("bigint").alias("shared"))
                                       for p in ("train_val", "train_test", "val_test")])))
