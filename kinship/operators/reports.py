"""Reports over the pipeline's tables, returned as small DataFrames.

Each report is one aggregation (partial aggregates before any shuffle) or
several one-row aggregates merged by a union; exact medians come from sorted value counts. Nothing is
collected: callers decide whether to show, write or assert on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.operators.ordering import exact_medians


def one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with different columns into one row (a union
    and a ``first`` per column, no join)."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def _pct(num, den):
    return F.when(den > 0, F.lit(100.0) * num / den)


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den)


def linkage_coverage(catalog: DataFrame, linkage: DataFrame, sufficient: int = 30000,
                     marginal: int = 15000) -> DataFrame:
    """``(total, matched, percent, verdict)``: catalogue lines (repeated ids
    counted) against linked bands."""
    t = catalog.agg(F.count(F.lit(1)).alias("total"))
    m = linkage.agg(F.count(F.lit(1)).alias("matched"))
    j = one_row(t, m)
    verdict = (F.when(F.col("matched") >= sufficient, "sufficient")
               .when(F.col("matched") >= marginal, "marginal").otherwise("low"))
    return j.select("total", "matched", _pct(F.col("matched"), F.col("total")).alias("percent"),
                    verdict.alias("verdict"))


def coverage_funnel(linkage: DataFrame, band_recordings: DataFrame, recording_features: DataFrame,
                    band_features: DataFrame, thresholds=(20000, 10000, 5000)) -> DataFrame:
    """Linked bands, bands with recordings, bands with features, recordings matched."""
    linked = linkage.agg(F.count_distinct("ma_band_id").alias("linked"))
    with_rec = band_recordings.agg(F.count_distinct("ma_band_id").alias("with_recordings"))
    with_feat = band_features.agg(F.count(F.lit(1)).alias("with_features"))
    recs = band_recordings.select(F.col("recording_mbid").alias("mbid")).distinct()
    matched = recs.join(recording_features.select("mbid"), "mbid", "left_semi") \
        .agg(F.count(F.lit(1)).alias("recordings_matched"))
    j = one_row(linked, with_rec, with_feat, matched)
    ex, good, marg = thresholds
    wf = F.col("with_features")
    verdict = (F.when(wf >= ex, "excellent").when(wf >= good, "good").when(wf >= marg, "marginal").otherwise("low"))
    return j.select("linked", "with_recordings", "with_features", "recordings_matched",
                    _pct(F.col("with_recordings"), F.col("linked")).alias("pct_with_recordings"),
                    _pct(wf, F.col("linked")).alias("pct_with_features"), verdict.alias("verdict"))


def trace_losses(catalog: DataFrame, steps: dict[str, DataFrame], releases: DataFrame) -> DataFrame:
    """``(band_id, lost_at, n_releases)`` per distinct band of the catalogue: the first of ``steps`` that lacks it, null if all have it.

    ``steps`` are one-column tables of band ids, in order. Everything meets in one grouping by band, which
    counts a band's releases and repeated rows before they are shuffled.
    """
    def seen(ids: DataFrame, what: str) -> DataFrame:
        return ids.select(F.col(ids.columns[0]).cast("long").alias("band_id"), F.lit(what).alias("what"))

    rows = seen(catalog.select("band_id"), "_catalog").union(seen(releases.select("band_id"), "_release"))
    for name, ids in steps.items():
        rows = rows.union(seen(ids, name))
    per = rows.groupBy("band_id").agg(F.count_if(F.col("what") == "_release").alias("n_releases"),
                                      *[F.count_if(F.col("what") == s).alias(s) for s in ("_catalog", *steps)])
    lost = F.coalesce(*[F.when(F.col(s) == 0, F.lit(s)) for s in steps])
    return per.filter("_catalog > 0 and band_id is not null").select("band_id", lost.alias("lost_at"), "n_releases")


def feature_profile(features: DataFrame, cols: list[str] = vocab.NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature with a value: n, mean, sample deviation, min, max (NaN as null)."""
    long = features.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.when(~F.isnan(F.col(c)), F.col(c)).alias("x")) for c in cols])))
    agg = long.groupBy("feature").agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                      F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
                                      F.max("x").alias("max"))
    return agg.filter(F.col("n") > 0).select(
        "feature", "n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"), "min", "max")


def vector_profile(vectors: DataFrame, names: list[str]) -> DataFrame:
    """Per vector dimension: name, mean, population deviation, min, max."""
    exploded = vectors.select(F.posexplode("features").alias("dim", "x"))
    agg = exploded.groupBy("dim").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"),
                                      F.min("x").alias("min"), F.max("x").alias("max"))
    name_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    return agg.select(F.col("dim").cast("int"), F.element_at(name_map, F.col("dim")).alias("name"),
                      F.col("mean").cast("double"), F.col("std").cast("double"),
                      F.col("min").cast("double"), F.col("max").cast("double"))


def _degree_stats() -> list:
    d = F.col("d")
    return [F.avg(d).alias("degree_mean"), F.min(d).alias("degree_min"), F.max(d).alias("degree_max"), F.stddev_samp(d).alias("degree_std")]


def pair_stats(pairs: DataFrame) -> DataFrame:
    """Pairs, distinct sources, targets and bands, out-degree and score statistics."""
    base = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("band_id_a").alias("n_sources"),
                     F.count_distinct("band_id_b").alias("n_targets"),
                     F.avg("score").alias("score_mean"), F.min("score").alias("score_min"), F.max("score").alias("score_max"))
    bands = pairs.select(F.col("band_id_a").alias("b")).union(pairs.select(F.col("band_id_b").alias("b"))) \
        .agg(F.count_distinct("b").alias("n_bands"))
    deg = pairs.groupBy("band_id_a").agg(F.count(F.lit(1)).alias("d"))
    medians = [exact_medians(deg, "d").withColumnRenamed("median", "degree_median"), exact_medians(pairs, "score").withColumnRenamed("median", "score_median")]
    j = one_row(base, bands, deg.agg(*_degree_stats()), *medians)
    return j.select("n_pairs", "n_sources", "n_targets", "n_bands", "degree_mean", "degree_median",
                    "degree_min", "degree_max", "degree_std", "score_mean", "score_median", "score_min", "score_max")


def edge_stats(edges: DataFrame) -> DataFrame:
    """Edge count, distinct sources and targets, edges per source, score range."""
    a = edges.agg(F.count(F.lit(1)).alias("n_edges"), F.count_distinct("band_id").alias("n_sources"),
                  F.count_distinct("similar_band_id").alias("n_targets"),
                  F.min("score").alias("score_min"), F.max("score").alias("score_max"))
    return a.select("n_edges", "n_sources", "n_targets",
                    _ratio(F.col("n_edges"), F.col("n_sources")).alias("edges_per_source"),
                    F.col("score_min").cast("bigint"), F.col("score_max").cast("bigint"))


def heldout_stats(api_edges: DataFrame) -> DataFrame:
    """Held-out edge count, sources, edges per source, resolved count and share."""
    a = api_edges.agg(F.count(F.lit(1)).alias("n_edges"), F.count_distinct("band_id").alias("n_sources"),
                      F.count_if(F.col("similar_band_id").isNotNull()).alias("n_resolved"))
    return a.select("n_edges", "n_sources", _ratio(F.col("n_edges"), F.col("n_sources")).alias("edges_per_source"),
                    "n_resolved", _pct(F.col("n_resolved"), F.col("n_edges")).alias("pct_resolved"))


def ingest_progress(candidates: DataFrame, finished: DataFrame, edges: DataFrame,
                    secs_per_item: float = 3.5) -> DataFrame:
    """Done, remaining, percent, hours left and finished candidates with edges.

    ``candidates`` and ``finished`` are one-column ``band_id`` tables; counts are
    joins, so any ledger gives a correct remainder.
    """
    cand = candidates.select("band_id").distinct()
    done = finished.select("band_id").distinct()
    with_edges = edges.select("band_id").distinct().withColumn("has_edges", F.lit(True))
    j = cand.join(done.withColumn("done", F.lit(True)), "band_id", "left").join(with_edges, "band_id", "left")
    a = j.agg(F.count(F.lit(1)).alias("n_candidates"), F.count_if(F.col("done").isNotNull()).alias("n_done"),
              F.count_if(F.col("done").isNotNull() & F.col("has_edges").isNotNull()).alias("n_done_with_edges"))
    remaining = F.col("n_candidates") - F.col("n_done")
    return a.select("n_candidates", "n_done", remaining.alias("n_remaining"),
                    _pct(F.col("n_done"), F.col("n_candidates")).alias("pct_done"),
                    (remaining * F.lit(float(secs_per_item)) / F.lit(3600.0)).alias("hours_left"),
                    "n_done_with_edges")


def top_values(features: DataFrame, col: str = "key_key", n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-null values, ties by value, with a 1-based rank."""
    counts = features.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_bands"))
    top = counts.orderBy(F.desc("n_bands"), F.asc(col)).limit(n)
    # The window ranks at most n rows: the limit above already bounded them.
    w = Window.orderBy(F.desc("n_bands"), F.asc(col))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), col, "n_bands")


def most_recommended(edges: DataFrame, n: int = 10) -> DataFrame:
    """Bands named most often as similar, by (id, name); counts rows."""
    counts = edges.groupBy("similar_band_id", "similar_band_name").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("similar_band_id"), F.asc_nulls_first("similar_band_name")]
    top = counts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "similar_band_id",
                      "similar_band_name", "n")


def top_edges(edges: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-scored edges per source (score desc, id, name), ranked."""
    w = Window.partitionBy("band_id").orderBy(F.desc_nulls_last("score"), F.asc("similar_band_id"),
                                              F.asc_nulls_first("similar_band_name"))
    r = edges.select("*", F.row_number().over(w).alias("rank")).filter(F.col("rank") <= n)
    return r.select("band_id", F.col("rank").cast("bigint"), "similar_band_id", "similar_band_name", "score")


def embedding_audit(embeddings: DataFrame, names: DataFrame, col: str = "embedding") -> DataFrame:
    """Rows, min and max Euclidean norm, and rows whose name is not ``Unknown``."""
    norm = F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    j = embeddings.join(names, "band_id", "left")
    return j.agg(F.count(F.lit(1)).alias("n_rows"), F.min(norm).alias("min_norm"), F.max(norm).alias("max_norm"),
                 F.count_if(F.coalesce(F.col("band_name"), F.lit("Unknown")) != "Unknown").alias("n_named"))


def training_readiness(split_pairs: DataFrame, vectors: DataFrame, max_batch: int = 256) -> DataFrame:
    """Usable pairs per split, small-data warnings, batch size and a go/no-go."""
    ids = vectors.select("band_id")
    usable = (split_pairs.join(ids.withColumnRenamed("band_id", "band_id_a"), "band_id_a", "left_semi")
              .join(ids.withColumnRenamed("band_id", "band_id_b"), "band_id_b", "left_semi"))
    raw = split_pairs.agg(F.count(F.lit(1)).alias("n_raw"))
    per = usable.agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "val", "test")])
    j = one_row(raw, per)
    return j.select("n_raw", "n_train", "n_val", "n_test", (F.col("n_raw") < 100).alias("warn_under_100"),
                    (F.col("n_raw") < 1000).alias("warn_under_1000"),
                    F.least(F.lit(max_batch).cast("bigint"), F.col("n_train")).alias("batch_size"),
                    (F.col("n_train") >= 2).alias("can_train"))


def split_stats(split_pairs: DataFrame) -> DataFrame:
    """Per split and in total: pairs, share, distinct sources and targets, out-degree stats."""
    tagged = split_pairs.select("band_id_a", "band_id_b", "split").union(
        split_pairs.select("band_id_a", "band_id_b", F.lit("total").alias("split")))
    base = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n_pairs"),
                                       F.count_distinct("band_id_a").alias("n_sources"),
                                       F.count_distinct("band_id_b").alias("n_targets"))
    deg = tagged.groupBy("split", "band_id_a").agg(F.count(F.lit(1)).alias("d"))
    medians = exact_medians(deg, "d", ("split",)).withColumnRenamed("median", "degree_median")
    j = base.join(deg.groupBy("split").agg(*_degree_stats()), "split").join(medians, "split")
    # At most four rows (three splits and the total): the window sees only them.
    everything = F.max(F.when(F.col("split") == "total", F.col("n_pairs"))).over(Window.partitionBy())
    return j.select("split", "n_pairs", (F.col("n_pairs") / everything).alias("share"), "n_sources", "n_targets",
                    "degree_mean", "degree_median", "degree_min", "degree_max")
