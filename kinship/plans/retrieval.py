"""Neighbour retrieval, metrics and reports as jobs ``(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.operators import catalog as C
from kinship.operators import labels as L
from kinship.operators import metrics as M
from kinship.operators import neighbours as N
from kinship.operators import reports as RP
from kinship.plans import derive as D
from kinship.plans import labeling as LB
from kinship.sources import files
from kinship.sources.scratch import materialize, new_scratch


def _queries(spark: SparkSession, base: str) -> DataFrame:
    """Evaluation queries: the distinct sources of the valid pairs."""
    return D.valid_pairs(spark, base).select(F.col("band_id_a").alias("band_id")).distinct()


def _query_neighbours(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Exact cosine top-``k`` of the evaluation queries, against all bands. No other band's list enters their metrics."""
    return D.stage(spark, base, f"query_knn_{k}", lambda: N.knn_queries(_queries(spark, base), D.vectors(spark, base), k))


def _base_genres(spark: SparkSession, base: str) -> DataFrame:
    return C.base_genres(D.genres(spark, base, False))


def _coarse_short(spark: SparkSession, base: str) -> DataFrame:
    return C.coarse_genres(D.genres(spark, base, False), 20)


# ---------------------------------------------------------------- neighbours

def knn_all(spark: SparkSession, base: str) -> DataFrame:
    """Exact cosine top-10 neighbours of every band with a vector."""
    return D.neighbours(spark, base, 10)


def knn_queries(spark: SparkSession, base: str) -> DataFrame:
    """Exact cosine top-10 for the test anchors that have vectors, against all bands."""
    test = LB.split_label_pairs(spark, base).filter(F.col("split") == "test")
    return N.knn_queries(test.select(F.col("band_id_a").alias("band_id")), D.vectors(spark, base), 10)


def pairwise_cosine(spark: SparkSession, base: str) -> DataFrame:
    """Cosine of every ordered pair of different vector bands."""
    return N.pairwise_cosine(D.vectors(spark, base))


def similarity_stats(spark: SparkSession, base: str) -> DataFrame:
    """Min, max and mean of all off-diagonal cosines above -1, from per-tile partials."""
    return N.similarity_stats_tiled(D.vectors(spark, base))


def _ivf(spark: SparkSession, base: str, lists: int = 100):
    key = (spark.sparkContext.applicationId, base, lists)
    got = _IVF.get(key)
    if got is None:
        assignment, cents = N.fit_ivf(D.vectors(spark, base), lists)
        got = (materialize(assignment, "ivf-lists"), cents)
        _IVF[key] = got
    return got


_IVF: dict = {}


def fit_ivf_lists(spark: SparkSession, base: str) -> DataFrame:
    """Inverted-list id of every band by spherical k-means (zero vectors in -1)."""
    return _ivf(spark, base)[0]


def knn_ivf(spark: SparkSession, base: str, probes: int = 10) -> DataFrame:
    """Approximate cosine top-10 over inverted lists, ``probes`` lists per query."""
    return N.knn_ivf(D.vectors(spark, base), _ivf(spark, base)[0], 10, probes)


def ivf_recall(spark: SparkSession, base: str) -> DataFrame:
    """Recall of the approximate search and the share of bands it compares, per number of probed lists."""
    return N.ivf_recall(D.vectors(spark, base), _ivf(spark, base)[0], D.neighbours(spark, base))


# ---------------------------------------------------------------- metrics

def recall_capped(spark: SparkSession, base: str) -> DataFrame:
    """Mean over queries with truth of hits / min(truth size, 10)."""
    return M.recall_capped(_queries(spark, base), _query_neighbours(spark, base), D.valid_pairs(spark, base), 10)


def recall_plain(spark: SparkSession, base: str) -> DataFrame:
    """Mean over truth sources with neighbours of hits / truth size."""
    return M.recall_plain(_query_neighbours(spark, base), D.valid_pairs(spark, base), 10)


def recall_curve(spark: SparkSession, base: str) -> DataFrame:
    """Plain recall at 1, 5, 10 and 20 over a depth-20 neighbour list."""
    return M.recall_curve(_query_neighbours(spark, base, 20), D.valid_pairs(spark, base), 20)


def mrr(spark: SparkSession, base: str) -> DataFrame:
    """Mean reciprocal rank of the first correct neighbour."""
    return M.mrr(_queries(spark, base), _query_neighbours(spark, base), D.valid_pairs(spark, base), 10)


def purity_base(spark: SparkSession, base: str) -> DataFrame:
    """Share of each query's 10 neighbours with its base genre, divided by 10."""
    return M.purity_base(_queries(spark, base), _query_neighbours(spark, base), _base_genres(spark, base), 10)


def purity_coarse(spark: SparkSession, base: str) -> DataFrame:
    """Share of neighbours with the same coarse genre (20 keywords), over all bands."""
    return M.purity_coarse(D.neighbours(spark, base), _coarse_short(spark, base), 10)


def heldout_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Overlap of each query's neighbours with its held-out API set."""
    held = L.heldout_top_k(D.api_edges(spark, base), 10)
    return M.heldout_agreement(_queries(spark, base), _query_neighbours(spark, base), held, 10)


def evaluate_with(spark: SparkSession, base: str, knn: DataFrame) -> DataFrame:
    """The metric table of a neighbour list over the evaluation queries."""
    held = L.heldout_top_k(D.api_edges(spark, base), 10)
    return M.evaluate_neighbours(_queries(spark, base), knn, D.valid_pairs(spark, base),
                                 _base_genres(spark, base), held, 10)


def evaluate_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Capped recall, MRR, base purity and held-out agreement of the baseline."""
    return evaluate_with(spark, base, _query_neighbours(spark, base))


def baseline_cosine_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw-feature cosine baseline metrics on validation, test and held-out labels."""
    knn = D.neighbours(spark, base, 10)
    splits = LB.split_label_pairs(spark, base)
    val = splits.filter(F.col("split") == "val")
    test = splits.filter(F.col("split") == "test")
    held = L.heldout_pairs(D.api_edges(spark, base), D.vectors(spark, base))

    def one(name, df, col):
        return df.select(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))

    parts = [one("recall_val", M.recall_plain(knn, val, 10), "recall"),
             one("recall_test", M.recall_plain(knn, test, 10), "recall"),
             one("recall_heldout", M.recall_plain(knn, held, 10), "recall")]
    curve = M.recall_curve(knn, val, 10, (1, 5, 10)).select(
        F.concat(F.lit("recall_val_at_"), F.col("k").cast("string")).alias("metric"),
        F.col("recall").cast("double").alias("value"))
    parts.append(curve)
    parts.append(one("purity", M.purity_coarse(knn, _coarse_short(spark, base), 10), "purity"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A cut-off with no source at all still gets its row, with a null value.
    names = spark.createDataFrame([(f"recall_val_at_{k}",) for k in (1, 5, 10)], "metric string")
    return out.unionByName(names.join(out, "metric", "left_anti").select("metric", F.lit(None).cast("double").alias("value")))


# ---------------------------------------------------------------- reports

def linkage_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue lines against linked bands, with a verdict."""
    return RP.linkage_coverage(D.catalog(spark, base), D.linkage(spark, base))


def coverage_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Linked bands, with recordings, with features; recordings matched; verdict."""
    return RP.coverage_funnel(D.linkage(spark, base), D.band_recordings(spark, base),
                              D.recording_features(spark, base), D.band_features(spark, base))


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean, sample deviation, min and max of each numeric band feature."""
    return RP.feature_profile(D.band_features(spark, base))


def vector_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population deviation, min and max of every vector dimension with its name."""
    return RP.vector_profile(D.vectors(spark, base), vocab.vector_dimension_names(True))


def top_values(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent key values among band features."""
    return RP.top_values(D.band_features(spark, base), "key_key", 5)


def write_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The neighbour list written as headered text and read back, cosine rounded."""
    path = new_scratch(spark, "predictions")
    files.write_predictions(D.neighbours(spark, base), path)
    return files.read_predictions(spark, path)
