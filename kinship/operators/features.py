"""Roll recordings up to band features and turn those into standardized vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions import genres as G
from kinship.functions import vocab


def _clean(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def band_rows(band_recordings: DataFrame, recording_features: DataFrame) -> DataFrame:
    """One row per (band, matched recording) with that recording's features."""
    return band_recordings.join(recording_features.withColumnRenamed("mbid", "recording_mbid"),
                                "recording_mbid")


def group_means(rows: DataFrame, key: str = "ma_band_id",
                cols: list[str] = vocab.NUMERIC_FEATURES) -> DataFrame:
    """Unweighted mean per ``key`` of each column; null and NaN are skipped."""
    return rows.groupBy(key).agg(*[F.avg(_clean(c)).alias(c) for c in cols])


def group_modes(rows: DataFrame, key: str = "ma_band_id",
                cols: list[str] = vocab.KEY_FEATURES) -> DataFrame:
    """Most common non-null value per ``key`` of each column, each on its own;
    ties go to the smallest value, all-null gives null."""
    return rows.groupBy(key).agg(*[F.mode(c, deterministic=True).alias(c) for c in cols])


def entity_features(band_recordings: DataFrame, recording_features: DataFrame,
                    linkage: DataFrame) -> DataFrame:
    """Band feature table: counts, means and modes per band with a matched recording.

    One aggregation over the joined rows computes every statistic; the count
    of bridged recordings comes from its own partial aggregate of the bridge.
    """
    rows = band_rows(band_recordings, recording_features)
    agg = rows.groupBy("ma_band_id").agg(
        F.count(F.lit(1)).alias("n_ab_matched"),
        *[F.avg(_clean(c)).alias(c) for c in vocab.NUMERIC_FEATURES],
        *[F.mode(c, deterministic=True).alias(c) for c in vocab.KEY_FEATURES],
    )
    n_rec = band_recordings.groupBy("ma_band_id").agg(F.count(F.lit(1)).alias("n_recordings"))
    names = linkage.select("ma_band_id", "ma_name")
    out = agg.join(n_rec, "ma_band_id").join(names, "ma_band_id", "left")
    return out.select("ma_band_id", "ma_name", "n_recordings", "n_ab_matched", *vocab.BAND_FEATURE_COLUMNS)


def drop_incomplete(features: DataFrame, numeric: list[str] = vocab.NUMERIC_FEATURES,
                    categorical: list[str] = vocab.KEY_FEATURES) -> DataFrame:
    """Rows with every numeric feature present (not null, not NaN) and every
    categorical one present. No imputation."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    for c in categorical:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def fit_scaler(complete: DataFrame, cols: list[str] = vocab.NUMERIC_FEATURES,
               precision: str = "double") -> DataFrame:
    """One-row scaler: ``<c>__mean`` and ``<c>__scale`` (population deviation, 0 -> 1).

    A single global aggregate, so it is safe to broadcast wherever it is applied.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast(precision)
        sd = F.stddev_pop(x)
        aggs += [F.avg(x).cast(precision).alias(f"{c}__mean"),
                 F.when(sd == 0, F.lit(1.0)).otherwise(sd).cast(precision).alias(f"{c}__scale")]
    return complete.agg(*aggs)


def scaler_table(scaler_row: DataFrame, cols: list[str] = vocab.NUMERIC_FEATURES) -> DataFrame:
    """The one-row scaler as ``(position, feature, mean, scale)`` rows."""
    st = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                            F.col(f"{c}__mean").cast("double").alias("mean"),
                            F.col(f"{c}__scale").cast("double").alias("scale"))
                   for i, c in enumerate(cols)])
    return scaler_row.select(F.inline(st))


def scaler_from_table(table: DataFrame) -> DataFrame:
    """The one-row scaler back from the rows of ``scaler_table``."""
    rows = table.collect()  # one per numeric feature
    return table.sparkSession.range(1).select(*[F.lit(r[part]).cast("double").alias(f"{r['feature']}__{part}")
                                                for r in rows for part in ("mean", "scale")])


def standardize(complete: DataFrame, scaler_row: DataFrame, key: str = "ma_band_id",
                cols: list[str] = vocab.NUMERIC_FEATURES, precision: str = "double") -> DataFrame:
    """``(x - mean) / scale`` per column.

    The one-row scaler (two numbers per column) is read once and applied as
    literals, so the projection stays a narrow, code-generated map.
    """
    row = scaler_row.first()
    out = [F.col(key)]
    for c in cols:
        x = F.col(c).cast(precision)
        mean = F.lit(row[f"{c}__mean"]).cast(precision)
        scale = F.lit(row[f"{c}__scale"]).cast(precision)
        out.append(((x - mean) / scale).cast(precision).alias(c))
    rest = [c for c in complete.columns if c not in cols and c != key]
    return complete.select(*out, *rest)


def one_hot(c: str, classes: list[str] = vocab.PITCH_CLASSES):
    """Exact-match indicators of ``classes``; anything else gives zeros."""
    return F.transform(F.lit(list(classes)),
                       lambda k: F.when(F.col(c) == k, F.lit(1.0)).otherwise(F.lit(0.0)))


def binary_flag(c: str, positive: str = "major", ignore_case: bool = False):
    x = F.lower(F.col(c)) if ignore_case else F.col(c)
    return F.when(x == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def build_vectors(features: DataFrame, genres: DataFrame | None, precision: str = "double",
                  ignore_case_scale: bool = False, genre_always: bool = False,
                  scaler: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Feature vectors ``(band_id, features)`` and the one-row scaler they used.

    Layout: 7 z-scores, 12 key indicators, 1 major flag, then 50 genre
    indicators. ``genres`` is ``(band_id, genre)`` of the last non-empty genre
    per band. Unless ``genre_always``, the genre block is left out when no kept
    band has a genre; that decision is one boolean aggregate read before the
    projection is built. A ``scaler`` already fitted on the same complete
    bands may be passed in.
    """
    complete = drop_incomplete(features)
    if scaler is None:
        scaler = fit_scaler(complete, precision=precision)
    z = standardize(complete, scaler, precision=precision)
    dtype = "float" if precision == "float" else "double"
    base = F.concat(
        F.array(*[F.col(c) for c in vocab.NUMERIC_FEATURES]).cast(f"array<{dtype}>"),
        one_hot("key_key").cast(f"array<{dtype}>"),
        F.array(binary_flag("key_scale", ignore_case=ignore_case_scale)).cast(f"array<{dtype}>"),
    )
    z = z.withColumnRenamed("ma_band_id", "band_id")
    if genres is None:
        return z.select("band_id", base.alias("features")), scaler
    tags = genres.select("band_id", G.genre_tags("genre").alias("tags"))
    # Genres grow with the bands, so they are never sent whole to every task, however small they look before the join.
    withg = z.join(tags.hint("merge"), "band_id", "left")
    gvec = G.multi_hot("tags").cast(f"array<{dtype}>")
    if genre_always:
        return withg.select("band_id", F.concat(base, gvec).alias("features")), scaler
    any_genre = withg.filter(F.col("tags").isNotNull()).limit(1).count() > 0
    vec = F.concat(base, gvec) if any_genre else base
    return withg.select("band_id", vec.alias("features")), scaler
