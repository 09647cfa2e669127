"""From linked bands to their recordings and per-recording audio measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.operators.sieve import likely


def bridge_recordings(linkage: DataFrame, artists: DataFrame, credits: DataFrame,
                      recordings: DataFrame) -> DataFrame:
    """Distinct ``(ma_band_id, recording_mbid)`` walking band -> artist (by mbid) ->
    credit (any position) -> recording. A shared recording counts for every band."""
    band_artist = (linkage.select("ma_band_id", "mbid")
                   .join(artists.select("mbid", "artist_id"), "mbid")
                   .select("ma_band_id", "artist_id").distinct())
    credit = credits.select("artist_id", "artist_credit_id").distinct()
    rec = recordings.select("artist_credit_id", "recording_mbid")
    return (band_artist.join(credit, "artist_id")
            .select("ma_band_id", "artist_credit_id").distinct()
            .join(rec, "artist_credit_id")
            .select("ma_band_id", "recording_mbid").distinct())


def restrict_to_keys(rows: DataFrame, keys: DataFrame, row_key: str, key_col: str) -> DataFrame:
    """Rows whose ``row_key`` occurs in ``keys[key_col]``, never multiplied (semi join)."""
    k = keys.select(F.col(key_col).alias(row_key))
    return rows.join(k, row_key, "left_semi")


def _asc_nulls_last(c: str):
    return [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]


def earliest_submission(family: DataFrame, value_cols: list[str]) -> DataFrame:
    """The whole row with the lowest ``submission_offset`` per ``mbid`` (nulls last);
    ties go to the smallest value columns in order (nulls last), so exact repeats
    do not matter.

    A ``min`` over an ordered struct: the hot recording that holds a tenth of
    all rows is combined map-side instead of sorted in one task.
    """
    fields = _asc_nulls_last("submission_offset")
    for c in value_cols:
        fields += _asc_nulls_last(c)
    best = family.groupBy("mbid").agg(F.min(F.struct(*fields)).alias("b"))
    return best.select("mbid", *[F.col(f"b.{c}").alias(c) for c in ["submission_offset"] + value_cols])


def merge_families(lowlevel: DataFrame, rhythm: DataFrame, tonal: DataFrame,
                   keys: DataFrame | None = None) -> DataFrame:
    """One feature row per recording present in all three families, each family
    first reduced to its earliest submission (and restricted to ``keys``).

    Ties on the offset go to the smallest value columns of the family, in the
    order the family frame carries them.
    """
    parts = []
    for df, fam in ((lowlevel, "lowlevel"), (rhythm, "rhythm"), (tonal, "tonal")):
        cols = vocab.FAMILY_COLUMNS[fam]
        ties = [c for c in df.columns if c not in ("mbid", "submission_offset")]
        # A bitmap of the wanted recordings drops nearly all others where they are read, and
        # the partial aggregate combines a hot recording's rows before any shuffle. The
        # exact restriction may follow, since it is per recording.
        if keys is not None:
            df = likely(df, keys.select(F.col("recording_mbid").alias("mbid")), "mbid")
        first = earliest_submission(df, ties).select("mbid", *cols)
        if keys is not None:
            first = restrict_to_keys(first, keys, "mbid", "recording_mbid")
        parts.append(first)
    return parts[0].join(parts[1], "mbid").join(parts[2], "mbid")
