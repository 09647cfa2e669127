"""Readers of the raw input tables with declared schemas.

Each table lives at ``<base>/<name>.parquet`` (a file or a directory of parts).
Readers select only the declared columns, so Parquet column pruning and filter
pushdown reach the scan; a missing required column is an error that names it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of every input table.
SCHEMAS: dict[str, dict[str, str]] = {
    "band_catalog": {"line_no": "bigint", "band_id": "string", "band_name": "string",
                     "genre": "string", "country": "string"},
    "band_releases": {"release_id": "bigint", "band_id": "bigint", "title": "string",
                      "release_type": "string", "year": "int"},
    "mb_url": {"url_id": "bigint", "url": "string"},
    "mb_artist_url": {"link_id": "bigint", "artist_id": "bigint", "url_id": "bigint"},
    "mb_artist": {"artist_id": "bigint", "mbid": "string", "mb_name": "string", "artist_type": "string"},
    "mb_credit_name": {"artist_credit_id": "bigint", "position": "int", "artist_id": "bigint",
                       "credited_name": "string"},
    "mb_recording": {"recording_id": "bigint", "recording_mbid": "string", "title": "string",
                     "artist_credit_id": "bigint", "length_ms": "bigint"},
    "ab_lowlevel": {"mbid": "string", "submission_offset": "bigint", "average_loudness": "double",
                    "dynamic_complexity": "double", "mfcc_zero_mean": "double",
                    "spectral_centroid_mean": "double"},
    "ab_rhythm": {"mbid": "string", "submission_offset": "bigint", "bpm": "double",
                  "danceability": "double", "onset_rate": "double", "beats_count": "bigint"},
    "ab_tonal": {"mbid": "string", "submission_offset": "bigint", "key_key": "string",
                 "key_scale": "string", "key_strength": "double", "tuning_frequency": "double"},
    "similar_pages": {"fetch_id": "bigint", "band_id": "bigint", "status": "int",
                      "fetched_at": "timestamp", "body": "string"},
    "similar_api": {"fetch_id": "bigint", "band_id": "bigint", "band_name": "string", "status": "int",
                    "fetched_at": "timestamp", "body": "string"},
}

FAMILY_TABLES = {"lowlevel": "ab_lowlevel", "rhythm": "ab_rhythm", "tonal": "ab_tonal"}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def schema_ddl(name: str, columns: list[str] | None = None) -> str:
    cols = SCHEMAS[name]
    keep = list(cols) if columns is None else columns
    return ", ".join(f"`{c}` {cols[c]}" for c in keep)


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table, pruned to ``columns`` (default: all declared columns).

    Columns are cast to their declared types; a declared column that the file
    lacks raises ``ValueError`` naming it.
    """
    declared = SCHEMAS[name]
    wanted = list(declared) if columns is None else list(columns)
    raw = spark.read.parquet(table_path(base, name))
    present = set(raw.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks required column(s): {', '.join(missing)}")
    return raw.select(*[F.col(c).cast(declared.get(c, "string")).alias(c) for c in wanted])


def scan_measurements(spark: SparkSession, base: str, family: str, columns: list[str]) -> DataFrame:
    """One measurement family pruned to ``mbid``, ``submission_offset`` and ``columns``.

    Floating NaN becomes null, so later means skip it like a missing value.
    """
    name = FAMILY_TABLES.get(family, family)
    df = read_table(spark, base, name, ["mbid", "submission_offset"] + list(columns))
    declared = SCHEMAS[name]
    return df.select(
        "mbid", "submission_offset",
        *[(F.when(~F.isnan(c), F.col(c)) if declared[c] == "double" else F.col(c)).alias(c) for c in columns],
    )
