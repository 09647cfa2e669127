r"""Readers of the raw text formats the workload starts from.

* Registry dumps: headerless tab-separated files with no quoting and no null
  markers, read by column position (``"``, ``\N`` and ``NA`` are ordinary
  text; an empty field is the empty string).
* The band catalogue: a headered CSV whose id and name columns are found by
  alias.
* Measurement families: headered CSVs found by file name pattern.
* Label pairs: headered CSVs under either column naming scheme.

Every reader declares its schema (no inference) and selects only the columns
asked for, so column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.text import parse_id, strip_space
from kinship.operators.ordering import global_positions
from kinship.sources.listing import list_files

# Column positions of the registry dumps the linkage and roll-up read.
DUMP_COLUMNS = {
    "url": {"url_id": 0, "url": 2},
    "l_artist_url": {"link_id": 0, "artist_id": 2, "url_id": 3},
    "artist": {"artist_id": 0, "mbid": 1, "mb_name": 2},
    "artist_credit_name": {"artist_credit_id": 0, "position": 1, "artist_id": 2, "credited_name": 3},
    "recording": {"recording_id": 0, "recording_mbid": 1, "title": 2, "artist_credit_id": 3, "length_ms": 4},
}

# Header aliases of the catalogue's id and name columns, in precedence order.
CATALOG_ID_ALIASES = ["band id", "id", "band_id", "bandid"]
CATALOG_NAME_ALIASES = ["name", "band_name", "band", "bandname"]
CATALOG_GENRE_ALIASES = ["genre", "genres"]

# Header aliases of label pair files (two naming schemes).
PAIR_ALIASES = {
    "band_id_a": ["band_id_a", "band_id", "source_band_id"],
    "band_id_b": ["band_id_b", "similar_band_id", "target_band_id"],
    "score": ["score", "match_score", "match"],
}


def scan_dump(spark: SparkSession, path: str, columns: dict[str, int], width: int | None = None) -> DataFrame:
    """Chosen positions of a headerless TSV dump as strings.

    Quoting, escaping and null markers are off; an empty field reads as "".
    ``width`` is the number of fields per line (default: the largest position + 1;
    extra fields on a line are ignored).
    """
    n = width or (max(columns.values()) + 1)
    schema = ", ".join(f"_c{i} string" for i in range(n))
    raw = (spark.read.option("sep", "\t").option("quote", "\u0000").option("escape", "\u0000")
           .option("nullValue", "\u0001").option("emptyValue", "").option("header", False)
           .option("mode", "PERMISSIVE").schema(schema).csv(path))
    return raw.select(*[F.coalesce(F.col(f"_c{pos}"), F.lit("")).alias(name) for name, pos in columns.items()])


def read_headered_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A headered CSV with every column as text; doubled quotes escape quotes, and quoted
    values keep their outer white space and, with ``line_breaks``, their line breaks.

    A file that may have those is read by one task. Without them a line is always a row,
    so many tasks can share a large file.
    """
    return (spark.read.option("header", True).option("escape", '"').option("inferSchema", False).option("multiLine", line_breaks)
            .option("mode", "PERMISSIVE").csv(path))


def conform_columns(df: DataFrame, aliases: dict[str, list[str]], required: list[str],
                    fallback_contains: dict[str, list[str]] | None = None) -> DataFrame:
    """Renames columns by the first alias matching a trimmed, lower-cased header.

    ``fallback_contains`` maps a wanted name to substrings: when no alias
    matches, the first header containing one of them is used. A required name
    that resolves to nothing is an error naming it.
    """
    headers = {h.strip().lower(): h for h in df.columns}
    chosen: dict[str, str] = {}
    for name, names in aliases.items():
        for a in names:
            if a in headers:
                chosen[name] = headers[a]
                break
        if name not in chosen and fallback_contains and name in fallback_contains:
            for h in df.columns:
                if any(sub in h.lower() for sub in fallback_contains[name]):
                    chosen[name] = h
                    break
    missing = [r for r in required if r not in chosen]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}; headers are {df.columns}")
    return df.select(*[F.col(f"`{h}`").alias(n) for n, h in chosen.items()])


def coerce_numeric(df: DataFrame, ids: list[str], values: list[str]) -> DataFrame:
    """Parses text ids and values as numbers: a bad id drops its row (ids become
    longs, decimals truncated), a bad value becomes null (values become doubles,
    NaN as null)."""
    out = df
    for c in ids:
        out = out.withColumn(c, parse_id(c))
    for c in values:
        v = strip_space(F.col(c).cast("string")).try_cast("double")
        out = out.withColumn(c, F.when(~F.isnan(v), v))
    cond = F.lit(True)
    for c in ids:
        cond = cond & F.col(c).isNotNull()
    return out.filter(cond)


def pick_catalog_file(folder: str) -> str:
    """The catalogue file in ``folder``: ``metal_bands.csv``, then ``bands.csv``,
    then the largest CSV."""
    files = list_files(folder)
    for name in ("metal_bands.csv", "bands.csv"):
        if name in files:
            return os.path.join(folder, name)
    csvs = [f for f in files if f.lower().endswith(".csv")]
    if not csvs:
        raise FileNotFoundError(f"no catalogue CSV in {folder}")
    return os.path.join(folder, max(csvs, key=files.get))


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue CSV as typed ``(line_no, band_id, band_name, genre)``, invalid ids dropped.

    Columns are found by alias; without a name column the id text stands in
    for the name. ``line_no`` keeps file order: rows are sorted by file, block
    position and increasing id, then numbered without one partition.
    """
    raw = read_headered_csv(spark, path)
    headers = {h.strip().lower(): h for h in raw.columns}

    def first(names):
        return next((headers[a] for a in names if a in headers), None)

    id_col, name_col, genre_col = first(CATALOG_ID_ALIASES), first(CATALOG_NAME_ALIASES), first(CATALOG_GENRE_ALIASES)
    if id_col is None:
        raise ValueError(f"missing required column band_id; headers are {raw.columns}")
    pos = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                   F.monotonically_increasing_id())
    sel = raw.select(
        pos.alias("_pos"), F.col(f"`{id_col}`").alias("band_id"),
        (F.col(f"`{name_col}`") if name_col else F.col(f"`{id_col}`")).alias("band_name"),
        (F.col(f"`{genre_col}`") if genre_col else F.lit(None).cast("string")).alias("genre"))
    numbered = global_positions(sel, [F.col("_pos")], "line_no").drop("_pos")
    return numbered.select("line_no", parse_id("band_id").alias("band_id"), "band_name", "genre") \
        .filter(F.col("band_id").isNotNull())


def find_measurement_files(folder: str, family: str) -> str:
    """The CSV of one measurement family: ``acousticbrainz_<family>.csv``, else the
    first (by name) ``*-<family>.csv``, else the first ``*<family>*.csv``."""
    files = sorted(f for f in list_files(folder) if f.lower().endswith(".csv"))
    fixed = f"acousticbrainz_{family}.csv"
    if fixed in files:
        return os.path.join(folder, fixed)
    for test in (lambda f: f.endswith(f"-{family}.csv"), lambda f: family in f):
        hits = [f for f in files if test(f)]
        if hits:
            return os.path.join(folder, hits[0])
    raise FileNotFoundError(f"no CSV for family {family} in {folder}")


def scan_measurement_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """One measurement family CSV pruned to the recording key, ``submission_offset``
    and ``columns``; the recording key falls back to any header with ``mbid`` or
    ``recording``. Values are doubles (NaN as null) except key and scale. No value has
    a line break, so a file of any size is split among the cluster's tasks."""
    raw = read_headered_csv(spark, path, line_breaks=False)
    aliases = {"mbid": ["mbid", "recording_mbid"], "submission_offset": ["submission_offset"]}
    aliases.update({c: [c] for c in columns})
    df = conform_columns(raw, aliases, ["mbid"] + list(columns), {"mbid": ["mbid", "recording"]})
    text = {"key_key", "key_scale", "mbid"}
    out = [F.col("mbid")]
    out.append(parse_id("submission_offset").alias("submission_offset") if "submission_offset" in df.columns
               else F.lit(None).cast("bigint").alias("submission_offset"))
    for c in columns:
        if c in text:
            out.append(F.col(c))
        else:
            v = strip_space(F.col(c)).try_cast("double")
            out.append(F.when(~F.isnan(v), v).alias(c))
    return df.select(*out)


def scan_pairs(spark: SparkSession, path: str) -> DataFrame:
    """A label pair CSV as ``(band_id_a, band_id_b, score)`` under either naming
    scheme; a bad id drops the row, a bad score becomes null, and a missing column is an error."""
    df = conform_columns(read_headered_csv(spark, path), PAIR_ALIASES, ["band_id_a", "band_id_b", "score"])
    return coerce_numeric(df, ["band_id_a", "band_id_b"], ["score"]).select("band_id_a", "band_id_b", "score")
