"""Raw text readers and the end-to-end pipeline jobs.

The dump lines, catalogue rows and CSV files written here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kinship.sources import text_files as T
from kinship.sources.listing import is_file


def test_scan_dump_keeps_quotes_and_markers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "url")
    with open(path, "w") as f:
        f.write('1\tg1\thttps://x/bands/"Q"/10\textra\n')
        f.write("2\tg2\t\\N\n")
        f.write("3\tg3\tNA\n")
        f.write("4\tg4\t\n")
    rows = [tuple(r) for r in T.scan_dump(spark, path, T.DUMP_COLUMNS["url"]).orderBy("url_id").collect()]
    assert rows == [("1", 'https://x/bands/"Q"/10'), ("2", "\\N"), ("3", "NA"), ("4", "")]


def test_scan_catalog_aliases_order_and_bad_ids(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "cat")
    os.makedirs(folder)
    with open(os.path.join(folder, "bands.csv"), "w") as f:
        f.write('Band ID,Name,Genre\n')
        f.write('10,"Alpha, ""The""",Black Metal\n')
        f.write('N/A,Nobody,Doom\n')
        f.write(' 12.0 ,Twelve,\n')
        f.write('13x,Bad,Thrash\n')
        f.write('10,Alpha again,Death Metal\n')
    path = T.pick_catalog_file(folder)
    rows = [tuple(r) for r in T.scan_catalog(spark, path).orderBy("line_no").collect()]
    assert [(r[1], r[2], r[3]) for r in rows] == [(10, 'Alpha, "The"', "Black Metal"), (12, "Twelve", None),
                                                  (10, "Alpha again", "Death Metal")]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_conform_columns_requires(spark):
    df = spark.createDataFrame([("1", "x")], "`Recording MBID` string, bpm string")
    got = T.conform_columns(df, {"mbid": ["mbid"], "bpm": ["bpm"]}, ["mbid", "bpm"], {"mbid": ["mbid", "recording"]})
    assert got.columns == ["mbid", "bpm"]
    with pytest.raises(ValueError):
        T.conform_columns(df, {"key_key": ["key_key"]}, ["key_key"])


def test_measurement_csv_and_pairs(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ab")
    os.makedirs(folder)
    for fam in ("lowlevel", "rhythm", "tonal"):
        with open(os.path.join(folder, f"acousticbrainz-features-20220101-{fam}.csv"), "w") as f:
            f.write("mbid,submission_offset,bpm,danceability,onset_rate,extra\n")
            f.write("m1,0,120.5,NaN,x,1\n")
    path = T.find_measurement_files(folder, "rhythm")
    assert path.endswith("-rhythm.csv")
    row = T.scan_measurement_csv(spark, path, ["bpm", "danceability", "onset_rate"]).first()
    assert (row["mbid"], row["submission_offset"], row["bpm"], row["danceability"], row["onset_rate"]) == \
        ("m1", 0, 120.5, None, None)
    pairs = os.path.join(scratch_dir, "pairs.csv")
    with open(pairs, "w") as f:
        f.write("band_id,similar_band_id,match_score\n1,2,0.5\nx,3,0.1\n4,5,n/a\n")
    assert sorted(tuple(r) for r in T.scan_pairs(spark, pairs).collect()) == [(1, 2, 0.5), (4, 5, None)]


def test_large_measurement_file_is_shared_among_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "acousticbrainz_rhythm.csv")
    with open(path, "w") as f:
        f.write("mbid,submission_offset,bpm\n")
        f.writelines(f"m{i},{i % 3},{i / 7}\n" for i in range(60000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "131072")
    try:
        df = T.scan_measurement_csv(spark, path, ["bpm"])
        assert df.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(map(tuple, df.collect())) == sorted((f"m{i}", i % 3, i / 7) for i in range(60000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_file_or_folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "one.parquet")
    spark.range(3).coalesce(1).write.parquet(path)
    part = next(f for f in os.listdir(path) if f.startswith("part-"))
    assert is_file(os.path.join(path, part)) and not is_file(path) and not is_file(f"file:{path}/")
