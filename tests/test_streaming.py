"""Resumable ingestion: stop, resume and replay give the batch result exactly."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from kinship.operators import catalog as C
from kinship.operators import labels as L
from kinship.sources.tables import read_table
from kinship.streaming import ingest as I
from tests.conftest import data_dir


def _write_parts(table, folder, parts, start=0):
    ids = table.column("fetch_id").to_pylist()
    lo, hi = min(ids), max(ids)
    width = (hi - lo) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for p in range(parts):
        mask = pc.and_(pc.greater_equal(table["fetch_id"], lo + p * width),
                       pc.less(table["fetch_id"], lo + (p + 1) * width))
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{start + p:03d}.parquet"))


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_page_ingest_resume_and_replay(spark, scratch_dir):
    base = data_dir("odd")
    table = pq.read_table(os.path.join(base, "similar_pages.parquet"))
    staging = os.path.join(scratch_dir, "staging")
    _write_parts(table, staging, 6)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    files = sorted(os.listdir(staging))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    # First run sees half of the files, one per micro-batch.
    for f in files[:3]:
        os.link(os.path.join(staging, f), os.path.join(source, f))
    I.ingest_page_labels(spark, source, out, ckpt, max_files_per_trigger=1)
    for f in files[3:]:
        os.link(os.path.join(staging, f), os.path.join(source, f))
    I.ingest_page_labels(spark, source, out, ckpt, max_files_per_trigger=1)
    pages = read_table(spark, base, "similar_pages", ["fetch_id", "band_id", "status", "body"])
    want = _multiset(L.finished_page_edges(pages))
    assert _multiset(I.read_edges(spark, out)) == want
    # Forget the last commit: the last batch runs again and must not double its edges.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    I.ingest_page_labels(spark, source, out, ckpt, max_files_per_trigger=1)
    assert _multiset(I.read_edges(spark, out)) == want
    finished = sorted(r["band_id"] for r in I.read_finished(spark, out).collect())
    assert finished == sorted(r["band_id"] for r in L.finishing_page_fetches(pages).collect())


def test_api_ingest_matches_batch(spark, scratch_dir):
    base = data_dir("odd")
    table = pq.read_table(os.path.join(base, "similar_api.parquet"))
    source = os.path.join(scratch_dir, "source")
    _write_parts(table, source, 4)
    cat = read_table(spark, base, "band_catalog", ["line_no", "band_id", "band_name", "genre"])
    index = C.name_index(C.drop_blank_names(C.conform_catalog(cat)))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    I.ingest_api_labels(spark, source, out, ckpt, index, max_files_per_trigger=2)
    I.ingest_api_labels(spark, source, out, ckpt, index, max_files_per_trigger=2)
    responses = read_table(spark, base, "similar_api", ["fetch_id", "band_id", "band_name", "status", "body"])
    want = _multiset(L.finished_api_edges(responses, index))
    assert _multiset(I.read_edges(spark, out, I.API_EDGE_SCHEMA)) == want
