"""Resumable ingestion of stored similar-artist fetches with Structured Streaming.

Fetches arrive as Parquet files in a folder. A file stream, triggered with
``availableNow``, hands each micro-batch to ``foreachBatch``, which

1. picks the fetch that finishes each band not finished by an *earlier*
   batch (anti-join against the ledger's earlier partitions),
2. extracts that fetch's edges,
3. writes the edges and the finished band ids as one batch of an append-only
   batch table (``sources.batch_table``): the rows go to a new run folder and
   become visible with one commit row.

A replayed batch (after a crash, or from the checkpoint's last uncommitted
offset) finds itself committed and writes nothing, or, if its earlier attempt
never committed, writes a new run; so edges are neither lost nor doubled, and
nothing is ever overwritten. A restart from the checkpoint resumes after the
last committed batch. No state store or watermark is needed: the ledger is
the state, kept as a table in the output folder, and bands with no edges are
recorded as finished too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinship.operators import labels as L
from kinship.sources import batch_table as BT
from kinship.sources.listing import is_file
from kinship.sources.tables import schema_ddl

EDGE_DIR = "edges"
LEDGER_DIR = "ledger"


LEDGER_SCHEMA = "band_id bigint, fetch_id bigint"


def _unfinished(spark: SparkSession, firsts: DataFrame, out: str, batch_id: int) -> DataFrame:
    prior = BT.read_table(spark, out, LEDGER_DIR, LEDGER_SCHEMA, before_batch=batch_id).select("band_id")
    return firsts.join(prior, "band_id", "left_anti")


def page_batch_writer(out: str):
    """``foreachBatch`` body for stored HTML pages."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if BT.is_committed(spark, os.path.join(out, "_commits"), batch_id):
            return
        fetches = batch.select("fetch_id", "band_id", "status", "body")
        firsts = _unfinished(spark, L.finishing_page_fetches(fetches), out, batch_id).cache()
        chosen = fetches.join(firsts.select("fetch_id"), "fetch_id", "left_semi")
        edges = L.html_edges(chosen).select("band_id", "similar_band_id", "similar_band_name", "score")
        BT.write_batch({EDGE_DIR: edges, LEDGER_DIR: firsts.select("band_id", "fetch_id")}, out, batch_id)
        firsts.unpersist()

    return process


def api_batch_writer(out: str, index: DataFrame):
    """``foreachBatch`` body for stored API responses; ``index`` maps name keys to band ids."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if BT.is_committed(spark, os.path.join(out, "_commits"), batch_id):
            return
        fetches = batch.select("fetch_id", "band_id", "band_name", "status", "body").distinct()
        firsts = _unfinished(spark, L.finishing_api_fetches(fetches), out, batch_id).cache()
        chosen = fetches.join(firsts.select("fetch_id"), "fetch_id", "left_semi")
        sent = chosen.select("fetch_id", "band_name").distinct()
        edges = (L.resolve_names(L.json_edges(chosen), index).join(sent, "fetch_id")
                 .select("band_id", "band_name", "similar_name", "similar_band_id", "match_score"))
        BT.write_batch({EDGE_DIR: edges, LEDGER_DIR: firsts.select("band_id", "fetch_id")}, out, batch_id)
        firsts.unpersist()

    return process


def _run(spark: SparkSession, source: str, table: str, checkpoint: str, process,
         max_files_per_trigger: int | None) -> None:
    reader = spark.readStream.schema(schema_ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(source):
        # A single Parquet file: watch its folder for files of that name only.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_page_labels(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every stored page fetch under ``source`` not yet processed.

    A band is finished by its first ``ok`` fetch (see ``labels.triage_pages``);
    retry fetches leave it pending. Edges go to ``<out>/edges`` and finished
    band ids to ``<out>/ledger``.
    """
    _run(spark, source, "similar_pages", checkpoint, page_batch_writer(out), max_files_per_trigger)


def ingest_api_labels(spark: SparkSession, source: str, out: str, checkpoint: str, index: DataFrame,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every stored API response under ``source`` not yet processed.

    Every fetch finishes its band, whatever its class; only a finishing fetch
    classed ``ok`` yields held-out edges, with names resolved through ``index``.
    """
    _run(spark, source, "similar_api", checkpoint, api_batch_writer(out, index), max_files_per_trigger)


PAGE_EDGE_SCHEMA = "band_id bigint, similar_band_id bigint, similar_band_name string, score bigint"
API_EDGE_SCHEMA = "band_id bigint, band_name string, similar_name string, similar_band_id bigint, match_score double"


def read_edges(spark: SparkSession, out: str, schema: str = PAGE_EDGE_SCHEMA) -> DataFrame:
    """The ingested edge table (committed batches only), without batch columns."""
    return BT.read_table(spark, out, EDGE_DIR, schema).drop("batch_id")


def read_finished(spark: SparkSession, out: str) -> DataFrame:
    """Distinct finished band ids from the ledger table."""
    return BT.read_table(spark, out, LEDGER_DIR, LEDGER_SCHEMA).select("band_id").distinct()
