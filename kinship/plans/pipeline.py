"""End-to-end jobs taking input and output locations, as a scheduler runs them.

Each ``run_*`` reads the input tables under ``base``, writes its tables under
``out`` and returns its report DataFrames. From a shell:

    python -m kinship.plans.pipeline <job> <input folder> <output folder> [checkpoint folder]

with ``job`` one of ``linkage``, ``name_links``, ``features``, ``vectors``, ``page_labels``,
``api_labels``, ``splits``, ``baseline``, ``train``, ``export``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.operators import features as FE
from kinship.operators import linkage as LK
from kinship.operators import reports as RP
from kinship.operators import splits as S
from kinship.plans import build as B
from kinship.plans import derive as D
from kinship.plans import labeling as LB
from kinship.plans import modeling as MD
from kinship.plans import retrieval as RT
from kinship.sources import files
from kinship.sources.scratch import materialize
from kinship.sources.tables import table_path
from kinship.streaming import ingest as I


def run_linkage(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Link catalogue bands to registry artists; write the linkage table sorted by id."""
    files.write_table(D.linkage(spark, base), os.path.join(out, "linkage"), ["ma_band_id"])
    return {"linkage_coverage": RT.linkage_coverage(spark, base)}


def run_name_links(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Write links that names propose for bands without one, in the linkage table's columns; report how far names can be trusted."""
    matches = materialize(B.link_bands_by_name(spark, base), "name-matches")
    files.write_table(matches.filter("evidence = 'new'").drop("evidence"), os.path.join(out, "name_links"), ["ma_band_id"])
    return {"name_match_precision": LK.name_match_precision(matches)}


def run_features(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Roll recordings up to band features; write them sorted by band id."""
    files.write_table(D.band_features(spark, base), os.path.join(out, "band_features"), ["ma_band_id"])
    return {"coverage_funnel": RT.coverage_funnel(spark, base), "feature_profile": RT.feature_profile(spark, base),
            "top_values": RT.top_values(spark, base)}


def run_vectors(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Write vectors with dimension names, the scaler and the valid page pairs."""
    vectors, scaler = D.vectors_and_scaler(spark, base)
    width = vectors.select(F.size("features").alias("w")).first()
    names = vocab.vector_dimension_names(width is None or width["w"] > 20)
    files.save_feature_store(vectors, FE.scaler_table(scaler), names, os.path.join(out, "feature_store"))
    files.write_table(D.valid_pairs(spark, base), os.path.join(out, "valid_pairs"), ["band_id_a", "band_id_b"])
    return {"vector_profile": RT.vector_profile(spark, base), "pair_stats": LB.pair_stats(spark, base)}


def run_page_labels(spark: SparkSession, source: str, out: str, checkpoint: str) -> dict[str, DataFrame]:
    """Ingest stored pages under ``source`` (resumable); report edge statistics."""
    I.ingest_page_labels(spark, source, out, checkpoint)
    edges = I.read_edges(spark, out)
    return {"edge_stats": RP.edge_stats(edges), "most_recommended": RP.most_recommended(edges)}


def run_api_labels(spark: SparkSession, base: str, source: str, out: str, checkpoint: str) -> dict[str, DataFrame]:
    """Ingest stored API responses under ``source`` (resumable), resolving names
    against the catalogue under ``base``; report held-out statistics."""
    I.ingest_api_labels(spark, source, out, checkpoint, D.name_index(spark, base))
    return {"heldout_stats": RP.heldout_stats(I.read_edges(spark, out, I.API_EDGE_SCHEMA))}


def run_splits(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Split valid pairs by source band; write one table per split; fail on leakage."""
    pairs = LB.split_label_pairs(spark, base)
    leak = S.split_leakage(pairs)
    shared = leak.agg(F.sum("shared").alias("s")).first()["s"] or 0
    if shared:
        raise AssertionError(f"{shared} source bands appear in more than one split")
    files.write_table(pairs, os.path.join(out, "pairs"), ["band_id_a", "band_id_b"], partition_by="split")
    return {"split_stats": LB.split_stats(spark, base), "split_leakage": leak}


def run_baseline(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Cosine baseline: write predictions; report metrics and similarity statistics."""
    files.write_predictions(D.neighbours(spark, base), os.path.join(out, "baseline_predictions"))
    return {"baseline_cosine_report": RT.baseline_cosine_report(spark, base),
            "similarity_stats": RT.similarity_stats(spark, base)}


def run_train(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Train the encoder; save it with metadata and history; report its metrics."""
    model = os.path.join(out, "model")
    MD.save_trained(spark, base, model)
    return {"history": files.load_model(spark, model)[2], "evaluation": MD.evaluate_band_encoder(spark, base),
            "training_readiness": LB.training_readiness(spark, base)}


def run_export(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Embed every band with the trained encoder; write wide CSV and the SQL script."""
    emb = MD.band_embeddings(spark, base)
    names = D.band_names(spark, base)
    files.write_wide(files.to_wide(emb, names, MD.EMBED_DIM), os.path.join(out, "band_embeddings"))
    files.write_script(files.pgvector_lines(emb, names, MD.EMBED_DIM), os.path.join(out, "load_embeddings_sql"))
    return {"embedding_audit": RP.embedding_audit(emb, names)}


def main(argv: list[str]) -> None:
    job, base, out = argv[0], argv[1], argv[2]
    ckpt = argv[3] if len(argv) > 3 else os.path.join(out, "_stream_checkpoints")
    spark = SparkSession.builder.appName(f"kinship-{job}").getOrCreate()
    runs = {
        "linkage": lambda: run_linkage(spark, base, out),
        "name_links": lambda: run_name_links(spark, base, out),
        "features": lambda: run_features(spark, base, out),
        "vectors": lambda: run_vectors(spark, base, out),
        "page_labels": lambda: run_page_labels(spark, table_path(base, "similar_pages"), os.path.join(out, "page_labels"),
                                               os.path.join(ckpt, "pages")),
        "api_labels": lambda: run_api_labels(spark, base, table_path(base, "similar_api"),
                                             os.path.join(out, "api_labels"), os.path.join(ckpt, "api")),
        "splits": lambda: run_splits(spark, base, out),
        "baseline": lambda: run_baseline(spark, base, out),
        "train": lambda: run_train(spark, base, out),
        "export": lambda: run_export(spark, base, out),
    }
    for name, df in runs[job]().items():
        print(f"== {name}")
        df.show(50, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
