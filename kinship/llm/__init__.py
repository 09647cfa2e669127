"""Preparation of text corpora and embeddings for language-model training.

Independent jobs (near-duplicate removal, source mixing, quality rules,
repeated-passage removal, personal-data masking, embedding near-duplicates,
sharding, line deduplication, token files, subword encoding, URL filters,
conversation tries, tokenizer alignment) built on Spark
DataFrames. Nothing outside this subpackage depends on it.
"""
