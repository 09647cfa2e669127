"""kinship: entity similarity at scale on Spark.

Links catalogue entities to a registry, rolls per-item measurements up into
feature vectors, extracts "A is similar to B" labels from stored pages and API
responses, splits them without leakage, retrieves exact or approximate nearest
neighbours, scores them and exports embeddings. Every job is a function from
Spark DataFrames to DataFrames.
"""
