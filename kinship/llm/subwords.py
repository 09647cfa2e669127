"""Subword encoding and decoding of documents, with a lexicon of the corpus's frequent words.

Spark counts the words of all documents; the most frequent ones become a
transducer (see ``bpe``), which is built once, sent to every executor as a file
and memory-mapped there. Its size is bounded, whatever the corpus.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm.bpe import Vocabulary, WordEncoder, compile_lexicon, map_lexicon, pretokens, save_lexicon
from kinship.llm.wordhash import text_chunks
from kinship.sources.scratch import materialize

LEXICON_WORDS = 100_000
_COUNTED = 1 << 18  # distinct words that a task counts before it passes them on


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON definition, read where the driver can open ``path`` or else by Spark."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("_text"):
            counts.update(pretokens(text.as_py() or "") or ())
            if len(counts) > _COUNTED:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = LEXICON_WORDS, max_bytes: int = 40) -> list[str]:
    """Up to ``most`` of the documents' most frequent pre-tokens that aren't longer than ``max_bytes``, in alphabetical order where room is short."""
    counts = docs.select(F.col(text_col).alias("_text")).mapInArrow(_count_words, "word string, n long")
    counts = counts.filter(F.octet_length("word") <= max_bytes).groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts.withColumn("level", F.floor(F.log2("n") * 8).cast("int")), "words")
    room, last = most, None
    for level, n in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):  # a few hundred levels at most
        if n > room:
            last = level
            break
        room -= n
    whole = counts if last is None else counts.filter(F.col("level") > last)
    rest = counts.filter(F.col("level") == last).orderBy("word").limit(room)
    return [r["word"] for r in whole.select("word").union(rest.select("word")).collect()]


def send_lexicon(spark: SparkSession, definition: str, words: list[str]) -> str:
    """Compile ``words`` and send the file to all executors; returns the file's name there."""
    vocabulary = Vocabulary(definition)
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"{uuid.uuid4().hex}.lexicon")
    save_lexicon(compile_lexicon({w: vocabulary.encode(w).tolist() for w in words}), path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, lexicon: str) -> Iterator[pa.RecordBatch]:
    """``(_id, ids)`` for batches of ``(_id, _text)``, with the help of the lexicon file of that name."""
    encoder = WordEncoder(vocabulary, map_lexicon(SparkFiles.get(lexicon)))
    for batch in batches:
        for part in text_chunks(batch, "_text"):
            ids = encoder.encode(pc.fill_null(part.column("_text"), "").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(ids, pa.binary())], ["_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """``(_id, ids, text)`` for batches of ``(_id, ids)``."""
    for batch in batches:
        for part in text_chunks(batch, "ids"):
            texts = [vocabulary.decode(np.frombuffer(x.as_buffer(), "<u4")).decode() for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("ids"), pa.array(texts, pa.string())], ["_id", "ids", "text"])


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``(id, ids)``: every text's token ids as little-endian unsigned 32-bit integers.

    They are those of the ``tokenizers`` library for the JSON ``definition`` of a
    byte-level BPE, without special tokens added. A null or empty text has no ids.
    Every row gives a row, also a repeated one or one without an id. Only the id and
    text columns are read, so other columns may have any name.

    With ``decoded`` there is also the ``text`` that ``decode_documents`` gives for the
    ids. The Python process that encodes then decodes too; apart, each task needs two.
    """
    lexicon = send_lexicon(docs.sparkSession, definition, frequent_words(docs, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        encoded = _encode(batches, vocabulary, lexicon)
        return _decode(encoded, vocabulary) if decoded else encoded

    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return data.mapInArrow(run, "_id long, ids binary" + ", text string" * decoded).withColumnRenamed("_id", id_col)


def decode_documents(encoded: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded(id, ids)`` with the ``text`` that the ids stand for, special tokens included."""
    rows = encoded.select(F.col(id_col).alias("_id"), "ids").mapInArrow(lambda batches: _decode(batches, Vocabulary(definition)), "_id long, ids binary, text string")
    return rows.withColumnRenamed("_id", id_col)


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and of the text decoded from them.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = encode_documents(docs, definition, decoded=True)
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("text", 256).alias("decoded_sha256"))


def encode_and_decode(spark, base: str) -> DataFrame:
    """The round trip of every document of ``documents``."""
    return round_trip(spark.read.parquet(f"{base}/documents.parquet"))
