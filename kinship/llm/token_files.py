"""Token ids as flat binary files that training code memory-maps.

Documents are range-partitioned by id, and each partition writes three files:
``.ids`` (all token ids in a row, unsigned 16-bit integers if the vocabulary
allows, else 32-bit), ``.offsets`` (64-bit positions where documents begin, and
the end) and ``.docs`` (64-bit document ids), all little-endian. The index, a
Parquet table beside them, has a row per partition with the position of its
first token among all tokens, taken from prefix sums.

A task writes under a new name each time it runs. Only files of tasks that ended
well enter the index, so a lost executor leaves nothing half-written behind it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinship.llm.bpe import Vocabulary
from kinship.llm.subwords import read_definition
from kinship.sources.scratch import new_scratch

_INDEX = "part int, name string, width int, n_docs long, n_tokens long"


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in ascending order of id, each followed by ``end_id``, and write them below ``folder``.

    ``folder`` is new and on storage that all executors share. ``definition`` is a
    byte-level BPE in the ``tokenizers`` library's JSON format. A null or empty text
    is its end id alone. Rows with a null id come first, repeated rows are written
    as often as they occur, and an empty table gives an empty index. Only the id and
    text columns are read, so other columns may have any name.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        batch = next(batches, None)
        if batch is None:
            return
        vocabulary = Vocabulary(definition)
        kind = np.dtype("<u2" if len(vocabulary.size) <= 1 << 16 else "<u4")
        end = np.array([end_id], kind).tobytes()
        files, path = _filesystem(folder)
        files.create_dir(path, recursive=True)
        n_docs = n_tokens = 0
        with (files.open_output_stream(f"{path}/{name}.ids") as ids, files.open_output_stream(f"{path}/{name}.offsets") as offsets,
              files.open_output_stream(f"{path}/{name}.docs") as names):
            while batch is not None:
                starts = []
                for text in batch.column("_text"):
                    tokens = vocabulary.encode(text.as_py() or "")
                    ids.write(tokens.astype(kind).tobytes() + end)
                    starts.append(n_tokens)
                    n_tokens += len(tokens) + 1
                offsets.write(np.array(starts, "<i8").tobytes())
                # Ids that are null are stored as the least integer, which sorts where they stand.
                names.write(batch.column("_id").fill_null(-1 << 63).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs += batch.num_rows
                batch = next(batches, None)
            offsets.write(np.array([n_tokens], "<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": kind.itemsize, "n_docs": n_docs, "n_tokens": n_tokens}],
                                         schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    parts = data.repartitionByRange("_id").sortWithinPartitions("_id").mapInArrow(write, _INDEX)
    parts.write.parquet(os.path.join(folder, "parts"))
    index = docs.sparkSession.read.schema(_INDEX).parquet(os.path.join(folder, "parts"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    index.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long")).write.parquet(os.path.join(folder, "index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` from the files in ``folder``: where a document begins among all tokens, and its ids
    as little-endian unsigned 32-bit integers, end id included."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _filesystem(folder)

        def opened(name: str, kind: str) -> np.ndarray:
            if isinstance(files, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", kind, "r")
            with files.open_input_file(f"{path}/{name}") as f:
                return np.frombuffer(f.read(), kind)

        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, offsets, docs = (opened(f"{row['name']}.{x}", k) for x, k in (("ids", f"<u{row['width']}"), ("offsets", "<i8"), ("docs", "<i8")))
            first = 0
            while first < len(docs):  # a few million tokens at a time
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 21), side="right")) - 1)
                own = offsets[first:last + 1] - offsets[first]
                data = pa.py_buffer(ids[offsets[first]:offsets[last]].astype("<u4"))
                tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(own * 4), data]).cast(pa.binary())
                name = np.asarray(docs[first:last])
                yield pa.RecordBatch.from_arrays([pa.array(name, mask=name == -1 << 63), pa.array(offsets[first:last] + row["start"]), tokens], ["doc_id", "start", "ids"])
                first = last

    index = spark.read.parquet(os.path.join(folder, "index"))
    return index.repartition(max(1, index.count()), "name").mapInArrow(read, "doc_id long, start long, ids binary")


def tokenize_to_files(spark, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the tokens of ``documents`` to files in the session's scratch folder, and describe each document as read back.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    definition = read_definition(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = new_scratch(spark, "tokens")
    write_token_files(spark.read.parquet(f"{base}/documents.parquet"), folder, definition)
    return read_token_files(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
