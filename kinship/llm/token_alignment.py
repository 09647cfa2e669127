"""Alignment of two tokenizers' ids on the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the
same byte, the text can be cut for both; between two such places lies a group: the
least stretch that both spell with whole tokens. The cumulative ends of either side
are looked up in a dictionary from end to index, and the keys that both have, in
order, slice the two id lists into groups. Tokens of a group whose bytes overlap are
linked. How often two ids are linked in the whole corpus tells which ids of one
vocabulary stand for which of the other.

Pairs of ids are counted within blocks of documents first, so even the commonest
pair crosses the network once per block. The corpus-wide counts come back the same
way, to the blocks that asked for them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm.bpe import Vocabulary
from kinship.llm.subwords import read_definition
from kinship.llm.wordhash import text_chunks
from kinship.sources.scratch import materialize

BLOCK_BYTES = 8 << 20  # text whose pairs are counted together
_BLOCKS = "block string, docs binary, ids array<long>, digests array<string>, pairs array<long>, counts array<long>, links binary"
_FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Pieces:
    """A ``sentencepiece`` model with the bytes of its pieces; it encodes texts as if a space stood before them."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.processor.get_piece_size()
        spelled = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.processor.id_to_piece, range(count)))]
        self.size = np.array([len(p) for p in spelled])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.int64)

    spell = Vocabulary.spell


class Aligner:
    """Aligns the ids of a byte-level BPE (first) with those of a ``sentencepiece`` model (second)."""

    def __init__(self, definition: str, model: bytes):
        self.first, self.second = Vocabulary(definition, plain=True), Pieces(model)
        sides = ((len(self.first.size), "|"), (len(self.second.size), ";"))
        # Each id as written inside its side of a group, and as written at the side's end.
        self.names = [f"{i}{after}" for n, last in sides for i in range(n) for after in (",", last)]

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """``(a, b, a_cuts, b_cuts)``: both id lists, and where in them the groups end; None if a side doesn't spell the text."""
        spaced = f" {text}"
        data = np.frombuffer(spaced.encode(), np.uint8)
        a, b = self.first.encode(spaced), self.second.encode(text)
        if not text or not all(np.array_equal(side.spell(ids), data) for side, ids in ((self.first, a), (self.second, b))):
            return None
        at_a, at_b = ({end: k for k, end in enumerate(np.cumsum(side.size[ids]).tolist(), 1)} for side, ids in ((self.first, a), (self.second, b)))
        common = sorted(at_a.keys() & at_b.keys())
        return a, b, np.array([at_a[e] for e in common]), np.array([at_b[e] for e in common])

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all linked tokens, pair by pair. Each place where a token of either side ends closes one overlap."""
        ends_a, ends_b = np.cumsum(self.first.size[a]), np.cumsum(self.second.size[b])
        ends = np.union1d(ends_a, ends_b)
        return a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]

    def write_groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(a) + len(b), np.int64)
        for ids, cuts, before, first in ((a, a_cuts, np.append(0, b_cuts), 0), (b, b_cuts, a_cuts, 2 * len(self.first.size))):
            last = np.zeros(len(ids), np.int64)
            last[cuts - 1] = 1
            group = np.cumsum(last) - last
            order[np.arange(len(ids)) + before[group]] = first + 2 * ids.astype(np.int64) + last
        return "".join(map(self.names.__getitem__, order.tolist()))[:-1]


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of these files, built once per Python worker."""
    return Aligner(definition, model)


def align_documents(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, groups)``: each text's aligned ids as ``write_groups`` writes them; empty for a null or empty text, or one that
    a tokenizer doesn't spell byte by byte."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for batch in batches:
            for part in text_chunks(batch, "_text"):
                found = [own.align(t or "") for t in part.column("_text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(["" if x is None else own.write_groups(*x) for x in found], pa.string())], ["_id", "groups"])

    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return data.mapInArrow(groups, "_id long, groups string").withColumnRenamed("_id", id_col)


def _pack(values: np.ndarray) -> bytes:
    """32-bit integers, compressed with equal bytes of all values side by side."""
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def link_statistics(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens align, and how usual its links are in all of ``docs``.

    Columns: the id; ``n_a``, ``n_b``, tokens of either side; ``n_groups``; ``n_links``; ``n_best``, links to the first
    id that the second one is linked with most often in the corpus, ties included; ``count_sum``, the corpus-wide counts
    of its links added up; ``groups_sha256``, the hash of its groups as ``align_documents`` gives them. A null or empty
    text, or one that a tokenizer doesn't spell byte by byte, has zeros and an empty hash. Repeated rows count and give
    results as often as they occur, a null id stays null, an empty table gives no rows. Other columns aren't read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for batch in batches:
            for part in text_chunks(batch, "_text", BLOCK_BYTES):
                figures, digests, pairs = [], [], [np.empty(0, np.int64)]
                for text in part.column("_text"):
                    found = own.align(text.as_py() or "")
                    if found is None:
                        figures.append((0, 0, 0, 0))
                        digests.append("")
                        continue
                    a, b = own.links(*found[:2])
                    pairs.append(b.astype(np.int64) << 32 | a)
                    figures.append((len(found[0]), len(found[1]), len(found[2]), len(a)))
                    digests.append(hashlib.sha256(own.write_groups(*found).encode()).hexdigest())
                coded = pa.array(np.concatenate(pairs)).dictionary_encode()
                links = coded.indices.to_numpy()
                counts = np.bincount(links, minlength=len(coded.dictionary))
                yield pa.RecordBatch.from_pylist([{"block": hashlib.md5(os.urandom(16)).hexdigest(), "docs": np.array(figures, "<i8").tobytes(), "ids": part.column("_id").to_pylist(),
                                                   "digests": digests, "pairs": coded.dictionary.to_numpy(), "counts": counts, "links": _pack(links)}], schema=schema)

    schema = pa.schema([("block", pa.string()), ("docs", pa.binary()), ("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.string())),
                        ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("links", pa.binary())])
    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    blocks = materialize(data.mapInArrow(count, _BLOCKS), "blocks")

    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "x")).select("block", "at", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    totals = materialize(asked.groupBy("pair").agg(F.sum("n").alias("total")), "pairs")
    of_second = totals.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("total").alias("most"))  # at most one row per id of the second vocabulary
    known = totals.withColumn("b", F.shiftright("pair", 32)).join(F.broadcast(of_second), "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = asked.join(known, "pair").select(F.col("block").alias("asker"), "at", "total", "best")

    def judge(key: tuple, block: pa.Table, answer: pa.Table) -> pa.Table:
        order = np.argsort(answer.column("at").to_numpy())
        total, best = answer.column("total").to_numpy()[order], answer.column("best").to_numpy()[order]
        row = block.to_pylist()[0]
        figures = np.frombuffer(row["docs"], "<i8").reshape(-1, 4)
        bounds = np.append(0, np.cumsum(figures[:, 3]))
        links = _unpack(row["links"])
        sums = [np.append(0, np.cumsum(x[links], dtype=np.int64)) if len(links) else np.zeros(1, np.int64) for x in (best, total)]
        columns = [*figures.T, *(s[bounds[1:]] - s[bounds[:-1]] for s in sums)]
        return pa.table([pa.array(row["ids"], pa.int64()), *(pa.array(np.ascontiguousarray(c)) for c in columns), pa.array(row["digests"], pa.string())], names=["_id", *_FIGURES, "groups_sha256"])

    rows = blocks.select("block", "docs", "ids", "digests", "links").groupBy("block").cogroup(answers.groupBy("asker"))
    return rows.applyInArrow(judge, f"_id long, {', '.join(f'{f} long' for f in _FIGURES)}, groups_sha256 string").withColumnRenamed("_id", id_col)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A binary model file, read where the driver can open ``path`` or else by Spark."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def compare_tokenizers(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Link statistics of every document of ``documents``, for ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``folder``
    (default: the one TOKENIZER_DIR names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = read_definition(spark, os.path.join(folder, "byte_bpe_50k.json")), read_model(spark, os.path.join(folder, "piece_bpe_32k.model"))
    return link_statistics(spark.read.parquet(f"{base}/documents.parquet"), *files)
