"""Removal of passages that documents repeat word for word.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Spark
gathers equal hashes, finds the document with the smallest id that holds each,
and all later documents lose the words of that window; overlapping windows
merge into maximal removal intervals.

A window costs about ten bytes of shuffle: hashes travel as packed arrays, one
per chunk of text and hash range. Inside a chunk only the first document's copy
of a window travels, so a passage found in a third of all documents is reduced
before the shuffle. The number of hash ranges follows the size of the text, and
chunks grow with it, so that arrays don't shrink to single windows.

Windows are compared by 64 bits of hash, not word by word. Among n different
windows some n * n / 2**65 pairs look equal by chance: none in a terabyte, and a few
thousand in many terabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.wordhash import CHUNK_BYTES, text_chunks, window_hashes, word_hashes

RANGE_BYTES = 16 << 20  # text bytes whose windows make up one hash range
ROW_BYTES = 400  # text bytes of a chunk for each hash range: some 64 windows
MOST_BYTES = 32 << 20  # text bytes of a chunk at most, to bound a task's memory
_PLACES = ["ids", "counts", "steps"]
_PACKED = "bucket int, chunk long, ids binary, counts binary, steps binary, high binary, low binary"
_FOUND = "chunk long, ids binary, counts binary, steps binary"


def _narrow(values: np.ndarray) -> bytes:
    """Unsigned integers in the smallest width that holds them, after a byte that names the width."""
    width = next(w for w in (1, 2, 4, 8) if not len(values) or int(values.max()) < 1 << 8 * w)
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def _pack_places(ids: np.ndarray, at: np.ndarray, chunk: int) -> tuple[bytes, bytes, bytes]:
    """Windows, in order of document and position, as small differences: documents, windows in each (nothing if all have one), and steps between those."""
    first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (at[1:] <= at[:-1])])
    steps = np.diff(at, prepend=0)
    steps[first] = at[first]
    counts = np.diff(first, append=len(at)) if len(first) < len(at) else first[:0]
    return _narrow(np.diff(ids[first], prepend=chunk).astype(np.uint64)), _narrow(counts), _narrow(steps)


def _unpack_places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Document and position of each window of a row."""
    ids, counts, steps = (_wide(row[name]) for name in _PLACES)
    counts = counts if len(counts) else np.ones_like(ids)
    first = np.cumsum(counts) - counts
    at = np.cumsum(steps)
    return np.repeat(np.cumsum(ids) + row["chunk"], counts), at - np.repeat(at[first] - steps[first], counts)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` text bytes; a longer text stands alone."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.column("_text").nbytes
        if total >= size:
            yield from text_chunks(pa.Table.from_batches(held), "_text", size)
            held, total = [], 0
    if held:
        yield from text_chunks(pa.Table.from_batches(held), "_text", size)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys with the indexes of each, in order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[order][cuts], np.split(order, cuts[1:]) if len(keys) else []


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "chunk": pa.int64()}
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.binary())) for c, n in zip(columns, names)], names)


def _pack(batches: Iterator[pa.RecordBatch], width: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Hash the windows of each chunk of documents and pack them by hash range.

    A window that an earlier document of the chunk holds is known to be repeated.
    Such windows make one row without hashes that only passes through.
    """
    names = ["bucket", "chunk", *_PLACES, "high", "low"]
    for part in _chunks(batches, min(max(CHUNK_BYTES, ranges * ROW_BYTES), MOST_BYTES)):
        ids = part.column("_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        words, offsets = word_hashes(part.column("_text").take(pa.array(order)))
        hashes, at = window_hashes(words, offsets, width)
        if not len(hashes):
            continue
        doc = np.searchsorted(offsets, at, side="right") - 1
        by_hash = np.argsort(hashes, kind="stable")
        new = np.r_[True, hashes[by_hash][1:] != hashes[by_hash][:-1]]
        holder = np.empty(len(hashes), np.int64)  # the first document of the chunk with this window
        holder[by_hash] = doc[by_hash][np.flatnonzero(new)[np.cumsum(new) - 1]]
        known = ids[holder] != ids[doc]
        at, holds, chunk = at - offsets[doc], ids[doc], int(ids[0])

        rows = [(chunk % ranges, chunk, *_pack_places(holds[known], at[known], chunk), None, None)] if known.any() else []
        sent = np.flatnonzero(~known)
        for bucket, i in zip(*_groups((hashes[sent] % np.uint64(ranges)).astype(np.int64))):
            k = sent[i]
            rest = hashes[k] // np.uint64(ranges)  # 56 bits of it, as the range tells the others
            high = (rest >> np.uint64(32)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            rows.append((int(bucket), chunk, *_pack_places(holds[k], at[k], chunk), high.tobytes(), rest.astype("<u4").tobytes()))
            if len(rows) == 1024:
                yield _rows(rows, names)
                rows = []
        if rows:
            yield _rows(rows, names)


def _resolve(table: pa.Table) -> pa.Table:
    """Of the windows of one hash range those that a document with a smaller id also holds, a row for each chunk."""
    hashes, ids, at, source, chunks = [], [], [], [], table.column("chunk").to_pylist()
    repeated = []
    for n, row in enumerate(table.to_pylist()):
        found = _unpack_places(row)
        if row["low"] is None:
            repeated.append((n, *found))
            continue
        high = np.zeros((len(found[0]), 4), np.uint8)
        high[:, :3] = np.frombuffer(row["high"], np.uint8).reshape(-1, 3)
        hashes.append(high.view("<u4")[:, 0].astype(np.uint64) << np.uint64(32) | np.frombuffer(row["low"], "<u4"))
        ids.append(found[0])
        at.append(found[1])
        source.append(np.full(len(found[0]), n, np.int32))
    if hashes:
        hashes, ids, at, source = map(np.concatenate, (hashes, ids, at, source))
        order = np.argsort(hashes)
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
        least = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        later = np.sort(order[ids[order] > least])
        repeated += [(n, ids[later[k]], at[later[k]]) for n, k in zip(*_groups(source[later]))]
    rows = [(chunks[n], *_pack_places(i, where, chunks[n])) for n, i, where in repeated]
    return pa.Table.from_batches([_rows(rows, ["chunk", *_PLACES])])


def _gather(table: pa.Table) -> pa.Table:
    """One row per document of a chunk with the places of all its repeated windows."""
    ids, places = map(np.concatenate, zip(*map(_unpack_places, table.to_pylist())))
    found, where = _groups(ids)
    return pa.table({"_id": pa.array(found, pa.int64()), "_at": pa.array([np.sort(places[k]).astype(np.int32) for k in where], pa.list_(pa.int32()))})


def removal_intervals(at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals ``(starts, ends)`` of words that the windows beginning at ``at`` cover."""
    at = np.unique(at)
    if not len(at):
        return at, at
    gap = np.flatnonzero(np.diff(at) > width)
    return at[np.r_[0, gap + 1]], at[np.r_[gap, len(at) - 1]] + width


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        for part in text_chunks(batch, "_text"):
            counts, texts, spans = [], [], []
            for text, found in zip(part.column("_text"), part.column("_found")):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                counts.append(len(words))
                at = np.concatenate([np.asarray(x.values) for x in found.values]) if found.is_valid and len(found.values) else np.empty(0, int)
                starts, ends = removal_intervals(at, width)
                spans.append([{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)])
                for s, e in zip(starts[::-1], ends[::-1]):
                    del words[s:e]
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())],
                ["_id", "n_words", "removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """Each document without the words of any ``width``-word window that a document with a smaller id also holds.

    Returns ``(id, n_words, removed, kept_text)``: the number of words before,
    the removed intervals of word positions (end exclusive), and the words left,
    joined by one space. Windows are judged on the input, not on what is left.
    Only the id and text columns are read, so other columns may have any name.
    A null or empty text has no words and gives an empty text; texts shorter
    than a window keep all words; among exact copies the smallest id keeps its
    text. Rows with a null id are left out. A repeated row gives a repeated
    result; rows that share an id are expected to share their text. An empty
    table gives no rows.
    """
    data = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).filter("_id is not null")
    size = data.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    ranges = int(size // RANGE_BYTES) + 1
    packed = data.mapInArrow(lambda batches: _pack(batches, width, ranges), _PACKED)
    found = packed.groupBy("bucket").applyInArrow(_resolve, _FOUND).groupBy("chunk").applyInArrow(_gather, "_id long, _at array<int>")
    repeated = found.groupBy("_id").agg(F.collect_list("_at").alias("_found"))
    cut = data.join(repeated, "_id", "left").mapInArrow(
        lambda batches: _cut(batches, width),
        "_id long, n_words long, removed array<struct<start:int,end:int>>, kept_text string")
    return cut.withColumnRenamed("_id", id_col)


def deduplicate_documents(spark, base: str) -> DataFrame:
    """Per document of ``documents``: words, removed words, and the SHA-256 of the text left."""
    out = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return out.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
