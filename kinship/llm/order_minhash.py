"""Order MinHash sketches of texts and the alignment that verifies a pair.

A text is the sequence of its five-word runs (k-mers), each labelled with how
often it occurred before. A sketch takes the few k-mers with the least hashes
under one of many orders and keeps them in text order. Two texts therefore
share a sketch when they share those k-mers *and* their order, which follows
edit similarity rather than plain set overlap.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from kinship.llm.wordhash import mix, slice_hashes, window_hashes

KMER = 5
SKETCHES = 32
SAMPLED = 5
#: Texts of up to SHORT k-mers also get sketches of two k-mers, since losing one of few is a large change.
#: The ranges of the two kinds overlap, so that similar texts of any two lengths share one kind.
SHORT, LONG, SAMPLED_SHORT, SKETCHES_SHORT = 30, 24, 2, 12

_ORDERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled(kmers: np.ndarray) -> np.ndarray:
    """The k-mers with their occurrence number mixed in: all values of one text differ."""
    order = np.argsort(kmers, kind="stable")
    same = np.r_[False, kmers[order][1:] == kmers[order][:-1]]
    if not same.any():
        return kmers
    place = np.arange(len(kmers))
    nth = np.empty(len(kmers), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mix(kmers + nth * np.uint64(0xD6E8FEB86659FD93))


def text_kmers(words: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The labelled k-mers of each text, in text order; none for fewer than five words."""
    hashes, starts = window_hashes(words, offsets, KMER)
    return [labelled(x) for x in np.split(hashes, np.searchsorted(starts, offsets[1:-1]))]


def sketches(kmers: np.ndarray) -> np.ndarray:
    """Hashes of the text's sketches; texts without k-mers have none."""
    out = []
    for sampled, count, fits in ((SAMPLED, SKETCHES, len(kmers) >= LONG), (SAMPLED_SHORT, SKETCHES_SHORT, 0 < len(kmers) <= SHORT)):
        if fits:
            take = min(sampled, len(kmers))
            ranks = kmers[None, :] * _ORDERS[:count, None]
            least = np.argpartition(ranks, take - 1, axis=1)[:, :take] if take < len(kmers) else np.tile(np.arange(take), (count, 1))
            rows = kmers[np.sort(least, axis=1)].ravel()
            at = np.arange(0, len(rows), take)
            out.append(mix(slice_hashes(rows, at, at + take) + np.arange(count, dtype=np.uint64) + np.uint64(1000 * sampled)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned k-mers over all k-mers of two texts, or 0 if that is below ``least``.

    The alignment is the longest common subsequence of labelled k-mers. It stays
    inside the band that a similarity of ``least`` allows: with more than that many
    k-mers inserted or deleted, the two texts can't reach it. As labelled k-mers
    are unique in a text, it is a longest increasing run of matched positions.
    """
    total = len(a) + len(b)
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b[order], a), len(b) - 1)
    found = np.flatnonzero(b[order][at] == a)
    there = order[at[found]]
    there = there[np.abs(there - found) <= total - 2 * needed]
    if len(there) < needed:
        return 0.0
    if (np.diff(there) > 0).all():
        n = len(there)
    else:
        ends: list[int] = []
        for x in there.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        n = len(ends)
    return n / (total - n) if n >= needed else 0.0
