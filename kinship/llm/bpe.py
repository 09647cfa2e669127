"""Exact byte-pair encoding by words, with a memory-mapped lexicon.

A byte-level BPE encodes each pre-token (a word with its leading space, a run of
digits, of signs, or of white space) on its own, so a text's ids are its words'
ids in a row. Frequent words are compiled into a minimal acyclic transducer:
words that end alike share states, and the number of words that branch off
before each step adds up to the word's place in a table of ids. Batches walk all
their distinct words through it at once. Words outside the lexicon are merged as
the vocabulary's rules say.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import cached_property

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

PRETOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED = 3 << 17  # words that an encoder remembers
LONG_SPACE = 1 << 15  # white space that ``tiktoken`` still splits; it fails on runs of about a million characters
_LONG_SPACE = regex.compile(rf"\s{{{LONG_SPACE}}}")


def pretokens(text: str) -> list[str] | None:
    """The text's pre-tokens, or None where only the ``tokenizers`` library splits it for certain."""
    return None if _unusual(text) else PRETOKEN.findall(text)


def _unusual(text: str) -> bool:
    """Whether the text has unassigned characters, which Unicode tables of different age split differently, or very long white space."""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return True
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class Vocabulary:
    """A byte-level BPE definition in the ``tokenizers`` library's JSON format.

    ``encode`` gives exactly that library's ids, without special tokens added and
    without truncation or padding. Merges run in ``tiktoken``, which is several
    times faster; that needs ids in the order of the merges, which the constructor
    makes sure of. Texts with unassigned characters or very long white space go to
    ``tokenizers`` itself. With ``plain``, a special token's string in a text is
    ordinary text.
    """

    def __init__(self, definition: str, plain: bool = False):
        self.definition, self.plain = definition, plain
        self.special = set() if plain else "all"
        parts = json.loads(definition)
        model, added = parts["model"], {t["id"]: t["content"] for t in parts["added_tokens"]}
        # Byte-level vocabularies write bytes that don't print as the characters from 256 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        other = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if i not in added}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.added = list(added.values())
        self.merges = tiktoken.Encoding("definition", pat_str=PRETOKEN.pattern, mergeable_ranks=ranks, special_tokens={t: i for i, t in added.items()})
        pieces = {i: b for b, i in ranks.items()} | {i: t.encode() for i, t in added.items()}
        pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.size = np.array([len(p) for p in pieces])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer. Few texts need it, so it takes no memory before the first of them."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.plain
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if _unusual(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.merges.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for, which may end within a character."""
        size = self.size[ids]
        ends = np.cumsum(size)
        shift = np.repeat(self.start[ids] - (ends - size), size)
        return self.bytes[np.arange(len(shift)) + shift]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8, special tokens included."""
        return self.spell(ids).tobytes().decode("utf-8", "replace").encode()


def compile_lexicon(words: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """The minimal transducer of ``words`` and their ids, as flat arrays.

    ``steps`` holds the sorted values ``state * 256 + byte``, ``target`` the state
    each leads to, ``skipped`` how many words sort before those that take it, and
    ``final`` which states end a word. ``ids`` with ``bounds`` are the outputs.
    """
    entries = sorted((w.encode(), ids) for w, ids in words.items())
    known: dict[tuple, int] = {}  # equal states, by what follows them
    size: list[int] = []
    made: list[tuple] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(made)
            made.append(key)
            size.append(node[0] + sum(size[to] for _, to in node[1]))
        return known[key]

    path: list[list] = [[0, []]]  # the states along the last word: ends a word, steps
    last = b""
    for word, _ in [*entries, (b"", None)]:
        same = len(os.path.commonprefix([word, last]))
        while len(path) > same + 1:
            state = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [[0, []] for _ in word[same:]]
        path[-1][0] = int(bool(word)) or path[-1][0]
        last = word
    root = freeze(path[0])
    steps, target, skipped = [], [], []
    for state, (ends, out) in enumerate(made):
        before = ends
        for byte, to in out:
            steps.append(state * 256 + byte)
            target.append(to)
            skipped.append(before)
            before += size[to]
    return {"steps": np.array(steps, np.int64), "target": np.array(target, np.int64), "skipped": np.array(skipped, np.int64),
            "final": np.array([bool(ends) for ends, _ in made]), "root": np.array([root]),
            "bounds": np.cumsum([0, *(len(ids) for _, ids in entries)]), "ids": np.array([i for _, ids in entries for i in ids], np.uint32)}


def save_lexicon(arrays: dict[str, np.ndarray], path: str) -> None:
    """One file: a line of JSON that names the arrays, padding, then the arrays on 8-byte boundaries."""
    table, body, at = {}, [], 0
    for name, x in arrays.items():
        table[name] = [str(x.dtype), at, len(x)]
        body.append(x.tobytes() + b"\0" * (-x.nbytes % 8))
        at += len(body[-1])
    head = json.dumps(table).encode()
    with open(path, "wb") as f:
        f.write(head + b" " * (-(len(head) + 1) % 8) + b"\n" + b"".join(body))


def map_lexicon(path: str) -> dict[str, np.ndarray]:
    """The arrays of a lexicon file, memory-mapped: all workers of a machine share its pages."""
    with open(path, "rb") as f:
        head = f.readline()
    data = np.memmap(path, np.uint8, "r")
    return {name: data[len(head) + at:][:np.dtype(kind).itemsize * n].view(kind) for name, (kind, at, n) in json.loads(head).items()}


def look_up(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Each word's place in the lexicon, or -1. All words take a step at a time."""
    place = np.zeros(len(words), np.int64)
    if not len(lexicon["steps"]):
        return place - 1
    size = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(size) - size
    data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
    state = np.full(len(words), int(lexicon["root"][0]))
    live, at = np.flatnonzero(size > 0), 0
    place[size == 0] = -1
    while len(live):
        step = state[live] * 256 + data[start[live] + at]
        edge = np.minimum(np.searchsorted(lexicon["steps"], step), len(lexicon["steps"]) - 1)
        found = lexicon["steps"][edge] == step
        place[live[~found]] = -1
        live, edge = live[found], edge[found]
        state[live] = lexicon["target"][edge]
        place[live] += lexicon["skipped"][edge]
        at += 1
        ended = size[live] == at
        place[live[ended & ~lexicon["final"][state[live]]]] = -1
        live = live[~ended]
    return place


class WordEncoder:
    """Encodes texts word by word: from the lexicon where it has the word, else by merging."""

    def __init__(self, vocabulary: Vocabulary, lexicon: dict[str, np.ndarray]):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.seen: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        places = look_up(self.lexicon, [w.encode() for w in words])
        ids, bounds = self.lexicon["ids"], 4 * self.lexicon["bounds"]
        merge = self.vocabulary.merges.encode_ordinary  # a single word needs none of the checks of a whole text
        self.seen.update((words[k], array("I", merge(words[k])).tobytes()) for k in np.flatnonzero(places < 0).tolist())
        known = np.flatnonzero(places >= 0)
        data = memoryview(ids).cast("B")
        cuts = zip(bounds[places[known]].tolist(), bounds[places[known] + 1].tolist())
        self.seen.update((words[k], bytes(data[a:b])) for k, (a, b) in zip(known.tolist(), cuts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if any(t in text for t in self.vocabulary.added) else pretokens(text) for text in texts]
        if len(self.seen) > CACHED:
            self.seen = {}  # words met again are looked up again
        new = set().union(*filter(None, split)).difference(self.seen)
        if new:
            self._learn(list(new))
        seen = self.seen.__getitem__
        return [b"".join(map(seen, words)) if words is not None else self.vocabulary.encode(text).astype("<u4").tobytes()
                for text, words in zip(texts, split)]
