"""Aligned ids against overlaps found byte by byte."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kinship.llm.token_alignment import align_documents, link_statistics, read_model
from kinship.llm.subwords import read_definition

TEXTS = ["The quick brown fox, the quick brown dog.", "the the  the", "", None, " leading and trailing ", "déjà vu naïve 😀 你好 ①", "a▁b", "<|endoftext|> </s> <0x41>",
         "tab\tand\r\nlines\n\n", "x" * 5000, "word " * 20000, "\n" * 40000 + "end", "The quick brown fox, the quick brown dog."]


@pytest.fixture(scope="module")
def files(spark):
    folder = os.environ["TOKENIZER_DIR"]
    return read_definition(spark, f"{folder}/byte_bpe_50k.json"), read_model(spark, f"{folder}/piece_bpe_32k.model")


def brute_force(definition, model, text):
    """``(a, b, groups, links)`` with the token that each byte belongs to."""
    first, second = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    if not text:
        return None
    encoded = first.encode(" " + text, add_special_tokens=False)
    a, b = encoded.ids, second.encode(text)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in printable)}
    in_a = [k for k, t in enumerate(encoded.tokens) for _ in t]
    pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
    in_b = [k for k, p in enumerate(pieces) for _ in p]
    data = (" " + text).encode()
    if bytes(byte[c] for t in encoded.tokens for c in t) != data or b"".join(pieces) != data:
        return None
    cuts = [k for k in range(1, len(data)) if in_a[k] != in_a[k - 1] and in_b[k] != in_b[k - 1]]
    groups = []
    for x, y in zip([0, *cuts], [*cuts, len(data)]):
        groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(place[x:y]))) for ids, place in ((a, in_a), (b, in_b))))
    return a, b, groups, [(a[x], b[y]) for x, y in set(zip(in_a, in_b))]


def test_against_bytes(spark, files):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "the", 0), (0, TEXTS[0], 0)], "doc_id long, text string, links int").repartition(4)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "the"), (0, TEXTS[0])]
    found = [(i, brute_force(*files, t)) for i, t in rows]
    total = Counter(x for _, f in found if f for x in f[3])
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    want = [(i, len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(total[x] == most[x[1]] for x in f[3]), sum(total[x] for x in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest())
            if f else (i, 0, 0, 0, 0, 0, 0, "") for i, f in found]
    assert sum(f is None for _, f in found) == 3
    assert sorted(map(tuple, link_statistics(df, *files).collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, align_documents(df, *files).collect()), key=str) == sorted(((i, ";".join(f[2]) if f else "") for i, f in found), key=str)
    assert link_statistics(df.limit(0), *files).count() == 0
