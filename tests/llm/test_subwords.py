"""Token ids against the tokenizers library, the lexicon against a dictionary, and exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinship.llm import subwords
from kinship.llm.bpe import Vocabulary, WordEncoder, compile_lexicon, look_up, map_lexicon, save_lexicon
from kinship.llm.token_files import read_token_files, write_token_files

ODD = ["", " ", "\n\n  x", "it's 'S we'll'd  ", "a\x1cb \x85   x y", "<|endoftext|>a <|endoftext|>", "\U00010940b ՘a՘", "नमस्ते दुनिया 你好 🙂🙂",
       "word " * 30000, "x" * 5000, "\t" * 300 + "a", "É é é ½²", " the thes then"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def reference(definition, texts):
    t = Tokenizer.from_str(definition)
    return [t.encode(x, add_special_tokens=False).ids for x in texts], t


def test_lexicon_finds_its_words_only(scratch_dir):
    words = {w: [k, k + 1] for k, w in enumerate(["a", "ab", "abc", "b", "bc", " é", " éa", "xbc", "x"])}
    save_lexicon(compile_lexicon(words), f"{scratch_dir}/x")
    lexicon = map_lexicon(f"{scratch_dir}/x")
    order = sorted(words, key=str.encode)
    assert look_up(lexicon, [w.encode() for w in order]).tolist() == list(range(len(words)))
    assert (look_up(lexicon, [b"", b"c", b"abcd", b"xb", " é".encode()[:-1], b"\xff"]) == -1).all()
    assert [lexicon["ids"][lexicon["bounds"][k]] for k in range(len(order))] == [words[w][0] for w in order]
    assert look_up(compile_lexicon({}), [b"a"]).tolist() == [-1]


def test_ids_equal_the_library(definition):
    vocabulary = Vocabulary(definition)
    want, library = reference(definition, ODD)
    words = WordEncoder(vocabulary, compile_lexicon({w: vocabulary.encode(w).tolist() for w in (" the", "word", " word", "x")}))
    for text, ids, by_word in zip(ODD, want, words.encode(ODD)):
        assert vocabulary.encode(text).tolist() == ids == np.frombuffer(by_word, "<u4").tolist()
        assert vocabulary.decode(np.array(ids, np.int64)).decode() == library.decode(ids, skip_special_tokens=False)
    every = [f"a{c}1{c}! {c} " for c in map(chr, range(1, 0x30000)) if not "\ud800" <= c <= "\udfff"]
    want = [x.ids for x in library.encode_batch_fast(every, add_special_tokens=False)]
    assert [vocabulary.encode(x).tolist() for x in every] == want
    assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(every)] == want


def test_one_python_process_encodes_and_decodes(spark, definition):
    df = spark.createDataFrame(list(enumerate([*ODD, None])), "doc_id long, text string")
    both = subwords.encode_documents(df, definition, decoded=True)
    apart = subwords.decode_documents(subwords.encode_documents(df, definition), definition)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, apart.collect()))
    plan = subwords.round_trip(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_a_million_blanks(spark, definition):
    texts = [" " * 10**6 + "word", "\n" * 10**6]
    want, _ = reference(definition, texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in subwords.encode_documents(df, definition).orderBy("doc_id").collect()] == want
    assert Vocabulary(definition).encode(texts[0]).tolist() == want[0]


def test_special_strings_as_plain_text(definition):
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    vocabulary = Vocabulary(definition, plain=True)
    for text in ODD:
        ids = vocabulary.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and vocabulary.spell(ids).tobytes() == text.encode()


def test_frequent_words_fill_their_room(spark):
    df = spark.createDataFrame([(1, "b c a d"), (2, "b")], "doc_id long, text string")
    assert sorted(subwords.frequent_words(df, most=3)) == [" a", " c", "b"] and subwords.frequent_words(df, most=0) == []


def test_documents_round_trip(spark, definition):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(90, None, "y"), (3, ODD[3], "x"), (None, "a b", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    want, library = reference(definition, [t or "" for _, t, _ in rows])
    sha = [(i, len(x), hashlib.sha256(np.array(x, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(x, skip_special_tokens=False).encode()).hexdigest())
           for (i, _, _), x in zip(rows, want)]
    assert sorted(map(tuple, subwords.round_trip(df).collect()), key=str) == sorted(sha, key=str)
    assert subwords.round_trip(df.limit(0)).count() == 0


def test_token_files(spark, definition, scratch_dir):
    rows = [(7 * i % 13 - 2, t, 1) for i, t in enumerate(ODD)] + [(90, None, 2), (90, None, 2), (None, "a b", 3)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3), f"{scratch_dir}/t", definition)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch_dir}/t").collect()), key=lambda r: r[1])
    rows.sort(key=lambda r: -1 << 63 if r[0] is None else r[0])
    want, start = [], 0
    for (i, _, _), ids in zip(rows, reference(definition, [t or "" for _, t, _ in rows])[0]):
        want.append((i, start, np.array(ids + [0], "<u4").tobytes()))
        start += len(ids) + 1
    assert [(i, s, zlib.crc32(x)) for i, s, x in got] == [(i, s, zlib.crc32(x)) for i, s, x in want]
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/e", definition)
    assert read_token_files(spark, f"{scratch_dir}/e").count() == 0
