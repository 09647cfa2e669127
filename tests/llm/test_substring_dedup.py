"""Repeated-passage removal against a direct search through all windows."""

import random

import pyarrow as pa

from kinship.llm import substring_dedup
from kinship.llm.substring_dedup import remove_repeated_passages


def expected(rows, width):
    first = {}
    for i, t in sorted((i, t) for i, t in rows if i is not None):
        w = (t or "").encode().split()
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k:k + width]), i)
    out = []
    for i, t in rows:
        if i is None:
            continue
        w = (t or "").encode().split()
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < i:
                gone.update(range(k, k + width))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def run(df, width):
    out = remove_repeated_passages(df, width=width).collect()
    return sorted((r["doc_id"], r["n_words"], sum(x["end"] - x["start"] for x in r["removed"]), r["kept_text"]) for r in out)


def test_matches_direct_search(spark):
    rng = random.Random(3)
    words = ["a", "b", "é", "dd", " x"]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(rng.choice(words) for _ in range(rng.randrange(40)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \n "), (203, rows[5][1]), (5, rows[5][1]), (None, rows[5][1]), (-4, rows[7][1]),
             (300, "long " * 30000 + rows[9][1])]
    df = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, _id string, bucket int").repartition(5)
    assert run(df, 4) == expected(rows, 4)


def test_many_hash_ranges(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 100)
    rng = random.Random(4)
    rows = [(rng.choice([-1, 1]) * rng.randrange(1 << 62), " ".join(rng.choice("ab") for _ in range(rng.randrange(30)))) for _ in range(80)]
    rows += [rows[3], rows[3], rows[9]]
    assert run(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 6) == expected(rows, 6)


def test_packed_windows_stay_in_proportion():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=350)) for _ in range(16000)]
    batches = [pa.record_batch({"_id": pa.array(range(i, i + 2000)), "_text": texts[i:i + 2000]}) for i in range(0, 16000, 2000)]

    def packed(size):
        out = substring_dedup._pack(iter(batches), 13, size // substring_dedup.RANGE_BYTES + 1)
        return sum(b.nbytes for b in out) / sum(map(len, texts))

    small, large = packed(500 << 20), packed(3 << 40)
    assert large < 1.5 * small, (small, large)


def test_empty_table(spark):
    assert run(spark.createDataFrame([], "doc_id long, text string"), 13) == []
