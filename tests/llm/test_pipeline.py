"""The stages end to end on made-up documents."""

import random

import corpus_pipeline
from kinship.llm.mixing import repeat_documents
from kinship.sources.scratch import materialize


def test_stages(spark, scratch_dir):
    rng = random.Random(6)

    def fresh(n):
        return "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(n))

    copied = fresh(9)
    near = copied.split(" ")
    near[30] = "changed"
    rows = [(i, fresh(8) + "\nprint this page", "en", "a") for i in range(60)]
    rows += [(100 + i, copied, "en", "b") for i in range(15)] + [(120, " ".join(near), "en", "b"), (130, "too short", "en", "a"), (131, None, None, None)]
    df = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    df.write.parquet(f"{scratch_dir}/documents.parquet")
    docs, seen = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == df.columns
        seen[name] = docs.collect()
        docs = spark.createDataFrame(seen[name], df.schema)
    good = {r[0] for r in rows} - {130, 131}
    assert {r["doc_id"] for r in seen["quality rules"]} == good == {r["doc_id"] for r in seen["line dedup"]}
    assert not any("print this page" in r["text"] or r["n_chars"] != len(r["text"]) for r in seen["line dedup"])
    assert {r["doc_id"] for r in seen["near dedup"]} == set(range(60)) | {100}
    assert {r["doc_id"] for r in seen["mixing"]} <= set(range(60)) | {100}
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(seen["mixing"])


def test_repeated_rows_and_rows_without_an_id(spark, scratch_dir):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(12)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts[:10])] + [(3, texts[3], "en", "a", len(texts[3]))] * 3
    rows += [(None, texts[10], "en", "a", len(texts[10])), (None, texts[11], "en", "a", len(texts[11])), (None, "too short", "en", "a", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for (name, stage), n in zip(corpus_pipeline.STAGES[:3], (15, 15, 12)):
        docs = materialize(stage(spark, docs, scratch_dir), "stage")
        assert sorted(r["text"] for r in docs.collect()) == sorted(texts + [texts[3]] * (n - 12)), name
    assert docs.filter("doc_id is null").isEmpty()


def test_repeated_rows_stay_within_the_mixture(spark):
    docs = spark.createDataFrame([(1, "one two three", "a")] * 4 + [(2, "four five six", "a")], "doc_id long, text string, source string")
    assert 7 <= repeat_documents(docs).count() <= 8  # one and a half times five documents
