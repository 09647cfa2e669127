"""Personal data against Python's regular expressions. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from kinship.llm.private_data import KINDS, describe_private_data, find_private_data, mask_private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits),
                    "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_patterns_match_python(spark):
    rng = random.Random(8)
    parts = ["ann@mail.example", "x@y", "@", ".", "..", "a.b", "_", "1.2.3.4", "300.1.1.1", "00012.7.7.7", "4111 1111 1111 1111", "4111-1111-1111-1112", "41111111111111",
             "+1 (555) 010-9999", "+", "5", "55", " ", " ", "-", "  ", "é", "🙂", "\n", "+49.30.1234567", "12345678901234567890"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(12)))) for i in range(1500)]
    rows += [(9000, None), (9001, "9" * 20000), (9002, "1 " * 20000), (9003, "a@b" + ".c" * 20000), (9004, "1.2.3.4 " * 3000), rows[7]]
    df = spark.createDataFrame([(t, i, 1) for i, t in rows + [(None, "a@b.c")]], "text string, doc_id long, start int")
    got = sorted((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in find_private_data(df).collect())
    assert got == sorted((i, expected(t)) for i, t in rows)
    assert find_private_data(df.limit(0)).count() == 0


def test_revealing_names_are_found_and_removed(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join(rng.choice(["the", "and", "river", "stone", "water", "house", "green", "light"]) for _ in range(n))

    rows = [(i, f"{words(30)}\nriver Quillon at q.marsh@mail.example {words(5)}\n{words(20)} Quillon {words(3)}") for i in range(12)]
    rows += [(20 + i, f"{words(30)} İpekçi at ip{i % 2}@lake.example {words(9)} ip@lake.example {words(20)}") for i in range(12)]
    rows += [(100 + i, words(60)) for i in range(3000)]
    rows += [(5000 + i, "a copied page about Zebulon z@mail.example") for i in range(50)]  # copies prove nothing
    df = spark.createDataFrame(rows, "doc_id long, text string")
    term = KINDS.index("term")
    text = dict(rows)
    found = {(r["doc_id"], text[r["doc_id"]][s["start"]:s["end"]]) for r in find_private_data(df).collect() for s in r["spans"] if s["kind"] == term}
    assert {w for _, w in found} == {"Quillon", "İpekçi"} and len(found) == 24
    masked = {r["doc_id"]: r["text"] for r in mask_private_data(df).collect()}
    assert "Quillon" not in masked[0] and "<email>" in masked[0] and "mail.example" not in masked[0] and masked[100] == text[100]


def revealed(spark, rows):
    """The revealing words found in each document."""
    text, term = dict(rows), KINDS.index("term")
    spans = find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    return {(r["doc_id"], text[r["doc_id"]][s["start"]:s["end"]]) for r in spans for s in r["spans"] if s["kind"] == term}


def some_words(rng, n):
    return " ".join(rng.choice(["the", "and", "river", "stone", "water", "house", "green", "light"]) for _ in range(n))


def test_blank_lines_and_footers_do_not_make_copies(spark):
    rng = random.Random(4)
    footers = "\n".join(f"{x} water house" for x in ("the", "and", "river", "stone", "green", "light"))
    rows = [(i, f"{some_words(rng, 40)}\n\nQuillon q@mail.example\n{footers}") for i in range(12)]  # made-up name and address
    rows += [(100 + i, some_words(rng, 60)) for i in range(1500)]
    assert revealed(spark, rows) == {(i, "Quillon") for i in range(12)}


def test_names_far_from_the_address_are_found(spark):
    rng = random.Random(5)
    rows = [(i, f"Quillon\n{some_words(rng, 60)}\nq.marsh@mail.example") for i in range(12)]  # made-up name and address
    rows += [(100 + i, some_words(rng, 60)) for i in range(1500)]
    assert revealed(spark, rows) == {(i, "Quillon") for i in range(12)}


def test_description_of_a_table(spark, scratch_dir):
    rows = [(1, "4111 1111 1111 1111 a@b.example 10.0.0.1 +1 555 010 9999 é c@d.example"), (2, "nothing"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for r in describe_private_data(spark, scratch_dir).collect():
        spans = expected(dict(rows)[r["doc_id"]])
        text = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert [r[f"n_{kind}"] for kind in KINDS[:4]] == [sum(k == n for _, k, _ in spans) for n in range(4)]
        assert (r["base_sha256"], r["spans"]) == (hashlib.sha256(text.encode()).hexdigest(), text)
