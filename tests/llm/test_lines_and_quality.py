"""Line deduplication and quality rules against plain Python."""

import random
import re
from collections import Counter, defaultdict

from kinship.llm.line_dedup import drop_frequent_lines
from kinship.llm.quality import judge_documents

SPACE = " \t\n\x0b\x0c\r"


def low(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def made_up_texts(seed, n=150):
    rng = random.Random(seed)
    lines = [" Share THIS page\r", "share this page", "É Ünder", "é ünder", "", "  ", "one two three", "a b a b a b", "#1 & *x* <b>", "\x1c odd   space"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9)))) for i in range(n)]
    return rows + [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "word " * 30000), rows[3]]


def test_line_dedup(spark):
    for least in (1, 14):
        rows = made_up_texts(4)
        docs = [(i, (t or "").split("\n")) for i, t in rows]
        n = Counter(k for _, d in docs for k in {low(x) for x in d})
        want = []
        for i, d in docs:
            kept = [x for x in d if len(low(x)) < least or n[low(x)] < 60]
            want.append((i, len(d), len(d) - len(kept), "\n".join(kept)))
        df = spark.createDataFrame([(t, i, 1) for i, t in rows + [(None, "x")]], "text string, doc_id long, hash int")
        assert sorted(map(tuple, drop_frequent_lines(df, min_docs=60, min_chars=least).collect())) == sorted(want)
    assert drop_frequent_lines(df.limit(0)).count() == 0


def test_measures(spark):
    rows = made_up_texts(5) + [(2000, "a b c d e a b c x y z q a b c d")]
    df = spark.createDataFrame([(i, t, "h" if i % 3 else None, 1) for i, t in rows], "doc_id long, text string, source string, lines int")
    got = defaultdict(list)
    for r in judge_documents(df, min_words=5).collect():
        got[r["doc_id"]].append(r)
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        n = Counter(runs)
        repeated = len({k + j for k, x in enumerate(runs) if n[x] > 1 for j in range(3)})
        lines = [x for x in (t or "").split("\n") if x.strip(SPACE)]
        for r in got[i]:
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
                len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), repeated)
            assert r["base_failed"] == (len(words) < 5 or 2 * repeated > len(words))
    assert sum(map(len, got.values())) == len(rows)
    assert judge_documents(df.limit(0)).count() == 0


def test_boilerplate_depletes_but_copies_do_not(spark):
    rng = random.Random(1)

    def fresh(n):
        return "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(10)) for _ in range(n))

    notice = "\n".join(f"notice {k} " + "all rights reserved on this page " * 2 for k in range(6))
    copied = fresh(8)
    rows = [(i, fresh(3) + "\n" + notice, "h") for i in range(40)]  # mostly boilerplate
    rows += [(100 + i, fresh(20) + "\n" + notice, "h") for i in range(40)]  # a whole text above the same notice
    rows += [(200 + i, copied, "h") for i in range(60)]  # copies of one good document
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(40))
    assert all(kept[i] for i in kept if i >= 100)


def test_boilerplate_is_found_however_few_pages_have_text_of_their_own(spark):
    rng = random.Random(2)

    def fresh(n):
        return "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(10)) for _ in range(n))

    notice = "\n".join(f"notice {k} " + "all rights reserved on this page " * 2 for k in range(6))
    footer = "all about this site and how to reach the people behind it"
    copied = fresh(8).split(" ")
    rows = [(i, fresh(3) + "\n" + notice, "depleted") for i in range(60)]
    rows += [(100 + i, fresh(8) + "\n" + footer, "copies") for i in range(30)]
    for i in range(90):  # near copies: each has one word of its own
        words = list(copied)
        words[rng.randrange(len(words))] = f"changed{i}"
        rows.append((200 + i, " ".join(words) + "\n" + footer, "copies"))
    rows.append(rows[0])
    got = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i]["kept"] for i in range(60)) and all(got[i]["kept"] for i in got if i >= 100)
    assert {got[i]["n_boilerplate_words"] for i in range(60)} == {len(notice.split())}
    assert {got[i]["n_boilerplate_words"] for i in got if i >= 100} == {len(footer.split())}


def test_line_dedup_can_spare_copies(spark):
    rows = [(i, "a copied text\nof two lines") for i in range(30)] + [(100 + i, f"own line {i}\nanother {i}\nshared footer") for i in range(30)]
    out = drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string"), spare_copies=True)
    assert {r["doc_id"]: r["kept_text"] for r in out.collect()} == {i: t.removesuffix("\nshared footer") for i, t in rows}


def test_line_dedup_drops_shared_lines_from_copies_too(spark):
    notice = "a long notice that makes up more than half of every page that it stands on"
    pages = [(i, f"own words {i} and {i + 1}\n{notice}") for i in range(12)]
    rows = pages + [(100 + i, f"a much copied page of some length\nwith its own second line here\n{notice}") for i in range(40)]
    out = drop_frequent_lines(spark.createDataFrame(rows, "doc_id long, text string"), spare_copies=True)
    assert {r["doc_id"]: r["kept_text"] for r in out.collect()} == {i: t.removesuffix("\n" + notice) for i, t in rows}


def test_pages_that_are_nearly_all_template(spark):
    rng = random.Random(9)
    words = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n))
    rows = []
    for own in (10, 20, 30, 60, 150):
        template = [words(20) for _ in range(10)]
        rows += [(len(rows) + i, "\n".join([*template[:5], words(own), *template[5:]]), f"template {own}") for i in range(60)]
    good = [words(20) for _ in range(12)]
    for i in range(60):  # copies of one good page, most with a few words replaced
        lines = [x.split() for x in good]
        for _ in range(i % 4):
            rng.choice(lines)[rng.randrange(20)] = "new"
        rows.append((len(rows), "\n".join(map(" ".join, lines)), "copies"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    kept = Counter(r["source"] for r in judge_documents(df).filter("kept").join(df, "doc_id").collect())
    assert kept == {"copies": 60}
