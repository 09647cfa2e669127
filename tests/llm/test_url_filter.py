"""URL parts against plain Python, listed addresses against a set."""

import re

from kinship.llm import url_filter
from kinship.llm.url_filter import canonical_url, filter_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
ODD = [None, "", "no scheme/en/", "http://Example.COM/en/1?q#f", "https://www.example.com/en/", "https://a.www.example.com/en/x", "http://example.com",
       "http://notexample.com/en/", "x://ÉxA.net/es/://y", "://net/es/", "http://net/fr/", "http://a\nb.net/es/\n", "https://host.org?u=http://b.com/", "http://com/"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_rules_and_list(spark):
    listed = [f"http://www.site.org/page/{i}?utm_source=x" for i in range(0, 3000, 3)] + [None, "relative", "http://example.com/en/1?q", "https://host.org"]
    urls = ODD + [f"https://site.org/page/{i}.html#top" for i in range(3000)] + ["https://m.site.org/page/0"] * 40
    pages = spark.createDataFrame([(u, i if i % 50 else None, True) for i, u in enumerate(urls)], "url string, page_id long, listed boolean").repartition(3)
    got = filter_urls(pages, spark.createDataFrame([(u,) for u in listed * 2], "url string"), RULES).collect()
    want = []
    for i, u in enumerate(urls):
        host, path, rule, verdict = expected(u)
        number = re.search(r"site\.org/page/(\d+)", u or "")
        known = bool(number) and int(number[1]) % 3 == 0 or host == "example.com" and path == "/en/1"
        want.append((i if i % 50 else None, host, path, rule, known, verdict or ("block" if known else "allow")))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert filter_urls(pages.limit(0), pages.select("url")).count() == 0
    assert filter_urls(pages, pages.select("url").limit(0)).filter("listed").count() == 0


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", 2)
    urls = spark.range(4000).selectExpr("id as page_id", "concat('http://a.org/', id) as url")
    assert filter_urls(urls, urls.filter("page_id % 2 = 0")).filter("listed <> (page_id % 2 = 0)").count() == 0


def test_canonical_forms(spark):
    same = ["http://www.A.org/x/?b=2&a=1", "https://a.org:443/x.html?a=1&b=2&utm_medium=m#f", "https://m.a.org/x/index.html?a=1&ref=9&b=2"]
    other = ["https://a.org/X?a=1&b=2", "https://a.org/x", "https://a.org/x?a=1", "https://b.a.org/x?a=1&b=2", "https://a.org"]
    df = spark.createDataFrame([(u,) for u in same + other + ["relative"]], "url string")
    got = [r[0] for r in df.select(canonical_url(df.url)).collect()]
    assert got[:3] == ["a.org/x?a=1&b=2"] * 3 and len(set(got)) == 7 and got[-1] is None
