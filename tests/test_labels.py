"""Label extraction from stored pages and API responses, on rows built here.

The pages and API bodies below are made up for the tests; the host name is
the test tables' example host.
"""

from __future__ import annotations

import json

import pyarrow as pa

from kinship.functions import vocab
from kinship.operators import catalog as C
from kinship.operators import labels as L
from kinship.operators.htmlparse import page_rows

PAGE_SCHEMA = "fetch_id bigint, band_id bigint, status int, body string"
API_SCHEMA = "fetch_id bigint, band_id bigint, band_name string, status int, body string"
HOST = "https://www.metal-archives.example"


def _row(name_html, href, cells=("X", "Y"), score="<span>5</span>"):
    return (f'<tr><td><a href="{href}">{name_html}</a></td><td>{cells[0]}</td><td>{cells[1]}</td>'
            f"<td>{score}</td></tr>")


def _page(rows, tbody=True, table_id="artist_list"):
    body = "".join(rows)
    inner = f"<tbody>{body}</tbody>" if tbody else body
    return (f'<html><body><table id="other"><tr><td>a</td><td>b</td><td>c</td><td>d</td></tr></table>'
            f'<table id="{table_id}"><thead><tr><th>N</th></tr></thead>{inner}</table></body></html>')


def test_html_edges_hand_cases(spark):
    p1 = _page([
        _row(" Iron &amp; Wine ", f"{HOST}/bands/Iron_Wine/11", score=" 42 "),
        _row("<b> Bold </b> Name", f"{HOST}/bands/B/12", score="1,204"),
        _row("No id", f"{HOST}/bands/NoId"),
        '<tr><td>only</td><td>three</td><td>cells</td></tr>',
        _row("Deep", f"{HOST}/bands/A/10/77x", score="?"),
        '<tr><td id="show_more">more</td></tr>',
        _row("After", f"{HOST}/bands/After/99"),
    ])
    p2 = _page([_row("Plain", f"{HOST}/band/view/id/30")], tbody=False)
    p3 = _page([_row("Gone", f"{HOST}/bands/G/5")], table_id="not_the_list")
    p4 = _page([_row("Twice", f"{HOST}/bands/T/7"), _row("Twice", f"{HOST}/bands/T/7")], tbody=False)
    pages = spark.createDataFrame([
        (1, 100, 200, p1), (2, 101, 200, p2), (3, 102, 200, p3), (4, 103, 200, p4),
        (5, 104, 429, p4), (6, 105, 200, None)], PAGE_SCHEMA)
    got = sorted(tuple(r) for r in L.html_edges(pages).collect())
    assert got == sorted([
        (1, 100, 11, "Iron & Wine", 42),
        (1, 100, 12, "BoldName", 0),
        (1, 100, 10, "Deep", 0),
        (4, 103, 7, "Twice", 5),
        (4, 103, 7, "Twice", 5),
    ])


def test_triage_pages(spark):
    pages = spark.createDataFrame([
        (1, 1, 200, "<html>fine</html>"), (2, 2, 200, "<title>Just a moment...</title>"),
        (3, 3, 200, "x challenge-platform y"), (4, 4, 503, "<html/>"), (5, 5, 200, None),
        (6, 6, 200, "just a moment")], PAGE_SCHEMA)
    got = {r["fetch_id"]: r["class"] for r in L.triage_pages(pages).collect()}
    assert got == {1: "ok", 2: "retry", 3: "retry", 4: "retry", 5: "ok", 6: "ok"}


def _api(fetch_id, band_id, status, body, name="Band"):
    return (fetch_id, band_id, name, status, body if isinstance(body, str) or body is None else json.dumps(body))


def test_triage_api_classes(spark):
    rows = [
        _api(1, 1, 200, {"similarartists": {"artist": [{"name": "A", "match": "0.5"}]}}),
        _api(2, 2, 200, {"similarartists": {"artist": []}}),
        _api(3, 3, 200, {"similarartists": {"artist": ""}}),
        _api(4, 4, 200, {"error": 6, "message": "not found"}),
        _api(5, 5, 200, {"error": 29}),
        _api(6, 6, 429, "slow down"),
        _api(7, 7, 500, "<html>oops</html>"),
        _api(8, 8, 404, "{}"),
        _api(9, 9, 200, '{"similarartists": {"artist": [{"name": "A"'),
        _api(10, 10, 200, {"similarartists": {"artist": {"name": "Lone"}}}),
        _api(11, 11, 200, {"similarartists": {}}),
        _api(12, 12, 200, {"similarartists": {"artist": ["str", {"name": "B"}]}}),
    ]
    got = {r["fetch_id"]: r["class"] for r in L.triage_api(spark.createDataFrame(rows, API_SCHEMA)).collect()}
    assert got == {1: "ok", 2: "empty", 3: "empty", 4: "not_found", 5: "retry", 6: "retry", 7: "retry",
                   8: "not_found", 9: "not_found", 10: "ok", 11: "empty", 12: "ok"}


def test_json_edges(spark):
    rows = [
        _api(1, 1, 200, {"similarartists": {"artist": [
            {"name": "  Alpha ", "match": "0.1234567", "mbid": " m1 "},
            "just a string",
            {"name": "Beta", "match": 1},
            {"name": "   ", "match": "0.3"},
            {"name": "Gamma", "mbid": ""}]}}),
        _api(2, 2, 200, {"similarartists": {"artist": [{"name": "Ok", "match": "0.5"}, {"name": "Bad", "match": "n/a"}]}}),
        _api(3, 3, 200, {"similarartists": {"artist": [{"name": None, "match": "0.5"}]}}),
        _api(4, 4, 200, {"similarartists": {"artist": {"name": "Lone", "match": "0.9"}}}),
        _api(5, 5, 500, {"similarartists": {"artist": [{"name": "Server", "match": "0.9"}]}}),
        # An exact repeat of fetch 1 counts once.
        _api(1, 1, 200, {"similarartists": {"artist": [
            {"name": "  Alpha ", "match": "0.1234567", "mbid": " m1 "},
            "just a string",
            {"name": "Beta", "match": 1},
            {"name": "   ", "match": "0.3"},
            {"name": "Gamma", "mbid": ""}]}}),
    ]
    got = sorted(tuple(r) for r in L.json_edges(spark.createDataFrame(rows, API_SCHEMA)).collect())
    assert got == [(1, 1, 0, "Alpha", 0.123457, "m1"), (1, 1, 2, "Beta", 1.0, ""), (1, 1, 4, "Gamma", 0.0, "")]


def test_resolve_names_ignores_case_and_padding(spark):
    cat = spark.createDataFrame([(1, 10, "Metal Band", "x"), (2, 11, " metal band ", "x"), (3, 12, "Other  Band", "y")],
                                "line_no bigint, band_id bigint, band_name string, genre string")
    index = C.name_index(C.drop_blank_names(cat))
    edges = spark.createDataFrame([(7, 1, 0, " METAL BAND\t", 0.5, ""), (7, 1, 1, "Other Band", 0.4, "")],
                                  "fetch_id bigint, band_id bigint, position int, name string, match double, mbid string")
    got = sorted((r["position"], r["similar_band_id"]) for r in L.resolve_names(edges, index).collect())
    assert got == [(0, 10), (1, None)]


def test_finished_edges_first_ok_fetch(spark):
    good = _page([_row("N", f"{HOST}/bands/N/3")])
    other = _page([_row("M", f"{HOST}/bands/M/4")])
    pages = spark.createDataFrame([
        (1, 50, 429, good), (2, 50, 200, "<p>Just a moment</p>"), (3, 50, 200, other), (4, 50, 200, good),
        (5, 51, 503, good), (6, 52, 200, "<html>no table</html>")], PAGE_SCHEMA)
    got = sorted(tuple(r) for r in L.finished_page_edges(pages).collect())
    assert got == [(50, 4, "M", 5)]
    finished = sorted(r["band_id"] for r in L.finishing_page_fetches(pages).collect())
    assert finished == [50, 52]


def test_heldout_top_k_cuts_before_dedup(spark):
    edges = spark.createDataFrame([(1, "n", "a", None, 0.9), (1, "n", "b", 7, 0.8), (1, "n", "c", 7, 0.7),
                                   (1, "n", "d", 8, 0.6)],
                                  "band_id bigint, band_name string, similar_name string, similar_band_id bigint, "
                                  "match_score double")
    got = sorted(tuple(r) for r in L.heldout_top_k(edges, 2).collect())
    assert got == [(1, 7)]


def test_filter_min_score(spark):
    pairs = spark.createDataFrame([(1, 2, None), (1, 3, -1.0), (1, 4, 50.0), (1, 5, 49.0)],
                                  "band_id_a bigint, band_id_b bigint, score double")
    assert L.filter_min_score(pairs, 0).count() == 4
    assert sorted(r["band_id_b"] for r in L.filter_min_score(pairs, 50).collect()) == [4]


def _listing(href, more=""):
    return f'<table id="artist_list"><tbody><tr><td><a href="{href}">Name</a></td><td></td><td></td><td>7</td></tr></tbody></table>{more}'


def test_odd_pages_do_not_stop_the_job(spark):
    link = "https://www.metal-archives.example/bands/Name/"
    rows = [(1, 10, 200, _listing(link + "5", "<![odd section]]>")), (2, 11, 200, "<![if x]>" + _listing(link + "6")), (3, 12, 200, _listing(link + "9" * 20))]
    got = L.html_edges(spark.createDataFrame(rows, "fetch_id bigint, band_id bigint, status int, body string")).collect()
    assert sorted((r["fetch_id"], r["similar_band_id"], r["score"]) for r in got) == [(1, 5, 7), (2, 6, 7)]


def test_api_errors_scalars_and_repeated_keys(spark):
    one = '{"name": "Kept", "match": 1}'
    rows = [(1, 404, '{"error": 29}', "retry"), (2, 200, '{"similarartists": {"artist": "no"}}', "ok"), (3, 200, '{"similarartists": {"artist": 0}}', "ok"),
            (4, 200, '{"similarartists": {"artist": ""}}', "empty"), (5, 200, '{"x": 1, "x": 2, "similarartists": {"artist": [' + one + "]}}", "ok"), (6, 404, '{"error": 6}', "not_found")]
    df = spark.createDataFrame([(i, i, s, b) for i, s, b, _ in rows], "fetch_id bigint, band_id bigint, status int, body string")
    assert {r["fetch_id"]: r["class"] for r in L.triage_api(df).collect()} == {i: c for i, _, _, c in rows}
    assert [(r["fetch_id"], r["name"]) for r in L.json_edges(df).collect()] == [(5, "Kept")]


def test_a_very_long_id_leaves_the_other_edges():
    # Made-up page: the second link's id has more digits than Python turns into a number.
    cell = '<tr><td><a href="https://www.metal-archives.example/bands/{}/{}">{}</a></td><td>x</td><td>y</td><td>{}</td></tr>'
    body = '<table id="artist_list"><tbody>' + cell.format("A", 7, "A", 5) + cell.format("B", "9" * 5000, "B", 6) + cell.format("C", "0" * 5000 + "8", "C", "1" * 5000) + "</tbody></table>"
    assert page_rows(body, vocab.PAGE_LINK_PATTERN) == [(7, "A", 5), (8, "C", 0)]


def test_pages_are_parsed_a_few_at_a_time():
    import pyarrow as pa
    from kinship.operators import htmlparse
    # Made-up page of one listed band.
    body = '<table id="artist_list"><tr><td><a href="https://www.metal-archives.example/bands/A/7">A</a></td><td></td><td></td><td>5</td></tr></table>'
    n = 3 * htmlparse.PAGES + 1
    pages = pa.RecordBatch.from_pydict({"fetch_id": list(range(n)), "band_id": [1] * n, "body": [body] * n})
    found = list(htmlparse.batch_parser()(iter([pages])))
    assert [b.num_rows for b in found] == [htmlparse.PAGES] * 3 + [1]
    assert found[-1].to_pylist() == [{"fetch_id": n - 1, "band_id": 1, "similar_band_id": 7, "similar_band_name": "A", "score": 5}]


def test_pages_reach_the_parser_by_bytes(spark, monkeypatch):
    from kinship.operators import htmlparse

    def sizes(link_pattern):
        def run(batches):
            for b in batches:
                yield pa.RecordBatch.from_pylist([{"fetch_id": 0, "band_id": 0, "similar_band_id": 0, "similar_band_name": "", "score": b.num_rows}])
        return run

    monkeypatch.setattr(htmlparse, "batch_parser", sizes)
    pages = spark.range(40, numPartitions=4).selectExpr("id AS fetch_id", "id AS band_id", "200 AS status", "repeat('x', 1 << 20) AS body")
    found = [r["score"] for r in L.html_edges(pages).collect()]
    assert sum(found) == 40 and max(found) <= 5  # pages of 1 MB
