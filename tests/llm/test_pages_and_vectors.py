"""Archives, main text of pages, and nearest neighbours."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from adpulse.llm import neighbours, warc
from adpulse.llm.html_extract import main_text


def test_archives_give_back_every_page(spark):
    pages = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x" * 200_000, 6: "WARC/1.1\r\n\r\n"}
    rows = spark.createDataFrame([(k, None if k == 4 else f"http://a.example/{k} b", html) for k, html in pages.items()], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_round_trip(spark, rows).collect()}
    assert len(found) == 6
    for k, html in pages.items():
        data = (html or "").encode()
        assert (found[k]["payload_bytes"], found[k]["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert found[k]["refers_to"] == {2: 1, 4: 3}.get(k) and (found[k]["payload"] is None or bytes(found[k]["payload"]) == data)
    assert warc.archive_round_trip(spark, rows.limit(0)).count() == 0


def test_main_text_leaves_out_page_furniture():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="menu"><a href=x>Home</a></div>
    <main><h1>Title &amp; more</h1><div class=content><p>One, two, three <b>bo</b>ld text.<p>Second,&nbsp;long paragraph.<script>var a="<p>";</script></div>
    <section class="comments"><p>Nice, very nice, really, I say, very nice indeed</p></section></main><div class="cookie-notice">We use cookies</div>
    <ul><li><a href=1>A</a><li><a href=1>B</a><li><a href=1>C</a></ul><footer>End</footer>"""
    assert main_text(page) == "Title & more One, two, three bold text. Second, long paragraph."
    assert [main_text(x) for x in (None, "", "<script>x", "a < b &lt; c", "<p>hi")] == ["", "", "", "a < b < c", "hi"]


def test_main_text_keeps_deep_titles_and_lists_of_the_article():
    links = "<ul><li><a href=1>One</a><li><a href=1>Two</a><li><a href=1>Three</a></ul>"
    page = "<article>" + "<div>" * 12 + f"<header><h1>Deep title</h1></header><p>A text, long enough, to win.</p>{links}</article>{links}"
    assert main_text(page) == "Deep title A text, long enough, to win. One Two Three"


def test_unclosed_tags_take_linear_time():
    for page in ("<b>x" * 40_000 + "</i>" * 40_000, "<div><b>x" * 20_000 + "</i></p>" * 20_000, "<ul>" * 30_000 + "x<li>" * 30_000):
        assert main_text(page).startswith("x")


def test_neighbours_against_all_pairs(spark):
    x = np.random.default_rng(5).normal(size=(900, 16))
    x[100:140] = x[7]  # equal vectors: ties go to the smaller id
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [float("nan")] * 16), (2030, [None] * 16)]
    rows = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 10 == 0, shard_rows=300).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 10):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(900), -score.round(12)))[:5]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert len(own) == 5 and all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 450 and len(found) == 450
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 110), key=lambda r: r["rank"])] == [7, 100, 101, 102, 103]


def test_recall_at_the_usual_shard_size(spark):
    random = np.random.default_rng(8)
    x = random.normal(size=(60, 24))[random.integers(0, 60, 12_000)] + 0.6 * random.normal(size=(12_000, 24))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = unit[::50] @ unit.T
    score[np.arange(240), np.arange(0, 12_000, 50)] = -2
    best = np.argsort(-score, axis=1)[:, :5]
    assert len(found) == 1200 and sum(r["vec_id"] in best[r["query_id"] // 50] for r in found) >= 0.9 * 1200


def test_small_tables_lose_no_candidate(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
    for n in (1, 2, 39):
        x = np.random.default_rng(n).normal(size=(n, 3))
        rows = spark.createDataFrame([(k, v.tolist(), 1, 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, shard int, ids int")
        assert neighbours.nearest(rows, F.lit(True), k=20).count() == n * min(n - 1, 20)
    for n in range(1, 97):  # whatever the graph, every node is met
        x = neighbours.unit_vectors(np.random.default_rng(n).normal(size=(n, 3))).astype(np.float32)
        graph, entry = neighbours.build_graph(x)
        assert (np.sort(neighbours.best_nodes(graph, x, x[:1], entry, n), axis=1) == np.arange(n)).all()
