"""Web pages, their archives, and vector search."""

import hashlib
import io
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import page_text, vantage_search, web_archive

PAGES = "page_id long, url string, html string, key string, lines string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)


def test_marked_parts_are_not_text():
    html = """<title>T</title><header>H</header><div class="cookie-notice">c</div><main><h1>A &amp; B</h1>
      <p>one<p class="ad">buy<p>two <b>x</b>y<br>z</p><aside>s</aside><div id="comments"><div>c</div></div>
      <form>f</form> 3 &lt; 4 </main><footer>f</footer>"""
    assert [t for t, inside in page_text.text_blocks(html) if inside] == ["A & B", "one", "two xy", "z", "3 < 4"]
    assert page_text.text_blocks(None) == []


@pytest.mark.parametrize("html", [
    '<div class="with-sidebar"><article>Text</article></div><p>Other</p>',
    '<div class="no-sidebar"><main>Text</main></div>',
    '<article class="post comment-open">Text</article><div class="comments"><article>Hello</article></div>'])
def test_part_of_a_name_hides_no_article(html):
    assert [t for t, inside in page_text.text_blocks(html) if inside] == ["Text"]


def test_lines_shared_with_neighbours_go(spark):
    page = "<div>Site menu</div><div>{}</div><div>{}</div><div>All about us</div>"
    rows = [(i, f"http://h.example/a/{i:02d}", page.format(f"Title {i}", f"Body of page {i}")) for i in range(20)]
    copy = "<p>Only text</p><p>of two copies</p>"
    rows += [(50, "http://z.example/1", copy), (51, "http://z.example/2", copy), (52, None, None), (53, "http://q.example", "")]
    got = {r.page_id: r.text for r in page_text.main_texts(_pages(spark, rows)).collect()}
    assert got == {i: f"Title {i} Body of page {i}" for i in range(20)} \
        | {50: "Only text of two copies", 51: "Only text of two copies", 52: "", 53: ""}
    assert page_text.main_texts(_pages(spark, rows).limit(0)).collect() == []


def test_common_lines_are_longest():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    rnd = random.Random(1)
    for _ in range(500):
        a, b = ([rnd.randrange(5) for _ in range(rnd.randrange(12))] for _ in range(2))
        found, rest = page_text.common_lines(a, b), iter(b)
        assert found == sorted(set(found)) and len(found) == longest(a, b)
        assert all(any(a[i] == y for y in rest) for i in found)


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 40
    rows = [(3, "http://a.example/\r\nx", big), (1, None, big), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", big + "!")]
    got = {r.page_id: r for r in web_archive.archive_round_trip(_pages(spark, rows)).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page_id == 3 else ("response", None))
    assert web_archive.archive_round_trip(_pages(spark, rows).limit(0)).collect() == []


def test_pages_without_an_id_are_archived_and_packages_read_side_by_side(spark):
    rows = [(None, "u", "<p>x</p>" * 40), (2 ** 60 + 1, "u", "<p>x</p>" * 40), (None, None, None)]
    rows += [(i, "u", f"page {i}" * 50) for i in range(200)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would merge tasks as small as these
    try:
        found = web_archive.archive_round_trip(_pages(spark, rows)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(str(r.page_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert len({r.task for r in found}) > 1


@pytest.mark.parametrize("limit", [None, 10])
def test_members_are_found_in_plain_and_64_bit_directories(limit, monkeypatch):
    if limit:  # values above it are written as 64-bit fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"first member")
        package.writestr("b/c", b"second member, longer")
        package.comment = b"note"
    members = web_archive.read_members(file, len(file.getvalue()))
    read = {n: file.getvalue()[at:at + size] for n, (at, size) in members.items()}
    assert read == {"a": b"first member", "b/c": b"second member, longer"}


def _plain_nearest(ids, matrix, query, k):
    scores = matrix @ matrix[ids == query][0]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return [int(ids[i]) for i in order]


def test_search_is_exact_with_factor_one_and_close_above(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 8)) * rng.uniform(0.2, 3, size=(3000, 1))
    matrix[100:400] = matrix[100]  # many equal vectors
    ids = np.arange(3000)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, matrix)]
    rows += [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8)]
    vectors = vantage_search.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                            "vec_id", "embedding").cache()
    queries = vectors.where("vec_id % 100 = 0")
    for factor, least in ((1.0, 1.0), (1.15, 0.9)):
        found = {}
        for r in vantage_search.nearest_vectors(vectors, queries, 10, factor, shard_rows=1000, query_rows=10) \
                .orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        want = {q: _plain_nearest(ids, matrix, q, 10) for q in range(0, 3000, 100)}
        right = sum(len(set(found[q]) & set(want[q])) for q in want) / (10 * len(want))
        assert right >= least and (factor > 1 or found == want)
    assert vantage_search.nearest_vectors(vectors.limit(0), queries).collect() == []
    assert vantage_search.nearest_vectors(vectors.where("vec_id < 3"), queries.where("vec_id = 0")).count() == 2
