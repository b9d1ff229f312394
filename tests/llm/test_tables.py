"""Operators on pages, sources and vectors. All rows are made up."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from paperfeed.llm import exact_search, graph_search, mixing, mirrored_pages, queries, url_filter, warc
from paperfeed.settings import run_dir


def test_url_rules_and_list(spark):
    urls = {
        1: ("http://WWW.Example.com/en/x?q=1", "www.example.com/en/", "allow"),
        2: ("https://a.example.com/en/x", "example.com/en/", "block"),
        3: ("http://b.com/", "com/", "allow"),
        4: ("http://x.net/fr/1#top", "net/fr/", "block"),
        5: ("http://bad.org/page/?utm_source=feed", None, "block"),
        6: ("http://good.org/page", None, "allow"),
        7: (None, None, "allow"),
        8: ("no scheme", None, "allow"),
        9: ("http://b.com", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()] * 2, "page_id long, url string, block string")
    listed = spark.createDataFrame([("https://www.BAD.org/page",), (None,)], "url string")
    got = url_filter.judge_urls(pages, listed).collect()
    assert len(got) == 18 and all((r.rule, r.verdict) == urls[r.page_id][1:] for r in got)
    assert {r.host for r in got if r.page_id in (7, 8)} == {""}
    assert url_filter.judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_the_exact_join_removes_false_positives(spark, monkeypatch):
    # A filter of one block with 3,000 URLs in it takes every URL for a listed one.
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    listed = spark.range(3000).selectExpr("concat('http://bad.org/', id) AS url")
    words = url_filter.bloom_filter(listed.select(url_filter.canonical(F.col("url")).alias("url")), 1).collect()
    assert [(r.w0, r.w1, r.w2, r.w3) for r in words] == [(-1, -1, -1, -1)]
    pages = spark.range(2000, 4000).selectExpr("id AS page_id", "concat('https://www.bad.org/', id) AS url")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {i: "block" if i < 3000 else "allow" for i in range(2000, 4000)}


def test_republished_articles_are_blocked(spark, scratch_dir):
    page = lambda menu, body: f"<html><nav>{menu}</nav><article class='x'>{body}</article></html>"
    long, other = "<p>An article.</p>" * 20, "<p>Another one.</p>" * 20
    rows = [
        (1, "https://first.org/a", page("one", long)),
        (2, "https://copy.org/b", page("two", long.upper())),
        (3, "https://www.first.org/c", page("three", long)),
        (4, "https://own.org/d", page("four", other)),
        (5, "https://x.org/e", page("five", "short")),
        (6, "https://y.org/f", page("six", "short")),
        (7, "https://shop.com/g", page("seven", long)),
        (8, None, page("eight", long)),
        (9, "https://z.org/h", None),
        (10, "https://z.org/i", ""),
        (11, "https://plain.org/j", long),
        (12, "https://plainer.org/k", long),
        (12, "https://plainer.org/k", long),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.url for r in mirrored_pages.mirrored_urls(pages).collect()} == {rows[i - 1][1] for i in (2, 7, 12)}
    assert mirrored_pages.mirrored_urls(pages.limit(0)).isEmpty()
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    got = queries.url_verdicts(spark, scratch_dir).collect()
    assert len(got) == 13 and {r.page_id for r in got if r.verdict == "block"} == {2, 12}


def test_archives_round_trip(spark):
    big = "<p>\r\n\r\nWARC/1.1 é</p>" * 80
    rows = [(1, "http://a/x", big), (2, None, big), (3, "http://a/y", big), (4, "http://a/z", "é"), (5, "u", None), (6, "u", "é")]
    path = run_dir(spark, "test-archive")
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    captures = {int(r.response.record_id.rsplit(":")[-1]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(captures) == 6
    for i, url, html in rows:
        data, response = (html or "").encode(), captures[i].response
        assert response.payload_bytes == len(data) and response.payload_digest == hashlib.sha1(data).hexdigest()
        assert response.type == ("revisit" if i < 3 else "response")
        assert response.refers_to == ("urn:response:3" if i < 3 else None)
        assert i < 3 or bytes(response.payload) == data
        assert captures[i].request.url == url and captures[i].metadata.concurrent_to == response.record_id


def test_archives_are_unpacked_record_by_record():
    record = lambda block: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    blocks = [b"", b"WARC/1.1\r\n\r\n", b"x" * 3_000_000, b"\n"]
    members = b"".join(gzip.compress(record(b)) for b in blocks)
    for archive in (members, gzip.compress(b"".join(map(record, blocks))), b"".join(map(record, blocks))):
        assert [block for _, block in warc.parse_records(archive)] == blocks
    assert next(warc.parse_records(members))[0] == {"warc-type": "response", "content-length": "0"}
    assert list(warc.parse_records(b"")) == []


def test_mix_reaches_its_weights(spark):
    rows = [(i, "big" if i % 10 else None, "t") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copy_of string")
    mixed = mixing.mix_sources(docs, {"big": 1, None: 1})
    counts = dict(mixed.groupBy("source").count().collect())
    assert abs(counts["big"] - 10_000) < 400 and abs(counts[None] - 10_000) < 800
    repeats = [r[0] for r in mixed.where("source IS NULL").groupBy("doc_id").count().select("count").collect()]
    repeats += [0] * (2000 - len(repeats))
    assert abs(np.var(repeats) - 5) < 0.8  # a Poisson variable's variance is its mean
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, None: 1})
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    clashing = docs.selectExpr("source", "'mine' AS copy", "doc_id AS _hash", "1 AS _source")
    for rows in (clashing, clashing.limit(0)):
        assert mixing.mix_sources(rows).columns == clashing.columns
    assert mixing.mix_sources(clashing).where("copy != 'mine' OR _source != 1").isEmpty()


def test_top_products_equal_brute_force(spark):
    rnd = random.Random(4)
    vectors = {i: [rnd.choice([-0.5, 0.25, 0.1]) for _ in range(4)] for i in range(120)}
    vectors |= {200: None, 201: [0.1, None, 0.2, 0.3], 202: [float("nan")] * 4, 203: [float("inf")] * 4, 204: [9.0]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    kept = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (4 - len(v)) for i, v in vectors.items() if i < 200 or i == 204}
    got = exact_search.top_products(rows, F.col("vec_id") % 50 == 0).collect()
    expected = {
        (q, rank + 1, i, score)
        for q in kept
        if q % 50 == 0
        for rank, (score, i) in enumerate(
            sorted(((sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q), key=lambda x: (-x[0], x[1]))[:5]
        )
    }
    assert {tuple(r) for r in got} == expected
    assert exact_search.top_products(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_top_products_of_many_tiles_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "TILE_BYTES", 3000)
    monkeypatch.setattr(exact_search, "LEAST_ROWS", 100)
    monkeypatch.setattr(exact_search, "SLICE_SCORES", 500)
    for largest in (100, 30_000, 2**30):  # sums that need single precision, double precision and 64-bit integers
        numbers = np.random.default_rng(7).integers(-largest, largest, (700, 6))
        numbers[100:400] = numbers[100]  # copies, so that many rows tie
        rows = spark.createDataFrame([(i, v) for i, v in enumerate((numbers / 256).tolist())], "vec_id long, embedding array<double>")
        got = exact_search.top_products(rows, F.col("vec_id") % 2 == 0).collect()
        scores = numbers @ numbers.T
        best = {q: [i for i in np.argsort(-scores[q], kind="stable")[:6] if i != q][:5] for q in range(0, 700, 2)}
        assert {tuple(r) for r in got} == {(q, n + 1, i, scores[q, i]) for q, found in best.items() for n, i in enumerate(found)}


def test_nearest_vectors_equal_brute_force_on_small_tables(spark):
    rnd = random.Random(5)
    vectors = {i: [rnd.gauss(0, 1) for _ in range(6)] for i in range(90)}
    vectors |= {i: [1.0, 2.0, 0.5, -1.0, 0.0, 3.0] for i in range(100, 160)}  # copies of one vector
    odd = {200: None, 201: [0.1, None], 202: [float("nan")] * 6, 203: [0.0] * 6, 250: [1e200] * 6, 300: [0.5]}
    rows = [(i, v, "x", 1) for i, v in [*vectors.items(), *odd.items(), (0, vectors[0]), (None, [1.0])]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string, shard int")
    kept = {i: np.array(v) for i, v in vectors.items()} | {250: np.ones(6), 300: np.eye(6)[0]}
    got: dict[int, list] = {}
    for r in sorted(graph_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()):
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, round(r.score, 9)))
    assert set(got) == {0, 50, 100, 150, 250, 300}
    for q, hits in got.items():
        cosine = lambda v: round(float(v @ kept[q] / np.linalg.norm(v) / np.linalg.norm(kept[q])), 9)
        best = sorted((-cosine(v), i) for i, v in kept.items() if i != q)[:5]
        assert hits == [(rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert graph_search.nearest_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_nearest_vectors_are_found_in_tight_clusters(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(120, 16))
    vectors = centres[rng.integers(0, 120, 3600)] + rng.normal(scale=0.01, size=(3600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in graph_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = {(q, int(i)) for q in range(0, 3600, 50) for i in [i for i in np.argsort(-units @ units[q])[:6] if i != q][:5]}
    assert len(got & best) >= 0.9 * len(best)


def test_nearest_vectors_are_stored_one_by_one_and_found_in_many_shards(spark, monkeypatch):
    for name, rows in {"SHARD_ROWS": 100, "BLOCK_ROWS": 30, "QUERY_ROWS": 3}.items():
        monkeypatch.setattr(graph_search, name, rows)
    written, stored = [], graph_search.stored
    monkeypatch.setattr(graph_search, "stored", lambda df, job: written.append(stored(df, job)) or written[-1])
    vectors = np.random.default_rng(7).normal(size=(400, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"], r.vec_id) for r in graph_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = {q: [int(i) for i in np.argsort(-units @ units[q]) if i != q][:5] for q in range(0, 400, 50)}
    assert got == {(q, rank, i) for q, found in near.items() for rank, i in enumerate(found, 1)}
    longest = [t.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] for t in written]
    assert len(written) > 3 and max(longest) < 1000
