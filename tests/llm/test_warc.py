"""Round trips through web archives."""

import base64
import hashlib

from pyspark.sql import functions as F

from cardsentry.llm import queries, warc

# Made-up pages, some of which look like parts of an archive.
PAGES = [
    None, "", "<p>one</p>", "<p>one</p>", "é" * 3_000, "line\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "0\r\n\r\n" * 50, "\n\n\n", "<p>one</p>",
    "x" * 50_000, "\r", "é" * 3_000,
]


def test_pages_come_back_whole(spark, tmp_path):
    rows = [(f"urn:p:{i}", i, f"http://made.up/{i} é\n", html) for i, html in enumerate(PAGES)]
    rows += [("urn:p:2", 2, None, PAGES[2]), ("urn:p:", None, None, PAGES[2])]
    pages = spark.createDataFrame(rows, "name string, order long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), segment_bytes=1_001, chunk_bytes=333)
    got = {r.record_id: r for r in warc.read_payloads(spark, str(tmp_path / "a")).collect()}
    assert set(got) == {r[0] for r in rows}
    first = {}
    for name, _, _, html in rows[: len(PAGES)]:
        payload, r = (html or "").encode(), got[name]
        source = first.setdefault(payload, name)
        assert r.complete and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if source == name else ("revisit", source))
        assert source != name or bytes(r.payload) == payload
    assert got["urn:p:"].refers_to == "urn:p:2"
    assert warc.read_records(spark, str(tmp_path / "a")).filter("segment > 1").count() > 50


def test_damaged_records_are_told(spark):
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    whole = warc._record("response", "a", {"WARC-Segment-Number": 1}, head + b"3\r\nabc\r\n")
    last = warc._record("continuation", "a:2", {"WARC-Segment-Origin-ID": "<a>", "WARC-Segment-Number": 3, "WARC-Segment-Total-Length": 99}, b"0\r\n\r\n")
    records, rest = warc.parse_records(whole + warc.END + last + warc.END + last[:40])
    assert [r[0] for r in records] == ["a", "a"] and records[1][4:6] == (3, 99) and rest == last[:40]
    assert warc.unchunked(b"3;name=x\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.unchunked(b"3\r\nab") is None and warc.unchunked(b"zz\r\n") is None


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "name string, order long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_payloads(spark, str(tmp_path / "none")).count() == 0


def test_pages_without_an_id_of_their_own_stay_apart(spark, tmp_path):
    ids = [None, None, None, 7, 7, 7, 8]
    html = ["<p>a</p>", "<p>b</p>" * 9_000, "<p>c</p>", "<p>d</p>", "<p>e</p>" * 9_000, "<p>d</p>", "<p>a</p>"]  # made-up pages
    rows = [(i, f"http://made.up/{n}", h) for n, (i, h) in enumerate(zip(ids, html, strict=True))]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.archived_pages(spark, str(tmp_path)).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    assert sorted((str(r.page_id), r.payload_digest) for r in got) == sorted((str(i), digest(h)) for i, _, h in rows)
    assert all(r.complete for r in got)
    assert sorted((str(r.page_id), r.refers_to) for r in got if r.record_type == "revisit") == [("7", 7), ("None", 8)]


def test_archives_are_even_whatever_files_pages_came_from(spark, tmp_path):
    """Pages of one file are dealt into many archives, since one task reads an archive."""
    html = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.sha2(F.concat_ws(":", "id", i), 256)))
    rows = spark.range(2_000).select(F.concat(F.lit("urn:p:"), "id").alias("name"), F.col("id").alias("order"), F.lit(None).cast("string").alias("url"), html.alias("html"))
    rows.coalesce(1).write.parquet(str(tmp_path / "pages"))
    warc.write_archives(spark.read.parquet(str(tmp_path / "pages")), str(tmp_path / "a"))
    sizes = [f.stat().st_size for f in (tmp_path / "a").glob("part-*")]
    assert len(sizes) >= 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
    got = warc.read_payloads(spark, str(tmp_path / "a"))
    assert got.filter("complete and record_type = 'response' and payload_bytes = octet_length(payload)").count() == 2_000
    bare = warc.read_payloads(spark, str(tmp_path / "a"), payloads=False)
    assert bare.drop("payload").exceptAll(got.drop("payload")).count() == 0 and bare.filter("complete and payload is null").count() == 2_000


def test_records_written_twice_and_torn_ones(spark, tmp_path):
    body = lambda x: b"HTTP/1.1 200 OK\r\n\r\n" + x  # made-up records
    long = [warc._record("response", "c", {"WARC-Segment-Number": 1}, body(b"ab")), warc._record("continuation", "c:2", {"WARC-Segment-Origin-ID": "<c>", "WARC-Segment-Number": 2, "WARC-Segment-Total-Length": 23}, b"cd")]
    torn = warc._record("response", "d", {"WARC-Segment-Number": 1, "WARC-Payload-Digest": "sha1:OTHER"}, body(b"ab"))
    records = [warc._record("response", "a", {}, body(b"x"))] * 2 + [warc._record("response", "b", {}, body(b"x")), warc._record("response", "b", {}, body(b"y"))] + long * 2 + [torn]
    (tmp_path / "a.warc").write_bytes(b"".join(r + warc.END for r in records))
    got = {r.record_id: (r.payload, r.complete) for r in warc.read_payloads(spark, str(tmp_path / "a.warc")).collect()}
    assert (got["a"], got["c"], got["b"][1], got["d"][1]) == ((b"x", True), (b"abcd", True), False, False)
