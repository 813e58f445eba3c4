"""WARC archives of made-up responses: redirects, codings, charsets and damage."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from presswork.plans import discovery_jobs as dj
from presswork.session import run_folder
from presswork.sources import archives as wa

PAGE = "<html><head>{}</head><p>新闻</p></html>"


def record(url: str, http: str, body: bytes = b"", kind: str = "response", second: int = 0) -> bytes:
    block = f"HTTP/1.1 {http}\r\n\r\n".replace("|", "\r\n").encode() + body
    head = f"WARC/1.0\r\nwarc-TYPE: {kind}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2024-01-02T03:04:{second:02d}Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def chunked(body: bytes) -> bytes:
    return b"5;x=y\r\n" + body[:5] + b"\r\n" + f"{len(body) - 5:X}\r\n".encode() + body[5:] + b"\r\n0\r\n\r\n"


META = PAGE.format('<meta http-equiv="Content-Type" content="text/html; charset=gb2312">')
RECORDS = [
    ("info", record("", "", kind="warcinfo")),
    ("utf", record("http://a.test/1", "200 OK|Content-Type: Text/HTML", PAGE.encode(), second=1)),
    ("ask", record("http://a.test/2", "GET /2", kind="request")),
    ("gbk", record("http://a.test/2", "200 OK|CONTENT-type: text/html; charset=GB2312|transfer-encoding: chunked|content-encoding: gzip", chunked(gzip.compress(PAGE.encode("gbk"))))),
    ("meta", record("http://a.test/3", "200 OK|content-type: text/html", META.encode("gbk"))),
    ("hop1", record("http://a.test/old", "301 Moved|Location: /mid|content-type: text/html", b"moved")),
    ("image", record("http://a.test/i.png", "200 OK|content-type: image/png", b"\x1f\x8b\x08 no record")),
    ("hop2", record("http://a.test/mid", "302 Found|location: http://b.test/new")),
    ("self", record("http://a.test/self", "302 Found|location: http://a.test/self|content-type: text/html")),
    ("end", record("http://b.test/new", "404 Not Found|content-type: text/html", second=9)),
    ("lost", record("http://a.test/gone", "302 Found|location: http://a.test/1|content-type: text/html", b"bye")),
    ("again", record("http://b.test/new", "200 OK|content-type: text/html", b"later")),
    ("json", record("http://a.test/j", "200 OK|content-type: application/json", b"{}")),
    ("cut", record("http://a.test/cut", "200 OK|content-type: text/html", PAGE.encode() * 9)[:-40]),
]


@pytest.fixture(scope="module")
def imported(spark):
    offsets, content = {}, b""
    for name, data in RECORDS:
        offsets[len(content)] = name
        content += data
    rows = [(1, "a", content), (2, "b", b""), (3, "c", None), (4, "d", b"not an archive"), (5, "e", record("http://a.test/1", "200 OK|content-type: text/html"))]
    responses = wa.archive_responses(spark.createDataFrame(rows, "archive_id long, name string, content binary")).cache()
    return offsets, responses


def test_each_chain_of_responses_gives_one_page(imported):
    offsets, responses = imported
    got = {(r.archive_id, offsets[r.offset]): (r.url, r.final_url, r.http_status, r.html) for r in wa.archived_pages(responses).collect()}
    a, b = "http://a.test/", "http://b.test/"
    assert got == {
        (1, "utf"): (a + "1", a + "1", 200, PAGE),
        (1, "gbk"): (a + "2", a + "2", 200, PAGE),
        (1, "meta"): (a + "3", a + "3", 200, META),
        (1, "hop1"): (a + "old", b + "new", 404, ""),
        (1, "self"): (a + "self", a + "self", 302, ""),
        (1, "lost"): (a + "gone", a + "gone", 302, "bye"),  # its target came earlier, not later
        (1, "again"): (b + "new", b + "new", 200, "later"),
        (5, "info"): (a + "1", a + "1", 200, ""),
    }


def test_images_and_damaged_records_are_kept_apart(imported):
    offsets, responses = imported
    (image,) = wa.archived_images(responses).collect()
    assert (image.image_url, bytes(image.content), image.fetched_at) == ("http://a.test/i.png", b"\x1f\x8b\x08 no record", dt.datetime(2024, 1, 2, 3, 4))
    assert sorted((r.archive_id, offsets[r.offset]) for r in responses.where("problem is not null").collect()) == [(1, "cut"), (4, "info")]


def test_imported_pages_can_be_crawled(spark, small_dir):
    root = run_folder(spark, "imported")
    pages = dj.import_page_archives(spark, small_dir, root)
    written = spark.read.parquet(f"{root}/crawl_pages.parquet")
    assert written.select("page_id").distinct().count() == pages.count() > 0
    assert pages.where("html is null or url is null or fetched_at is null").count() == 0
    assert pages.where("html like '%�%'").count() == 0
    assert spark.read.parquet(f"{root}/rejects.parquet").count() == 1


def test_archive_files_are_read_from_a_folder(spark, tmp_path):
    (tmp_path / "x.warc.gz").write_bytes(RECORDS[1][1])
    files = wa.read_archive_files(spark, str(tmp_path))
    assert [r.name for r in files.collect()] == ["x.warc.gz"]
    assert wa.archived_pages(wa.archive_responses(files)).count() == 1
