"""Web archives: an exact round trip, and packages that other tools read."""

import gzip
import io
import zipfile

from codetally.llm import web_archives as A
from codetally.session import new_work_dir

# Invented pages: equal, empty and null payloads, odd URLs.
PAGES = [
    (5, "http://a.example/x", "<p>one</p>"), (3, "http://a.example/y?q=1%20", "<p>one</p>"), (9, None, "<p>one</p>"),
    (1, "http://b.example/\r\nX: y", ""), (2, "é", None), (7, "", "\r\n\r\n body \x00 你好"), (8, "u", "x" * 300_000), (None, "n", "<p>one</p>"),
    (10, "n", "WARC/1.1\r\n\r\n"),
]


def test_round_trip(spark):
    df = spark.createDataFrame([(*p, "d") for p in PAGES], "page_id BIGINT, url STRING, html STRING, digest STRING")
    work = new_work_dir(spark, "t")
    rows = {r.page_id: r for r in A.read_archives(A.write_archives(df, work), work).collect()}
    assert len(rows) == len(PAGES)
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    for i, url, html in PAGES:
        r, payload = rows[i], (html or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), A.payload_digest(payload))
        revisit = first[html or ""] != i
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (first[html or ""] if revisit else None)
        assert r.payload == (None if revisit else payload)
    empty = A.write_archives(df.where("false"), f"{work}/empty")
    assert A.read_archives(empty, f"{work}/empty").count() == 0


def test_directory_of_other_packages():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("large", "w", force_zip64=True) as f:
            f.write(b"abc" * 1000)
        z.writestr("packed", "x" * 1000, zipfile.ZIP_DEFLATED)
        z.writestr("naïve", gzip.compress(b"y"))
        z.comment = b"a comment"
    members = A.stored_members(out, len(out.getvalue()))
    assert set(members) == {"large", "naïve"}
    start, length = members["large"]
    assert out.getvalue()[start:start + length] == b"abc" * 1000


def test_package_from_elsewhere(spark, tmp_path):
    """Two archives, one with usual index lines and one without an index (made up)."""

    def record(kind, body, *head):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", *head, f"content-length: {len(body)}", "", ""]
        return gzip.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    first = [record("warcinfo", b"software: x"), record("response", b"HTTP/1.1 200 OK\r\n\r\n<p>1</p>", http, "WARC-Target-URI: http://a.example/")]
    second = [record("response", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + bytes([i]) * 2_000_000, http) for i in range(3)]
    path = f"{tmp_path}/other.wacz"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("archive/one.warc.gz", b"".join(first))
        z.writestr("archive/two.warc.gz", b"".join(second))
        z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        z.writestr("indexes/index.cdxj", f'example,a)/ 20260101000000 {{"url": "http://a.example/", "filename": "one.warc.gz", '
                                         f'"offset": "{len(first[0])}", "length": "{len(first[1])}"}}\n')
    rows = A.read_archives(spark.createDataFrame([(path,)], "archive STRING"), new_work_dir(spark, "t")).collect()
    assert sorted((r.page_id, r.url, bytes(r.payload)) for r in rows if r.url) == [(None, "http://a.example/", b"<p>1</p>")]
    assert sorted(bytes(r.payload) for r in rows if not r.url) == [bytes([i]) * 2_000_000 for i in range(3)]


def test_records_are_dealt_by_size(spark, monkeypatch):
    monkeypatch.setattr(A, "TASK_BYTES", 1000)
    df = spark.range(100).selectExpr("id AS page_id", "'u' AS url", "repeat(uuid(), 10) AS html").coalesce(1)
    work = new_work_dir(spark, "t")
    rows = A.read_archives(A.write_archives(df, work), work)
    assert rows.count() == 100 and rows.rdd.getNumPartitions() > 10


def test_pages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = A.archived_pages(spark, folder).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        same = min(i for i, p in pages.items() if p == pages[r.page_id])
        assert (r.payload_bytes, r.payload_digest) == (len(pages[r.page_id]), A.payload_digest(pages[r.page_id]))
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.page_id else ("revisit", same))
