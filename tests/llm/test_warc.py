import base64
import gzip
import hashlib

import pytest

from loanwise.llm import warc
from loanwise.session import new_workspace

PAGES = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, "http://a\r\nx: y", None), (4, None, ""),
         (5, "http://b/5", "x" * 2_000_000), (None, "http://b/n", "<p>é</p>"), (None, "http://b/m", "only"),
         (6, "http://b/6", "WARC/1.1\r\nContent-Length: 3\r\n\r\n")]
SCHEMA = "page_id long, url string, html string, digest string, key string"


@pytest.fixture(scope="module")
def folder(spark):
    warc.register(spark)
    path = new_workspace(spark, "warc-test")
    pages = spark.createDataFrame([(*p, "d", "k") for p in PAGES], SCHEMA).repartition(3)
    warc.page_records(pages, date="2026-01-01T00:00:00Z").write.format("warc").mode("append").save(path)
    return path


def test_pages_come_back_whole(spark, folder):
    rows = spark.read.format("warc").load(folder).collect()
    assert len(rows) == len(PAGES)
    found = {r["target_uri"]: r for r in rows}
    for _, url, html in PAGES:
        record, payload = found[url.replace("\r\n", " ") if url else None], (html or "").encode()
        assert record["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record["payload_length"] == len(payload)
        assert record["payload"] == (payload if record["record_type"] == "response" else None)


def test_equal_payloads_revisit_the_smallest_page(spark, folder):
    found = {r["target_uri"]: (r["record_type"], r["refers_to"]) for r in spark.read.format("warc").load(folder).collect()}
    assert found["http://a/1"] == found["http://b/m"] == ("response", None)
    assert found["http://a/2"] == found["http://b/n"] == ("revisit", "<urn:page:1>")
    assert found[None] == ("revisit", "<urn:page:3>")


def test_filters_on_headers_skip_payloads(spark, folder, monkeypatch):
    read = spark.read.format("warc").load(folder)
    assert read.where("record_type = 'revisit'").count() == 3
    assert read.where("record_type in ('response', 'revisit') and target_uri = 'http://a/1'").count() == 1
    reader = warc.WarcReader(folder, read.drop("payload").schema)
    reader.wanted = {"record_type": {"response"}}
    monkeypatch.setattr(warc, "decode_payload", lambda *_: pytest.fail("decoded an unwanted payload"))
    rows = [r for p in reader.partitions() for batch in reader.read(p) for r in batch.to_pylist()]
    assert len(rows) == 5 and all("payload" not in r for r in rows)


def test_small_payloads_are_not_compared(spark):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy")], "page_id long, url string, html string")
    assert {r["record_type"] for r in warc.page_records(pages, "2026-01-01T00:00:00Z", least_bytes=3).collect()} == {"response"}


def test_no_pages_give_no_records(spark):
    warc.register(spark)
    path = new_workspace(spark, "warc-empty")
    warc.page_records(spark.createDataFrame([], SCHEMA), "2026-01-01T00:00:00Z").write.format("warc").mode("append").save(path)
    assert spark.read.format("warc").load(path).count() == 0


def test_compressed_archives_are_read_whole(spark, tmp_path):
    warc.register(spark)

    def record(number, payload):
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    payloads = [b"<p>one</p>", b"", b"x" * 3_000_000]
    members = [info] + [record(i, p) for i, p in enumerate(payloads)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    found = spark.read.format("warc").load(str(tmp_path)).where("record_type = 'response'").collect()
    assert {r["record_id"]: r["payload"] for r in found} == {f"<urn:{i}>": p for i, p in enumerate(payloads)}
    assert spark.read.format("warc").load(str(tmp_path)).count() == 4
