"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record, and
``df.write.format("warc").mode("append").save(folder)`` writes one file per
task. A record's headers are read first. Its payload is skipped by its length
where a pushed-down filter rules the record out or the schema has no
``payload`` column, and decoded only otherwise.

Payloads are stored gzip-encoded within the record, so that headers stay
plain text and records can be skipped without decoding anything. Archives
that are compressed as a whole or record by record (``.warc.gz``) can be read too.

Spark keeps pushed-down filters with the loaded DataFrame, where a later query
without a filter finds them again. So load the folder anew for each query.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
#: The header that holds each column; the payload's length has no standard header.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
VERSION = b"WARC/1.1\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: gzip\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Written last; names the files of tasks that succeeded.
MANIFEST = "manifest-"
BATCH_BYTES = 16_000_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a local folder or a store's URI."""
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(path)


def open_archive(system: fs.FileSystem, path: str) -> BinaryIO:
    """A plain or gzip-compressed archive as a stream of its records."""
    file = system.open_input_file(path)
    return io.BufferedReader(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, 1 << 20)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(out: BinaryIO, record: dict[str, Any]) -> None:
    """Append one record; a revisit has no payload of its own but keeps the digest and length of the full one."""
    payload, revisit = record["payload"] or b"", record["record_type"] == "revisit"
    block = b"" if revisit else HTTP + gzip.compress(payload, 1, mtime=0)
    fields = {name: record[column] for column, name in HEADERS.items()} | {
        "WARC-Payload-Digest": payload_digest(payload), "X-Payload-Length": len(payload),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = (f"{name}: {re.sub(r'[\r\n]+', ' ', str(value))}\r\n" for name, value in fields.items() if value is not None)
    out.write(VERSION + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n")


def read_headers(file: BinaryIO) -> dict[str, str] | None:
    """The headers of the next record, by lower-case name; None at the end of the file."""
    line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {line[:40]!r}")
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def decode_payload(block: bytes, headers: dict[str, str]) -> bytes:
    """The payload of a record's block, checked against its digest."""
    http, _, body = block.partition(b"\r\n\r\n")
    payload = gzip.decompress(body) if re.search(rb"(?i)^transfer-encoding:\s*gzip", http, re.M) else body
    wanted = headers.get("warc-payload-digest")
    if wanted and payload_digest(payload) != wanted:
        raise ValueError(f"payload of {headers.get('warc-record-id')} does not match its digest")
    return payload


class WarcReader(DataSourceReader):
    """One partition per file. Equality and membership filters on header columns are evaluated on the headers."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for x in filters:
            column = x.attribute[0] if isinstance(x, (EqualTo, In, IsNotNull)) else None
            if column not in HEADERS or column == "payload_length" or isinstance(x, IsNotNull):
                yield x
                continue
            values = {x.value} if isinstance(x, EqualTo) else set(x.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        system, folder = open_folder(self.path)
        files = [f.path for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file]
        manifests = [f for f in files if f.rpartition("/")[2].startswith(MANIFEST)]
        if manifests:
            names = [n for m in manifests for n in json.loads(system.open_input_stream(m).read())]
            files = [f"{folder}/{n}" for n in names]
        return [InputPartition(f) for f in sorted(files) if f.endswith((".warc", ".warc.gz"))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:
            return
        system, _ = open_folder(self.path)
        types = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        rows, held = [], 0
        with open_archive(system, partition.value) as file:
            while (headers := read_headers(file)) is not None:
                length = int(headers["content-length"])
                row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
                if all(row[column] in values for column, values in self.wanted.items()):
                    if "payload" in self.columns and row["record_type"] == "response":
                        row["payload"] = decode_payload(file.read(length), headers)
                        row["payload_length"] = len(row["payload"])
                        held += len(row["payload"])
                        length = 0
                    elif row["payload_length"] is not None:
                        row["payload_length"] = int(row["payload_length"])
                    rows.append(row)
                file.seek(length + 4, 1)
                if held > BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own name; the manifest then names those of the tasks that count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc"
        with system.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                for at in range(0, batch.num_rows, 256):
                    for record in batch.slice(at, 256).to_pylist():
                        write_record(out, record)
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; append, or write to a new folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, date: str, least_bytes: int = 0, key: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """One record per page, ready to be written.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest key is the response and the others revisit it. A null html is an
    empty payload. Pages without a key revisit one that has a key, if their
    payload is equal, and are responses otherwise; so are rows that repeat the
    response's key. Other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("key").alias("first"))
    is_first = F.col("key").eqNullSafe(F.col("first")) | (F.length("payload") < least_bytes)

    def record_id(name: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))

    return rows.join(first, "digest").select(
        record_id("key").alias("record_id"), F.when(is_first, "response").otherwise("revisit").alias("record_type"),
        "target_uri", F.lit(date).alias("date"), F.when(~is_first, record_id("first")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"), F.lit(None).cast("long").alias("payload_length"), "payload")
