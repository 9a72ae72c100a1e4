"""Web archives (WARC 1.1) as a Spark data source, and a writer that stores equal payloads once.

The reader plans one partition per group of files, reads each record's headers
first and drops the record there if a pushed-down filter rules it out; its
payload is then stepped over, neither read nor decompressed.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import io
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
)

from pricepanel.session import ship_package

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# Columns filled from a record's headers alone.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
PARTITION_BYTES = 64 << 20
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20

# Equal payloads shorter than this are stored again instead of referring back.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE = "".join(chr(c) for c in range(0x21, 0x7F))


def open_archive(path: str) -> io.BufferedIOBase:
    system, name = fs.FileSystem.from_uri(path)
    raw = io.BufferedReader(system.open_input_file(name), 1 << 16)
    return gzip.open(raw) if path.endswith(".gz") else raw


def read_headers(source: io.BufferedIOBase) -> dict[str, str] | None:
    """Header lines up to the empty one, names in lower case; None at the end of the file."""
    first = source.readline()
    while first in (b"\r\n", b"\n"):
        first = source.readline()
    if not first:
        return None
    if not first.startswith((b"WARC/", b"HTTP/")):
        raise ValueError(f"expected the start of a record, found {first[:40]!r}")
    headers, name = {}, ""
    while (line := source.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in (" ", "\t") and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def header_columns(headers: dict[str, str]) -> dict[str, str | None]:
    values = {column: headers.get(name) for column, name in HEADERS.items()}
    return {c: v[1:-1] if v and v[0] == "<" and v[-1] == ">" else v for c, v in values.items()}


def payload_of(headers: dict[str, str], block: bytes) -> bytes:
    """The payload of a record's block: what an HTTP response carries, or the block itself."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    source = io.BytesIO(block)
    http = read_headers(source) or {}
    body = source.read()
    return gzip.decompress(body) if http.get("content-encoding") == "gzip" and body else body


def hex_digest(value: str | None) -> str | None:
    """A ``sha1:BASE32`` header value as lower-case hexadecimal."""
    if not value or not value.lower().startswith("sha1:"):
        return None
    return base64.b32decode(value[5:].upper()).hex()


def as_predicate(pushed) -> Callable[[dict], bool] | None:
    """A test on header columns equal to a pushed-down filter, or None if Spark must apply it."""
    column = pushed.attribute[0] if getattr(pushed, "attribute", None) else None
    if column not in HEADERS:
        return None
    if isinstance(pushed, EqualTo):
        return lambda row: row[column] == pushed.value
    if isinstance(pushed, In):
        return lambda row: row[column] is not None and row[column] in pushed.value
    if isinstance(pushed, IsNotNull):
        return lambda row: row[column] is not None
    if isinstance(pushed, IsNull):
        return lambda row: row[column] is None
    if isinstance(pushed, StringStartsWith):
        return lambda row: (row[column] or "").startswith(pushed.value) and row[column] is not None
    return None


class Archives(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.predicates: list[Callable[[dict], bool]] = []

    def pushFilters(self, filters):
        for pushed in filters:
            predicate = as_predicate(pushed)
            if predicate is None:
                yield pushed
            else:
                self.predicates.append(predicate)

    def partitions(self) -> list[Archives]:
        """Whole files, small ones together up to the size of a partition."""
        system, name = fs.FileSystem.from_uri(self.path)
        scheme = self.path[: self.path.index("://") + 3] if "://" in self.path else ""
        groups, held = [[]], 0
        found = system.get_file_info(fs.FileSelector(name, recursive=True))
        for info in sorted(found, key=lambda i: i.path):
            if not info.is_file or info.base_name[0] in "._" or ".warc" not in info.base_name:
                continue
            if groups[-1] and held + info.size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(scheme + info.path)
            held += info.size
        return [Archives(paths) for paths in groups]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in partition.paths:
            with open_archive(path) as source:
                while (headers := read_headers(source)) is not None:
                    length = int(headers.get("content-length", 0))
                    row = header_columns(headers)
                    if not all(test(row) for test in self.predicates):
                        source.seek(length, io.SEEK_CUR)
                        continue
                    row["payload_digest"] = hex_digest(headers.get("warc-payload-digest"))
                    size = headers.get("x-payload-length")
                    row["payload_bytes"] = int(size) if size else None
                    row["payload"] = None
                    if self.payloads and row["record_type"] != "revisit":
                        row["payload"] = payload_of(headers, source.read(length))
                    else:
                        source.seek(length, io.SEEK_CUR)
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


ARROW_SCHEMA = pa.schema(
    [
        (part.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]])
        for part in RECORD_SCHEMA.split(", ")
    ]
)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payloads=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") != "false")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of every archive below ``folder``; filters on header columns are pushed down."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)


def record(page_id, url, digest: str, size: int, response_id, payload: bytes | None, date: str) -> bytes:
    """One response record, or a revisit of another page's response when ``payload`` is None."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"X-Payload-Length: {size}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=URL_SAFE)}")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        head += [f"WARC-Refers-To: <urn:page:{response_id}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        block += b"\r\n"
    else:
        body = gzip.compress(payload, 6, mtime=0) if payload else b""
        coding = b"Content-Encoding: gzip\r\n" if payload else b""
        block += coding + b"Content-Length: %d\r\n\r\n" % len(body) + body
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Each page's payload with its digest, size and the page that stores it.

    ``response_id`` is the largest id among pages with an equal payload of at
    least ``MIN_REVISIT_BYTES``, and null where no other row has the payload.
    """
    stored = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    stored = stored.withColumns({"digest": F.sha1("payload"), "size": F.length("payload").cast("long")})
    shared = (
        stored.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return stored.join(shared, "digest", "left")


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write ``page_id, url, html`` rows as archives in ``folder``; returns the number of files.

    A null html is an empty payload, a null url is left out, and rows that
    repeat the largest id of a shared payload each store it. Files carry a
    leading underscore, which readers skip, until every task has finished.
    """
    ship_package(pages.sparkSession)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, out, written = [], None, 0
        target, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                page_id, url, digest, size, response_id, payload = (v.as_py() for v in row)
                data = record(page_id, url, digest, size, response_id, payload, date)
                if out is None or written + len(data) > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc")
                    out, written = target.open_output_stream(f"{top}/_{names[-1]}"), 0
                out.write(data)
                written += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": names})

    is_revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    files = (
        mark_revisits(pages)
        .withColumn("payload", F.when(~is_revisit, F.col("payload")))
        .select("page_id", "url", "digest", "size", "response_id", "payload")
        .mapInArrow(run, "name string")
        .collect()
    )
    for file in files:
        system.move(f"{name}/_{file['name']}", f"{name}/{file['name']}")
    return len(files)


def page_records(records: DataFrame) -> DataFrame:
    """What archives of pages hold, one row per record; stored payloads are measured, not trusted."""
    page = F.substring_index("record_id", ":", -1)
    stored = F.col("payload").isNotNull()
    return records.select(
        F.when(page != "", page.cast("long")).alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    )
