"""Web archive (WARC) files as a Spark data source.

Each record is a gzip member of its own that states its compressed length, so a reader can inflate
just the record's headers, compare them with the query's predicates and jump to the next record.
Payloads are inflated only for records that are wanted, and not at all with option
``payload=false``. Archives by other writers, compressed or not, can be read as well.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith,
                                    WriterCommitMessage)

from lodestar.session import run_dir
from lodestar.tables import read_table

#: Columns and the header fields that fill them.
HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + ", payload binary"
ARROW_SCHEMA = pa.schema([*[(name, pa.string()) for name in HEADER_COLUMNS], ("payload", pa.binary())])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
#: gzip header with one extra field, "sl": compressed and uncompressed length of the member.
MEMBER_HEAD = struct.Struct("<4sIBBH2sHII")


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def to_member(record: bytes) -> bytes:
    """One gzip member that holds the record."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    total = MEMBER_HEAD.size + len(body) + 8
    if max(total, len(record)) >= 1 << 32:
        head = struct.pack("<4sIBB", b"\x1f\x8b\x08\x00", 0, 0, 255)
    else:
        head = MEMBER_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, total, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def to_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC 1.1 record; fields without a value are left out, and line breaks in values are escaped."""
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}\r\n" for name, value in headers.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def parse_headers(raw: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields if name.strip()}


class _Records:
    """Walks through an archive: gives each record's headers, and its block on demand."""

    def __init__(self, stream: io.BufferedReader):
        self.stream = stream

    def __iter__(self) -> Iterator[tuple[dict[str, str], object]]:
        while True:
            start = self.stream.tell()
            head = self.stream.read(MEMBER_HEAD.size)
            if not head:
                return
            if not head.startswith(b"\x1f\x8b"):
                self.stream.seek(start)
                line = self.stream.readline()
                if not line.strip():
                    continue
                lines = [line]
                while (line := self.stream.readline()).strip():
                    lines.append(line)
                headers = parse_headers(b"".join(lines))
                begin, length = self.stream.tell(), int(headers["content-length"])
                yield headers, lambda length=length: self.stream.read(length)
                self.stream.seek(begin + length)
                continue
            total = 0
            if len(head) == MEMBER_HEAD.size and head[3] == 4 and head[12:14] == b"sl":
                total = MEMBER_HEAD.unpack(head)[7]
            if total:
                inflate, known, have = zlib.decompressobj(-15), b"", 0
                left = total - MEMBER_HEAD.size - 8
                while b"\r\n\r\n" not in known and have < left:
                    piece = self.stream.read(min(2_048, left - have))
                    have += len(piece)
                    known += inflate.decompress(piece)
                    if not piece:
                        raise EOFError("the archive ends inside a record")
                end = known.index(b"\r\n\r\n") + 4
                headers = parse_headers(known[:end])

                def block(inflate=inflate, known=known, end=end, rest=left - have, length=int(headers["content-length"])) -> bytes:
                    return (known[end:] + inflate.decompress(self.stream.read(rest)) + inflate.flush())[:length]

                yield headers, block
                self.stream.seek(start + total)
                continue
            self.stream.seek(start)
            inflate, parts = zlib.decompressobj(31), []
            while not inflate.eof:
                piece = self.stream.read(1 << 16)
                if not piece:
                    raise EOFError("the archive ends inside a record")
                parts.append(inflate.decompress(piece))
            self.stream.seek(self.stream.tell() - len(inflate.unused_data))
            after = self.stream.tell()
            record = b"".join(parts)
            if b"\r\n\r\n" in record:
                end = record.index(b"\r\n\r\n") + 4
                headers = parse_headers(record[:end])
                yield headers, lambda record=record, end=end, length=int(headers["content-length"]): record[end : end + length]
            self.stream.seek(after)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.bytes_per_task = int(options.get("bytesPerTask", 128 << 20))
        self.wanted: list[tuple[str, str, tuple[str, ...]]] = []

    def pushFilters(self, filters):
        """Take over equality, lists and beginnings of header columns; Spark applies the rest."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 else None
            if column not in HEADER_COLUMNS:
                yield f
            elif isinstance(f, StringStartsWith):
                self.wanted.append((column, "starts", (f.value,)))
            else:
                self.wanted.append((column, "is", tuple(f.value) if isinstance(f, In) else (f.value,)))

    def partitions(self) -> list[Files]:
        """Groups of whole archive files of about ``bytesPerTask`` bytes."""
        store, folder = _open_store(self.path)
        found = [x for x in store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
                 if x.is_file and re.search(r"\.warc(\.gz)?$", x.base_name) and x.base_name[0] not in "._"]
        groups: list[Files] = []
        room = 0
        for x in sorted(found, key=lambda x: x.path):
            if not groups or room < x.size:
                groups.append(Files([]))
                room = self.bytes_per_task
            groups[-1].paths.append(x.path)
            room -= x.size
        return groups or [Files([])]

    def _accepts(self, row: dict[str, str | None]) -> bool:
        return all(row[column] is not None and (row[column].startswith(values[0]) if how == "starts" else row[column] in values)
                   for column, how, values in self.wanted)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _open_store(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 18) as stream:
                for headers, block in _Records(stream):
                    row = {column: headers.get(field.lower()) for column, field in HEADER_COLUMNS.items()}
                    if not self._accepts(row):
                        continue
                    row["payload"] = None
                    if self.with_payload:
                        payload = block()
                        if headers.get("content-type", "").startswith("application/http"):
                            payload = payload.partition(b"\r\n\r\n")[2]
                        row["payload"] = payload
                        size += len(payload)
                    rows.append(row)
                    if len(rows) >= 5_000 or size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files under hidden names; they get their final names once all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.bytes_per_file = int(options.get("bytesPerFile", 512 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _open_store(self.path)
        store.create_dir(folder, recursive=True)
        paths, out = [], None
        try:
            for batch in iterator:
                for begin in range(0, batch.num_rows, 500):
                    for row in batch.slice(begin, 500).to_pylist():
                        if out is None or out.tell() > self.bytes_per_file:
                            if out is not None:
                                out.close()
                            paths.append(f"{folder.rstrip('/')}/_{uuid.uuid4().hex}.warc.gz")
                            out = store.open_output_stream(paths[-1], compression=None)
                        headers = {field: row[column] for column, field in HEADER_COLUMNS.items()}
                        block = b""
                        if row["record_type"] == "revisit":
                            headers["WARC-Profile"] = SAME_PAYLOAD
                        elif row["record_type"] == "response":
                            headers["Content-Type"] = "application/http; msgtype=response"
                            block = HTTP_HEAD
                        out.write(to_member(to_record(headers, block + (row["payload"] or b""))))
        finally:
            if out is not None:
                out.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = _open_store(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            store.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = _open_store(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder; use mode('append')")
        return WarcWriter(self.options)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files state it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = 0,
                date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive web pages: one record for each row, without storing equal payloads twice.

    Among pages with the same payload of at least ``revisit_from`` bytes, the one with the smallest key
    becomes the response and the others revisit it. A null page has an empty payload. Of repeated
    rows with that key all but none are told apart, so each is a response. Record ids are
    ``<urn:page:KEY>``. Only payloads that occur more than once are joined back.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    rows = pages.select(pages[key].alias("key"), pages[url].alias("target_uri"), F.coalesce(pages[html], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    firsts = rows.where(F.length("payload") >= revisit_from).groupBy("sha1").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.coalesce(F.col("first") != F.col("key"), F.lit(False))
    digest = F.udf(lambda sha1: None if sha1 is None else "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(), "string", useArrow=True)
    identity = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    rows.join(firsts, "sha1", "left").select(
        identity("key").alias("record_id"), F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(date).alias("date"), digest("sha1").alias("payload_digest"), F.when(revisits, identity("first")).alias("refers_to"),
        F.when(~revisits, F.col("payload")).alias("payload")).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below a folder. Conditions on header columns are tested before payloads are inflated.

    This turns on Spark's filter pushdown for Python data sources in the session.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set(PUSHDOWN, "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, read the archives back, and tell for each page what its record holds."""
    path = run_dir(spark, "archives")
    write_pages(read_table(spark, folder, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("bigint")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(p) for p in payloads], pa.int64()), pa.array([payload_digest(p) for p in payloads], pa.string())],
                names=["page_id", "payload_bytes", "payload_digest"])

    # Written, so that the payloads are inflated and hashed once, though revisits need their sizes too.
    measured = run_dir(spark, "archived-payloads")
    read_archives(spark, path).where("record_type = 'response'").select(page("record_id").alias("page_id"), "payload").mapInArrow(
        measure, "page_id long, payload_bytes long, payload_digest string").write.parquet(measured)
    responses = spark.read.parquet(measured)
    revisits = read_archives(spark, path, payload=False).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"), page("refers_to").alias("refers_to"))
    sizes = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("bigint")}).select(columns).union(
        revisits.join(sizes, "refers_to").withColumn("record_type", F.lit("revisit")).select(columns))
