"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` gives one row per record. Files are spread over
tasks. Filters on the columns of :data:`HEADER_COLUMNS` reach the reader, which
decodes the head of each record first and goes past a record that they exclude:
archives written here say in their gzip headers how long each member is, so
its payload is neither read through nor decompressed. With the option
``payload=false`` no payload is decoded at all.

Writing puts complete files into the target folder and lists them in a
manifest once the job has succeeded; readers follow the manifest, so files of
failed or repeated tasks are never seen."""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id STRING, record_type STRING, target_uri STRING, payload_digest STRING,"
    " refers_to STRING, payload_bytes LONG, payload BINARY"
)
#: WARC header of each column that filters may use.
HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
MANIFEST = "_MANIFEST.json"
#: A file is closed when it exceeds this, a task reads about as much.
FILE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
HEAD = 4096


def opened(path: str):
    """File system and path, for local paths and any URI that Arrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace("file:", "file://", 1))


#: Columns whose values are written as URIs in angle brackets, and their prefix.
URI_COLUMNS = ("record_id", "refers_to")
URN = "urn:record:"
#: Profile of a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def clean(value: str) -> str:
    """A header value stays on one line."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def member(head: bytes, payload: bytes, level: int) -> bytes:
    """A record as a gzip member whose header holds its own lengths."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    # The head is flushed, so that it can be read without what follows.
    body = deflate.compress(head) + deflate.flush(zlib.Z_SYNC_FLUSH) + deflate.compress(payload + b"\r\n\r\n") + deflate.flush()
    size = len(head) + len(payload) + 4
    check = zlib.crc32(b"\r\n\r\n", zlib.crc32(payload, zlib.crc32(head)))
    whole = 10 + 2 + 12 + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, whole, size & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + extra + body + struct.pack("<II", check, size & 0xFFFFFFFF)


def record(row: dict, level: int) -> bytes:
    """A record from its columns. A revisit keeps the HTTP header only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    body = b"" if row["record_type"] == "revisit" else payload
    lines = ["WARC/1.1", "Content-Type: application/http; msgtype=response", "WARC-Date: 1970-01-01T00:00:00Z"]
    for name, header in HEADER_COLUMNS.items():
        if row[name] is not None:
            value = clean(row[name])
            lines.append(f"{header}: {f'<{URN}{value}>' if name in URI_COLUMNS else value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines.append(f"Content-Length: {len(http) + len(body)}")
    return member("\r\n".join(lines).encode() + b"\r\n\r\n" + http, body, level)


@dataclass
class Files(WriterCommitMessage):
    names: list[str]


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes records as gzip members; expects the columns of :data:`SCHEMA`."""

    def __init__(self, path: str, overwrite: bool, level: int) -> None:
        self.path, self.level = path.rstrip("/"), level
        system, folder = opened(self.path)
        from pyarrow import fs

        if system.get_file_info(f"{folder}/{MANIFEST}").type != fs.FileType.NotFound and not overwrite:
            raise ValueError(f"{path} already holds an archive")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Files:
        system, folder = opened(self.path)
        system.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                data = record(row, self.level)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Files(names)

    def commit(self, messages: list[Files | None]) -> None:
        system, folder = opened(self.path)
        system.create_dir(folder, recursive=True)
        names = sorted(name for message in messages if message for name in message.names)
        with system.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[Files | None]) -> None:
        """Unlisted files are never read; nothing has to be undone."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload = path.rstrip("/"), payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if name not in HEADER_COLUMNS:
                yield one
                continue
            values = {one.value} if isinstance(one, EqualTo) else set(one.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[FileGroup]:
        from pyarrow import fs

        system, folder = opened(self.path)
        if system.get_file_info(f"{folder}/{MANIFEST}").type != fs.FileType.NotFound:
            with system.open_input_stream(f"{folder}/{MANIFEST}") as file:
                names = json.loads(file.read())
            files = system.get_file_info([f"{folder}/{name}" for name in names]) if names else []
        else:
            files = [x for x in system.get_file_info(fs.FileSelector(folder)) if x.base_name.endswith((".warc.gz", ".warc"))]
        groups, size = [FileGroup([])], 0
        for file in sorted(files, key=lambda x: x.path):
            if size and size + file.size > FILE_BYTES:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups

    def accepts(self, row: dict) -> bool:
        return all(row[name] in values for name, values in self.wanted.items())

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        system, _ = opened(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in records(file, path.endswith(".gz"), self.accepts, self.payload):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield arrow(rows)
                        rows, held = [], 0
        if rows:
            yield arrow(rows)


def arrow(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [*HEADER_COLUMNS, "payload_bytes", "payload"]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds)], names=names)


def parsed(head: bytes) -> tuple[dict, int, int] | None:
    """Columns, payload start and record end, once both headers are there."""
    end = head.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = head[:end].decode("utf-8", "replace").split("\r\n")[1:]
    values = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    row = {column: values.get(header.lower()) for column, header in HEADER_COLUMNS.items()}
    for name in URI_COLUMNS:
        row[name] = row[name] and row[name].removeprefix(f"<{URN}").removesuffix(">" if row[name].startswith(f"<{URN}") else "")
    length, start = int(values.get("content-length", 0)), end + 4
    row["payload_bytes"], begin = length, start
    if values.get("content-type", "").startswith("application/http"):
        cut = head.find(b"\r\n\r\n", start)
        if cut < 0 and len(head) < start + length:
            return None
        if cut >= 0:
            begin = cut + 4
            row["payload_bytes"] = start + length - begin
            for line in head[start:cut].split(b"\r\n"):
                name, _, value = line.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    row["payload_bytes"] = int(value)
    return row, begin, start + length


def records(file, zipped: bool, accepts, payload: bool) -> Iterator[dict]:
    """Records of an open archive. Each gzip member is a record, as the format
    asks for; members without lengths are decompressed to their end."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        chunk = file.read(HEAD)
        if zipped:
            skip = struct.unpack("<I", chunk[16:20])[0] if chunk[3:4] == b"\x04" and chunk[12:14] == b"sl" else None
            inflate = zlib.decompressobj(31)
            data = inflate.decompress(chunk)
        else:
            skip, inflate, data = None, None, chunk
        found, read = parsed(data), len(chunk)
        while found is None and (chunk := file.read(HEAD)):
            read += len(chunk)
            data += inflate.decompress(chunk) if zipped else chunk
            found = parsed(data)
        if found is None:
            raise ValueError(f"no record header at byte {at}")
        row, begin, end = found
        wanted = accepts(row)
        if not (wanted and payload) and skip is not None:
            at += skip
        elif zipped:
            parts = [data]
            while not inflate.eof and (chunk := file.read(max(HEAD, (skip or 1 << 18) - read))):
                read += len(chunk)
                parts.append(inflate.decompress(chunk))
            data = b"".join(parts)
            at += read - len(inflate.unused_data)
        else:
            if wanted and payload and len(data) < end:
                data += file.read(end - len(data))
            at += end + 4
        if wanted:
            row["payload"] = data[begin:end] if payload else None
            yield row


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite, int(self.options.get("level", "4")))


def register(spark: SparkSession) -> None:
    """Makes ``format("warc")`` known to the session, with filter pushdown."""
    from segmenter.session import ship_package

    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """Records, in the columns of :data:`SCHEMA`, for ``pages (id, url, html)``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id is a response and the others revisit it; smaller payloads are
    all responses. Null html is an empty payload. Only ids and digests are
    grouped, never payloads. A page that is repeated gives as many records."""
    from pyspark.sql import functions as F

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least)
    firsts = own.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = own.join(firsts, "digest").where("id > first").select("id", "first").distinct()
    full = pages.select("id", "url", payload.alias("payload")).join(revisits, "id", "left")
    return full.select(
        F.col("id").cast("string").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("payload_digest"),
        F.col("first").cast("string").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    )
