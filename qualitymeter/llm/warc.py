"""WARC archives as a Spark data source, format ``warc``.

Reading plans one partition per archive file, parses a record's headers first, and
decodes its payload only if the pushed predicates want the record. Writing gives
every record its own gzip member, whose header says how long it is, so a reader can
jump over records without inflating them.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, IsNotNull, WriterCommitMessage)

from qualitymeter.session import work_path
from qualitymeter.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
# Columns and the named fields that hold them.
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
          "payload_length": "X-Payload-Length"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b\x08"
BATCH_BYTES = 8 << 20
CHUNK = 1 << 16
HEADER_END = b"\r\n\r\n"


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


def open_folder(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``.

    Options: ``payload`` (false reads headers only), ``level`` (compression, 1 to 9)
    and ``max_file_bytes`` (a writing task starts a new archive beyond it).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added; use mode('append')")
        return WarcWriter(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality predicates on header columns; leave the rest to Spark."""
        for condition in filters:
            column = condition.attribute[0] if hasattr(condition, "attribute") else None
            if column in FIELDS and column != "payload_length" and isinstance(condition, (EqualTo, In)):
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column in self.wanted and isinstance(condition, IsNotNull)):
                yield condition

    def partitions(self) -> list[Archive]:
        fs, folder = open_folder(self.path)
        found = fs.get_file_info(arrow_fs.FileSelector(folder, recursive=True))
        files = [f for f in found if re.search(r"\.warc(\.gz)?$", f.path)
                 and not re.search(r"/[_.]", f.path[len(folder):])]
        return [Archive(f.path) for f in sorted(files, key=lambda f: -f.size)]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        # Spark asks once without a partition when there are no archives.
        if partition is None:
            return
        fs, _ = open_folder(self.path)
        rows, size = [], 0
        with fs.open_input_file(partition.path) as file:
            for head, load in records(file):
                row = _header_row(head)
                if any(row[c] not in values for c, values in self.wanted.items()):
                    continue
                row["payload"] = _payload(head, load()) if self.payload else None
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema([*((c, pa.string()) for c in list(FIELDS)[:-1]),
                           ("payload_length", pa.int64()), ("payload", pa.binary())])


def records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], callable]]:
    """The records of an archive: headers, and a function that decodes the block.

    The function must be called before the next record is taken. Records whose
    block is not asked for are jumped over where their length is known.
    """
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        start = file.read(24)
        zipped = start[:3] == GZIP
        length = 0
        if zipped and start[3] & 4 and start[12:16] == b"sl\x08\x00":
            length = struct.unpack("<I", start[16:20])[0]
        source = _Inflated(file, at) if zipped else _Plain(file, at)
        # Other writers may pack several records into one gzip member.
        while text := source.header():
            head = _fields(text)
            block = int(head.get("content-length", 0))
            end = source.place + block
            yield head, partial(source.take, block)
            if length:
                break
            source.skip(end - source.place)
        at = at + length if length else source.end()


class _Inflated:
    """One gzip member, inflated only as far as asked. ``place`` counts the bytes taken."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.next, self.data, self.place = file, at, b"", 0
        self.inflate = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        raw = self.inflate.unconsumed_tail
        if not raw:
            self.file.seek(self.next)
            raw = self.file.read(CHUNK)
            self.next += len(raw)
        if not raw:
            raise EOFError("the archive ends inside a record")
        self.data += self.inflate.decompress(raw, CHUNK)
        return True

    def header(self) -> bytes:
        """The next record's header fields; empty after the last record."""
        text = b""
        while not text.strip() and (self.data or not self.inflate.eof):
            while HEADER_END not in self.data and self._more():
                pass
            text, mark, self.data = self.data.partition(HEADER_END)
            self.place += len(text) + len(mark)
        return text.strip()

    def _parts(self, count: int) -> Iterator[bytes]:
        while count:
            if not self.data and not self._more():
                raise EOFError("a record is shorter than its Content-Length")
            part, self.data = self.data[:count], self.data[count:]
            self.place += len(part)
            count -= len(part)
            yield part

    def take(self, count: int) -> bytes:
        return b"".join(self._parts(count))

    def skip(self, count: int) -> None:
        for _ in self._parts(count):
            pass

    def end(self) -> int:
        while self._more():
            self.data = b""
        return self.next - len(self.inflate.unused_data)


class _Plain:
    """All uncompressed records from one place on."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.place = file, at

    def header(self) -> bytes:
        """The next record's header fields; empty after the last record."""
        data, more = b"", b"\r\n"
        self.file.seek(self.place)
        while more and HEADER_END not in data.lstrip():
            more = self.file.read(CHUNK)
            data += more
        blank = len(data) - len(data.lstrip())
        text, mark, _ = data[blank:].partition(HEADER_END)
        self.place += blank + len(text) + len(mark)
        return text

    def take(self, count: int) -> bytes:
        self.file.seek(self.place)
        self.place += count
        return self.file.read(count)

    def skip(self, count: int) -> None:
        self.place += count

    def end(self) -> int:
        return self.file.size()


def _fields(text: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = text.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _header_row(head: dict[str, str]) -> dict:
    row = {column: head.get(name.lower()) for column, name in FIELDS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
    row["payload_length"] = row["payload_length"] and int(row["payload_length"])
    return row


def _payload(head: dict[str, str], block: bytes) -> bytes | None:
    """The block without its HTTP headers; None for a revisit, which has no payload."""
    if head.get("warc-type") == "revisit":
        return None
    if head.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block


class WarcWriter(DataSourceArrowWriter):
    """Tasks write under a hidden folder; files move into place when all have ended."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.level = int(options.get("level", 6))
        self.limit = int(options.get("max_file_bytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = open_folder(self.path)
        fs.create_dir(f"{folder}/_pending", recursive=True)
        paths, file = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if file is None or file.tell() > self.limit:
                    if file:
                        file.close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = fs.open_output_stream(f"{folder}/_pending/{paths[-1]}", compression=None)
                file.write(member(record_bytes(batch.slice(i, 1).to_pylist()[0]), self.level))
        if file:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = open_folder(self.path)
        fs.create_dir(folder, recursive=True)
        for name in (name for m in messages if m for name in m.paths):
            fs.move(f"{folder}/_pending/{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        fs, folder = open_folder(self.path)
        for name in (name for m in messages if m for name in m.paths):
            fs.delete_file(f"{folder}/_pending/{name}")


def record_bytes(row: dict) -> bytes:
    """One WARC/1.1 record. Revisits carry only headers; responses an HTTP message."""
    payload = row["payload"]
    head = {FIELDS["record_type"]: row["record_type"], FIELDS["record_id"]: f"<{row['record_id']}>",
            "WARC-Date": "1970-01-01T00:00:00Z", FIELDS["payload_length"]: row["payload_length"],
            FIELDS["payload_digest"]: f"sha1:{row['payload_digest']}"}
    if row["target_uri"]:
        # A line break would end the field.
        head[FIELDS["target_uri"]] = re.sub(r"[\r\n]+", " ", row["target_uri"])
    if row["refers_to"]:
        head |= {FIELDS["refers_to"]: f"<{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    if row["record_type"] != "revisit":
        block += payload or b""
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def member(data: bytes, level: int) -> bytes:
    """A gzip member whose extra field ``sl`` holds its packed and unpacked length."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    total = 24 + len(body) + 8
    lengths = struct.pack("<II", total, len(data)) if total < 1 << 32 else b""
    extra = b"sl" + struct.pack("<H", len(lengths)) + lengths if lengths else b"sx\x08\x00" + bytes(8)
    head = GZIP + b"\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: 40 bits at a time become 8 digits."""
    digest = F.sha1(data)
    digits = (F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31))
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_rows(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html",
                 min_payload_bytes: int = 0) -> DataFrame:
    """The record of each page: a response, or a revisit of an equal payload.

    Of pages with equal payloads of at least ``min_payload_bytes``, the one with the
    largest key is the response that the others refer to. A NULL page is empty, and a
    page without a key is a response of its own.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"),
                        payload.alias("payload"), base32_sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_length"))
    holders = (rows.groupBy("payload_digest").agg(F.max("key").alias("holder"))
               .withColumnRenamed("payload_digest", "_digest"))
    earlier = F.coalesce(F.col("key") < F.col("holder"), F.lit(False))
    repeats = earlier & (F.col("payload_length") >= min_payload_bytes)
    named = F.concat(F.lit("urn:page:"), F.col("key").cast("string"))
    return rows.join(holders, F.col("payload_digest") == F.col("_digest")).select(
        named.alias("record_id"), F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(repeats, F.concat(F.lit("urn:page:"), F.col("holder").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_length", F.when(~repeats, F.col("payload")).alias("payload"))


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with predicates pushed to the archives."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_archive_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report every record's payload.

    Length and digest of responses come from the decoded payloads, those of revisits
    from their headers.
    """
    register(spark)
    path = work_path(spark, "page-archives")
    archive_rows(read_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(path)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).try_cast("long")
    responses = (spark.read.format("warc").load(path).where("record_type = 'response'")
                 .withColumns({"payload_length": F.octet_length("payload").cast("long"),
                               "payload_digest": base32_sha1(F.col("payload"))}))
    revisits = (spark.read.format("warc").option("payload", "false").load(path)
                .where("record_type = 'revisit'"))
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")
