"""Web archives packed in ZIP files: WARC records written and read back by byte range.

An archive is a ZIP file whose members are stored, not compressed:
``archive/*.warc.gz`` holds the records, each a gzip member of its own, and
``indexes/*.cdxj`` says where each record lies. So a reader finds the members
in the ZIP directory at the end of the file, the records in the index, and then
reads any run of records on its own. Nothing is unpacked to disk, and one large
archive is read by many tasks.

Archives lie in storage that all executors reach: a shared folder, or any store
that ``pyarrow.fs`` opens by its address.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import numbered
from tillroll.llm.shingles import text_buffers
from tillroll.scratch import ScratchTables

#: A writing task starts a new archive when the last one holds this much.
ARCHIVE_BYTES = 1 << 28
#: Records that lie side by side are read together up to this much.
RANGE_BYTES = 1 << 23
#: Payloads that a task hands on at a time, about.
BATCH_BYTES = 1 << 24
#: Shorter payloads are stored again instead of referred to.
SHORTEST_REFERRED = 1000

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
WARC_NAME, INDEX_NAME = "archive/pages.warc.gz", "indexes/index.cdxj"

MANIFEST = "archive string, records long"
RANGES = "archive string, start long, length long, packed boolean"
RECORDS = (
    "archive string, record_type string, record_id string, refers_to string, target_uri string, date string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _storage(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


# Writing


class ArchiveWriter:
    """One archive, written from start to end."""

    def __init__(self, folder: str) -> None:
        self.address = f"{folder}/{uuid4().hex}.wacz"
        store, path = _storage(self.address)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(WARC_NAME, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, headers: dict[str, str], block: bytes) -> None:
        lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        record = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
        packed = gzip.compress(record, mtime=0)
        self.member.write(packed)
        place = {"offset": self.size, "length": len(packed), "filename": WARC_NAME.rpartition("/")[2]}
        stamp = "".join(c for c in headers["WARC-Date"] if c.isdigit())
        self.index.append(f"{headers.get('WARC-Target-URI', '-')} {stamp} {json.dumps(place)}\n")
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX_NAME, "".join(sorted(self.index)))
        self.zip.close()
        self.stream.close()
        return self.address, len(self.index)


def _digest_header(payload_sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(payload_sha1).decode()


def _write(folder: str, archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, archive = [], None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("record_id", "url", "refers_to", "refers_to_url"))
            for record_id, url, refers_to, refers_to_url, payload in zip(*columns, text_buffers(batch["html"]), strict=True):
                archive = archive or ArchiveWriter(folder)
                payload = bytes(payload)
                headers = {
                    "WARC-Type": "revisit" if refers_to else "response",
                    "WARC-Record-ID": f"<{record_id}>",
                    "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "Content-Type": "application/http; msgtype=response",
                    "WARC-Payload-Digest": _digest_header(hashlib.sha1(payload).digest()),
                }
                if url is not None:
                    headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
                if refers_to:
                    headers["WARC-Refers-To"] = f"<{refers_to}>"
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    if refers_to_url is not None:
                        headers["WARC-Refers-To-Target-URI"] = quote(refers_to_url, safe="!#$%&'()*+,/:;=?@[]~")
                archive.add(headers, HEAD % len(payload) + (b"" if refers_to else payload))
                if archive.size >= archive_bytes:
                    written.append(archive.close())
                    archive = None
        if archive:
            written.append(archive.close())
        yield pa.RecordBatch.from_pydict({"archive": pa.array([a for a, _ in written], pa.string()), "records": pa.array([n for _, n in written], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, scratch: ScratchTables, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive every page in ``folder``; returns the ``archive`` files written and their ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null page is stored as an empty one. Of pages with the same content (by
    length and SHA-1) of 1,000 bytes or more, the one with the largest id is
    stored and the others refer to it; of repeated ids, any one is stored. A
    table without rows gives no archive. Record ids are ``urn:page:<page_id>:<row>``.

    Tasks that fail leave files behind that the returned table doesn't list, so
    read the listed ones.
    """
    rows = numbered(pages.select("page_id", "url", "html"), scratch)
    content = F.coalesce(F.col("row.html").cast("binary"), F.lit(b""))
    long_pages = scratch.store(
        rows.select("row_id", "row.page_id", "row.url", F.length(content).alias("bytes"), F.sha1(content).alias("digest"))
        .where(F.col("bytes") >= SHORTEST_REFERRED)
    )
    stored = scratch.store(
        long_pages.groupBy("bytes", "digest").agg(F.max(F.struct("page_id", "row_id", "url")).alias("stored"), F.count("*").alias("pages"))
        .where("pages > 1").drop("pages")
    )
    repeated = scratch.store(
        long_pages.select("row_id", "bytes", "digest").join(stored, ["bytes", "digest"])
        .where("row_id <> stored.row_id").select("row_id", "stored")
    )
    record_id = lambda page, row: F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("")), row.cast("string"))
    records = rows.join(repeated, "row_id", "left").select(
        record_id(F.col("row.page_id"), F.col("row_id")).alias("record_id"), "row.url", "row.html",
        F.when(F.col("stored").isNotNull(), record_id(F.col("stored.page_id"), F.col("stored.row_id"))).alias("refers_to"),
        F.col("stored.url").alias("refers_to_url"),
    )
    return scratch.store(records.mapInArrow(_write(folder, archive_bytes), MANIFEST))


# Reading


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive; ``start`` is the place of its own header."""

    name: str
    start: int
    size: int
    stored: bool


class NotAnArchive(ValueError):
    """A file is no ZIP archive, or its records can't be read by range."""


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The directory of a ZIP archive, read from the end of the file; ZIP64 fields where they are needed."""
    length = file.size()
    tail = file.read_at(min(length, 22 + 0xFFFF), max(0, length - 22 - 0xFFFF))
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and (len(tail) < at + 22 or at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail)):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise NotAnArchive("the file has no ZIP directory")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    end = length - len(tail) + at
    if end >= 20 and (locator := file.read_at(20, end - 20)).startswith(b"PK\x06\x07"):
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = file.read_at(size, start), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise NotAnArchive("the ZIP directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, unpacked, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        place = struct.unpack_from("<I", directory, at + 42)[0]
        fields = directory[at + 46 + name : at + 46 + name + extra]
        _, packed, place = _long_fields(fields, unpacked, packed, place)
        title = directory[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        members.append(Member(title, place, packed, method == 0))
        at += 46 + name + extra + comment
    return members


def _long_fields(fields: bytes, *values: int) -> list[int]:
    """``values``, those at the 32-bit limit replaced by the next ones of the ZIP64 field."""
    at, long_values = 0, b""
    while at + 4 <= len(fields):
        kind, size = struct.unpack_from("<HH", fields, at)
        if kind == 1:
            long_values = fields[at + 4 : at + 4 + size]
        at += 4 + size
    wide = iter(struct.unpack(f"<{len(long_values) // 8}Q", long_values[: len(long_values) // 8 * 8]))
    return [next(wide) if value == 0xFFFFFFFF and long_values else value for value in values]


def member_data(file: pa.NativeFile, member: Member) -> int:
    """Where the data of a stored member begins."""
    if not member.stored:
        raise NotAnArchive(f"{member.name} is compressed in the ZIP file; only stored members can be read by range")
    name, extra = struct.unpack_from("<HH", file.read_at(30, member.start), 26)
    return member.start + 30 + name + extra


def record_ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int, bool]]:
    """Start, length and whether it is gzipped, for runs of records side by side.

    Records are those that the indexes list. A member that no index mentions is one run.
    """
    members = zip_members(file)
    listed: dict[str, list[tuple[int, int]]] = {}
    for member in members:
        if member.name.startswith("indexes/") and member.name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            stream = file.get_stream(member_data(file, member), member.size)
            for line in gzip.open(stream) if member.name.endswith(".gz") else io.BufferedReader(stream):
                if (at := line.find(b"{")) >= 0:
                    entry = json.loads(line[at:])
                    listed.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    for member in members:
        if not (member.name.startswith("archive/") and member.name.endswith((".warc", ".warc.gz"))):
            continue
        start, packed = member_data(file, member), member.name.endswith(".gz")
        first = after = None
        for offset, length in sorted(set(listed.get(member.name.rpartition("/")[2], [(0, member.size)]))):
            if after is not None and (offset != after or offset + length - first > range_bytes):
                yield start + first, after - first, packed
                first = None
            first = offset if first is None else first
            after = offset + length
        if first is not None and after > first:
            yield start + first, after - first, packed


def _list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for address in batch["archive"].to_pylist():
            store, path = _storage(address)
            with store.open_input_file(path) as file:
                found = [(address, *place) for place in record_ranges(file)]
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["archive", "start", "length", "packed"])


def records_in(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, names in lower case, and the block of each WARC record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise NotAnArchive("a WARC record doesn't begin where it should")
        headers = _headers(stream)
        yield headers, stream.read(int(headers["content-length"]))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    return {name.lower(): str(value) for name, value in BytesHeaderParser().parsebytes(b"".join(lines)).items()}


def _plain_digest(header: str | None) -> str | None:
    """Lower-case hex of a ``sha1:`` header in base 32 or hex."""
    value = (header or "").removeprefix("sha1:")
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower() or None


def _record_row(address: str, headers: dict[str, str], block: bytes) -> tuple:
    kind, payload = headers["warc-type"], block
    size, digest = len(block), _plain_digest(headers.get("warc-payload-digest"))
    if headers.get("content-type", "").startswith("application/http"):
        stream = io.BytesIO(block)
        stream.readline()
        head = _headers(stream)
        payload = stream.read()
        size = int(head.get("content-length", 0)) if kind == "revisit" else len(payload)
    if kind == "revisit":
        payload = None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    names = ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date")
    record_id, refers_to, uri, date = (headers.get(name) for name in names)
    return address, kind, record_id and record_id.strip("<>"), refers_to and refers_to.strip("<>"), uri, date, size, digest, payload


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in RECORDS.split(", ")]
    types = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]

    def taken(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        for row in batch.to_pylist():
            store, path = _storage(row["archive"])
            with store.open_input_file(path) as file:
                stream = file.get_stream(row["start"], row["length"])
                rows, held = [], 0
                for headers, block in records_in(gzip.open(stream) if row["packed"] else io.BufferedReader(stream)):
                    rows.append(_record_row(row["archive"], headers, block))
                    held += len(block)
                    if held >= BATCH_BYTES:
                        yield taken(rows)
                        rows, held = [], 0
                if rows:
                    yield taken(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the ZIP files named in the column ``archive``.

    Columns: ``archive``, ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``date``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hex) of the full payload, and ``payload``, null for records that refer to
    another. A file that is named twice is read once. Raises
    :class:`NotAnArchive` for files of another kind.
    """
    # A short row stands for megabytes here, so the number of tasks is given; Spark would join them by their size.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = archives.select("archive").where("archive is not null").distinct().repartition(tasks, "archive")
    ranges = files.mapInArrow(_list_ranges, RANGES)
    return ranges.repartition(tasks, "archive", "start").mapInArrow(_read_ranges, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive holds it: size and digest, and the page stored in its place if it repeats one."""
    scratch = ScratchTables(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(pages, f"{scratch.folder}/archives", scratch)
    page_of = lambda record: F.expr(f"cast(nullif(split_part({record}, ':', 3), '') as bigint)")
    return read_archives(archives).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to")
    )
