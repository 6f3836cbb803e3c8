"""Web archives written, read back, and built by other tools."""

from __future__ import annotations

import gzip
import hashlib
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tillroll.llm import web_archives
from tillroll.scratch import ScratchTables

PAGES = [
    (1, "http://a.example/é?q=1 2", "<p>" + "long " * 500), (2, None, None), (3, "x\r\ny", "short"), (4, "http://a.example/", "<p>" + "long " * 500),
    (5, "http://b.example/", "short"), (None, "http://c.example/", "é\r\n\r\n" * 400), (7, "", ""), (4, "http://a.example/", "<p>" + "long " * 500),
]


@pytest.mark.parametrize("archive_bytes", [1, 1 << 28])
def test_pages_come_back_as_they_were(spark, tmp_path, archive_bytes):
    table = spark.createDataFrame([(*page, "other") for page in PAGES], "page_id long, url string, html string, record_type string")
    archives = web_archives.write_archives(table, str(tmp_path), ScratchTables(spark), archive_bytes)
    assert archives.agg({"records": "sum"}).first()[0] == len(PAGES)
    records = web_archives.read_archives(archives.union(archives)).collect()
    stored = {row["record_id"]: bytes(row["payload"]) for row in records if row["record_type"] == "response"}
    found = sorted((row["record_id"].split(":")[2], row["payload_bytes"], row["payload_digest"], stored[row["refers_to"] or row["record_id"]]) for row in records)
    payloads = [(str(page or ""), (html or "").encode()) for page, _, html in PAGES]
    assert found == sorted((page, len(html), hashlib.sha1(html).hexdigest(), html) for page, html in payloads)
    revisits = [(row["record_id"].split(":")[2], row["refers_to"].split(":")[2]) for row in records if row["record_type"] == "revisit"]
    assert sorted(revisits) == [("1", "4"), ("4", "4")]


def record(text: str) -> bytes:
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{text}>\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def test_members_without_an_index_are_read_whole(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "mixed.zip", "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("archive/one.warc.gz", b"".join(gzip.compress(record(text)) for text in ("a", "bb")))
        archive.writestr("archive/two.warc", record("ccc") + record("dddd"))
        archive.writestr("pages/pages.jsonl", "{}")
        archive.comment = b"PK\x05\x06 a misleading comment" * 3
    files = spark.createDataFrame([(str(tmp_path / "mixed.zip"),), (None,)], "archive string")
    found = web_archives.read_archives(files).collect()
    assert sorted(bytes(row["payload"]) for row in found) == [b"a", b"bb", b"ccc", b"dddd"]


def test_an_index_may_list_some_records(tmp_path):
    packed = [gzip.compress(record(text)) for text in ("a", "bb", "ccc", "dddd")]
    starts = [sum(map(len, packed[:i])) for i in range(4)]
    with zipfile.ZipFile(tmp_path / "some.zip", "w") as archive:
        archive.writestr("archive/one.warc.gz", b"".join(packed))
        lines = "".join(f'x 2020 {{"offset": "{starts[i]}", "length": "{len(packed[i])}", "filename": "one.warc.gz"}}\n' for i in (3, 0, 1))
        archive.writestr("indexes/index.cdx.gz", gzip.compress(lines.encode()))
    with pa.OSFile(str(tmp_path / "some.zip")) as file:
        ranges = list(web_archives.record_ranges(file))
        assert [length for _, length, _ in ranges] == [len(packed[0] + packed[1]), len(packed[3])]
        assert file.read_at(ranges[1][1], ranges[1][0]) == packed[3]


def test_long_directories_are_read(tmp_path):
    # More members than a plain ZIP directory can count.
    with zipfile.ZipFile(tmp_path / "many.zip", "w") as archive:
        for i in range(70_000):
            archive.writestr(f"archive/{i}", "")
    with pa.OSFile(str(tmp_path / "many.zip")) as file:
        members = web_archives.zip_members(file)
    assert len(members) == 70_000 and members[-1].name == "archive/69999"
    wide = struct.pack("<HHHHQQ", 9, 0, 1, 16, 1 << 40, 1 << 41)
    assert web_archives._long_fields(wide, 0xFFFFFFFF, 5, 0xFFFFFFFF) == [1 << 40, 5, 1 << 41]


def test_compressed_members_and_other_files_are_refused(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "packed.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("archive/one.warc", record("a") * 9)
    (tmp_path / "other.txt").write_text("no archive")
    for name, problem in (("packed.zip", "is compressed"), ("other.txt", "no ZIP directory")):
        with pytest.raises(PythonException, match=problem):
            web_archives.read_archives(spark.createDataFrame([(str(tmp_path / name),)], "archive string")).collect()


def test_no_pages_give_no_archives(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    archives = web_archives.write_archives(table, str(tmp_path), ScratchTables(spark))
    assert archives.count() == web_archives.read_archives(archives).count() == 0
