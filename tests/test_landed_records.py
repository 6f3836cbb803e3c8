"""Records rebuilt from landed lines, against Python's own CSV reader over each whole file."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tillroll.plans import loads
from tillroll.sources import landed
from tillroll.sources.raw import read_landed_lines

LINE_SCHEMA = "file_name string, line_number bigint, line string, landed_at timestamp"


def python_records(lines_rows):
    """(file, start line) -> field list, by reading each file's whole text with the csv module."""
    files: dict[str, list[tuple[int, str]]] = {}
    for row in lines_rows:
        files.setdefault(row["file_name"], []).append((row["line_number"], row["line"]))
    out = {}
    for name, numbered in files.items():
        numbered.sort()
        text = "\n".join(line for _, line in numbered)
        reader = csv.reader(io.StringIO(text, newline=""), strict=False)
        for fields in reader:
            start = reader.line_num - sum(f.count("\n") for f in fields)
            if start > 1 and fields:
                out[(name, start)] = fields
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("block_lines", [3, 4096])
def test_records_match_python_csv(spark, request, folder, block_lines):
    lines = read_landed_lines(spark, request.getfixturevalue(folder))
    expected = python_records(lines.collect())
    records = landed.landed_records(lines, block_lines=block_lines).withColumn(
        "fields", landed.field_count(F.col("record"))
    )
    got = {(r["file_name"], r["line_number"]): r["fields"] for r in records.collect()}
    assert got == {key: len(fields) for key, fields in expected.items()}
    for source in landed.LANDED_SOURCES:
        parsed = landed.parsed_rows(landed.landed_records(lines, block_lines), source).collect()
        for row in parsed:
            fields = expected[(row["file_name"], row["line_number"])]
            values = [row[c] if row[c] is not None else "" for c in source.columns]
            assert values == fields


def _lines(spark, text: str, name: str = "landing/sales/s.csv"):
    when = dt.datetime(2020, 9, 1, 4, 0)
    rows = [(name, i + 1, line, when) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_quotes_line_breaks_and_empty_fields(spark):
    # Made-up records: a quoted line break crossing a block edge, a doubled
    # quote, a quoted comma, and an empty unquoted field next to a quoted one.
    text = "\n".join([
        "t_dat,customer_id,article_id,price,sales_channel_id",
        '2020-09-01,"a\nb\nc",0001,"1,5",1',
        '2020-09-02,"say ""hi""",,"",2',
        "2020-09-03,x,0002,3",
    ])
    records = landed.landed_records(_lines(spark, text), block_lines=2)
    rows = {r["line_number"]: r for r in loads.valid_rows(records, landed.SALES_SOURCE).collect()}
    assert set(rows) == {2, 5}
    assert rows[2]["customer_id"] == "a\nb\nc" and rows[2]["price"] == "1,5"
    assert rows[5]["customer_id"] == 'say "hi"'
    assert rows[5]["article_id"] is None and rows[5]["price"] == ""
    bad = landed.malformed_records(records).collect()
    assert [(r["line_number"], r["fields"], r["expected_fields"]) for r in bad] == [(6, 4, 5)]
    with pytest.raises(loads.MalformedRecordError):
        loads.load_strict(records, landed.SALES_SOURCE)


def test_audit_counts_per_file(spark, sf01):
    lines = read_landed_lines(spark, sf01)
    audit = {r["file_name"]: r for r in loads.load_audit(lines, landed.landed_records(lines)).collect()}
    expected = python_records(lines.collect())
    for name, row in audit.items():
        width = 5 if "/sales/" in name else 7 if "/customers/" in name else 25
        mine = [(k[1], len(v)) for k, v in expected.items() if k[0] == name]
        bad = sorted(line for line, n in mine if n != width)
        assert row["rows_parsed"] == len(mine)
        assert row["errors_seen"] == len(bad)
        assert row["first_error_line"] == (bad[0] if bad else None)
        assert row["status"] == ("LOADED" if not bad else "LOAD_FAILED")
        assert row["rows_loaded"] == (len(mine) if not bad else 0)
        assert row["error_limit"] == 1


def test_an_unclosed_quote_stops_the_load_and_is_named(spark):
    # A made-up file whose third line opens a quote that nothing closes.
    lines = ["t_dat,price", "a,b", 'c,"d', *("e,f" for _ in range(60))]
    table = spark.createDataFrame(
        [("landing/sales/open.csv", number, line) for number, line in enumerate(lines, 1)], "file_name string, line_number bigint, line string"
    ).withColumn("landed_at", F.current_timestamp())
    assert landed.landed_records(table, block_lines=8, max_record_lines=61).count() == 2
    with pytest.raises(SparkRuntimeException, match="landing/sales/open.csv line 3: a quote is still open 50 lines later"):
        landed.landed_records(table, block_lines=8, max_record_lines=50).collect()
