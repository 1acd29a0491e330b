"""Workbook decoding: stored text kept, skipped cells NULL, header checked per file."""

from __future__ import annotations

import pytest

from ordermill.layout import CUSTOMER
from ordermill.sources import landed
from ordermill.sources.workbooks import decode_rows, header_summary, iter_sheet_rows
from xlsx import workbook

HEADER = list(CUSTOMER.fields)


def frame(spark, files):
    return spark.createDataFrame(
        [(path, None, len(content), bytearray(content)) for path, content in files],
        "path string, modificationTime timestamp, length long, content binary",
    )


# Rows made up for the test: leading zeros, padding, accents, a long value, skipped cells.
ROWS = [
    ["AB-00001", "Zoë O'Neil", "z@example.com", "+1-555-0100", "1 Main St", "Consumer", "United States", "Town", "Ohio", "00123", "East"],
    ["AB-00002", None, "x@example.org", None, "  padded  ", "Corporate", None, "Città", "Utah", "04501", "West"],
    ["AB-00003", "李小龍 🙂", None, None, "x" * 500, "Home Office", "United States", None, None, None, None],
]


def test_shared_inline_rich_and_numbers(spark):
    shared = workbook([HEADER] + ROWS, rich={(1, 1)}, numbers={(1, 9)})
    inline = workbook([HEADER] + ROWS, inline=True, sheet_path="worksheets/sheet9.xml")
    df = decode_rows(frame(spark, [("a.xlsx", shared), ("b.xlsx", inline)]), HEADER)
    got = sorted(tuple(r)[2:] for r in df.collect())
    expected = sorted([tuple(r) for r in ROWS] * 2)
    assert got == expected
    assert {r.sheet_row for r in df.collect()} == {2, 3, 4}


def test_first_sheet_is_found_through_relationships():
    rows = list(iter_sheet_rows(workbook([HEADER] + ROWS, sheet_path="worksheets/zzz.xml")))
    assert rows[0] == HEADER and len(rows) == 4


def test_wrong_header_fails_naming_the_file(spark):
    bad = workbook([HEADER[:-1] + ["region"]] + ROWS)
    df = decode_rows(frame(spark, [("good.xlsx", workbook([HEADER] + ROWS)), ("landing/bad.xlsx", bad)]), HEADER)
    with pytest.raises(Exception, match="landing/bad.xlsx"):
        df.collect()


def test_header_summary(spark):
    files = [("a.xlsx", workbook([HEADER] + ROWS)), ("b.xlsx", workbook([["Customer ID", None, "email"]] + ROWS[:1]))]
    got = {r.path: r for r in header_summary(frame(spark, files), HEADER).collect()}
    assert got["a.xlsx"].matches and got["a.xlsx"].data_rows == 3 and got["a.xlsx"].header == HEADER
    assert not got["b.xlsx"].matches and got["b.xlsx"].header == ["Customer ID", None, "email"]
    assert got["b.xlsx"].data_rows == 1


def test_landed_workbooks_equal_the_roster(spark, sf001):
    decoded = decode_rows(landed.customer_workbooks(spark, sf001), HEADER).select(*HEADER)
    roster = landed.as_source_fields(landed.customer_roster(spark, sf001), CUSTOMER)
    assert decoded.count() == roster.count()
    assert decoded.exceptAll(roster).isEmpty() and roster.exceptAll(decoded).isEmpty()


def test_header_ends_at_the_last_filled_cell():
    import io
    import zipfile

    content = workbook([HEADER] + ROWS[:1])
    book = zipfile.ZipFile(io.BytesIO(content))
    parts = {n: book.read(n) for n in book.namelist()}
    sheet = parts["xl/worksheets/data.xml"].decode()
    # An empty styled cell after the last header cell, as spreadsheet programs write them.
    parts["xl/worksheets/data.xml"] = sheet.replace('</row><row r="2">', '<c r="M1" s="1"/></row><row r="2">', 1).encode()
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for n, data in parts.items():
            z.writestr(n, data)
    rows = list(iter_sheet_rows(out.getvalue()))
    assert rows[0] == HEADER


def test_header_is_taken_from_the_first_workbook_and_checked_in_the_others(spark):
    from ordermill.sources.workbooks import read_workbook_rows

    # A made-up two-column sheet layout.
    files = [("a.xlsx", workbook([["Code", "Label"], ["1", "x"]])), ("b.xlsx", workbook([["Code", "Label"], ["2", None]]))]
    df = read_workbook_rows(frame(spark, files))
    assert df.columns == ["Code", "Label"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "x"), ("2", None)]
    bad = files + [("c.xlsx", workbook([["Code", "Name"], ["3", "z"]]))]
    with pytest.raises(Exception, match="c.xlsx"):
        read_workbook_rows(frame(spark, bad)).collect()


def test_unreadable_workbook_is_named(spark):
    # Deliberately corrupted bytes, made up for the test: not a zip archive.
    files = [("good.xlsx", workbook([HEADER] + ROWS)), ("landing/broken.xlsx", b"PK\x03\x04 truncated")]
    with pytest.raises(Exception, match="landing/broken.xlsx cannot be read"):
        decode_rows(frame(spark, files), HEADER).collect()


def test_header_report_lists_unreadable_workbooks(spark):
    # Deliberately corrupted bytes, made up for the test.
    files = [("good.xlsx", workbook([HEADER] + ROWS)), ("broken.xlsx", b"not a workbook")]
    got = {r.path: r for r in header_summary(frame(spark, files), HEADER).collect()}
    assert got["good.xlsx"].matches
    assert got["broken.xlsx"].header is None and got["broken.xlsx"].data_rows is None and not got["broken.xlsx"].matches
