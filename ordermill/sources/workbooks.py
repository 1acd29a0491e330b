"""Customer workbooks (.xlsx) as Spark rows, decoded on the executors.

Input is a DataFrame shaped like Spark's ``binaryFile`` source: one row per workbook with
``path`` and ``content``. Workbooks are spread over tasks by path and each task unzips
its own files with the standard library, streams the first sheet's XML and yields
bounded pandas batches, so no workbook passes through the driver and memory per task is
one workbook plus one batch.

Cell values are returned as the text stored in the file: shared strings, inline strings
and rich-text runs are joined; numbers keep their stored text; a skipped cell is NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 8192
_CELL_REF = re.compile(r"^([A-Za-z]+)")


WORKBOOKS_PER_TASK = 2


class WorkbookHeaderError(ValueError):
    """A workbook's header row differs from the expected header."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    idx = 0
    for ch in m.group(1).upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem: ElementTree.Element) -> str:
    """Concatenated <t> texts of a string item, leaving out phonetic runs."""
    parts: list[str] = []

    def walk(e: ElementTree.Element) -> None:
        for child in e:
            name = _local(child.tag)
            if name == "rPh":
                continue
            if name == "t":
                parts.append(child.text or "")
            else:
                walk(child)

    walk(elem)
    return "".join(parts)


def _relationships(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type suffix, target part) for one package part."""
    folder, name = posixpath.split(part)
    rels_part = posixpath.join(folder, "_rels", name + ".rels")
    if rels_part not in book.namelist():
        return {}
    out = {}
    for rel in ElementTree.fromstring(book.read(rels_part)):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id", "")] = (rel.get("Type", "").rsplit("/", 1)[-1], resolved)
    return out


def _workbook_part(book: zipfile.ZipFile) -> str:
    for _, (kind, target) in _relationships(book, "").items():
        if kind == "officeDocument":
            return target
    return "xl/workbook.xml"


def _first_sheet_and_strings(book: zipfile.ZipFile) -> tuple[str, str | None]:
    wb_part = _workbook_part(book)
    rels = _relationships(book, wb_part)
    root = ElementTree.fromstring(book.read(wb_part))
    sheet_target = None
    for elem in root.iter():
        if _local(elem.tag) == "sheet":
            rid = next((v for k, v in elem.attrib.items() if _local(k) == "id"), None)
            if rid in rels:
                sheet_target = rels[rid][1]
            break
    if sheet_target is None:
        raise ValueError("workbook has no sheet")
    strings = next((t for kind, t in rels.values() if kind == "sharedStrings"), None)
    return sheet_target, strings


def _shared_strings(book: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None or part not in book.namelist():
        return []
    out: list[str] = []
    with book.open(part) as stream:
        for _, elem in ElementTree.iterparse(stream, events=("end",)):
            if _local(elem.tag) == "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _cell_value(cell: ElementTree.Element, strings: Sequence[str]) -> str | None:
    kind = cell.get("t")
    value = None
    inline = None
    for child in cell:
        name = _local(child.tag)
        if name == "v":
            value = child.text if child.text is not None else ""
        elif name == "is":
            inline = _text_of(child)
    if kind == "inlineStr":
        return inline
    if value is None:
        return None
    if kind == "s":
        return strings[int(value)]
    return value


def iter_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of a workbook's first sheet as lists of cell texts, in sheet order.

    A row is as long as its last filled cell; skipped cells, and cells present without a
    value, are None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheet, strings_part = _first_sheet_and_strings(book)
        strings = _shared_strings(book, strings_part)
        with book.open(sheet) as stream:
            for _, elem in ElementTree.iterparse(stream, events=("end",)):
                if _local(elem.tag) != "row":
                    continue
                cells: dict[int, str | None] = {}
                position = 0
                for cell in elem:
                    if _local(cell.tag) != "c":
                        continue
                    idx = _column_index(cell.get("r"), position)
                    cells[idx] = _cell_value(cell, strings)
                    position = idx + 1
                filled = [i for i, v in cells.items() if v is not None]
                width = max(filled) + 1 if filled else 0
                yield [cells.get(i) for i in range(width)]
                elem.clear()


def _ship_by_value() -> None:
    """Send this module's code with each task, so executors need not install the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _decode_tasks(workbooks: DataFrame) -> int:
    """One decoding task per WORKBOOKS_PER_TASK workbooks, however many cores there are now.

    A stream's batches cannot be counted beforehand and use the session's shuffle partitions.
    """
    if workbooks.isStreaming:
        return int(workbooks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-workbooks.select("path").count() // WORKBOOKS_PER_TASK))


class WorkbookReadError(ValueError):
    """A workbook cannot be opened or parsed."""


def _named_rows(path: str, content) -> Iterator[list[str | None]]:
    """Rows of one workbook; any failure to read it names the workbook."""
    try:
        yield from iter_sheet_rows(bytes(content))
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, IndexError, ValueError) as exc:
        raise WorkbookReadError(f"workbook {path} cannot be read: {exc}") from exc


def _spread(workbooks: DataFrame) -> DataFrame:
    """One shuffle that spreads workbooks over tasks by path before decoding.

    Decoding costs CPU per workbook rather than per byte, so the task count follows the
    number of workbooks instead of being coalesced by size.
    """
    _ship_by_value()
    return workbooks.select("path", "content").repartition(_decode_tasks(workbooks), "path")


def decode_rows(workbooks: DataFrame, header: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Data rows of every workbook's first sheet, all values as strings.

    The first row of each sheet must equal ``header`` exactly (case, spaces, order), or
    the job fails with an error naming the workbook. Output columns are ``path``,
    ``sheet_row`` (1-based position of the row in the sheet) and one string column per
    header field, named by ``names`` (default: the header itself).
    """
    header = list(header)
    names = list(names or header)
    width = len(header)
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("sheet_row", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[list] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = _named_rows(path, content)
                first = next(rows, None)
                if first != header:
                    raise WorkbookHeaderError(
                        f"workbook {path} has header {first!r}, expected {header!r}"
                    )
                for number, cells in enumerate(rows, start=2):
                    if len(cells) > width:
                        raise WorkbookReadError(
                            f"workbook {path} row {number} has {len(cells)} cells, its header {width}"
                        )
                    buffer.append([path, number, *cells, *[None] * (width - len(cells))])
                    if len(buffer) >= BATCH_ROWS:
                        yield pd.DataFrame(buffer, columns=schema.fieldNames())
                        buffer = []
        if buffer:
            yield pd.DataFrame(buffer, columns=schema.fieldNames())

    return _spread(workbooks).mapInPandas(decode, schema)


def header_summary(workbooks: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per workbook: path, header cells, number of data rows, header match flag.

    A workbook that cannot be read is reported with NULL header and row count and no
    match, rather than failing the report.
    """
    expected = list(expected)
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("header", T.ArrayType(T.StringType())),
            T.StructField("data_rows", T.LongType()),
        ]
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = _named_rows(path, content)
                    first = next(rows, None)
                    count = sum(1 for _ in rows)
                except WorkbookReadError:
                    first, count = None, None
                out.append([path, first, count])
            if out:
                yield pd.DataFrame(out, columns=schema.fieldNames())

    summary = _spread(workbooks).mapInPandas(describe, schema)
    expected_col = F.array(*[F.lit(h) for h in expected])
    return summary.withColumn(
        "matches", F.coalesce(F.col("header") == expected_col, F.lit(False))
    )


def first_header(workbooks: DataFrame) -> list[str | None]:
    """Header row of the first workbook in path order, read by one small job.

    The least path is found first, so only that workbook's content is read.
    """
    path = workbooks.agg(F.min("path")).first()[0]
    if path is None:
        raise ValueError("no workbooks to read a header from")
    row = header_summary(workbooks.where(F.col("path") == path), []).first()
    return list(row["header"] or [])


def read_workbook_rows(workbooks: DataFrame, header=None) -> DataFrame:
    """Data rows of every workbook as a table whose columns are the header's cells.

    With no ``header`` given, the first workbook's header row is used, and every other
    workbook must repeat it exactly or the job fails naming the file.
    """
    header = list(header) if header is not None else first_header(workbooks)
    if not header or any(h is None for h in header):
        raise ValueError(f"workbook header has empty cells: {header!r}")
    return decode_rows(workbooks, header).drop("path", "sheet_row")
