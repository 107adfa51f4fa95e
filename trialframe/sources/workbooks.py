"""Workbook (.xlsx) ingest: the first sheet of every workbook in a folder as rows.

Spark has no spreadsheet source. A workbook is a zip of XML parts, so each
file is read whole by ``binaryFile`` and parsed in its task with the standard
library; many workbooks are parsed in parallel, one per task at most. A
single workbook cannot be split, so ingest it once and keep the Parquet.

Rows come out as ``(file_name, row_no, cells)`` where ``cells`` maps header
text (the sheet's first non-empty row) to cell text; ``ingest_workbooks``
picks and types named columns from it.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col

ROW_SCHEMA = "file_name string, row_no int, header array<string>, cell_values array<string>"

_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _text(node) -> str:
    """The text of a string node: its plain ``t``, or its rich-text runs (phonetic hints left out)."""
    return "".join(t.text or "" for t in node.findall("{*}t") + node.findall("{*}r/{*}t"))


def _column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - ord("A") + 1
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("{*}sheets/{*}sheet")
    rel_id = sheet.get(_REL_NS)
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("{*}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def sheet_cells(content: bytes) -> list[tuple[int, int, str]]:
    """``(row, column, text)`` of every non-empty cell of the first sheet (rows 1-based, columns 0-based).

    Shared and inline strings are resolved; numbers (dates included, as
    serial day numbers) and booleans keep their stored text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iterfind("{*}si")]
        sheet = ElementTree.fromstring(book.read(_first_sheet_path(book)))
    cells = []
    for row_pos, row in enumerate(sheet.iterfind("{*}sheetData/{*}row"), start=1):
        row_no = int(row.get("r", row_pos))
        for col_pos, c in enumerate(row.iterfind("{*}c")):
            ref = _CELL_REF.match(c.get("r", ""))
            column = _column_index(ref.group(1)) if ref else col_pos
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find("{*}is")
                text = _text(node) if node is not None else None
            else:
                v = c.find("{*}v")
                text = v.text if v is not None else None
                if text is not None and kind == "s":
                    text = shared[int(text)]
                elif text is not None and kind == "b":
                    text = "true" if text.strip() == "1" else "false"
            if text is not None and text != "":
                cells.append((row_no, column, text))
    return cells


def _rows_of(file_name: str, content: bytes) -> list[tuple]:
    cells = sheet_cells(content)
    if not cells:
        return []
    header_row = min(r for r, _, _ in cells)
    header = {c: t for r, c, t in cells if r == header_row}
    rows: dict[int, dict[int, str]] = {}
    for r, c, t in cells:
        if r != header_row and c in header:
            rows.setdefault(r, {})[c] = t
    out = []
    for r in sorted(rows):
        seen: set[str] = set()
        names, values = [], []
        for c in sorted(header):
            name = header[c]
            if name in seen:
                continue  # a repeated header keeps its leftmost column
            seen.add(name)
            names.append(name)
            values.append(rows[r].get(c))
        out.append((file_name, r, names, values))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"], strict=True):
            rows.extend(_rows_of(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=["file_name", "row_no", "header", "cell_values"])


def read_workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    """Data rows of the first sheet of every ``.xlsx`` under ``path``: ``file_name``, ``row_no``, ``cells``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True)
    parsed = files.load(path).select("path", "content").mapInPandas(_parse_batches, ROW_SCHEMA)
    return parsed.select("file_name", "row_no", F.map_from_arrays("header", "cell_values").alias("cells"))


def serial_date(c: str | Column) -> Column:
    """A spreadsheet serial day number (days since 1899-12-30) as a date."""
    days = F.floor((col(c) if isinstance(c, str) else c).try_cast("double")).cast("int")
    return F.date_add(F.lit("1899-12-30").cast("date"), days)


def ingest_workbooks(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Named columns of every workbook's first sheet, typed, stacked by header text.

    ``columns`` maps header text to a Spark type name; ``date`` reads serial
    day numbers. Text that does not convert, and headers a workbook lacks,
    become NULL, so workbooks with different column sets stack into one table.
    """
    rows = read_workbook_rows(spark, path)
    out = [F.col("file_name"), F.col("row_no")]
    for name, kind in columns.items():
        cell = F.col("cells").getItem(name)
        out.append((serial_date(cell) if kind == "date" else cell.try_cast(kind)).alias(name))
    return rows.select(*out)
