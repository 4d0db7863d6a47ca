"""Distributed ingest of ``.xlsx`` workbooks into a cell table.

Spark has no spreadsheet source.  Workbook files are listed and read with
the ``binaryFile`` source, so each task gets whole files, and every file is
unzipped and its first sheet parsed inside ``mapInPandas`` with the standard
library (``zipfile`` and an incremental XML parser).  The result is one row
per non-blank cell: ``file_name, row_idx, col_idx, text, number`` with
zero-based positions taken from the cell addresses.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import SHEET_CELLS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_BATCH_ROWS = 50_000


def column_index(letters: str) -> int:
    """Zero-based column of a letter address such as ``A`` (0) or ``AB`` (27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _split_address(ref: str) -> tuple[int, int]:
    i = 0
    while i < len(ref) and ref[i].isalpha():
        i += 1
    return int(ref[i:]) - 1, column_index(ref[:i].upper())


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(_DOC_REL)
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet not found")


def _string_item(si: ET.Element) -> str:
    """Text of a shared string: its own <t>, or its rich-text runs (phonetic runs excluded)."""
    plain = si.find(f"{_MAIN}t")
    if plain is not None:
        return plain.text or ""
    return "".join(run.findtext(f"{_MAIN}t") or "" for run in si.findall(f"{_MAIN}r"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_string_item(si) for si in root.findall(f"{_MAIN}si")]


def workbook_cells(data: bytes) -> Iterator[tuple[int, int, str | None, float | None]]:
    """``(row_idx, col_idx, text, number)`` for each non-blank cell of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        strings = _shared_strings(book)
        with book.open(_first_sheet_path(book)) as sheet:
            row, col = -1, -1
            for event, el in ET.iterparse(sheet, events=("start", "end")):
                if event == "start" and el.tag == f"{_MAIN}row":
                    row = int(el.get("r")) - 1 if el.get("r") else row + 1
                    col = -1
                if event != "end" or el.tag != f"{_MAIN}c":
                    continue
                ref = el.get("r")
                if ref:
                    row, col = _split_address(ref)
                else:
                    col += 1
                kind = el.get("t", "n")
                v = el.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = el.find(f"{_MAIN}is")
                    if node is not None:
                        yield row, col, "".join(t.text or "" for t in node.iter(f"{_MAIN}t")), None
                elif v is not None and v.text is not None:
                    if kind == "s":
                        yield row, col, strings[int(v.text)], None
                    elif kind in ("str", "e"):
                        yield row, col, v.text, None
                    else:
                        yield row, col, None, float(v.text)
                el.clear()


def _relative(path: str, root: str) -> str:
    if not root:
        return path
    plain = path.removeprefix("file:")
    base = root.removeprefix("file:").rstrip("/") + "/"
    return plain[len(base):] if plain.startswith(base) else posixpath.basename(plain)


def read_workbook_cells(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per non-blank cell of the first sheet of every workbook under ``root``.

    ``file_name`` is the workbook's path relative to ``root``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return parse_workbooks(files, root)


def parse_workbooks(files: DataFrame, root: str = "") -> DataFrame:
    """The non-blank cells of workbooks given as ``path`` and ``content``, as ``read_workbook_cells`` returns them."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = _relative(path, root)
                for r, c, text, number in workbook_cells(bytes(content)):
                    rows.append((name, r, c, text, number))
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=SHEET_CELLS.fieldNames())
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=SHEET_CELLS.fieldNames())

    return files.select("path", "content").mapInPandas(parse, SHEET_CELLS)
