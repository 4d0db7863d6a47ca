"""The .xlsx reader on hand-built workbooks (made up for the test)."""

from __future__ import annotations

import os
import zipfile

from compare import assert_same_rows, spark_rows

from tillroll.sources.workbooks import column_index, read_workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write(path, sheets_in_order, strings):
    """Workbook whose sheets are listed in ``sheets_in_order`` as (part file, sheet xml)."""
    sheets = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets_in_order)))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/{part}"/>'
        for i, (part, _) in enumerate(sheets_in_order)
    )
    rels += f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
        for part, xml in sheets_in_order:
            z.writestr(f"xl/worksheets/{part}", f'<worksheet xmlns="{MAIN}"><sheetData>{xml}</sheetData></worksheet>')


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AB", "XFD")] == [0, 25, 26, 27, 16383]


def test_reads_first_sheet_by_position(spark, workdir):
    strings = '<si><t>North г</t></si><si><r><t>Part</t></r><r><t>ner</t></r></si>'
    first = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>Inline</t></is></c></row>'
        '<row r="3"><c r="B3"><v>0.25</v></c><c r="C3"><v>0</v></c><c r="D3"/></row>'
        '<row r="5"><c><v>7</v></c><c t="str"><v>formula text</v></c></row>'
    )
    other = '<row r="1"><c r="A1"><v>99</v></c></row>'
    _write(os.path.join(workdir, "sub", "book.xlsx"), [("sheet9.xml", first), ("sheet1.xml", other)], strings)
    _write(os.path.join(workdir, "second.xlsx"), [("sheet1.xml", other)], "")
    got = spark_rows(read_workbook_cells(spark, workdir))
    assert_same_rows(got, [
        ("sub/book.xlsx", 0, 0, "North г", None), ("sub/book.xlsx", 1, 1, "Partner", None),
        ("sub/book.xlsx", 1, 2, "Inline", None), ("sub/book.xlsx", 2, 1, None, 0.25),
        ("sub/book.xlsx", 2, 2, None, 0.0), ("sub/book.xlsx", 4, 0, None, 7.0),
        ("sub/book.xlsx", 4, 1, "formula text", None), ("second.xlsx", 0, 0, None, 99.0),
    ])
