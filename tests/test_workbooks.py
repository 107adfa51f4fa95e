"""Workbook ingest: write small .xlsx files with the standard library, read them back."""

from __future__ import annotations

import datetime
import os
import tempfile
import zipfile

from trialframe.sources.workbooks import ingest_workbooks, read_workbook_rows

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Plots" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/></sheets>
</workbook>"""

RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet2.xml"/>
<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet1.xml"/>
</Relationships>"""

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _sheet(rows: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>'


def _shared(strings: list[str]) -> str:
    items = "".join(f"<si><t>{s}</t></si>" for s in strings[:-1])
    # The last entry is rich text split into two runs.
    head, tail = strings[-1][:2], strings[-1][2:]
    items += f"<si><r><t>{head}</t></r><r><t>{tail}</t></r></si>"
    return f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">{items}</sst>'


def _write(path: str, parts: dict[str, str]) -> None:
    with zipfile.ZipFile(path, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)


def _folder() -> str:
    d = tempfile.mkdtemp(prefix="workbook-test-")
    # Made-up plot rows: shared, inline and rich strings, a skipped cell, a
    # boolean, a serial date, a blank leading row and a repeated header.
    strings = ["PlotID", "Cultivar", "Sown", "Yield", "Mace", "Scepter"]
    sheet1 = _sheet(
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c>'
        '<c r="D2" t="s"><v>3</v></c><c r="E2" t="inlineStr"><is><t>Frost</t></is></c>'
        '<c r="F2" t="s"><v>3</v></c></row>'
        '<row r="3"><c r="A3"><v>101</v></c><c r="B3" t="s"><v>4</v></c><c r="C3"><v>44197</v></c>'
        '<c r="D3"><v>512.5</v></c><c r="E3" t="b"><v>1</v></c><c r="F3"><v>9</v></c></row>'
        '<row r="4"><c r="A4"><v>102</v></c><c r="B4" t="s"><v>5</v></c>'
        '<c r="D4" t="inlineStr"><is><t>n/a</t></is></c></row>'
        '<row r="5"><c r="G5"><v>7</v></c></row>'
    )
    _write(os.path.join(d, "plots_2021.xlsx"), {
        "xl/workbook.xml": WORKBOOK, "xl/_rels/workbook.xml.rels": RELS,
        "xl/sharedStrings.xml": _shared(strings), "xl/worksheets/sheet1.xml": sheet1,
        "xl/worksheets/sheet2.xml": _sheet('<row r="1"><c r="A1"><v>1</v></c></row>'),
    })
    # A second workbook without shared strings and without a Sown column.
    sheet = _sheet(
        '<row r="1"><c r="A1" t="inlineStr"><is><t>PlotID</t></is></c><c r="B1" t="inlineStr"><is><t>Yield</t></is></c></row>'
        '<row r="2"><c r="A2"><v>201</v></c><c r="B2"><v>300</v></c></row>'
    )
    _write(os.path.join(d, "plots_2022.xlsx"), {
        "xl/workbook.xml": WORKBOOK, "xl/_rels/workbook.xml.rels": RELS.replace("sheet2", "sheet9"),
        "xl/worksheets/sheet1.xml": sheet,
    })
    with open(os.path.join(d, "notes.txt"), "w") as f:
        f.write("not a workbook\n")
    return d


def test_rows_map_header_text_to_cells(spark):
    rows = {(r["file_name"], r["row_no"]): r["cells"] for r in read_workbook_rows(spark, _folder()).collect()}
    assert set(rows) == {("plots_2021.xlsx", 3), ("plots_2021.xlsx", 4), ("plots_2022.xlsx", 2)}
    first = rows[("plots_2021.xlsx", 3)]
    assert first == {"PlotID": "101", "Cultivar": "Mace", "Sown": "44197", "Yield": "512.5", "Frost": "true"}
    assert rows[("plots_2021.xlsx", 4)]["Sown"] is None
    assert rows[("plots_2021.xlsx", 4)]["Cultivar"] == "Scepter"


def test_ingest_types_columns_and_stacks_workbooks(spark):
    df = ingest_workbooks(spark, _folder(), {"PlotID": "bigint", "Cultivar": "string", "Sown": "date",
                                             "Yield": "double", "Frost": "boolean"})
    got = {r["PlotID"]: r.asDict() for r in df.collect()}
    assert set(got) == {101, 102, 201}
    assert got[101]["Sown"] == datetime.date(2021, 1, 1)
    assert got[101]["Yield"] == 512.5 and got[101]["Frost"] is True
    assert got[102]["Yield"] is None and got[102]["Sown"] is None
    assert got[201]["Yield"] == 300.0 and got[201]["Cultivar"] is None
