"""Workbook source: cells of made-up .xlsx files read back through Spark."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from gridcase.sources.workbooks import excel_date, read_workbooks, sheet_names, sheet_table, sheet_texts

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _sheet(rows: str) -> str:
    return f'<?xml version="1.0"?><worksheet {NS}><sheetData>{rows}</sheetData></worksheet>'


def _write_workbook(path: str, sheets: dict[str, str], strings: list[str]) -> None:
    """A minimal workbook made up for the test, written part by part."""
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                   for i, n in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets)))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings[:-1])
    sst += f"<si><r><t>{strings[-1][:3]}</t></r><r><t>{strings[-1][3:]}</t></r></si>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{book}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet(body))


def test_cells_of_several_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="gridcase-books-")
    strings = ["label", "technology", "Installed capacity", "[Coal] Subcritical", "Storage"]
    capacity = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                '<c r="C1"><v>2030</v></c><c r="E1"><v>2035</v></c></row>'
                '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="s"><v>3</v></c>'
                '<c r="C2"><v>12.5</v></c><c r="D2"><v>7</v></c><c r="E2" t="e"><v>#N/A</v></c></row>'
                '<row r="3"><c r="A3" t="inlineStr"><is><t>Notes</t></is></c>'
                '<c r="B3" t="s"><v>4</v></c><c r="C3" t="b"><v>1</v></c><c r="D3"/></row>')
    dates = '<row r="1"><c r="AA1"><v>45292.5</v></c></row>'
    _write_workbook(os.path.join(folder, "a.xlsx"), {"Capacity_BAS_2030": capacity,
                                                     "Dates": dates}, strings)
    _write_workbook(os.path.join(folder, "b.xlsx"), {"Other": capacity}, strings)
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not a workbook")
    cells = read_workbooks(spark, folder)
    got = {(os.path.basename(r["path"]), r["sheet"], r["row"], r["col"]): (r["kind"], r["value"])
           for r in cells.collect()}
    assert got[("a.xlsx", "Capacity_BAS_2030", 2, 2)] == ("s", "[Coal] Subcritical")
    assert got[("a.xlsx", "Capacity_BAS_2030", 2, 3)] == ("n", "12.5")
    assert got[("a.xlsx", "Capacity_BAS_2030", 2, 5)] == ("e", "#N/A")
    assert got[("a.xlsx", "Capacity_BAS_2030", 3, 1)] == ("s", "Notes")
    assert got[("a.xlsx", "Capacity_BAS_2030", 3, 2)] == ("s", "Storage")
    assert got[("a.xlsx", "Capacity_BAS_2030", 3, 3)] == ("b", "1")
    assert ("a.xlsx", "Capacity_BAS_2030", 3, 4) not in got
    assert got[("a.xlsx", "Dates", 1, 27)] == ("n", "45292.5")
    assert len(got) == 2 * 12 + 1  # 4 + 5 + 3 valued cells per copy, one date
    catalog = sorted((os.path.basename(r["path"]), r["sheet"], r["sheet_pos"])
                     for r in sheet_names(cells).collect())
    assert catalog == [("a.xlsx", "Capacity_BAS_2030", 0), ("a.xlsx", "Dates", 1),
                       ("b.xlsx", "Other", 0)]
    table = sheet_table(cells.where(F.col("sheet") == "Capacity_BAS_2030"))
    headers = {(r["row"], r["header"]): r["value"] for r in table.collect()}
    assert headers[(2, "2030")] == "12.5" and headers[(2, "Unnamed: 3")] == "7"
    stamp = cells.where(F.col("sheet") == "Dates").select(excel_date(F.col("value"))).first()[0]
    assert stamp == dt.datetime(2024, 1, 1, 12)


def test_labelled_capacity_from_workbook_cells(spark):
    from gridcase.plans import capacity as cp
    folder = tempfile.mkdtemp(prefix="gridcase-books-")
    # Made-up sheet in the delivered layout: blank headers over label and technology.
    strings = ["Installed capacity", "[Coal] Subcritical", "Storage capacity", "[Battery] Utility",
               "Electricity generation", "Gas CCGT"]
    body = ('<row r="1"><c r="C1"><v>2030</v></c><c r="D1"><v>2035</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
            '<c r="C2"><v>1.5</v></c><c r="D2"><v>2</v></c></row>'
            '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" t="s"><v>3</v></c>'
            '<c r="C3"><v>0.25</v></c><c r="D3" t="e"><v>#N/A</v></c></row>'
            '<row r="4"><c r="A4" t="s"><v>4</v></c><c r="B4" t="s"><v>5</v></c>'
            '<c r="C4"><v>9</v></c></row>')
    _write_workbook(os.path.join(folder, "capacity.xlsx"), {"Cap_A_2035": body}, strings)
    portfolios = spark.createDataFrame(
        [(7, "workbook", "Cap_A_2035", 2035), (8, "database", None, 2030)],
        "portfolio_id long, setup_method string, capacity_sheet string, year int")
    labels = spark.createDataFrame([("Installed capacity", "Capacity"),
                                    ("Storage capacity", "Battery_Capacity"),
                                    ("Electricity generation", "Generation")],
                                   "label string, category string")
    sheet = cp.sheet_from_cells(read_workbooks(spark, folder))
    got = sorted(tuple(r) for r in cp.workbook_capacity(sheet, labels, portfolios).collect())
    assert got == [(7, "Battery", 0.0), (7, "Coal_Subcritical", 2000.0)]


def test_written_workbooks_are_read_back(spark):
    """Texts with special characters, several sheets, far columns; also a check by other zip readers."""
    from gridcase.sources.workbooks import column_letters, column_number, write_workbooks
    folder = tempfile.mkdtemp(prefix="gridcase-written-")
    cells = [("a", "S & <1>", 1, 1, "s", 'x & "y" <z>'), ("a", "S & <1>", 2, 703, "n", "1.5E-7"), ("a", "S & <1>", 2, 1, "s", ""),
             ("a", "B", 7, 26, "n", "-3"), ("a", "B", 10, 27, "s", " é\n漢 "), ("b c", "B", 1, 702, "n", "0.1")]
    write_workbooks(spark.createDataFrame(cells, "workbook string, sheet string, row int, col int, kind string, value string"), folder)
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == ["a.xlsx", "b c.xlsx"]
    with zipfile.ZipFile(os.path.join(folder, "a.xlsx")) as archive:
        assert archive.testzip() is None and archive.comment == b"\n"
    got = [(os.path.basename(r.path).replace("%20", " ")[:-5], r.sheet, r.row, r.col, r.kind, r.value)
           for r in read_workbooks(spark, folder).collect()]
    assert sorted(got) == sorted(cells)
    numbers = spark.range(1, 16_385)
    assert all(column_number(r[1]) == r[0] for r in numbers.select("id", column_letters("id")).collect())


def test_tables_of_chosen_sheets(spark):
    from gridcase.sources.workbooks import read_sheet_names, read_sheet_tables, workbook_files, write_workbooks
    folder = tempfile.mkdtemp(prefix="gridcase-tables-")
    sheet = [(1, 1, "s", "title"), (2, 2, "s", "H"), (3, 1, "s", "x"), (3, 2, "n", "5"), (3, 3, "n", "6"), (4, 2, "n", "7")]
    cells = [("a", name, *cell) for name in ("one", "two") for cell in sheet]
    write_workbooks(spark.createDataFrame(cells, "workbook string, sheet string, row int, col int, kind string, value string"), folder)
    files = workbook_files(spark, folder)
    names = read_sheet_names(files)
    assert sorted(r.sheet for r in names.collect()) == ["one", "two"]
    got = read_sheet_tables(files, names.where("sheet = 'two'"), header_row=2).drop("path").collect()
    assert len(got) == 2
    assert {tuple(r) for r in got} == {("two", 3, "x", "H", "n", "5"), ("two", 4, None, "H", "n", "7")}


def test_rows_of_a_workbook_move_once(spark, tmp_path, capsys):
    spark.createDataFrame([("A", "two", 1, 1, "n", "5"), ("A", "one", 2, 1, "s", "x"), ("A", "one", 1, 1, "n", "3")],
                          "workbook string, sheet string, row int, col int, kind string, value string").write.parquet(f"{tmp_path}/cells")
    books = sheet_texts(spark.read.parquet(f"{tmp_path}/cells"))
    capsys.readouterr()
    books.explain()
    assert capsys.readouterr().out.count("Exchange") == 2  # cells to their rows, rows to their workbook
    (book,) = books.collect()
    assert [s["sheet"] for s in book["sheets"]] == ["one", "two"]
    assert book["sheets"][0]["text"].index('r="1"') < book["sheets"][0]["text"].index('r="2"')
