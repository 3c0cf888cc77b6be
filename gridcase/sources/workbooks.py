"""Spreadsheet workbooks (``.xlsx``) as one long cell table, read and written in bulk.

Workbooks arrive as files (capacity sheets, hourly demand sheets).  They are
read with Spark's ``binaryFile`` source, so every file is one row, and each
file's cells are decoded on the executors (``mapInPandas``) with the Python
standard library: an ``.xlsx`` file is a zip archive of XML parts.  The
result is long, one row per non-empty cell, so many workbooks and sheets of
any shape land in one table that later steps filter, pivot and join with the
DataFrame API.  A workbook is decoded whole in one task; workbooks are files
of a few MB, and parallelism is one task per file.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import quoteattr

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = ("path string, sheet string, sheet_pos int, row int, col int, "
               "kind string, value string")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")
_TABLE_COLUMNS = ["path", "sheet", "row", "label", "header", "kind", "value"]
ROWS_AT_ONCE = 200_000


def column_number(letters: str) -> int:
    """``A`` is 1, ``Z`` 26, ``AA`` 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(item) -> str:
    """Text of a string item: its own ``t``, or the ``t`` of each rich-text run."""
    direct = item.find(f"{_MAIN}t")
    if direct is not None:
        return direct.text or ""
    return "".join(run.findtext(f"{_MAIN}t") or "" for run in item.findall(f"{_MAIN}r"))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((sheet.get("name"), path))
    return out


def _cell_value(cell, strings: list[str]) -> tuple[str, str] | None:
    """Kind and value of a cell element (see :func:`workbook_cells`), or None if it has no value."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else ("s", _text(inline))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return "s", strings[int(v.text)]
    return "s" if kind == "str" else kind, v.text


def sheet_rows(archive: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict]]:
    """Number and cells (column number to kind and value) of each row, read one after another."""
    with archive.open(part) as text:
        for _, row in ET.iterparse(text):
            if row.tag == f"{_MAIN}row":
                cells = {}
                for cell in row:
                    match, value = _REF.fullmatch(cell.get("r", "")), _cell_value(cell, strings)
                    if match and value:
                        cells[column_number(match.group(1))] = value
                        number = int(match.group(2))
                if cells:
                    yield number, cells
                row.clear()


def workbook_cells(path: str, content: bytes) -> Iterator[tuple]:
    """Cells of every sheet of one workbook: (path, sheet, sheet_pos, row, col, kind, value).

    ``kind`` is ``n`` (number, kept as its text), ``s`` (text), ``b``
    (boolean, ``0``/``1``) or ``e`` (error text such as ``#N/A``).  Cells
    without a value are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        for pos, (name, part) in enumerate(_sheet_parts(archive)):
            for row, cells in sheet_rows(archive, part, strings):
                for col, (kind, value) in cells.items():
                    yield path, name, pos, row, col, kind, value


def _decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "sheet", "sheet_pos", "row", "col", "kind", "value"]
    for batch in batches:
        rows = [cell for path, content in zip(batch["path"], batch["content"])
                for cell in workbook_cells(path, bytes(content))]
        yield pd.DataFrame(rows, columns=columns)


def workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """``path`` and ``content`` of every workbook below ``path``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every non-empty cell of every workbook below ``path`` (see :func:`workbook_cells`)."""
    return workbook_files(spark, path, glob).mapInPandas(_decode, CELL_SCHEMA)


def sheet_names(cells: DataFrame) -> DataFrame:
    """The catalog of sheets: path, sheet, sheet_pos."""
    return cells.select("path", "sheet", "sheet_pos").distinct()


def read_sheet_names(files: DataFrame) -> DataFrame:
    """``path`` and ``sheet`` of every sheet of :func:`workbook_files`; no sheet is opened."""
    def names(batches):
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    rows += [(path, name) for name, _ in _sheet_parts(archive)]
            yield pd.DataFrame(rows, columns=["path", "sheet"])
    return files.mapInPandas(names, "path string, sheet string")


def read_sheet_tables(files: DataFrame, chosen: DataFrame, header_row: int = 1) -> DataFrame:
    """The cells below the header row of chosen sheets, each with its row's and column's label.

    ``chosen`` has ``path`` and ``sheet``; other sheets are not opened.  Columns: path, sheet, row,
    ``label`` (the row's cell in column A), ``header`` (the column's cell in the header row), kind and
    value.  Cells in column A, above the header row or in columns without a header are left out.
    """
    def tables(batches):
        for batch in batches:
            for path, content, sheets in zip(batch["path"], batch["content"], batch["sheets"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    strings, parts = _shared_strings(archive), dict(_sheet_parts(archive))
                    for sheet in sheets:
                        headers, rows = {}, []
                        for row, cells in sheet_rows(archive, parts[sheet], strings):
                            if row == header_row:
                                headers = {col: value for col, (_, value) in cells.items()}
                            elif row > header_row:
                                label = cells.get(1, (None, None))[1]
                                rows += [(path, sheet, row, label, headers[col], *cell) for col, cell in cells.items()
                                         if col > 1 and col in headers]
                            if len(rows) >= ROWS_AT_ONCE:
                                yield pd.DataFrame(rows, columns=_TABLE_COLUMNS)
                                rows = []
                        yield pd.DataFrame(rows, columns=_TABLE_COLUMNS)

    wanted = chosen.groupBy("path").agg(F.collect_set("sheet").alias("sheets"))
    return files.join(wanted, "path").select("path", "content", "sheets").mapInPandas(
        tables, "path string, sheet string, row int, label string, header string, kind string, value string")


def sheet_table(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Cells below the header row, each with its column header: long table of a sheet.

    Columns: path, sheet, row, header, kind, value.  A cell whose column has
    no header gets the header ``Unnamed: {col - 1}``, as spreadsheet readers
    name blank headers.
    """
    headers = (cells.where(F.col("row") == header_row)
               .select("path", "sheet", "col", F.col("value").alias("header")))
    body = cells.where(F.col("row") > header_row)
    return (body.join(headers, ["path", "sheet", "col"], "left")
            .select("path", "sheet", "row",
                    F.coalesce(F.col("header"),
                               F.concat(F.lit("Unnamed: "), (F.col("col") - 1).cast("string")))
                    .alias("header"), "kind", "value"))


# ---- writing --------------------------------------------------------------------

_PARTS = {
    "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                           '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                           '<Default Extension="xml" ContentType="application/vnd.openxmlformats-officedocument.'
                           'spreadsheetml.worksheet+xml"/><Override PartName="/xl/workbook.xml" ContentType="application/'
                           'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/></Types>',
    "_rels/.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship '
                   'Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>',
}


def workbook_bytes(sheets: Iterable[tuple[str, str]]) -> bytes:
    """An ``.xlsx`` file of sheets given as name and text of their ``row`` elements.

    The file's last byte, a line feed, is the archive's comment: Spark's text writer ends every
    row with one, so the file can be written as a row of text without it.
    """
    names, out = [], io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.comment = b"\n"

        def put(name: str, text: str) -> None:
            archive.writestr(zipfile.ZipInfo(name, (1980, 1, 1, 0, 0, 0)), text, zipfile.ZIP_DEFLATED, 1)

        for number, (name, rows) in enumerate(sheets, 1):
            names.append(name)
            put(f"xl/worksheets/sheet{number}.xml",
                f'<worksheet xmlns="{_MAIN[1:-1]}"><sheetData>{rows}</sheetData></worksheet>')
        book = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(names, 1))
        put("xl/workbook.xml", f'<workbook xmlns="{_MAIN[1:-1]}" xmlns:r="{_REL[1:-1]}"><sheets>{book}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Type="{_REL[1:-1]}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                        for i in range(1, len(names) + 1))
        put("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{_PKG_REL[1:-1]}">{links}</Relationships>')
        for name, text in _PARTS.items():
            put(name, text)
    return out.getvalue()


def column_letters(number) -> Column:
    """1 is ``A``, 26 ``Z``, 27 ``AA``; up to three letters."""
    zero = F.col(number) - 1
    letter = lambda n: F.char(F.lit(65) + n % 26)
    return F.concat(F.when(zero >= 702, letter(F.floor((zero - 702) / 676))).otherwise(""),
                    F.when(zero >= 26, letter(F.floor((zero - 26) / 26))).otherwise(""), letter(zero))


def _escaped(text: str) -> Column:
    out = F.col(text)
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def sheet_texts(cells: DataFrame) -> DataFrame:
    """Each ``workbook`` with its ``sheets``, an array of their names and texts in the order of the names.

    Finished rows move once, to the task that packs their workbook.
    """
    place = F.concat(column_letters("col"), F.col("row"))
    cell = F.when(F.col("kind") == "s", F.concat(
        F.lit('<c r="'), place, F.lit('" t="inlineStr"><is><t xml:space="preserve">'), _escaped("value"), F.lit("</t></is></c>"))
    ).otherwise(F.concat(F.lit('<c r="'), place, F.lit('"><v>'), F.col("value"), F.lit("</v></c>")))

    def joined(rows: DataFrame, keys: list[str], order: str, text: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "").alias("text"))

    rows = joined(cells.withColumn("cell", cell), ["workbook", "sheet", "row"], "col", "cell").withColumn(
        "line", F.concat(F.lit('<row r="'), F.col("row"), F.lit('">'), F.col("text"), F.lit("</row>")))
    return joined(rows.repartition("workbook"), ["workbook", "sheet"], "row", "line").groupBy("workbook").agg(
        F.array_sort(F.collect_list(F.struct("sheet", "text"))).alias("sheets"))


def write_workbooks(cells: DataFrame, folder: str) -> None:
    """Write cells as ``{folder}/{workbook}.xlsx``, one file per ``workbook``.

    ``cells`` has workbook, sheet, row, col (both from 1), kind (``n`` for a number, ``s`` for text) and
    value.  Sheets stand in the order of their names.  The text of rows and sheets is put together by
    Spark; a task only packs the finished sheets of a workbook.  Files go through Spark's own writer,
    so that any storage works, and get their names when all are written.  An existing workbook of
    the same name makes the write fail.
    """
    books = sheet_texts(cells)

    def pack(batches):
        for batch in batches:
            for book, sheets in zip(batch["workbook"], batch["sheets"]):
                content = workbook_bytes((s["sheet"], s["text"]) for s in sheets)
                yield pd.DataFrame({"workbook": [book], "content": [content[:-1]]})

    spark = cells.sparkSession
    unnamed = f"{folder}/_unnamed-{uuid.uuid4().hex}"
    (books.mapInPandas(pack, "workbook string, content binary")
     .select("workbook", F.col("content").cast("string")).write.partitionBy("workbook").text(unnamed))
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for book in storage.globStatus(path(f"{unnamed}/workbook=*")):
        (part,) = storage.globStatus(path(book.getPath(), "part-*"))
        target = path(folder, book.getPath().getName().removeprefix("workbook=") + ".xlsx")
        if storage.exists(target) or not storage.rename(part.getPath(), target):
            raise FileExistsError(f"could not write {target}")
    storage.delete(path(unnamed), True)


def excel_date(serial: Column) -> Column:
    """Timestamp of a spreadsheet date serial (days since 1899-12-30, fraction = time of day)."""
    serial = serial.cast("double")
    days = F.floor(serial)
    seconds = F.round((serial - days) * F.lit(86400.0), 0)
    base = F.make_timestamp_ntz(F.lit(1899), F.lit(12), F.lit(30), F.lit(0), F.lit(0), F.lit(0))
    return base + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)


def excel_serial(ts: str) -> Column:
    """The spreadsheet date serial of a time without zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.unix_date(F.to_date(ts)) + F.lit(25_569) + seconds / 86_400
