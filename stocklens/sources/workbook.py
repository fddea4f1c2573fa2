"""Spreadsheet workbooks (xlsx) in and out: the code sheets that drive runs, and the report files.

Workbooks are zip archives of XML parts. Reading uses Spark's ``binaryFile`` source, so every
workbook is one row handed to a Python task that goes through its first sheet row by row; writing uses a
Python data source whose tasks each write the workbooks of their partition. Only plain
cells are handled: shared, inline and formula strings and numbers, which is what code
sheets and reports contain. A sheet holds at most 1,048,576 rows, so larger outputs are
split into numbered parts.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from stocklens.operators.joins import broadcast_if_small
from stocklens.operators.ordering import with_positions
from stocklens.sources.files import remove_file, write_file


MAX_SHEET_ROWS = 1_048_576
ROWS_AT_ONCE = 10_000
CARRIAGE_RETURN = {"\r": "&#13;"}  # which XML readers turn into a line feed otherwise
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return "".join(t.text or "" for t in node.iter(f"{_MAIN}t")) if node is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def _elements(part, tag: str):
    """The elements of one tag in an XML part, each forgotten once the next one is asked for."""
    reader = ElementTree.iterparse(part, events=("start", "end"))
    _, root = next(reader)
    parents = [root]
    for event, element in reader:
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == tag:
            yield element
            parents[-1].remove(element)


def sheet_rows(data: bytes) -> Iterator[tuple[int, list]]:
    """The rows of a workbook's first sheet as (row number, cell texts), numbers kept as text.

    Rows are read as they are asked for; only texts that the workbook keeps apart from its cells are held.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                shared = ["".join(t.text or "" for t in item.iter(f"{_MAIN}t")) for item in _elements(part, f"{_MAIN}si")]
        with zf.open(_first_sheet_path(zf)) as part:
            for number, row in enumerate(_elements(part, f"{_MAIN}row"), start=1):
                cells: dict[int, str | None] = {}
                for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
                    m = _CELL_REF.match(cell.get("r") or "")
                    cells[_column_index(m.group(1)) if m else pos] = _cell_text(cell, shared)
                width = max(cells) + 1 if cells else 0
                yield int(row.get("r") or number), [cells.get(i) for i in range(width)]


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not (isinstance(value, float) and value != value):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value), CARRIAGE_RETURN)}</t></is></c>'


def workbook_bytes(header: list[str], rows) -> bytes:
    """A one-sheet workbook with a header row; strings are written inline, numbers as numbers."""
    lines = []
    for r, values in enumerate([header, *rows], start=1):
        cells = "".join(_cell_xml(f"{_column_letters(c)}{r}", v) for c, v in enumerate(values))
        lines.append(f'<row r="{r}">{cells}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(lines)}</sheetData></worksheet>')
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            '</Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            '</Relationships>'),
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


CODE_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("stock_code", T.StringType()),
])


def _code_rows(batches):
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            name = os.path.basename(path)
            rows = ((name, row_no, cells[0] if cells else None) for row_no, cells in sheet_rows(content) if row_no > 1)  # row 1 is the header
            while part := list(islice(rows, ROWS_AT_ONCE)):
                yield pd.DataFrame(part, columns=["source_file", "row_no", "stock_code"])


def read_code_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every code workbook under ``path`` as code-sheet rows: one per sheet row after the header.

    Codes are read as text, never as numbers. ``row_id`` is derived from the workbook name
    and row number, so rereading gives the same ids.
    Columns: row_id, source_file, row_no, stock_code.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    rows = files.mapInPandas(_code_rows, CODE_ROWS)
    return rows.select(F.xxhash64("source_file", "row_no").alias("row_id"), "source_file", "row_no", "stock_code")


class _WorkbookWriter(DataSourceWriter):
    def __init__(self, options: dict, schema: T.StructType):
        self.folder = options["path"]
        self.name_column = options.get("name_column")
        self.part_column = options.get("part_column")
        self.parts_column = options.get("parts_column")
        self.suffix = options.get("suffix", ".xlsx")
        self.rows_per_sheet = int(options.get("rows_per_sheet", MAX_SHEET_ROWS - 1))
        chosen = options.get("columns")
        helpers = {self.name_column, self.part_column, self.parts_column}
        self.columns = (chosen.split(",") if chosen else
                        [f.name for f in schema.fields if f.name not in helpers])

    def _target(self, name: str, part: int, n_parts: int) -> str:
        numbered = "" if n_parts <= 1 else f"-{part + 1}"
        return os.path.join(self.folder, f"{name}{numbered}{self.suffix}")

    def _flush(self, target: str, rows: list, written: list) -> None:
        write_file(target, workbook_bytes(self.columns, rows), TaskContext.get().taskAttemptId())
        written.append(target)

    def write(self, iterator):
        # Rows arrive sorted by workbook and part, so one part is buffered at a time; a part
        # never holds more rows than a sheet can.
        written: list[str] = []
        current, rows = None, []
        task_name = f"part-{TaskContext.get().partitionId():05d}"
        for row in iterator:
            d = row.asDict()
            if self.name_column:
                key = (str(d[self.name_column]), int(d.get(self.part_column) or 0),
                       int(d.get(self.parts_column) or 1))
            else:
                # Without names each task writes its rows in numbered sheet-sized files.
                full = len(rows) >= self.rows_per_sheet
                key = (task_name, len(written) + (1 if full else 0), 2)
            if key != current:
                if rows:
                    self._flush(self._target(*current), rows, written)
                current, rows = key, []
            rows.append([d[c] for c in self.columns])
        if rows:
            self._flush(self._target(*current), rows, written)
        return _Written(written)

    def abort(self, messages):
        for message in messages:
            for path in getattr(message, "paths", []):
                remove_file(path)


class _Written(WriterCommitMessage):
    def __init__(self, paths):
        self.paths = paths


class WorkbookDataSource(DataSource):
    """``df.write.format("stocklens_xlsx")``: one workbook per value of ``name_column``.

    Options: ``path`` (a folder or its URI, on a file system that the executors reach), ``name_column``
    (rows with the same value go to one workbook named after it), ``columns`` (the sheet's
    columns, comma-separated) and ``suffix``. Partition the frame by the name column first so that each
    workbook is written by one task. A task writes under a temporary name and renames, so a
    retried task replaces its file rather than adding one.
    """

    @classmethod
    def name(cls) -> str:
        return "stocklens_xlsx"

    def writer(self, schema, overwrite):
        return _WorkbookWriter(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(WorkbookDataSource)


def write_workbooks(df: DataFrame, folder: str, name_column: str | None = None,
                    order_by: list[str] | None = None, columns: list[str] | None = None,
                    rows_per_sheet: int = MAX_SHEET_ROWS - 1) -> None:
    """Write ``df`` as workbooks in ``folder``, one per ``name_column`` value, rows in ``order_by``.

    ``columns`` are the sheet's columns, in order; by default all but the name column. With a
    name column, ``order_by`` must order the rows of one workbook totally. Each row is then
    numbered within its workbook (range partitioned, without a global window) and assigned to
    a sheet-sized part; every part is written by one task, so a workbook of any size is spread
    over as many tasks as it has parts, and a workbook with several parts gets numbered files.
    ``rows_per_sheet`` (at most a sheet's capacity below its header) sizes the parts.
    """
    rows_per_sheet = max(1, min(rows_per_sheet, MAX_SHEET_ROWS - 1))
    register(df.sparkSession)
    writer_options = {}
    if name_column:
        if not order_by:
            raise ValueError("order_by is required with name_column")
        numbered = with_positions(df, [name_column, *order_by], "_pos")
        firsts = numbered.groupBy(name_column).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
        per_sheet = rows_per_sheet
        numbered = numbered.join(broadcast_if_small(firsts), name_column).select(
            *df.columns,
            F.floor((F.col("_pos") - F.col("_first")) / F.lit(per_sheet)).cast("int").alias("_part"),
            F.ceil(F.col("_n") / F.lit(per_sheet)).cast("int").alias("_parts"))
        df = numbered.repartition(name_column, "_part").sortWithinPartitions(name_column, "_part", *order_by)
        writer_options = {"name_column": name_column, "part_column": "_part", "parts_column": "_parts"}
    elif order_by:
        df = df.sortWithinPartitions(*order_by)
    writer = df.write.format("stocklens_xlsx").mode("append").option("path", folder)
    writer = writer.option("rows_per_sheet", str(rows_per_sheet))
    for key, value in writer_options.items():
        writer = writer.option(key, value)
    if columns:
        writer = writer.option("columns", ",".join(columns))
    writer.save()
