"""Workbooks and exports: write, then read back."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import date

from pyspark.sql import functions as F

from stocklens.operators import codes
from stocklens.operators.codes import code_sheet_intake
from stocklens.sources.sinks import current_file, export_report, read_report_export, write_code_sheet
from stocklens.sources.tables import read_table
from stocklens.sources.workbook import read_code_workbooks, sheet_rows, workbook_bytes, write_workbooks
from stocklens.schemas import REPORT_RUNS
from stocklens.plans import jobs


def test_workbook_bytes_round_trip():
    rows = [["007", 12, None], [" 102.11.964 ", 2.5, "x & <y>"], [None, None, None]]
    back = list(sheet_rows(workbook_bytes(["a", "b", "c"], rows)))
    assert back[0] == (1, ["a", "b", "c"])
    assert back[1] == (2, ["007", "12"])
    assert back[2] == (3, [" 102.11.964 ", "2.5", "x & <y>"])
    assert back[3] == (4, [])


def test_reads_shared_strings_and_numbers_as_text():
    # A hand-made workbook that stores codes as shared strings and one as a number.
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c></row>'
             '<row r="3"><c r="A3"><v>10211964</v></c></row>'
             '<row r="5"><c r="B5" t="s"><v>1</v></c></row></sheetData></worksheet>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>stockCode</t></si><si><r><t>102.</t></r><r><t>11.964</t></r></si></sst>')
    base = zipfile.ZipFile(io.BytesIO(workbook_bytes(["x"], [])))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name in base.namelist():
            zf.writestr(name, sheet if name.endswith("sheet1.xml") else base.read(name))
        zf.writestr("xl/sharedStrings.xml", shared)
    assert list(sheet_rows(buf.getvalue())) == [(1, ["stockCode"]), (2, ["102.11.964"]), (3, ["10211964"]),
                                          (5, [None, "102.11.964"])]


def test_code_workbooks_round_trip(spark, data_dir, tmp_path):
    sheet = read_table(spark, os.path.join(data_dir, "odd"), "code_sheet")
    folder = str(tmp_path / "sheets")
    header_first = sheet.withColumn("_file", F.regexp_replace("source_file", r"\.xlsx$", ""))
    write_workbooks(header_first, folder, "_file", ["row_no"], ["stock_code"])
    assert sorted(os.listdir(folder)) == sorted({r.source_file for r in sheet.select("source_file").distinct().collect()})
    back = read_code_workbooks(spark, folder)
    # Rows are numbered afresh when written; compare codes in input order per workbook.
    want = [(r.source_file, r.stock_code) for r in sheet.orderBy("source_file", "row_no").collect()]
    got = [(r.source_file, r.stock_code) for r in back.orderBy("source_file", "row_no").collect()]
    assert got == want
    intake = code_sheet_intake(back).orderBy("input_pos").collect()
    assert [r.input_pos for r in intake] == list(range(1, len(intake) + 1))


def test_code_sheet_export_keeps_old_sheet_when_empty(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "export")
    exported = jobs.catalog_export_sheet(spark, folder, out)
    [export] = os.listdir(out)
    [name] = os.listdir(os.path.join(out, export))
    assert current_file(out, name) == os.path.join(out, export, name)
    rows = list(sheet_rows(open(current_file(out, name), "rb").read()))
    want = [r.sku for r in jobs.catalog_export(spark, folder).orderBy("page", "position").collect()]
    assert want and [r.sku for r in exported.orderBy("page", "position").collect()] == want
    assert rows[0] == (1, ["stockCode"]) and [c[0] if c else None for _, c in rows[1:]] == want
    empty = jobs.catalog_export(spark, folder).limit(0)
    assert write_code_sheet(empty, out, name[:-5]) is None
    assert os.listdir(out) == [export] and current_file(out, name) == os.path.join(out, export, name)
    # A later export becomes current; the earlier one is left in place.
    jobs.catalog_export_sheet(spark, folder, out)
    assert len(os.listdir(out)) == 2 and current_file(out, name) != os.path.join(out, export, name)


def test_report_export_replaces_only_its_dates(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "report")
    first = jobs.report_export(spark, folder, out)
    runs = read_table(spark, folder, "report_runs")
    dates = sorted(r.run_date for r in runs.collect())
    assert sorted({r.run_date for r in first.select("run_date").collect()}) == dates
    [export] = os.listdir(os.path.join(out, "workbooks"))
    books = sorted(os.listdir(os.path.join(out, "workbooks", export)))
    assert books == [d.strftime("%Y_%m_%d") + " supplier stock report.xlsx" for d in dates]
    n_first = {r.run_date: r.n for r in first.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Export again with the second run moved to a new date, from only half of its rows: the
    # first date keeps its rows, the new date has the new export's rows.
    moved = spark.createDataFrame([(r.run_id, date(2030, 1, 1) if r.run_date == dates[1] else r.run_date,
                                    r.started_at, r.finished_at, r.n_products, r.error) for r in runs.collect()], REPORT_RUNS)
    second_run = runs.orderBy("run_date").collect()[1].run_id
    compat = jobs.product_report_compat(spark, folder).filter(F.col("run_id") == second_run)
    export_report(compat, moved, out)
    back = read_report_export(spark, out)
    per_date = {r.run_date: r.n for r in back.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_date == {dates[0]: n_first[dates[0]], dates[1]: n_first[dates[1]], date(2030, 1, 1): compat.count()}
    # Exporting the first date again replaces it for readers.
    export_report(jobs.product_report_compat(spark, folder).filter(F.col("run_id") != second_run).limit(3), runs, out)
    again = read_report_export(spark, out)
    assert again.filter(F.col("run_date") == dates[0]).count() == 3
    assert again.filter(F.col("run_date") == date(2030, 1, 1)).count() == compat.count()


def test_checked_tables_split_clean_and_quarantine(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    out = str(tmp_path / "quality")
    first = jobs.code_format_audit(spark, folder, out)
    second = jobs.code_format_audit(spark, folder, out)
    rejected = sorted(tuple(r) for r in codes.code_format_audit(read_table(spark, folder, "code_sheet")).collect())
    assert sorted(tuple(r) for r in first.collect()) == rejected
    assert sorted(tuple(r) for r in second.collect()) == rejected
    # Two calls are two batches; each holds every sheet row exactly once, split by quality.
    table = spark.read.parquet(os.path.join(out, "code_sheet_checked"))
    per_batch = table.groupBy("batch").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_distinct("row_id").alias("ids")).collect()
    n_rows = read_table(spark, folder, "code_sheet").count()
    assert len(per_batch) == 2 and all(r.n == r.ids == n_rows for r in per_batch)
    assert table.filter("quality = 'clean'").filter(F.col("reason").isNotNull()).isEmpty()

    quarantined = jobs.capture_validation(spark, folder, out)
    captures = spark.read.parquet(os.path.join(out, "captures_checked"))
    clean = captures.filter("quality = 'clean'")
    n_distinct = read_table(spark, folder, "captures").select("capture_id").distinct().count()
    assert clean.count() + quarantined.count() == n_distinct
    assert clean.select("capture_id").distinct().count() == clean.count()
    assert clean.filter(F.col("body").isNull() & (F.col("status") == 200)).isEmpty()


def test_large_workbooks_are_split_into_parts_by_several_tasks(spark, tmp_path):
    # 25 rows for book "a" and 3 for "b", with 10 data rows per sheet: a-1..a-3 and b.
    rows = [("a", i, f"code {i}") for i in range(25)] + [("b", i, f"other {i}") for i in range(3)]
    df = spark.createDataFrame(rows, "book string, n int, code string").repartition(4)
    out = str(tmp_path / "books")
    write_workbooks(df, out, "book", ["n"], ["code"], rows_per_sheet=10)
    assert sorted(os.listdir(out)) == ["a-1.xlsx", "a-2.xlsx", "a-3.xlsx", "b.xlsx"]
    back = []
    for name in ["a-1.xlsx", "a-2.xlsx", "a-3.xlsx"]:
        sheet = list(sheet_rows(open(os.path.join(out, name), "rb").read()))
        assert sheet[0] == (1, ["code"]) and len(sheet) <= 11
        back += [cells[0] for _, cells in sheet[1:]]
    assert back == [f"code {i}" for i in range(25)]
    assert [c[0] for _, c in list(sheet_rows(open(os.path.join(out, "b.xlsx"), "rb").read()))[1:]] == [
        "other 0", "other 1", "other 2"]


def test_a_uri_and_a_plain_path_name_the_same_file(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, "94130011")], "page int, position int, sku string")
    plain, uri = str(tmp_path / "plain"), f"file:{tmp_path}/uri"
    for folder in (plain, uri):
        assert os.path.basename(write_code_sheet(rows, folder, "codes")) in os.listdir(tmp_path / os.path.basename(folder))
        assert list(sheet_rows(open(current_file(folder, "codes.xlsx").removeprefix("file:"), "rb").read())) == [(1, ["stockCode"]), (2, ["94130011"])]
    assert current_file(str(tmp_path / "none"), "codes.xlsx") is None


def test_a_large_workbook_gives_every_code_once_in_order(spark, tmp_path):
    codes = [f"{i:08d}" for i in range(300_000)]
    (tmp_path / "large.xlsx").write_bytes(workbook_bytes(["stockCode"], ([code] for code in codes)))
    rows = code_sheet_intake(read_code_workbooks(spark, str(tmp_path))).toPandas().sort_values("input_pos")
    assert rows["stock_code"].tolist() == codes
    assert rows["row_no"].tolist() == list(range(2, 300_002))
