"""Tables that jobs share follow the files they were made from."""

from __future__ import annotations

import os
import shutil

from stocklens.plans import jobs


def test_a_replaced_file_is_read_anew(spark, data_dir, tmp_path):
    table = tmp_path / "code_sheet.parquet"
    shutil.copyfile(os.path.join(data_dir, "sf0.001", "code_sheet.parquet"), table)
    before = jobs.code_sheet_intake(spark, str(tmp_path)).count()
    shutil.copyfile(os.path.join(data_dir, "sf0.01", "code_sheet.parquet"), table)
    spark.catalog.refreshByPath(str(table))
    after = jobs.code_sheet_intake(spark, str(tmp_path)).count()
    assert 0 < before < after
