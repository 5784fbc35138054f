"""The sheet-grid scan and the column contract."""

import pytest

from hourglass.errors import DataValidationError
from hourglass.operators.attendance import SheetLayout, monthly_active_days
from hourglass.sources.sheets import missing_columns, overwrite_table, read_grid, read_output


def _csv(tmp_path, text):
    p = tmp_path / "grid.csv"
    p.write_text(text)
    return str(p)


def test_grid_reads_all_text_with_blank_cells(spark, tmp_path):
    path = _csv(tmp_path, 'QAI ID,Joining Date,1/5/2026,01/06/2026\n" M1 ",3/4/2024,P,\nM2,,,Leave\n')
    df = read_grid(spark, path)
    assert df.columns == ["QAI ID", "Joining Date", "1/5/2026", "01/06/2026"]
    assert [tuple(r) for r in df.collect()] == [(" M1 ", "3/4/2024", "P", ""), ("M2", "", "", "Leave")]


def test_sheet_export_headers_count_as_days(spark, tmp_path):
    path = _csv(tmp_path, "qai_id,joining_date,1/5/2026,01/06/2026,02/30/2026\nM1,,P,P,P\n")
    df = read_grid(spark, path)
    layout = SheetLayout.of(df, styles=("slash",))
    assert len(layout.day_columns) == 2
    assert [r.active_days for r in monthly_active_days(df, layout).collect()] == [2]


def test_empty_source_is_an_error(spark, tmp_path):
    with pytest.raises(DataValidationError):
        read_grid(spark, _csv(tmp_path, ""))


def test_header_only_source_is_empty(spark, tmp_path):
    df = read_grid(spark, _csv(tmp_path, "qai_id,joining_date\n"))
    assert df.columns == ["qai_id", "joining_date"] and df.count() == 0


def test_repeated_headers_are_rejected(spark, tmp_path):
    with pytest.raises(DataValidationError):
        read_grid(spark, _csv(tmp_path, "qai_id,1/5/2026,1/5/2026\nM1,P,P\n"))


def test_missing_columns_are_named_together(spark):
    df = spark.createDataFrame([("a", "b")], "QAI_ID string, joining_date string")
    assert missing_columns(df, ["qai_id", "joining_date", "team"]) == ["qai_id", "team"]


def test_quotes_commas_and_line_breaks_survive(spark, tmp_path):
    text = 'qai_id,"notes\n(free text)",1/5/2026\nM1,"said ""hi"", left",P\nM2,"two\nlines",\n'
    df = read_grid(spark, _csv(tmp_path, text))
    assert df.columns == ["qai_id", "notes\n(free text)", "1/5/2026"]
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("M1", 'said "hi", left', "P"), ("M2", "two\nlines", "")]
    target = str(tmp_path / "out")
    overwrite_table(df.toDF("qai_id", "notes", "day"), target, "csv")
    assert sorted(tuple(c or "" for c in r) for r in read_output(spark, target, "csv").collect()) == rows
