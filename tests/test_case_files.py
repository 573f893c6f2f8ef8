"""Case files as clinics deliver them; all texts are made up for the tests."""

import pytest

from labelscore.plans import files
from labelscore.sources import cases


def write(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_csv_columns_are_matched_by_each_files_header(spark, tmp_path):
    path = write(tmp_path, {
        "a.csv": 'case_id,radiologist_report,ai_report\n1,"truth, one\nsecond line",model 1\n2, spaced ,nan\n',
        "b.csv": 'ai_report,site,case_id,radiologist_report\nmodel 3,north,3,"said ""clear"""\n',
        "c.csv": "radiologist_report,ai_report\ntruth 4,model 4\n",
    })
    rows = cases.read_csv_cases(spark, path)
    assert set(rows.columns) == {"source_file", "row_number", "file_time", "case_id", "radiologist_report", "ai_report", "site"}
    found = {(r.source_file, r.row_number): (r.case_id, r.radiologist_report, r.ai_report, r.site) for r in rows.collect()}
    assert found == {
        ("a.csv", 1): ("1", "truth, one\nsecond line", "model 1", None),
        ("a.csv", 2): ("2", " spaced ", None, None),
        ("b.csv", 1): ("3", 'said "clear"', "model 3", "north"),
        ("c.csv", 1): (None, "truth 4", "model 4", None),
    }


def test_a_file_without_a_report_column_fails_by_name(spark, tmp_path):
    path = write(tmp_path, {
        "a.csv": "case_id,radiologist_report,ai_report\n1,truth,model\n",
        "b.csv": "case_id,radiologist_report\n2,truth\n",
    })
    with pytest.raises(cases.MissingColumn, match="ai_report"):
        cases.read_cases(spark, path)


@pytest.mark.parametrize("row", ["2,truth,model,more", "2,truth"])
def test_rows_that_do_not_fit_their_header_fail(spark, tmp_path, row):
    path = write(tmp_path, {"a.csv": f"case_id,radiologist_report,ai_report\n{row}\n", "b b.csv": "case_id,site,radiologist_report,ai_report\n1,n,truth,model\n"})
    with pytest.raises(Exception, match="(?i)malformed"):
        cases.read_csv_cases(spark, path).collect()


def test_a_folder_of_sheets_gives_a_matrix(spark, sf001, tmp_path):
    path = write(tmp_path, {
        "a.csv": "case_id,True_Pos,True_Neg\n1,\"lae, pneumonia\",\n2,lae,\n",
        "deeper/b.csv": "False_Neg,True_Pos\nlae,\n",
    })
    found = {r.Condition: (r.tp_Positive, r.fn_Positive) for r in files.manual_matrix_from_files(spark, sf001, path).collect()}
    assert (found["lae"], found["pneumonia"], len(found)) == ((2, 1), (1, 0), 24)


def test_rows_without_a_case_id_are_cases(spark, tmp_path):
    path = write(tmp_path, {"a.csv": "Original,Generated\ntruth 1,model 1\ntruth 2,\n"})
    rows = files.file_pairs(spark, path, truth="Original", predicted="Generated").collect()
    assert [(r.case_id, r.radiologist_report, r.ai_report) for r in rows] == [("a.csv:1", "truth 1", "model 1"), ("a.csv:2", "truth 2", None)]
