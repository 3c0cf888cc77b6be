"""Readers: CSV lookup sheets with spreadsheet null tokens."""

from __future__ import annotations

import os
import tempfile

from gridcase.sources.tables import SCHEMAS, read_csv_table


def test_csv_lookup_sheet_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="gridcase-csv-")
    # A made-up flexibility sheet: placeholder tokens in text and numeric columns.
    with open(os.path.join(folder, "flex.csv"), "w") as handle:
        handle.write("end_use,shift_header,shed_header,shift_factor,shed_factor,"
                     "availability_factor,approx_unit,max_scale,max_shift\n"
                     "RES_COOLING,Shift4h,#N/A,0.5,None,1,,2,4\n"
                     "TOTAL,#N/A,#N/A,NA,#N/A,1,10,,\n"
                     " IND_STEEL ,None,Shed1h,0,0.25,0.9,50,1,\n")
    rows = read_csv_table(spark, folder, SCHEMAS["flex_index"]).collect()
    assert [tuple(r) for r in rows] == [
        ("RES_COOLING", "Shift4h", None, 0.5, None, 1.0, None, 2.0, 4.0),
        ("TOTAL", None, None, None, None, 1.0, 10.0, None, None),
        (" IND_STEEL ", None, "Shed1h", 0.0, 0.25, 0.9, 50.0, 1.0, None),
    ]


def test_scan_table_pushes_conditions(spark):
    import pytest
    from gridcase.sources.tables import read_table, scan_table
    from tests.conftest import data_dir
    facts = read_table(spark, data_dir("sf0.01"), "scenario_facts")
    out = scan_table(facts, ["area", "product", "value"],
                     {"category": "Capacity", "year": [2030, 2035]})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(category,Capacity)" in plan
    assert "In(year" in plan
    assert out.columns == ["area", "product", "value"]
    want = facts.where("category = 'Capacity' AND year IN (2030, 2035)").count()
    assert out.count() == want
    with pytest.raises(ValueError):
        scan_table(facts, ["no_such_column"])


def test_csv_lines_with_dates_in_parts(spark):
    """Texts come back as they are; impossible dates are set aside; running again changes nothing."""
    import tempfile
    from gridcase import jobs
    folder = tempfile.mkdtemp(prefix="gridcase-csv-")
    texts = ["", "NA", "None", ' a,b "c" ', "two\nlines\r\n", "back\\slash\\", "'x'", "#N/A"]
    lines = ["reading_id,area,scenario_code,end_use,year,month,day,hour,value"]
    quoted = ['"' + t.replace('"', '""') + '"' for t in texts]
    lines += [f"{i},A,{t},{t},2040,2,29,{i},{v}" for i, (t, v) in enumerate(zip(quoted, ["1.5", "#N/A", "None", "NA", "", "-2", "3", "4"]))]
    lines += [lines[1], "90,A,B,C,2030,2,29,1,5", "91,A,B,C,2030,1,1,0,5", "92,A,B,C,2030,1,32,0,5", "93,A,B,C,,1,3,0,5"]
    with open(f"{folder}/a.csv", "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    for _ in range(2):
        got = {r.reading_id: r for r in jobs.csv_load_ingest(spark, f"{folder}/a.csv", f"{folder}/set-aside").collect()}
        assert sorted(got) == [*range(8), 91]
        assert [(got[i].scenario_code, got[i].end_use) for i in range(8)] == [(t, t) for t in texts]
        assert [got[i].value_mwh for i in range(8)] == [1.5, None, None, None, None, -2.0, 3.0, 4.0]
        assert str(got[91].ts) == "2029-12-31 23:00:00" and str(got[7].period_end) == "2040-02-29 07:00:00"
        assert sorted(r.reading_id for r in spark.read.parquet(f"{folder}/set-aside").collect()) == [90, 92, 93]
