"""Written profile files: one per group, and line numbers that hold for files read by several tasks."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
from datetime import datetime

import pytest

from gridcase import jobs
from gridcase.plans import demand as dm
from gridcase.plans import setup as su
from gridcase.sources.tables import Tables
from tests.conftest import data_dir


def _folder():
    return tempfile.mkdtemp(prefix="gridcase-profiles-")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_files_hold_the_profiles(spark, folder):
    base = data_dir(folder)
    found = {}
    for r in jobs.load_profile_files(spark, base).collect():
        found.setdefault((r.portfolio_id, r.file), {})[r.line_no] = r
    expected = {}
    for r in jobs.load_profile_export(spark, base).collect():
        if r.value is not None:
            expected.setdefault((r.portfolio_id, r.file), {}).setdefault((r.ts, r.pattern), {})[r.object] = r.value
    assert found.keys() == expected.keys()
    for key, lines in found.items():
        assert sorted(lines) == list(range(1, len(lines) + 1))
        header, *body = [next(csv.reader([lines[i].line])) for i in sorted(lines)]
        hours = sorted(expected[key])
        assert header == ["pattern", *sorted({o for cells in expected[key].values() for o in cells})]
        assert [row[0] for row in body] == [pattern for _, pattern in hours]
        assert all(lines[i].n_fields == len(header) for i in lines)
        for hour, row in zip(hours, body):
            cells = {name: float(text) for name, text in zip(header[1:], row[1:]) if text}
            assert cells == pytest.approx(expected[key][hour], rel=1e-6)


def test_profiles_are_moved_once_before_they_are_written(spark):
    """Between the versions of an hour and its finished lines no value is sent to another task."""
    t = Tables(spark, data_dir("sf0.001"))
    load = dm.allocated_load(t.hourly_load, t.portfolios, t.flex_index, t.demand_shares)
    exchanges = lambda df: df._jdf.queryExecution().sparkPlan().toString().count("Exchange") + \
        df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(area")
    long = jobs.load_profile_export(spark, data_dir("sf0.001"))
    assert exchanges(long) == exchanges(load) > 0
    assert "Exchange hashpartitioning(portfolio_id" not in long._jdf.queryExecution().executedPlan().toString().split(
        "BroadcastExchange")[0]


def test_portfolio_of_two_areas_has_one_line_per_hour(spark):
    cells = "array<struct<region string, header string, object string, value double>>"
    ts = datetime(2030, 1, 1)
    hours = spark.createDataFrame([
        (1, "A", "X", ts, "total", [("r1", None, "r1", 2.0), ("r2", None, "r2", 1.5)], "M1,D1,H1"),
        (1, "B", "X", ts, "total", [("r2", None, "r2", 2.5), (None, None, None, 9.0)], "M1,D1,H1")],
        f"portfolio_id long, area string, scenario_code string, ts timestamp_ntz, kind string, cells {cells}, pattern string")
    folder = _folder()
    su.write_hours(hours, hours, folder)
    assert [r.value for r in spark.read.text(folder).select("value").collect()] == ["pattern,r1,r2", '"M1,D1,H1",2,2']


def test_portfolio_of_several_years_has_one_file(spark):
    cells = "array<struct<region string, header string, object string, value double>>"
    row = lambda year, name, value: (1, "A", "X", year, datetime(year, 1, 1), [(name, None, name, value), (None, None, None, 9.0)], "M1,D1,H1")
    hours = spark.createDataFrame(
        [row(2030, "r1", 2.0), row(2031, "r2", 1.5)],
        f"portfolio_id long, area string, scenario_code string, year int, ts timestamp_ntz, cells {cells}, pattern string")
    folder = _folder()
    su.write_years(hours, hours, folder)
    assert len(glob.glob(f"{folder}/portfolio_id=1/part-*")) == 1
    assert [r.value for r in spark.read.text(folder).select("value").collect()] == [
        "pattern,r1,r2", '"M1,D1,H1",2,', '"M1,D1,H1",,1.5']
