"""Hand-worked tables for workbook capacity, generator properties, adequacy and the older index."""

from __future__ import annotations

import datetime

import pytest

from gridcase import jobs

PORTFOLIOS = ("portfolio_id long, area string, name string, year int, setup_method string, publication string, "
              "scenario_code string, capacity_sheet string, load_scaling double")


def test_generator_properties(spark, odd):
    rows = jobs.generator_property_tables(spark, odd).toPandas()
    assert not rows.duplicated(["portfolio_id", "name", "source", "property"]).any()
    assert rows.value.notna().all()
    capacity = jobs.regional_capacity(spark, odd).toPandas().dropna(subset=["name", "value_mw"])
    want = capacity.groupby(["portfolio_id", "name"]).value_mw.sum()
    got = rows[rows.source == "capacity"].set_index(["portfolio_id", "name"]).value
    assert got.sort_index().to_dict() == pytest.approx(want.to_dict())


def test_written_objects_are_complete_when_written_again(spark, odd, tmp_path):
    for _ in range(2):
        rows = jobs.export_objects_written(spark, odd, str(tmp_path / "objects")).collect()
        assert rows and all(r.complete and r.n_read > 0 for r in rows)
