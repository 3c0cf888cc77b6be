"""Properties the demand and capacity results must keep, whatever the data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridcase import jobs
from gridcase.plans import capacity as cp
from gridcase.plans import demand as dm
from gridcase.sources.tables import Tables
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_native_plus_shiftable_is_total(spark, folder):
    base = data_dir(folder)
    keys = ["portfolio_id", "ts", "region"]
    shift = jobs.shiftable_load(spark, base).groupBy(*keys).agg(F.sum("shift_mw").alias("s"))
    rows = (jobs.total_load(spark, base).join(jobs.native_load(spark, base), keys)
            .join(shift, keys, "left").collect())
    assert rows
    for r in rows:
        assert math.isclose(r["native_mw"] + (r["s"] or 0.0), r["total_mw"],
                            rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_units_times_size_is_peak(spark, folder):
    base = data_dir(folder)
    units = jobs.shed_units(spark, base).join(jobs.shed_unit_size(spark, base),
                                             ["portfolio_id", "name"]).collect()
    for r in units:
        if r["units"]:
            assert math.isclose(r["units"] * r["unit_mw"], r["peak_mw"], rel_tol=1e-9)
        if r["peak_mw"] and r["peak_mw"] > 0 and r["units"] is not None:
            assert r["units"] >= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_target_scaling_reaches_the_target(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    load = dm.allocated_load(t.hourly_load, t.portfolios, t.flex_index, t.demand_shares)
    sums = load.groupBy("portfolio_id").agg(F.sum("load_mw").alias("mwh"))
    targets = {r["portfolio_id"]: r["load_scaling"] for r in t.portfolios.collect()}
    for r in sums.collect():
        target = targets[r["portfolio_id"]]
        if target is not None and target > 2:
            assert math.isclose(r["mwh"] / 1e6, target, rel_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_do_not_depend_on_other_portfolios(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    first = t.portfolios.agg(F.min("portfolio_id")).first()[0]
    alone = t.portfolios.where(F.col("portfolio_id") == first)
    args = (t.scenario_facts, t.mapping_rules, t.tech_shares, t.tech_dimension,
            t.regional_shares)
    together = cp.regional_capacity(t.portfolios, *args).where(F.col("portfolio_id") == first)
    by_itself = cp.regional_capacity(alone, *args)
    assert sorted(map(tuple, together.collect()), key=str) == \
        sorted(map(tuple, by_itself.collect()), key=str)
    demand_all = dm.total_load_from(dm.allocated_load(
        t.hourly_load, t.portfolios, t.flex_index, t.demand_shares)).where(
        F.col("portfolio_id") == first)
    demand_one = dm.total_load_from(dm.allocated_load(
        t.hourly_load, alone, t.flex_index, t.demand_shares))
    assert sorted(map(tuple, demand_all.collect())) == sorted(map(tuple, demand_one.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_allocation_conserves_where_shares_sum_to_one(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    regional = cp.regional_rows(t.portfolios, *[getattr(t, n) for n in (
        "scenario_facts", "mapping_rules", "tech_shares", "tech_dimension", "regional_shares")])
    per_tech = (regional.groupBy("portfolio_id", "rule_id", "capacity_mw")
                .agg(F.sum("factor").alias("f"), F.sum("value_mw").alias("v"))).collect()
    checked = 0
    for r in per_tech:
        if r["f"] is not None and abs(r["f"] - 1.0) < 1e-12:
            assert math.isclose(r["v"], r["capacity_mw"], rel_tol=1e-9, abs_tol=1e-6)
            checked += 1
    assert checked or folder == "odd"


@pytest.mark.parametrize("folder", ["odd"])
def test_results_do_not_depend_on_partitioning(spark, folder):
    base = data_dir(folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append({tuple(r[:4]): r["total_mw"]
                            for r in jobs.total_load(spark, base).collect()})
        assert results[0].keys() == results[1].keys()
        # Sums added in another order may differ in the last bit, which a value lying on
        # a rounding boundary turns into one unit of the 2-decimal rounding.
        for key, value in results[0].items():
            assert abs(value - results[1][key]) <= 0.01 + 1e-9, key
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_calibration_reaches_its_targets(spark):
    # Made-up rows: group g1 has a target, g2 has none, one row has no group, g3 sums to 0.
    rows = spark.createDataFrame(
        [(1, "a", "g1", 2.0), (1, "b", "g1", 6.0), (1, "c", "g2", 5.0), (1, "d", None, 7.0),
         (1, "e", "g3", 0.0), (2, "a", "g1", 1.0)],
        "p int, technology string, grp string, capacity_mw double")
    targets = spark.createDataFrame([(1, "g1", 4.0), (1, "g3", 9.0), (2, "g1", 3.0)],
                                    "p int, grp string, target double")
    out = {(r["p"], r["technology"]): r["capacity_mw"]
           for r in cp.calibrate_to_totals(rows, ["p"], "grp", "capacity_mw", targets).collect()}
    assert out[(1, "a")] + out[(1, "b")] == pytest.approx(4.0)
    assert out[(1, "a")] == pytest.approx(1.0)
    assert out[(1, "c")] == 0.0          # no target: zeroed
    assert out[(1, "d")] == 7.0          # no group: unchanged
    assert out[(1, "e")] == 0.0          # zero sum: factor 0
    assert out[(2, "a")] == pytest.approx(3.0)
