"""Small hand-worked tables: technologies listed twice, unreadable commits, folders as tables."""

from __future__ import annotations

import glob
import shutil

import pytest

from gridcase import jobs
from gridcase.plans import capacity, catalog, ingest


def test_one_matching_split_category_leaves_no_empty_row(spark):
    cap = spark.createDataFrame([(1, "AAAA", "B", 2030, t, 100.0) for t in ("Coal", "Gas")],
                                "portfolio_id long, area string, scenario_code string, year int, "
                                "technology string, capacity_mw double")
    dim = spark.createDataFrame([("Coal", "COAL"), ("Coal", None), ("Gas", "GAS")],
                                "technology string, reg_split_category string")
    shares = spark.createDataFrame([("B", 2030, "AAAA", "COAL", "AAAAN", 0.4), ("B", 2030, "AAAA", "COAL", "AAAAS", 0.6)],
                                   "scenario_code string, year int, area string, split_key string, region string, factor double")
    got = {(r.technology, r.region, r.value_mw) for r in capacity.regional_allocation(cap, dim, shares).collect()}
    assert got == {("Coal", "AAAAN", 40.0), ("Coal", "AAAAS", 60.0), ("Gas", None, None)}


def test_a_technology_contributes_once(spark):
    regional = spark.createDataFrame([(1, "Coal", "N", 100.0)], "portfolio_id long, technology string, region string, value_mw double")
    dim = spark.createDataFrame([("Coal", "Thermal"), ("Coal", "Thermal")], "technology string, category string")
    shares = spark.createDataFrame([("Coal", 0.5), ("Coal", 0.9)], "technology string, contribution double")
    assert [r.firm_mw for r in capacity.firm_capacity(regional, dim, shares).collect()] == [50.0]


def test_the_first_and_longest_name_is_found(spark):
    texts = spark.createDataFrame([("AAAA_EV_Fast",), ("EV",), ("none",), ("Al_EV",), (None,)], "name string")
    names = spark.createDataFrame([("EV",), ("EV_Fast",), ("Al",), (None,), ("",)], "technology string")
    got = {tuple(r) for r in catalog.first_names(texts, "name", names).select("name", "technology").collect()}
    assert got == {("AAAA_EV_Fast", "EV_Fast"), ("EV", "EV"), ("Al_EV", "Al")}


def test_an_unreadable_commit_stops_the_merge(spark, odd, tmp_path):
    facts = spark.read.parquet(f"{odd}/scenario_facts.parquet")
    table = str(tmp_path / "facts")
    assert ingest.current_facts_version(spark, table) is None
    before = ingest.upsert_facts(spark, facts, table).count()
    commit = glob.glob(f"{table}/commits/part-*.parquet")[0]
    shutil.copy(commit, tmp_path / "kept")
    with open(commit, "wb") as file:
        file.write(b"damaged for this test")
    with pytest.raises(Exception):
        ingest.upsert_facts(spark, facts.limit(0), table)
    shutil.copy(tmp_path / "kept", commit)
    for crc in glob.glob(f"{table}/commits/.part-*.crc"):
        shutil.move(crc, tmp_path / "crc")
    assert ingest.read_current_facts(spark, table).count() == before


def test_streams_read_folders_in_any_time_zone(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/hourly_load.parquet")
    rows.limit(3000).repartition(3).write.parquet(f"{tmp_path}/hourly_load.parquet")
    current = jobs.load_ingest(spark, str(tmp_path)).count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        hours = jobs.load_stream_daily_energy(spark, str(tmp_path)).agg({"hours": "sum"}).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert jobs.load_stream_upsert(spark, str(tmp_path)).count() == current == hours
