"""Jobs that write: files match the results they come from, and re-runs stay whole."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcase import jobs
from gridcase.plans import ingest as ig
from gridcase.sources.tables import Tables
from gridcase.sources.xml_exports import shred_exports
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _same_cells(got, want, unit):
    """Same cells; values equal up to one rounding unit.

    The file and the query are two runs of the same sums, whose order of
    addition may differ; a sum lying on a rounding boundary can then round
    either way.
    """
    got, want = dict(((a, b, c), v) for a, b, c, v in got), dict(((a, b, c), v)
                                                                   for a, b, c, v in want)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert abs(got[key] - value) <= unit * 1.000001, (key, got[key], value)


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"gridcase-{prefix}-")


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_ingest_rerun_does_not_duplicate(spark, folder):
    base, out = data_dir(folder), _fresh("ingest")
    clean, quarantine = f"{out}/clean", f"{out}/quarantine"
    for _ in range(2):  # a second run after a stop replaces, never appends
        jobs.write_load_ingest(spark, base, clean, quarantine)
    got = spark.read.parquet(clean)
    assert {d.split("=")[0] for d in os.listdir(clean) if "=" in d} == {"area"}
    assert got.count() == jobs.load_ingest(spark, base).count()
    assert got.select(*ig.LOAD_KEY).distinct().count() == got.count()
    assert spark.read.parquet(quarantine).count() == jobs.load_quarantine(spark, base).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_facts_upsert_in_parts_and_after_a_stop(spark, folder):
    base, table = data_dir(folder), f"{_fresh('facts')}/facts"
    facts = Tables(spark, base).scenario_facts
    first, second = facts.where(F.col("fact_id") % 2 == 0), facts.where(F.col("fact_id") % 2 == 1)
    ig.upsert_facts(spark, second, table)
    ig.upsert_facts(spark, first, table)
    # A stopped run: its snapshot was written but never committed.
    ig.facts_versions(first.limit(3)).write.parquet(f"{table}/snapshots/v=99999999999999999999-x")
    ig.upsert_facts(spark, second, table)  # replaying a part changes nothing
    got = ig.read_current_facts(spark, table).select(*ig.FACT_KEY, "scenario", "value", "fact_id")
    assert_same_rows(got.collect(), duckdb_rows(base, ig.FACTS_UPSERT_SQL))


def test_catalog_is_reused_unless_forced(spark):
    base, out = data_dir("odd"), f"{_fresh('catalog')}/catalog"
    first = jobs.write_solution_catalog(spark, base, out).count()
    assert first == jobs.solution_catalog(spark, base).count()
    stamp = {p: os.path.getmtime(os.path.join(out, p)) for p in os.listdir(out)}
    jobs.write_solution_catalog(spark, base, out)  # exists: kept as it is
    assert {p: os.path.getmtime(os.path.join(out, p)) for p in os.listdir(out)} == stamp
    assert jobs.write_solution_catalog(spark, base, out, force=True).count() == first


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_from_stored_elements(spark, folder):
    base, out = data_dir(folder), f"{_fresh('elements')}/elements"
    stored = jobs.write_export_elements(spark, base, out)
    assert {d.split("=")[0] for d in os.listdir(out) if "=" in d} == {"area"}
    assert stored.count() == shred_exports(Tables(spark, base).model_exports).count()
    key = lambda row: tuple("" if v is None else str(v) for v in row)
    got = sorted(map(tuple, jobs.solution_catalog_from_elements(spark, base, out).collect()),
                 key=key)
    want = sorted(map(tuple, jobs.solution_catalog(spark, base).collect()), key=key)
    assert got == want
