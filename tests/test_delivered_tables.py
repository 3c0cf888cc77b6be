"""Jobs that write their results return them too, and the files hold the same values."""

from __future__ import annotations

import glob
import tempfile

import pytest

from gridcase import jobs
from gridcase.plans import capacity as cp
from gridcase.plans import ingest as ig
from gridcase.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

FOLDERS = ["sf0.001", "odd"]


def _folder():
    return tempfile.mkdtemp(prefix="gridcase-delivered-") + "/out"


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_returns_the_written_table(spark, folder):
    base, out = data_dir(folder), _folder()
    for _ in range(2):
        got = jobs.ingest_load(spark, base, out)
        assert_same_rows(got.collect(), duckdb_rows(base, ig.LOAD_INGEST_SQL))
    assert glob.glob(f"{out}/quarantine/area=*")
    assert_same_rows(jobs.merge_facts(spark, base, out + "-facts").collect(), duckdb_rows(base, ig.FACTS_UPSERT_SQL))


def test_other_deliveries(spark):
    base, out = data_dir("odd"), _folder()
    regional = jobs.regional_capacity_files(spark, base, out)
    assert_same_rows(regional.collect(), duckdb_rows(base, cp.REGIONAL_CAPACITY_SQL))
    assert spark.read.option("header", True).csv(out).count() == regional.count()
    assert jobs.export_objects_table(spark, base, out + "-objects").count() == jobs.export_objects(spark, base).count()
    jobs.export_subset_documents(spark, base, out + "-subset")
    assert len(glob.glob(f"{out}-subset/export_id=*/part-*")) == Tables(spark, base).model_exports.count()
