"""Streaming jobs: results after a stop and restart equal the batch result, without duplicates."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from gridcase.plans import ingest as ig
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def _split_input(base: str, parts: int) -> tuple[str, list]:
    """Raw hourly rows cut into ``parts`` files in loading order; returns folder and tables."""
    table = pq.read_table(os.path.join(base, "hourly_load.parquet")).sort_by("loaded_at")
    step = -(-table.num_rows // parts)
    return tempfile.mkdtemp(prefix="gridcase-stream-in-"), \
        [table.slice(i * step, step) for i in range(parts)]


@pytest.mark.parametrize("parts", [0, 3])
def test_streams_of_one_file_and_of_a_folder(spark, parts):
    """The input table may be a single Parquet file or a folder of them."""
    from gridcase import jobs
    base = tempfile.mkdtemp(prefix="gridcase-stream-base-")
    table = pq.read_table(os.path.join(data_dir("odd"), "hourly_load.parquet"))
    target = os.path.join(base, "hourly_load.parquet")
    if parts:
        os.mkdir(target)
        for i, piece in enumerate(_split_input(data_dir("odd"), parts)[1]):
            pq.write_table(piece, os.path.join(target, f"part-{i}.parquet"))
    else:
        pq.write_table(table, target)
    expected = duckdb_rows(data_dir("odd"), ig.LOAD_STREAM_UPSERT_SQL)
    assert_same_rows(jobs.load_stream_upsert(spark, base).collect(), expected)
    days = duckdb_rows(data_dir("odd"), ig.LOAD_STREAM_DAILY_ENERGY_SQL)
    assert_same_rows(jobs.load_stream_daily_energy(spark, base).collect(), days)
