"""Lines of hourly demand that repeat are found without filling the memory of the reading tasks."""

from __future__ import annotations

from gridcase.plans.ingest import dated_load
from gridcase.sources.tables import CSV_LOAD_SCHEMA


def test_lines_are_compared_after_they_come_together(spark, tmp_path, capsys):
    rows = [(1, "A", "S", "HEAT", 2030, 1, 1, 1, 5.0), (1, "A", "S", "HEAT", 2030, 1, 1, 1, 5.0),
            (None, "A", "S", "", 2030, 1, 1, 2, None), (2, "A", "S", "HEAT", 2030, 1, 32, 1, 6.0)]
    spark.createDataFrame(rows, CSV_LOAD_SCHEMA).write.parquet(f"{tmp_path}/lines")
    load, impossible = dated_load(spark.read.parquet(f"{tmp_path}/lines"))
    assert sorted(((r.reading_id, r.value_mwh) for r in load.collect()), key=str) == [(1, 5.0), (None, None)]
    assert [r.reading_id for r in impossible.collect()] == [2]
    capsys.readouterr()
    load.select("*").explain()
    plan = capsys.readouterr().out  # the last steps come first
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
