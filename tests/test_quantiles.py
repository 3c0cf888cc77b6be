"""Exact quantiles of large groups without holding a group in one task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcase.operators.relational import exact_quantiles, summarize


@pytest.mark.parametrize("seed", [1, 2])
def test_large_groups_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    rows = []
    # One hot group, a few medium ones, a tiny one; repeated values and nulls included.
    for group, size in (("hot", 20_000), ("mid", 3_001), ("ties", 2_500), ("tiny", 3)):
        values = rng.normal(100, 30, size).round(1 if group == "ties" else 6)
        rows += [(group, float(x)) for x in values]
    rows += [("hot", None), ("tiny", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs, names = (0.0, 0.25, 0.5, 0.75, 1.0), ("q0", "q25", "q50", "q75", "q100")
    rows += [("zeros", 0.0)] * 900 + [("zeros", float(i)) for i in range(90)]  # one value fills it
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
    for group in ("hot", "mid", "ties", "tiny", "zeros"):
        values = np.array([v for g, v in rows if g == group and v is not None])
        want = np.quantile(values, probs)  # linear interpolation between closest ranks
        assert [got[group][n] for n in names] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_summarize_columns(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", 5.0)], "g string, v double")
    got = {r["g"]: r.asDict() for r in summarize(df, ["g"], "v").collect()}
    assert got["a"]["n"] == 3 and got["a"]["p50"] == 2.0 and got["a"]["p25"] == 1.5
    assert got["b"]["std"] is None and got["b"]["p75"] == 5.0
    assert list(summarize(df, ["g"], "v").columns) == [
        "g", "n", "mean", "std", "min", "p25", "p50", "p75", "max"]
    assert summarize(df.where(F.lit(False)), ["g"], "v").count() == 0
