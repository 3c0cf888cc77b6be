"""Column helpers on worked examples, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridcase.functions import labels, numeric


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


def test_round_half_even_scales_first(spark):
    rows = spark.createDataFrame([(1.015,), (0.545,), (2.5,), (3.5,), (None,)], "v double")
    got = [r[0] for r in rows.select(numeric.round_half_even(F.col("v"), 2)).collect()]
    # 1.015 * 100 is just below 101.5 in binary, 0.545 * 100 just above 54.5.
    assert got == [1.01, 0.55, 2.5, 3.5, None]
    whole = [r[0] for r in rows.select(numeric.round_half_even(F.col("v"), 0)).collect()]
    assert whole[2:4] == [2.0, 4.0]


def test_safe_ratio(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in rows.select(numeric.safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.0, None, 1.5]


def test_labels(spark):
    assert _one(spark, labels.normalize_end_use("e", "a"), "e string, a string",
                ("Res_SpaceHeat _qaaa ", "QAAA")) == "RES_SPACEHEAT"
    assert _one(spark, labels.clean_label("t"), "t string", ("[Coal] Sub critical",)) == \
        "Coal_Sub_critical"
    assert _one(spark, labels.object_name("a", "b"), "a string, b string", ("X", None)) is None
    tokens = ["Shift2h", "Shift", "Shed1h"]
    assert _one(spark, labels.extract_token("n", tokens), "n string",
                ("QAAAN_Shift2h_x",)) == "Shift2h"
    assert _one(spark, labels.extract_token("n", tokens), "n string", ("none here",)) is None


def test_strip_region_codes_longest_first(spark):
    # NC ends with C: the longer code must win, so nothing of it is left behind.
    pattern = labels.alternation(["QAAAC", "QAAANC", "QAAAN"])
    got = _one(spark, labels.strip_codes("n", F.lit(pattern)), "n string", ("CO2_QAAANC",))
    assert got == "CO2"


def test_lookup_join_matches_null_keys_and_multiplies_repeats(spark):
    from gridcase.operators.relational import lookup_join, order_rows
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id int, k string")
    dim = spark.createDataFrame([("a", 10), ("a", 11), (None, 20)], "k string, v int")
    got = sorted(tuple(r) for r in lookup_join(df, dim, ["k"]).collect())
    assert got == [(1, "a", 10), (1, "a", 11), (2, None, 20), (3, "z", None)]
    names = [r["k"] for r in order_rows(df, ["k"]).collect()]
    assert names == ["a", "z", None]
