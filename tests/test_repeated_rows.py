"""Numbering of repeated rows when one key holds most of them, and of plants with repeated names."""

from __future__ import annotations

import random
import tempfile

from gridcase.operators import relational as rl
from gridcase.plans import catalog as ct


def plain_numbers(rows: list[tuple]) -> list[tuple]:
    out, before = [], {}
    for key, at, value in sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0)):
        number, last = before.get(key, (0, None))
        before[key] = number + 1, value
        if number:
            out.append((key, at, value, number + 1, last))
    return out


def test_one_key_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(rl, "COPIES_AT_ONCE", 7)
    some = random.Random(5)
    rows = [("hot", some.randrange(2_000), None if some.random() < 0.1 else float(some.randrange(3))) for _ in range(4_000)]
    rows += [("hot", 5_000, 1.5)] * 600 + [(f"k{some.randrange(900)}", some.randrange(4), 2.0) for _ in range(1_000)]
    df = spark.createDataFrame(rows, "k string, at int, v double").repartition(6)
    folder = tempfile.mkdtemp(prefix="gridcase-repeated-") + "/rows"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would be one range
    got = rl.repeated_rows(df, ["k"], ["at"], "v", folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    none_last = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=none_last) == sorted(plain_numbers(rows), key=none_last)
    ranges = spark.read.parquet(folder).where("k = 'hot'").select("_range").distinct().count()
    assert ranges > 3
    assert rl.repeated_rows(df.limit(0), ["k"], ["at"], "v", folder + "-none").count() == 0


def test_plants_of_an_export(spark):
    """Repeated names, a name without a region, nested plants and technologies listed twice."""
    document = """<Model xmlns="urn:x"><Region Name="AN"/><Region Name="B_AN"/><Region Name="N"/>
        <Generator Name="Wind_AN"/><Generator Name="Wind_AN"><Sub><Generator Name="Gas_X_B_AN"/></Sub></Generator>
        <Generator Name="Alone"/><Generator Name="Coal_Z"/><Generator/><Generator Name="Hydro_N"/></Model>"""
    exports = spark.createDataFrame([(1, "A", document), (2, "C", "<M><Generator Name='Wind_AN'/></M>")],
                                    "export_id long, area string, document string")
    classes = [("Wind", "Generator", "None", 1.0), ("Wind", "Generator", "None", 1.0), ("Hydro", "Generator", "#N/A", None),
               ("Hydro", "Battery", "", None)]
    dim = spark.createDataFrame(classes, "technology string, object_type string, category string, inertia_low double").selectExpr(
        "*", "'a' AS operating_class", "'b' AS flex_category", "'c' AS scale_category", "2D AS inertia_high")
    got = ct.plant_catalog(exports, dim).select("export_id", "area", "name", "technology", "region", "object_type", "category")
    text = lambda rows: sorted(str(tuple(r)) for r in rows)
    assert text(got.collect()) == text([
        (1, "A", "Wind_AN", "Wind", "AN", "Generator", None), (1, "A", "Wind_AN", "Wind", "AN", "Generator", None),
        (1, "A", "Gas_X_B_AN", "Gas_X", "B_AN", None, None), (1, "A", "Alone", None, None, None, None),
        (1, "A", "Coal_Z", None, None, None, None), (1, "A", "Hydro_N", "Hydro", "N", "Generator", None),
        (1, "A", "Hydro_N", "Hydro", "N", "Battery", None), (2, "C", "Wind_AN", None, None, None, None)])
