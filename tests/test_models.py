"""Whole model documents against the same work done with ElementTree."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter, defaultdict
from xml.etree import ElementTree as ET

import pytest

from gridcase import jobs
from gridcase.plans import models as md
from gridcase.plans.catalog import EXPORTED_TYPES
from gridcase.sources.tables import Tables
from gridcase.sources.xml_exports import read_merged_document, repair_ampersands, set_property, shred_exports
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _tag(element) -> str:
    return element.tag.rpartition("}")[2]


def _parse(document: str):
    return ET.fromstring(repair_ampersands(document).encode())


def _latest(spark, base) -> dict:
    latest = {}
    for r in Tables(spark, base).model_exports.collect():
        latest[r.area] = max(latest.get(r.area, r), r, key=lambda x: (x.exported_at, x.export_id))
    return latest


def _outer(element):
    for child in element:
        if _tag(child) in EXPORTED_TYPES and "Name" in child.attrib:
            yield child
        else:
            yield from _outer(child)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_model(spark, folder):
    base, out = data_dir(folder), tempfile.mkdtemp(prefix="gridcase-merged-") + "/out"
    expected, left_out = {}, 0
    for export in sorted(_latest(spark, base).values(), key=lambda r: r.export_id):
        for o in _outer(_parse(export.document)):
            row = (o.get("GUID"), sum(_tag(e) == "Property" for e in o.iter()), sum(_tag(c) != "Property" for c in o))
            left_out += (_tag(o), o.get("Name")) in expected
            expected.setdefault((_tag(o), o.get("Name")), row)
    got = jobs.merged_model(spark, base, out).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected
    assert spark.read.parquet(f"{out}/left_out").count() == left_out
    (document,) = glob.glob(f"{out}/model/part-*")
    assert len(ET.parse(document).getroot()) == len(expected)


def test_one_document_is_read_by_several_tasks(spark):
    """Nested objects stay inside, namespaces other than the root's survive, and the file is split."""
    rows = [(i, "A", f'<M xmlns="urn:{i % 2}"><Fuel Name="f{i % 7}"/><Generator Name="g{i}" GUID="&lt;">\n<Property Name="x"><Property Name="y"/>'
                     f'</Property><Node Name="inner"/><!-- <Fuel Name="no"/> --></Generator></M>') for i in range(300)]
    elements = shred_exports(spark.createDataFrame(rows, "export_id long, area string, document string"), EXPORTED_TYPES)
    kept, left_out = md.merged_objects(md.outer_objects(elements))
    assert left_out.count() == 293
    from gridcase.sources.xml_exports import write_merged_document
    path = tempfile.mkdtemp(prefix="gridcase-large-") + "/m"
    write_merged_document(kept, path, "M", "urn:0")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        read = read_merged_document(spark, path)
        assert read.rdd.getNumPartitions() > 4
        got = md.object_sizes(read).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(map(tuple, got)) == Counter(
        [("Fuel", f"f{i}", None, 0, 0) for i in range(7)] + [("Generator", f"g{i}", "<", 2, 1) for i in range(300)])
    assert {r.ns for r in read.select("ns").distinct().collect()} == {None, "urn:1"}


def test_capacity_in_documents():
    document = ('<M><Generator Name="a&b"/><Generator Name="c"><Property Name="Max Capacity" Value="1"/><!-- x --><X><Property Name="Max Capacity"/>'
                '</X><Property Name="Max Capacity" Value="2"></Property></Generator><Generator Name="d"><X/></Generator>é</M>')
    assert set_property(document, "Max Capacity", {"a&b": 5.0, "c": 0.1, "d": 7.0}) == (
        '<M><Generator Name="a&amp;b"><Property Name="Max Capacity" Value="5.0"/></Generator><Generator Name="c"><Property Name="Max Capacity" '
        'Value="0.1"/><!-- x --><X><Property Name="Max Capacity"/></X></Generator><Generator Name="d"><Property Name="Max Capacity" Value="7.0"/>'
        '<X/></Generator>é</M>').replace("a&amp;b", "a&amp;b")
    assert set_property(document, "Max Capacity", {}) == document.replace("a&b", "a&amp;b")


@pytest.mark.parametrize("folder", FOLDERS)
def test_capacity_update(spark, folder):
    base, out = data_dir(folder), tempfile.mkdtemp(prefix="gridcase-cases-") + "/out"
    latest, new = _latest(spark, base), defaultdict(dict)
    for r in jobs._case_capacity(spark, base).collect():
        if r.name is not None and r.value_mw is not None:
            new[r.portfolio_id][r.name] = new[r.portfolio_id].get(r.name, 0) + r.value_mw
    expected = {}
    for p in Tables(spark, base).portfolios.collect():
        if p.area not in latest:
            continue
        named = [g for g in _parse(latest[p.area].document).iter() if _tag(g) == "Generator" and "Name" in g.attrib]
        for position, g in enumerate(named, 1):
            own = [c for c in g if _tag(c) == "Property" and c.get("Name") == "Max Capacity"]
            old, name = sum(float(c.get("Value")) for c in own), g.get("Name")
            changed = name in new[p.portfolio_id]
            expected[p.portfolio_id, position] = (latest[p.area].export_id, name, old, new[p.portfolio_id].get(name, old),
                                                  len(g) - (len(own) - 1 if changed else 0))
    got = {(r.portfolio_id, r.position): (r.export_id, r["name"], r.old_mw, r.new_mw, r.n_children)
           for r in jobs.model_capacity_update(spark, base, out).collect()}
    assert got.keys() == expected.keys() and any(r[2] != r[3] for r in got.values())
    for key, row in expected.items():
        assert got[key][:2] == row[:2] and got[key][4] == row[4] and got[key][2:4] == pytest.approx(row[2:4])
    lacking = {(p, n) for p, names in new.items() for n in names} - {(p, r[1]) for (p, _), r in expected.items()}
    assert {(r.portfolio_id, r.name) for r in spark.read.parquet(f"{out}/not_in_model").collect()} == lacking


@pytest.mark.parametrize("folder", FOLDERS)
def test_names_on_one_side(spark, folder):
    base = data_dir(folder)
    used = defaultdict(set)
    for kind, rows, column in (("capacity", jobs._case_capacity(spark, base), "name"), ("region", jobs.total_load(spark, base), "region"),
                               ("shift", jobs.shiftable_load(spark, base), "name"), ("shed", jobs.sheddable_load(spark, base), "name")):
        for r in rows.select("portfolio_id", column).distinct().collect():
            if r[1] is not None:
                used[r[0]].add((kind, r[1]))
    latest, expected = _latest(spark, base), set()
    for p in Tables(spark, base).portfolios.collect():
        model = set()
        for e in _parse(latest[p.area].document).iter() if p.area in latest else ():
            name, kind = e.get("Name"), {"Region": "region", "Purchaser": "shift", "Generator": "capacity"}.get(_tag(e))
            if kind and name is not None:
                model.add(("shed" if kind == "capacity" and "Shed" in name else kind, name))
        expected |= {(p.portfolio_id, *n, "inputs") for n in used[p.portfolio_id] - model}
        expected |= {(p.portfolio_id, *n, "model") for n in model - used[p.portfolio_id]}
    got = [tuple(r) for r in jobs.model_input_check(spark, base).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def _items(document: str) -> dict:
    found = {}
    for o in _parse(document).iter():
        if _tag(o) in EXPORTED_TYPES and "Name" in o.attrib:
            items = found.setdefault((_tag(o), o.get("Name")), defaultdict(list))
            for c in o:
                if _tag(c) == "Property":
                    items[c.get("Name", "")].append(c.get("Value", ""))
                else:
                    items[_tag(c)].append(c.get("Node", c.get("Fuel", "")))
    return found


def plain_changes(exports: list) -> set:
    out = set()
    for area in {r.area for r in exports}:
        versions = sorted((r for r in exports if r.area == area), key=lambda r: (r.exported_at, r.export_id))
        for before, after in zip(versions, versions[1:]):
            old, new, head = _items(before.document), _items(after.document), (area, after.export_id, before.export_id)
            out |= {(*head, *o, "added", None, None, None) for o in new.keys() - old.keys()}
            out |= {(*head, *o, "removed", None, None, None) for o in old.keys() - new.keys()}
            for o in old.keys() & new.keys():
                for item in old[o].keys() | new[o].keys():
                    values = tuple(tuple(sorted(side[o].get(item, []))) for side in (old, new))
                    if values[0] != values[1]:
                        out.add((*head, *o, "changed", item, *values))
    return out


def test_changes_between_versions(spark):
    exports = [r for folder in FOLDERS for r in Tables(spark, data_dir(folder)).model_exports.collect()]
    made = [(1, "A", 1, '<M><Fuel Name="f"/><Line Name="l"><Property Name="p" Value="2"/><Property Name="p" Value="10"/><Line_NodeTo Node="n"/></Line></M>'),
            (2, "A", 2, '<M><Line Name="l"><Property Name="p" Value="10"/><Property/></Line><Line Name="l"><Property Name="p" Value="2"/></Line><Fuel Name="g"/></M>'),
            (3, "B", 1, "<M/>"), (4, "A", 2, "<M/>")]
    df = spark.createDataFrame(made, "export_id long, area string, exported_at int, document string")
    frozen = lambda rows: {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}
    got = md.version_changes(df, shred_exports(df)).collect()
    assert frozen(got) == plain_changes(df.collect()) and len(got) == len(frozen(got)) == 6
    for folder in ["sf0.01", "odd", "sf0.1"]:
        exports = Tables(spark, data_dir(folder)).model_exports.collect()
        assert frozen(jobs.export_version_changes(spark, data_dir(folder)).collect()) == plain_changes(exports)
