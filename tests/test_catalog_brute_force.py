"""XML catalog jobs against a plain ElementTree walk of the same documents."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from gridcase import jobs
from gridcase.plans import catalog as ct
from gridcase.plans.catalog import EXPORTED_TYPES
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _documents(spark, base):
    rows = spark.read.parquet(f"{base}/model_exports.parquet") \
        .select("export_id", "area", "document").collect()
    out = []
    for r in rows:
        text = re.sub(r"&(?!amp;|lt;|gt;|quot;|apos;|#)", "&amp;", r["document"])
        out.append((r["export_id"], r["area"], ET.fromstring(text.encode("utf-8"))))
    return out


def _walk(root):
    """Elements in document order with their ancestors."""
    stack = [(root, ())]
    while stack:
        elem, ancestors = stack.pop()
        yield elem, ancestors
        for child in reversed(list(elem)):
            stack.append((child, ancestors + (elem,)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_objects(spark, folder):
    base = data_dir(folder)
    expected = []
    for export_id, area, root in _documents(spark, base):
        for elem, _ in _walk(root):
            kind = _local(elem.tag)
            if kind not in EXPORTED_TYPES or "Name" not in elem.attrib:
                continue
            children = list(elem)

            def first(tag):
                hits = [c.get("Node") for c in children if _local(c.tag) == tag]
                return hits[0] if hits else None

            n_props = sum(1 for d in elem.iter() if d is not elem and _local(d.tag) == "Property")
            expected.append((export_id, area, kind, elem.get("Name"), elem.get("GUID"),
                             elem.get("Category"), first(f"{kind}_Nodes"),
                             first("Line_NodeFrom"), first("Line_NodeTo"), n_props))
    got = [tuple(r) for r in jobs.export_objects(spark, base).collect()]
    key = lambda row: tuple("" if v is None else str(v) for v in row)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_vocabulary(spark, folder):
    base = data_dir(folder)
    users = defaultdict(set)
    for export_id, _, root in _documents(spark, base):
        for elem, _ in _walk(root):
            if _local(elem.tag) != "Generator":
                continue
            for d in elem.iter():
                if d is not elem and _local(d.tag) == "Property" and d.get("Name"):
                    users[d.get("Name")].add((export_id, elem.get("Name")))
    got = {r["property_name"]: r["n_generators"]
           for r in jobs.property_vocabulary(spark, base).collect()}
    assert got == {name: len(gens) for name, gens in users.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_signatures(spark, folder):
    base = data_dir(folder)
    groups = defaultdict(list)
    for export_id, _, root in _documents(spark, base):
        for elem, _ in _walk(root):
            if _local(elem.tag) != "Generator":
                continue
            names = sorted(c.get("Name") for c in elem if _local(c.tag) == "Property")
            groups[(export_id, tuple(names))].append(elem.get("Name"))
    got = {(r["export_id"], tuple(r["signature"])): (list(r["members"]), r["n_members"])
           for r in jobs.property_signatures(spark, base).collect()}
    assert got == {k: (v, len(v)) for k, v in groups.items()}
    assert sum(n for _, n in got.values()) == sum(len(v) for v in groups.values())
    assert Counter(len(k[1]) for k in got)  # signatures are non-trivial


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_and_emission_catalogs(spark, folder):
    base = data_dir(folder)
    lines, emissions = [], []
    for export_id, _, root in _documents(spark, base):
        regions = [e.get("Name") for e, _ in _walk(root)
                   if _local(e.tag) == "Region" and e.get("Name")]
        codes = sorted(set(regions), key=lambda r: (-len(r), r))
        for elem, _ in _walk(root):
            kind, name = _local(elem.tag), elem.get("Name")
            if name is None:
                continue
            if kind == "Line":
                def first(tag):
                    hits = [c.get("Node") for c in elem if _local(c.tag) == tag]
                    return hits[0] if hits else None
                lines.append((export_id, name, first("Line_NodeFrom"), first("Line_NodeTo")))
            if kind == "Emission":
                emissions.append((export_id, name, _strip_codes(name, codes)))
    key = lambda row: tuple("" if v is None else str(v) for v in row)
    got = [tuple(r) for r in jobs.line_catalog(spark, base).collect()]
    assert sorted(got, key=key) == sorted(lines, key=key)
    got = [tuple(r) for r in jobs.emission_catalog(spark, base).collect()]
    assert sorted(got, key=key) == sorted(emissions, key=key)


def _strip_codes(name: str, codes: list[str]) -> str:
    """Left-to-right scan; at each position the longest code wins, with one '_' either side."""
    out, i = [], 0
    while i < len(name):
        hit = None
        for start in (i, i + 1) if name[i] == "_" else (i,):
            hit = next((c for c in codes if name.startswith(c, start)), None)
            if hit:
                end = start + len(hit)
                if end < len(name) and name[end] == "_":
                    end += 1
                i = end
                break
        if not hit:
            out.append(name[i])
            i += 1
    return "".join(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_regional_share_derivation(spark, folder):
    base = data_dir(folder)
    per_region = defaultdict(float)
    for export_id, _, root in _documents(spark, base):
        regions = {e.get("Name") for e, _ in _walk(root)
                   if _local(e.tag) == "Region" and e.get("Name")}
        for elem, _ in _walk(root):
            if _local(elem.tag) != "Generator" or elem.get("Name") is None:
                continue
            name = elem.get("Name")
            matches = [r for r in regions if name.endswith("_" + r) and len(name) > len(r) + 1]
            if not matches:
                continue
            region = max(matches, key=len)
            technology = name[: -len(region) - 1]
            cap = 0.0
            for child in elem:
                if _local(child.tag) == "Property" and child.get("Name") == "Max Capacity":
                    try:
                        cap += float(child.get("Value"))
                    except (TypeError, ValueError):
                        pass
            per_region[(export_id, technology, region)] += cap
    totals = defaultdict(float)
    for (e, t, _), c in per_region.items():
        totals[(e, t)] += c
    want = {k: (c, c / totals[k[:2]]) for k, c in per_region.items() if totals[k[:2]] > 0}
    got = {(r["export_id"], r["technology"], r["region"]): (r["capacity"], r["share"])
           for r in jobs.regional_share_derivation(spark, base).collect()}
    assert set(got) == set(want)
    for k, (cap, share) in want.items():
        assert got[k][0] == pytest.approx(cap, rel=1e-12)
        assert got[k][1] == pytest.approx(share, rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_object_attributes(spark, folder):
    base = data_dir(folder)
    want = {}
    for export_id, _, root in _documents(spark, base):
        for elem, _ in _walk(root):
            if _local(elem.tag) != "Generator" or elem.get("Name") is None:
                continue
            values = defaultdict(list)
            for d in elem.iter():
                if d is elem or not isinstance(d.tag, str):
                    continue
                for attr_name, attr_value in d.attrib.items():
                    values[f"{_local(d.tag)}_{attr_name}"].append(attr_value)
            # A later generator of the same name replaces the earlier one.
            for k in [k for k in want if k[:2] == (export_id, elem.get("Name"))]:
                del want[k]
            for k, v in values.items():
                want[(export_id, elem.get("Name"), k)] = v
    got = {(r["export_id"], r["name"], r["attr_key"]): list(r["values"])
           for r in jobs.object_attributes(spark, base).collect()}
    assert got == want


def _shape(elem):
    """Tag, attributes and children, recursively (comments and whitespace left out)."""
    return (elem.tag, dict(elem.attrib),
            [_shape(c) for c in elem if isinstance(c.tag, str)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_subset_documents(spark, folder):
    import glob
    import os
    import tempfile
    base = data_dir(folder)
    docs = _documents(spark, base)
    chosen, want = set(), {}
    for export_id, _, root in docs:
        gens = [e for e, _ in _walk(root) if _local(e.tag) == "Generator" and e.get("Name")]
        chosen.update(g.get("Name") for g in gens[:3])
    chosen.add("no such generator")
    for export_id, _, root in docs:
        gens = [e for e, _ in _walk(root) if _local(e.tag) == "Generator"
                and e.get("Name") in chosen]
        want[export_id] = (root.tag, [_shape(g) for g in gens])
    out = tempfile.mkdtemp(prefix="gridcase-subset-")
    names = spark.createDataFrame([(n,) for n in sorted(chosen)], "name string")
    jobs.write_export_subset(spark, base, out, names)
    for export_id, (root_tag, gens) in want.items():
        (path,) = [p for p in glob.glob(os.path.join(out, f"export_id={export_id}", "*.txt"))]
        with open(path, encoding="utf-8") as handle:
            written = ET.fromstring(handle.read().encode("utf-8"))
        assert written.tag == root_tag  # same root and namespace
        assert [_shape(c) for c in written] == gens
    rows = ct.export_subset(spark.read.parquet(f"{base}/model_exports.parquet"), names)
    assert rows.count() == sum(len(g) for _, g in want.values())


def _dimension(base):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{base}/tech_dimension.parquet").to_pylist()
    null = lambda v: None if v is None or v.strip() in ("#N/A", "None", "") else v
    return rows, null


@pytest.mark.parametrize("folder", FOLDERS)
def test_flex_catalog_exported(spark, folder):
    base = data_dir(folder)
    dim, _ = _dimension(base)
    classes = {(r["technology"], r["flex_category"]) for r in dim
               if r["flex_category"] in ("Shift", "Shed")}
    tokens = sorted({t for t, _ in classes if t})
    want = []
    for export_id, _, root in _documents(spark, base):
        for elem, _ in _walk(root):
            kind, name = _local(elem.tag), elem.get("Name")
            if name is None or not (kind == "Purchaser" or (kind == "Generator" and "Shed" in name)):
                continue
            nodes = [c.get("Node") for c in elem if _local(c.tag) == f"{kind}_Nodes"]
            hits = [(name.find(t), -len(t), t) for t in tokens if t in name]
            token = min(hits)[2] if hits else None
            cats = sorted({c for t, c in classes if t == token}) or [None]
            for cat in cats:
                want.append((export_id, kind, name, nodes[0] if nodes else None, token, cat))
    key = lambda row: tuple("" if v is None else str(v) for v in row)
    got = [tuple(r) for r in jobs.flex_catalog_exported(spark, base).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_node_and_class_catalogs(spark, folder):
    base = data_dir(folder)
    dim, null = _dimension(base)
    attrs = defaultdict(set)
    for r in dim:
        attrs[r["technology"]].add((null(r["operating_class"]), null(r["category"])))
    nodes, classes = set(), set()
    for export_id, _, root in _documents(spark, base):
        for elem, _ in _walk(root):
            kind, name = _local(elem.tag), elem.get("Name")
            if name is None:
                continue
            if kind in ("Region", "Zone", "Area", "Node"):
                if kind == "Node":
                    links = [c.get("Node") for c in elem if _local(c.tag) == "Node_Region"]
                    region = links[0] if links else None
                else:
                    region = name
                for op, cat in attrs.get(kind, ()):
                    nodes.add((export_id, kind, name, region, op, cat))
            if kind in ("Reserve", "Variable", "Fuel", "Fuel_Contract"):
                for op, cat in attrs.get(kind.replace("_", " "), {(None, None)}):
                    classes.add((export_id, kind, name, op, cat))
    key = lambda row: tuple("" if v is None else str(v) for v in row)
    got = [tuple(r) for r in jobs.node_catalog_exported(spark, base).collect()]
    assert sorted(got, key=key) == sorted(nodes, key=key)
    got = [tuple(r) for r in jobs.class_catalog(spark, base).collect()]
    assert sorted(got, key=key) == sorted(classes, key=key)
