"""Model exports: XML documents shredded into an element table.

A model export is one XML document per row of ``model_exports``.  The
shredder turns each document into one row per element, with its position in
the tree, so that every catalog job afterwards is ordinary Spark work
(filters, equi-joins on ``(export_id, elem_id)``, aggregates) instead of tree
walking:

``export_id, area, elem_id, parent_id, depth, tag, ns, attr_names,
attr_values, ancestors, fragment``

* ``elem_id`` numbers elements in document order (pre-order), so "first"
  means smallest ``elem_id``;
* ``ancestors`` lists the ids of all enclosing elements, which turns
  "descendant of" into an equi-join after one ``explode``;
* ``tag`` is the local name; the default namespace is in ``ns``;
* ``fragment`` is the element's exact source text for the tags asked for,
  so an export subset copies children unchanged (comments included); bare
  ``&`` characters, which some exports contain, are escaped first.

Comments and text are skipped.  Parsing runs in ``mapInPandas`` on
executors, one document at a time; a document's parse is bounded by its own
size, and exports are spread over tasks like any other rows.
"""

from __future__ import annotations

import re
import sys
import xml.parsers.expat
from collections.abc import Iterable, Iterator, Sequence
from xml.sax.saxutils import quoteattr

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parser runs in Python workers.  Shipping this module's functions by
# value means executors need only the standard library and pandas, not an
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_SCHEMA = (
    "export_id bigint, area string, elem_id int, parent_id int, depth int, tag string, "
    "ns string, attr_names array<string>, attr_values array<string>, ancestors array<int>, "
    "fragment string")

_COLUMNS = ["export_id", "area", "elem_id", "parent_id", "depth", "tag", "ns", "attr_names",
            "attr_values", "ancestors", "fragment"]


# An ampersand that does not begin a character or entity reference.  Exports
# written by hand-edited tools contain such bare ampersands ("FO&M Charge");
# they are escaped before parsing so the document is read as its author meant.
_BARE_AMPERSAND = re.compile(r"&(?!(?:[A-Za-z_][A-Za-z0-9_.-]*|#[0-9]+|#x[0-9A-Fa-f]+);)")


def repair_ampersands(document: str) -> str:
    """Escape bare ``&`` so the text is well-formed XML."""
    return _BARE_AMPERSAND.sub("&amp;", document)


def _start_tag_end(raw: bytes, start: int) -> tuple[int, bool]:
    """Offset just past the start tag beginning at ``start``, and whether it is self-closing."""
    quote = 0
    i = start
    while True:
        ch = raw[i]
        if quote:
            if ch == quote:
                quote = 0
        elif ch in (0x22, 0x27):  # " or '
            quote = ch
        elif ch == 0x3E:  # >
            return i + 1, raw[i - 1] == 0x2F  # preceded by /
        i += 1


def shred_document(export_id: int, area: str, document: str,
                   fragment_tags: frozenset[str] = frozenset()) -> list[tuple]:
    """Rows of the element table for one document (see the module docstring)."""
    raw = repair_ampersands(document).encode("utf-8")
    parser = xml.parsers.expat.ParserCreate(namespace_separator=" ")
    parser.ordered_attributes = True
    rows: list[list] = []
    stack: list[int] = []
    starts: dict[int, tuple[int, int, bool]] = {}

    def on_start(name: str, attrs: list[str]) -> None:
        ns, _, local = name.rpartition(" ")
        elem_id = len(rows)
        rows.append([export_id, area, elem_id, stack[-1] if stack else None, len(stack), local,
                     ns or None, attrs[0::2], attrs[1::2], list(stack), None])
        if local in fragment_tags:
            begin = parser.CurrentByteIndex
            end, empty = _start_tag_end(raw, begin)
            starts[elem_id] = (begin, end, empty)
        stack.append(elem_id)

    def on_end(name: str) -> None:
        elem_id = stack.pop()
        if elem_id in starts:
            begin, tag_end, empty = starts.pop(elem_id)
            end = tag_end if empty else raw.index(b">", parser.CurrentByteIndex) + 1
            rows[elem_id][10] = raw[begin:end].decode("utf-8")

    parser.StartElementHandler = on_start
    parser.EndElementHandler = on_end
    parser.Parse(raw, True)
    return [tuple(r) for r in rows]


def _shredder(fragment_tags: frozenset[str]):
    def shred(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for export_id, area, document in zip(batch["export_id"], batch["area"],
                                                 batch["document"]):
                if document is None:
                    continue
                rows = shred_document(int(export_id), area, document, fragment_tags)
                if rows:
                    yield pd.DataFrame(rows, columns=_COLUMNS)
    return shred


def shred_exports(model_exports: DataFrame,
                  fragment_tags: Sequence[str] = ()) -> DataFrame:
    """The element table of every export (one row per XML element)."""
    return (model_exports.select("export_id", "area", "document")
            .mapInPandas(_shredder(frozenset(fragment_tags)), ELEMENT_SCHEMA))


def attr(name: str) -> F.Column:
    """Value of attribute ``name`` of an element row, or null."""
    return F.element_at(F.map_from_arrays("attr_names", "attr_values"), F.lit(name))


def namespaces(elements: DataFrame) -> DataFrame:
    """Namespace and root tag of every export."""
    return (elements.where(F.col("depth") == 0)
            .select("export_id", F.col("ns").alias("namespace"), F.col("tag").alias("root_tag")))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one XML file per export: ``documents`` holds (export_id, xml)."""
    (documents.select("export_id", F.col("xml").alias("value"))
     .repartition(F.xxhash64("export_id")).write.mode("overwrite").partitionBy("export_id").text(path))


# ---- one large document ------------------------------------------------------------

# Written after each object of a merged document.  A comment means nothing to a model, and Spark's text
# reader splits a file of any size at it, so that many tasks read one document.
BREAK = "<!-- end of object -->\n"


def write_merged_document(objects: DataFrame, path: str, root: str, namespace: str | None) -> None:
    """Write objects (``fragment`` and its namespace ``ns``) as one document: one file below ``path``.

    The file is written as a stream by one task, whose memory doesn't grow with it.
    """
    spark = objects.sparkSession
    start = f"<{root}>" if namespace is None else f"<{root} xmlns={quoteattr(namespace)}>"
    ends = spark.range(2).select(F.col("id") * 2, F.when(F.col("id") == 0, F.lit(
        f'<?xml version="1.0" encoding="utf-8"?>\n{start}\n')).otherwise(F.lit(f"</{root}>\n")))
    other = ~F.col("ns").eqNullSafe(F.lit(namespace))
    moved = F.regexp_replace("fragment", r"^<[^\s/>]+", F.concat(F.lit('$0 xmlns="'), F.coalesce("ns", F.lit("")), F.lit('"')))
    body = objects.select(F.lit(1), F.when(other, moved).otherwise(F.col("fragment")))
    (ends.union(body).toDF("part", "value").repartition(1).sortWithinPartitions("part").select("value")
     .write.option("lineSep", BREAK).text(path))


def read_merged_document(spark: SparkSession, path: str) -> DataFrame:
    """The element table of a document written by :func:`write_merged_document`, read by several tasks.

    Each object is a document of its own there, with an ``export_id`` that only tells objects apart
    and without the namespace that it has from the root.
    """
    objects = spark.read.option("lineSep", BREAK).text(path).where(~F.col("value").rlike(r"^<(\?xml|/)"))
    return shred_exports(objects.select(F.monotonically_increasing_id().alias("export_id"),
                                        F.lit(None).cast("string").alias("area"), F.col("value").alias("document")))


# ---- changed documents ---------------------------------------------------------------

def set_property(document: str, name: str, values: dict[str, float]) -> str:
    """The document with one Property ``name`` in each Generator that ``values`` has, in place of its former ones.

    All other text stays as it is, except that bare ampersands are escaped.
    """
    raw = repair_ampersands(document).encode("utf-8")
    parser = xml.parsers.expat.ParserCreate(namespace_separator=" ")
    stack: list[tuple] = []  # tag, attributes, byte where it starts, spans of its own properties of that name
    edits: list[tuple[int, int, bytes]] = []

    def on_start(tag: str, attrs: dict) -> None:
        stack.append((tag.rpartition(" ")[2], attrs, parser.CurrentByteIndex, []))

    def on_end(_: str) -> None:
        tag, attrs, begin, spans = stack.pop()
        inside, empty = _start_tag_end(raw, begin)
        end = inside if empty else raw.index(b">", parser.CurrentByteIndex) + 1
        if tag == "Property" and attrs.get("Name") == name and stack:
            stack[-1][3].append((begin, end))
        if tag == "Generator" and attrs.get("Name") in values:
            new = f'<Property Name={quoteattr(name)} Value="{values[attrs["Name"]]!r}"/>'.encode()
            if spans:
                edits.append((*spans[0], new))
                edits.extend((*span, b"") for span in spans[1:])
            elif empty:
                source_name = re.match(rb"<([^\s/>]+)", raw[begin:inside]).group(1)
                edits.append((inside - 2, inside, b">" + new + b"</" + source_name + b">"))
            else:
                edits.append((inside, inside, new))

    parser.StartElementHandler, parser.EndElementHandler = on_start, on_end
    parser.Parse(raw, True)
    parts, at = [], 0
    for begin, end, new in sorted(edits):
        if begin >= at:  # what lies in a replaced property is gone with it
            parts += [raw[at:begin], new]
            at = end
    return b"".join([*parts, raw[at:]]).decode("utf-8")


def update_documents(models: DataFrame, name: str) -> DataFrame:
    """``export_id`` (the portfolio) and ``xml`` of each model with its ``capacities`` as property ``name``."""
    def update(batches):
        for batch in batches:
            for case, document, values in zip(batch["portfolio_id"], batch["document"], batch["capacities"]):
                yield pd.DataFrame({"export_id": [case], "xml": [set_property(document, name, dict(values or {}))]})
    return models.select("portfolio_id", "document", "capacities").mapInPandas(update, "export_id long, xml string")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by :func:`write_documents`: ``export_id``, ``area`` (null) and ``document``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("export_id").cast("long"), F.lit(None).cast("string").alias("area"), F.col("value").alias("document"))
