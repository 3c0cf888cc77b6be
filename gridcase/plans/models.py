"""Work on whole model documents: merge them, update them for a case, compare their versions and
check a case's inputs against them.

Documents are read through the element table of :mod:`gridcase.sources.xml_exports`.  Objects are the
named elements of the types that :data:`gridcase.plans.catalog.EXPORTED_TYPES` lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcase.operators.relational import broadcast_if_small
from gridcase.plans.catalog import EXPORTED_TYPES, objects
from gridcase.sources.xml_exports import attr

CAPACITY = "Max Capacity"


def latest_exports(model_exports: DataFrame) -> DataFrame:
    """The latest export of each area; of several from the same time the one with the largest id."""
    latest = model_exports.groupBy("area").agg(F.max(F.struct("exported_at", "export_id")).alias("latest"))
    return model_exports.join(broadcast_if_small(latest.select(F.col("latest.export_id").alias("export_id"))), "export_id", "left_semi")


# ---- one model of all areas ------------------------------------------------------

def outer_objects(elements: DataFrame) -> DataFrame:
    """Objects that lie inside no other object: export_id, elem_id, object_type, name and source text."""
    named = elements.where(F.col("tag").isin(list(EXPORTED_TYPES)) & attr("Name").isNotNull())
    above = named.select("export_id", F.col("elem_id").alias("outer"))
    inside = named.select("export_id", "elem_id", F.explode("ancestors").alias("outer")).join(above, ["export_id", "outer"])
    return named.join(inside, ["export_id", "elem_id"], "left_anti").select(
        "export_id", "area", "elem_id", F.col("tag").alias("object_type"), attr("Name").alias("name"), "ns", "fragment")


def merged_objects(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Objects of the merged model, and those left out because an earlier export has their type and name."""
    first = found.groupBy("object_type", "name").agg(F.min(F.struct("export_id", "elem_id")).alias("first"))
    first = first.select("first.*")
    return (found.join(first, ["export_id", "elem_id"], "left_semi"),
            found.join(first, ["export_id", "elem_id"], "left_anti"))


def object_sizes(elements: DataFrame) -> DataFrame:
    """One row per document of a single object: its type, name, guid and numbers of properties and links.

    Properties count at any depth; links are direct children other than properties.
    """
    root, prop = F.col("depth") == 0, F.col("tag") == "Property"
    return elements.groupBy("export_id").agg(
        F.max(F.when(root, F.struct(F.col("tag").alias("object_type"), attr("Name").alias("name"), attr("GUID").alias("guid")))
              ).alias("object"),
        F.count_if(prop & ~root).alias("n_properties"), F.count_if((F.col("depth") == 1) & ~prop).alias("n_links")
    ).select("object.*", "n_properties", "n_links")


# ---- one model per portfolio ------------------------------------------------------

def generators(elements: DataFrame) -> DataFrame:
    """Named generators with their place in the document, capacity and number of children."""
    in_order = Window.partitionBy("export_id").orderBy("elem_id")
    found = objects(elements, ["Generator"]).select(
        "export_id", "elem_id", "name", F.row_number().over(in_order).cast("long").alias("position"))
    is_capacity = (F.col("tag") == "Property") & (attr("Name") == CAPACITY)
    children = elements.where("parent_id is not null").groupBy("export_id", F.col("parent_id").alias("elem_id")).agg(
        F.sum(F.when(is_capacity, attr("Value").try_cast("double"))).alias("mw"), F.count("*").alias("n_children"))
    return found.join(children, ["export_id", "elem_id"], "left").select(
        "export_id", "position", "name", F.coalesce("mw", F.lit(0.0)).alias("mw"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"))


def case_capacities(regional: DataFrame) -> DataFrame:
    """Capacity of each object name of a portfolio that has any."""
    return regional.where("name is not null and value_mw is not null").groupBy("portfolio_id", "name").agg(
        F.sum("value_mw").alias("value_mw"))


def case_models(portfolios: DataFrame, exports: DataFrame, capacities: DataFrame) -> DataFrame:
    """The latest export of each portfolio's area with the capacities to be written into it."""
    lists = capacities.groupBy("portfolio_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "value_mw"))).alias("capacities"))
    return (portfolios.select("portfolio_id", "area").join(exports.select("area", "export_id", "document"), "area")
            .join(lists, "portfolio_id", "left").select("portfolio_id", "export_id", "document", "capacities"))


def updated_generators(cases: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Capacity of every generator before and after the update.

    ``cases`` pairs portfolios with exports; ``before`` are the generators of the exports, ``after``
    those of the written documents, whose ids are portfolios.
    """
    old = before.select("export_id", "position", F.col("mw").alias("old_mw"))
    new = after.withColumnRenamed("export_id", "portfolio_id").withColumnRenamed("mw", "new_mw")
    return cases.select("portfolio_id", "export_id").join(new, "portfolio_id").join(old, ["export_id", "position"]).select(
        "portfolio_id", "export_id", "position", "name", "old_mw", "new_mw", "n_children")


# ---- inputs against the model ------------------------------------------------------

def model_names(elements: DataFrame) -> DataFrame:
    """Distinct ``area``, ``kind`` and ``name`` of the objects that a case's inputs refer to."""
    shed = F.col("name").contains("Shed")
    kind = (F.when(F.col("object_type") == "Region", "region").when(F.col("object_type") == "Purchaser", "shift")
            .when(shed, "shed").otherwise("capacity"))
    return objects(elements, ["Generator", "Region", "Purchaser"]).select("area", kind.alias("kind"), "name").distinct()


def one_sided_names(portfolios: DataFrame, inputs: DataFrame, model: DataFrame) -> DataFrame:
    """Names that only the inputs of a portfolio or only the model of its area have.

    ``inputs`` has portfolio_id, kind and name.
    """
    key = ["portfolio_id", "kind", "name"]
    used = inputs.where("name is not null").select(*key).distinct()
    known = portfolios.select("portfolio_id", "area").join(model, "area").select(*key)
    return (used.join(known, key, "left_anti").withColumn("found_in", F.lit("inputs"))
            .union(known.join(used, key, "left_anti").withColumn("found_in", F.lit("model"))))


# ---- versions of a model ------------------------------------------------------------

def version_changes(model_exports: DataFrame, elements: DataFrame) -> DataFrame:
    """What changed from each export of an area to the next.

    An object in only one of two exports is ``added`` or ``removed``.  Of objects in both, each
    property and kind of link whose values differ gives a row with the sorted values of both sides.
    Objects of the same type and name in one document count as one with the children of all.
    """
    in_time = Window.partitionBy("area").orderBy("exported_at", "export_id")
    versions = broadcast_if_small(model_exports.select("area", "export_id", F.lag("export_id").over(in_time).alias("previous_id"))
                                  .where("previous_id is not null"))
    objs = objects(elements, EXPORTED_TYPES).select("export_id", "elem_id", "object_type", "name")
    is_property, text = F.col("tag") == "Property", lambda name: F.coalesce(attr(name), F.lit(""))
    children = elements.where("parent_id is not null").select(
        "export_id", F.col("parent_id").alias("elem_id"), F.when(is_property, text("Name")).otherwise(F.col("tag")).alias("item"),
        F.when(is_property, text("Value")).otherwise(F.coalesce(attr("Node"), attr("Fuel"), F.lit(""))).alias("value"))
    key = ["object_type", "name"]
    items = objs.join(children, ["export_id", "elem_id"]).groupBy("export_id", *key, "item").agg(
        F.sort_array(F.collect_list("value")).alias("values"))
    whole = objs.select("export_id", *key).distinct()

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows of each later export, and those of the export before it, both under the later one's id."""
        later = versions.select("area", "export_id", "previous_id")
        earlier = rows.withColumnRenamed("export_id", "previous_id")
        return rows.join(later, "export_id"), earlier.join(later, "previous_id")

    pair = ["area", "export_id", "previous_id", *key]
    new, old = sides(whole)
    none = F.lit(None).cast("array<string>")

    def alone(rows: DataFrame, others: DataFrame, change: str) -> DataFrame:
        return rows.join(others, pair, "left_anti").select(
            *pair, F.lit(change).alias("change"), F.lit(None).cast("string").alias("item"), none.alias("old_values"), none.alias("new_values"))

    new_items, old_items = sides(items)
    values = [F.coalesce(side, F.array().cast("array<string>")).alias(side) for side in ("old_values", "new_values")]
    both = (new_items.withColumnRenamed("values", "new_values").join(old_items.withColumnRenamed("values", "old_values"), [*pair, "item"], "full")
            .select(*pair, F.lit("changed").alias("change"), "item", *values).where("old_values != new_values"))
    changed = both.join(new, pair, "left_semi").join(old, pair, "left_semi")
    return alone(new, old, "added").unionByName(alone(old, new, "removed")).unionByName(changed)
