"""Object catalogs from lookup tables and model exports.

Exported objects come from the element table of ``sources.xml_exports``:
every relation between an object and its children or descendants is an
equi-join on ``(export_id, elem_id)``, and "first child" is the smallest
``elem_id``.  Declared objects are products of small, size-checked
dimensions (technologies, classes) with the regions of each area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.functions.labels import NULL_TOKENS, null_if_token, object_name
from gridcase.operators.relational import (broadcast_if_small, expand_by,
                                           union_tables)
from gridcase.sources.xml_exports import attr, shred_exports

EXPORTED_TYPES = ("Region", "Node", "Generator", "Purchaser", "Line", "Emission", "Fuel",
                  "Reserve")
NETWORK_TYPES = ("Region", "Zone", "Area", "Node")
CLASS_TYPES = ("Reserve", "Variable", "Fuel", "Fuel_Contract")
MAPPED_PROCESSES = ("direct", "subtract", "addition", "double addition", "split",
                    "split addition", "split and split addition")
FLEX_CLASSES = ("Shift", "Shed")

# The 18 columns of the solution catalog, in order.
CATALOG_COLUMNS = [
    ("name", "string"), ("object_type", "string"), ("technology", "string"),
    ("operating_class", "string"), ("region", "string"), ("subregion", "string"),
    ("island", "string"), ("node_from", "string"), ("node_to", "string"),
    ("inertia_low", "double"), ("inertia_high", "double"), ("cofiring", "string"),
    ("ccus", "string"), ("ipp", "string"), ("category", "string"),
    ("flex_category", "string"), ("stress_period_type", "string"),
    ("scale_category", "string"),
]


def elements_of(exports_or_elements: DataFrame) -> DataFrame:
    """The element table: shredded from ``model_exports``, or passed through if already shredded.

    Family functions accept either, so a caller that builds several families
    shreds the documents once and hands the same element table to each.
    """
    if "elem_id" in exports_or_elements.columns:
        return exports_or_elements
    return shred_exports(exports_or_elements)


def first_names(texts: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """For each distinct text, the leftmost of ``names`` (longest at a tie) that it contains.

    ``names`` has one string column.  Every part of a text that is as long as some name is joined to
    the names on equality, so neither side has to be small.  Texts without a name are left out.
    """
    name = names.columns[0]
    names = names.where(F.length(name) > 0).distinct()
    sizes = names.select(F.length(name).alias("_size")).distinct()
    parts = (texts.select(column).distinct().crossJoin(sizes)
             .where(F.length(column) >= F.col("_size"))
             .select(column, "_size", F.explode(F.sequence(
                 F.lit(1), F.length(column) - F.col("_size") + 1)).alias("_at"))
             .withColumn(name, F.substring(column, F.col("_at"), F.col("_size"))))
    return (parts.join(names, name).groupBy(column)
            .agg(F.min_by(name, F.struct("_at", -F.col("_size"))).alias(name)))


# ---- exported objects ---------------------------------------------------------

def objects(elements: DataFrame, types: Sequence[str]) -> DataFrame:
    """Elements of the given tags that have a Name: export_id, area, elem_id, object_type, name, guid, category."""
    return (elements.where(F.col("tag").isin(list(types)))
            .select("export_id", "area", "elem_id", F.col("tag").alias("object_type"),
                    attr("Name").alias("name"), attr("GUID").alias("guid"),
                    attr("Category").alias("category"))
            .where(F.col("name").isNotNull()))


def first_links(elements: DataFrame, attribute: str = "Node") -> DataFrame:
    """Per parent and child tag, ``attribute`` of the first such child (document order)."""
    return (elements.where(F.col("parent_id").isNotNull())
            .groupBy("export_id", "parent_id", "tag")
            .agg(F.min_by(attr(attribute), F.col("elem_id")).alias("link")))


def with_link(objs: DataFrame, links: DataFrame, child_tag, alias: str) -> DataFrame:
    """Attach the first link of child tag ``child_tag`` (a Column of the object row)."""
    lk = links.select(F.col("export_id").alias("_lk_export"), F.col("parent_id").alias("_lk_elem"),
                      F.col("tag").alias("_lk_tag"), F.col("link").alias(alias))
    cond = ((F.col("export_id") == F.col("_lk_export")) & (F.col("elem_id") == F.col("_lk_elem"))
            & (F.col("_lk_tag") == child_tag))
    return objs.join(lk, cond, "left").drop("_lk_export", "_lk_elem", "_lk_tag")


def export_objects_from(elements: DataFrame, types: Sequence[str] = EXPORTED_TYPES) -> DataFrame:
    """Every named object with its first linked node(s) and its number of Property descendants."""
    objs = objects(elements, types)
    links = first_links(elements)
    objs = with_link(objs, links, F.concat(F.col("object_type"), F.lit("_Nodes")), "node")
    objs = with_link(objs, links, F.lit("Line_NodeFrom"), "node_from")
    objs = with_link(objs, links, F.lit("Line_NodeTo"), "node_to")
    props = (elements.where(F.col("tag") == "Property")
             .select("export_id", F.explode("ancestors").alias("elem_id"))
             .groupBy("export_id", "elem_id").agg(F.count(F.lit(1)).alias("_n")))
    return (objs.join(props, ["export_id", "elem_id"], "left")
            .select("export_id", "area", "object_type", "name", "guid", "category", "node",
                    "node_from", "node_to",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_properties"),
                    "elem_id"))


def export_objects(model_exports: DataFrame) -> DataFrame:
    """Named objects of every export with type, identifiers and first linked node."""
    return export_objects_from(elements_of(model_exports)).drop("elem_id")


def line_catalog(model_exports: DataFrame) -> DataFrame:
    """Transmission lines with their from and to nodes."""
    lines = export_objects_from(elements_of(model_exports), ["Line"])
    return lines.select("export_id", "name", "node_from", "node_to")


def _clean_dim(tech_dimension: DataFrame, columns: Sequence[str]) -> DataFrame:
    return tech_dimension.select("technology", *[null_if_token(c, NULL_TOKENS).alias(c)
                                                 for c in columns])


def flex_catalog_exported(model_exports: DataFrame, tech_dimension: DataFrame) -> DataFrame:
    """Purchasers, and generators with ``Shed`` in the name, with region and flexibility class."""
    elements = elements_of(model_exports)
    objs = export_objects_from(elements, ["Purchaser", "Generator"])
    objs = objs.where((F.col("object_type") == "Purchaser") | F.col("name").contains("Shed"))
    classes = tech_dimension.where(F.col("flex_category").isin(list(FLEX_CLASSES)))
    found = first_names(objs, "name", classes.select("technology"))
    cats = broadcast_if_small(classes.select("technology", "flex_category").distinct())
    return (objs.join(found, "name", "left")
            .join(cats, "technology", "left")
            .select("export_id", "object_type", "name", F.col("node").alias("region"),
                    "technology", "flex_category"))


def node_catalog_exported(model_exports: DataFrame, tech_dimension: DataFrame) -> DataFrame:
    """Regions, zones, areas and nodes with their class attributes (types in the dimension only)."""
    elements = elements_of(model_exports)
    objs = objects(elements, NETWORK_TYPES)
    links = first_links(elements)
    objs = with_link(objs, links, F.lit("Node_Region"), "_node_region")
    dim = broadcast_if_small(_clean_dim(tech_dimension, ["operating_class", "category"])
                             .withColumnRenamed("technology", "object_type"))
    region = F.when(F.col("object_type") == "Node", F.col("_node_region")) \
        .otherwise(F.col("name"))
    return (objs.drop("category").join(dim, "object_type")
            .select("export_id", "object_type", "name", region.alias("region"),
                    "operating_class", "category").distinct())


def region_patterns(elements: DataFrame) -> DataFrame:
    """Per export, a regex alternation of its Region names, longest first."""
    regions = objects(elements, ["Region"]).select("export_id", "name").distinct()
    quoted = F.concat(F.lit("\\Q"), F.col("name"), F.lit("\\E"))
    return (regions.groupBy("export_id")
            .agg(F.sort_array(F.collect_list(F.struct(-F.length("name"), "name", quoted.alias("q"))))
                 .alias("_r"))
            .select("export_id", F.array_join(F.col("_r.q"), "|").alias("region_pattern")))


def emission_catalog(model_exports: DataFrame) -> DataFrame:
    """Emission objects with the pollutant left after removing region codes from the name."""
    elements = elements_of(model_exports)
    emissions = objects(elements, ["Emission"])
    patterns = region_patterns(elements)
    regex = F.concat(F.lit("_?(?:"), F.col("region_pattern"), F.lit(")_?"))
    pollutant = F.when(F.col("region_pattern").isNull(), F.col("name")) \
        .otherwise(F.regexp_replace(F.col("name"), regex, F.lit("")))
    return (emissions.join(patterns, "export_id", "left")
            .select("export_id", "name", pollutant.alias("pollutant")))


def class_catalog(model_exports: DataFrame, tech_dimension: DataFrame) -> DataFrame:
    """Reserves, variables, fuels and fuel contracts with their class attributes."""
    objs = objects(elements_of(model_exports), CLASS_TYPES)
    dim = broadcast_if_small(_clean_dim(tech_dimension, ["operating_class", "category"])
                             .distinct())
    objs = (objs.drop("category")
            .withColumn("technology", F.replace(F.col("object_type"), F.lit("_"), F.lit(" "))))
    return (objs.join(dim, "technology", "left")
            .select("export_id", "object_type", "name", "operating_class", "category")
            .distinct())


# ---- generator structure -----------------------------------------------------

def _generators(elements: DataFrame, latest_per_name: bool = False) -> DataFrame:
    gens = objects(elements, ["Generator"])
    if latest_per_name:
        latest = gens.groupBy("export_id", "name").agg(F.max("elem_id").alias("elem_id"))
        gens = gens.join(latest, ["export_id", "name", "elem_id"], "left_semi")
    return gens


def object_attributes(model_exports: DataFrame) -> DataFrame:
    """Per generator, ``{tag}_{attribute}`` of every descendant with its values in document order."""
    elements = elements_of(model_exports)
    gens = _generators(elements, latest_per_name=True).select(
        "export_id", F.col("elem_id").alias("_gen"), "name")
    desc = (elements.where(F.size("attr_names") > 0)
            .select("export_id", "elem_id", "tag", "attr_names", "attr_values",
                    F.explode("ancestors").alias("_gen")))
    pairs = (desc.join(gens, ["export_id", "_gen"])
             .select("export_id", "name", "elem_id", "tag",
                     F.posexplode(F.arrays_zip("attr_names", "attr_values")).alias("_pos", "_a")))
    entries = pairs.select("export_id", "name",
                           F.concat(F.col("tag"), F.lit("_"), F.col("_a.attr_names")).alias("attr_key"),
                           F.struct("elem_id", "_pos", F.col("_a.attr_values").alias("v")).alias("_e"))
    return (entries.groupBy("export_id", "name", "attr_key")
            .agg(F.sort_array(F.collect_list("_e")).alias("_es"))
            .select("export_id", "name", "attr_key", F.col("_es.v").alias("values")))


def _generator_properties(elements: DataFrame, nested: bool) -> DataFrame:
    """Property names under generators: direct children only, or all descendants."""
    gens = _generators(elements).select("export_id", F.col("elem_id").alias("_gen"),
                                        F.col("name").alias("generator"))
    props = elements.where(F.col("tag") == "Property")
    if nested:
        props = props.select("export_id", "elem_id", attr("Name").alias("property"),
                             F.explode("ancestors").alias("_gen"))
    else:
        props = props.select("export_id", "elem_id", attr("Name").alias("property"),
                             F.col("parent_id").alias("_gen"))
    return props.join(gens, ["export_id", "_gen"])


def property_vocabulary(model_exports: DataFrame) -> DataFrame:
    """Distinct non-empty property names used by generators, with how many generators use each."""
    props = _generator_properties(elements_of(model_exports), nested=True)
    return (props.where(F.col("property").isNotNull() & (F.col("property") != ""))
            .groupBy(F.col("property").alias("property_name"))
            .agg(F.count_distinct("export_id", "generator").alias("n_generators")))


def property_signatures(model_exports: DataFrame) -> DataFrame:
    """Generators grouped by the sorted multiset of their direct property names."""
    elements = elements_of(model_exports)
    gens = _generators(elements).select("export_id", "elem_id", "name")
    props = _generator_properties(elements, nested=False)
    sigs = (props.groupBy("export_id", F.col("_gen").alias("elem_id"))
            .agg(F.sort_array(F.collect_list("property")).alias("signature")))
    per_gen = (gens.join(sigs, ["export_id", "elem_id"], "left")
               .withColumn("signature", F.coalesce(F.col("signature"),
                                                   F.array().cast("array<string>"))))
    return (per_gen.groupBy("export_id", "signature")
            .agg(F.sort_array(F.collect_list(F.struct("elem_id", "name"))).alias("_m"))
            .select("export_id", "signature", F.col("_m.name").alias("members"),
                    F.size("_m").cast("long").alias("n_members")))


def subset_generators(model_exports: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chosen generators (``names`` has a ``name`` column) and the element table they came from.

    Returns (rows, elements); rows hold export_id, elem_id, name, guid,
    n_children and the generator's source text.
    """
    elements = shred_exports(model_exports, ["Generator"])
    gens = (elements.where(F.col("tag") == "Generator")
            .select("export_id", "elem_id", attr("Name").alias("name"),
                    attr("GUID").alias("guid"), "fragment")
            .join(names.select("name").distinct(), "name", "left_semi"))
    children = (elements.where(F.col("parent_id").isNotNull())
                .groupBy("export_id", F.col("parent_id").alias("elem_id"))
                .agg(F.count(F.lit(1)).alias("_children")))
    rows = (gens.join(children, ["export_id", "elem_id"], "left")
            .withColumn("n_children", F.coalesce(F.col("_children"), F.lit(0)).cast("int")))
    return rows, elements


def export_subset(model_exports: DataFrame, names: DataFrame) -> DataFrame:
    """Generators of each export whose name is in ``names``, with guid and child count."""
    rows, _ = subset_generators(model_exports, names)
    return rows.select("export_id", "name", "guid", "n_children")


def export_subset_documents(model_exports: DataFrame, names: DataFrame) -> DataFrame:
    """One new XML document per export holding copies of the chosen generators.

    The new root has the export's root tag and default namespace; the
    generators are copied as they appear in the source, in document order.
    """
    rows, elements = subset_generators(model_exports, names)
    roots = (elements.where(F.col("depth") == 0)
             .select("export_id", F.col("tag").alias("_root"), F.col("ns").alias("_ns")))
    bodies = (rows.groupBy("export_id")
              .agg(F.sort_array(F.collect_list(F.struct("elem_id", "fragment"))).alias("_f")))
    open_tag = F.concat(F.lit("<"), F.col("_root"),
                        F.when(F.col("_ns").isNotNull(),
                               F.concat(F.lit(' xmlns="'), F.col("_ns"), F.lit('"')))
                        .otherwise(F.lit("")), F.lit(">\n"))
    xml = F.concat(F.lit('<?xml version="1.0" encoding="utf-8"?>\n'), open_tag,
                   F.coalesce(F.array_join(F.col("_f.fragment"), "\n"), F.lit("")),
                   F.lit("\n</"), F.col("_root"), F.lit(">\n"))
    return (roots.join(bodies, "export_id", "left").select("export_id", xml.alias("xml")))


def split_by_region(objs: DataFrame, elements: DataFrame) -> DataFrame:
    """``technology`` and ``region`` of objects named ``{technology}_{region}``, with export_id and elem_id.

    The region is the longest one of the same export that ends the name.  Every ending of a name that
    follows an underscore is looked up among the export's regions, so no object is paired with every
    region.  Objects without a region are left out.
    """
    regions = objects(elements, ["Region"]).select("export_id", F.col("name").alias("region")).distinct()
    parts = F.split(F.col("name"), "_")
    n = F.size(parts)
    cuts = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                       lambda i: F.struct(F.array_join(F.slice(parts, 1, i - 1), "_").alias("technology"),
                                          F.array_join(F.slice(parts, i, n), "_").alias("region")))
    candidates = (objs.where(n >= 2).select("export_id", "elem_id", F.explode(cuts).alias("_c"))
                  .select("export_id", "elem_id", "_c.technology", "_c.region"))
    return (candidates.join(regions, ["export_id", "region"])
            .groupBy("export_id", "elem_id")
            .agg(F.max_by(F.struct("technology", "region"), F.length("region")).alias("_m"))
            .select("export_id", "elem_id", "_m.technology", "_m.region"))


PLANT_ATTRIBUTES = ["object_type", "operating_class", "category", "flex_category", "scale_category"]


def plant_catalog(model_exports: DataFrame, tech_dimension: DataFrame) -> DataFrame:
    """The plants of each export with their region and the class attributes of their technology.

    Every generator is a plant, also one that repeats a name.  A plant without a region has no
    technology either, and one whose technology the dimension lacks has null attributes.  A technology
    listed with different attributes gives a row for each of them.
    """
    elements = elements_of(model_exports)
    plants = _generators(elements).select("export_id", "area", "elem_id", "name")
    known = [F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in PLANT_ATTRIBUTES]
    classes = tech_dimension.select("technology", *known, "inertia_low", "inertia_high").distinct()
    return (plants.join(split_by_region(plants, elements), ["export_id", "elem_id"], "left")
            .join(broadcast_if_small(classes), "technology", "left")
            .select("export_id", "area", "name", "technology", "region", *PLANT_ATTRIBUTES,
                    "inertia_low", "inertia_high"))


def regional_share_derivation(model_exports: DataFrame,
                              capacity_property: str = "Max Capacity") -> DataFrame:
    """Each region's share of a technology's exported generator capacity, per export.

    Generators are assigned to regions by :func:`split_by_region`.
    """
    elements = elements_of(model_exports)
    gens = _generators(elements).select("export_id", "elem_id", "name")
    matched = split_by_region(gens, elements)
    caps = (elements.where((F.col("tag") == "Property") & (attr("Name") == capacity_property))
            .groupBy("export_id", F.col("parent_id").alias("elem_id"))
            .agg(F.sum(attr("Value").try_cast("double")).alias("_cap")))
    per_gen = (matched.join(caps, ["export_id", "elem_id"], "left")
               .withColumn("_cap", F.coalesce(F.col("_cap"), F.lit(0.0))))
    per_region = per_gen.groupBy("export_id", "technology", "region") \
        .agg(F.sum("_cap").alias("capacity"))
    totals = per_region.groupBy("export_id", "technology").agg(F.sum("capacity").alias("_total"))
    return (per_region.join(totals, ["export_id", "technology"]).where(F.col("_total") > 0)
            .select("export_id", "technology", "region", "capacity",
                    (F.col("capacity") / F.col("_total")).alias("share")))


# ---- declared objects --------------------------------------------------------

def area_regions(regional_shares: DataFrame) -> DataFrame:
    """Distinct (area, region) pairs of the regional share table."""
    return regional_shares.select("area", "region").distinct()


def generator_catalog(mapping_rules: DataFrame, regional_shares: DataFrame,
                      tech_dimension: DataFrame) -> DataFrame:
    """Every mapped technology in every region of each area, with its class attributes."""
    techs = (mapping_rules.where(F.col("process").isin(list(MAPPED_PROCESSES)))
             .select("technology").distinct())
    attrs = ["object_type", "operating_class", "category", "flex_category", "scale_category"]
    dim = broadcast_if_small(tech_dimension.select(
        "technology", *[null_if_token(c, NULL_TOKENS).alias(c) for c in attrs],
        "inertia_low", "inertia_high"))
    grid = expand_by(area_regions(regional_shares), techs)
    return (grid.join(dim, "technology", "left")
            .select("area", object_name("technology", "region").alias("name"), "technology",
                    "region", *attrs, "inertia_low", "inertia_high")
            .distinct())


def flex_catalog_declared(tech_dimension: DataFrame, regional_shares: DataFrame) -> DataFrame:
    """Every shift and shed class in every region, named ``{region}_{class}``."""
    classes = (tech_dimension.where(F.col("flex_category").isin(list(FLEX_CLASSES)))
               .select("technology", "object_type", "flex_category").distinct())
    return (expand_by(area_regions(regional_shares), classes)
            .select("area", object_name("region", "technology").alias("name"), "region",
                    "technology", "object_type", "flex_category"))


def node_catalog_declared(tech_dimension: DataFrame, regional_shares: DataFrame,
                          node_roles: Sequence[str] = ("Region", "Node"),
                          aggregate_roles: Sequence[str] = ("Zone", "Area")) -> DataFrame:
    """Declared network objects.

    A node role (Region, Node) gives one object per region of each area,
    named after the region; an aggregate role (Zone, Area) gives one object
    per area, named after the area.  Roles are rows of the technology
    dimension whose technology is the role name; class attributes come from
    that row.
    """
    dim = _clean_dim(tech_dimension, ["object_type", "operating_class", "category"])
    regions = area_regions(regional_shares)
    nodes = expand_by(regions, dim.where(F.col("technology").isin(list(node_roles))))
    nodes = nodes.select("area", F.col("region").alias("name"), "object_type", "region",
                         "operating_class", "category")
    areas = regions.select("area").distinct()
    aggs = expand_by(areas, dim.where(F.col("technology").isin(list(aggregate_roles))))
    aggs = aggs.select("area", F.col("area").alias("name"), "object_type",
                       F.lit(None).cast("string").alias("region"), "operating_class", "category")
    return nodes.unionByName(aggs).distinct()


def generator_parameters(catalog: DataFrame, parameters: DataFrame, key: str = "technology",
                         object_types: Sequence[str] = ("Generator", "Battery")) -> DataFrame:
    """Attach a parameter table to the generators and batteries of a catalog by ``key``."""
    gens = catalog.where(F.col("object_type").isin(list(object_types)))
    return gens.join(broadcast_if_small(parameters), key, "left")


# Numeric attributes of the technology dimension that are model properties.
TECHNOLOGY_PARAMETERS = ("inertia_low", "inertia_high", "storage_hours")


def technology_parameters(tech_dimension: DataFrame,
                          columns: Sequence[str] = TECHNOLOGY_PARAMETERS) -> DataFrame:
    """Long parameter table (technology, parameter, value) from the dimension's numeric columns.

    Null values are left out; repeated dimension rows give one row.
    """
    long = tech_dimension.unpivot(["technology"], list(columns), "parameter", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def catalog_parameters(mapping_rules: DataFrame, regional_shares: DataFrame,
                       tech_dimension: DataFrame) -> DataFrame:
    """Parameters of every generator and battery of the declared generator catalog.

    One row per catalog object and parameter: area, name, technology,
    region, object_type, parameter, value.  An object whose technology has
    no parameter keeps one row with null parameter and value.
    """
    catalog = generator_catalog(mapping_rules, regional_shares, tech_dimension) \
        .select("area", "name", "technology", "region", "object_type")
    return generator_parameters(catalog.distinct(), technology_parameters(tech_dimension)) \
        .select("area", "name", "technology", "region", "object_type", "parameter", "value")


# The same result in SQL (DuckDB dialect), used to check the plan.
GENERATOR_PARAMETERS_SQL = """
WITH techs AS (
    SELECT DISTINCT technology FROM mapping_rules
    WHERE process IN ('direct', 'subtract', 'addition', 'double addition', 'split',
                      'split addition', 'split and split addition')
), regions AS (
    SELECT DISTINCT area, region FROM regional_shares
), dim AS (
    SELECT technology,
           CASE WHEN trim(object_type) IN ('#N/A', 'None', '') THEN NULL ELSE object_type END
               AS object_type
    FROM tech_dimension
), catalog AS (
    SELECT DISTINCT r.area, t.technology || '_' || r.region AS name, t.technology, r.region,
           d.object_type
    FROM regions r CROSS JOIN techs t LEFT JOIN dim d USING (technology)
), params AS (
    SELECT DISTINCT technology, parameter, value
    FROM (UNPIVOT tech_dimension ON inertia_low, inertia_high, storage_hours
          INTO NAME parameter VALUE value)
    WHERE value IS NOT NULL
)
SELECT c.area, c.name, c.technology, c.region, c.object_type, p.parameter, p.value
FROM catalog c LEFT JOIN params p USING (technology)
WHERE c.object_type IN ('Generator', 'Battery')
"""


def _conform(df: DataFrame, extra: dict | None = None) -> DataFrame:
    cols = {c for c in df.columns}
    exprs = [F.col("area")]
    for name, dtype in CATALOG_COLUMNS:
        if extra and name in extra:
            exprs.append(extra[name].cast(dtype).alias(name))
        elif name in cols:
            exprs.append(F.col(name).cast(dtype).alias(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def solution_catalog(mapping_rules: DataFrame, regional_shares: DataFrame,
                     tech_dimension: DataFrame, model_exports: DataFrame) -> DataFrame:
    """All object families stacked into one 18-column catalog (duplicates are kept).

    ``model_exports`` may also be the element table (see :func:`elements_of`).
    """
    areas = broadcast_if_small(model_exports.select("export_id", "area").distinct())
    # Each family builds its own element plan from the documents (a caller that
    # keeps a written element table passes it in place of model_exports).
    elements = model_exports

    def by_export(df: DataFrame) -> DataFrame:
        return df.join(areas, "export_id")

    parts = [
        _conform(generator_catalog(mapping_rules, regional_shares, tech_dimension)),
        _conform(flex_catalog_declared(tech_dimension, regional_shares)),
        _conform(by_export(flex_catalog_exported(elements, tech_dimension))),
        _conform(by_export(node_catalog_exported(elements, tech_dimension))),
        _conform(node_catalog_declared(tech_dimension, regional_shares)),
        _conform(by_export(line_catalog(elements)), {"object_type": F.lit("Line")}),
        _conform(by_export(emission_catalog(elements)),
                 {"object_type": F.lit("Emission"), "technology": F.col("pollutant")}),
        _conform(by_export(class_catalog(elements, tech_dimension))),
    ]
    return union_tables(parts)


def _token_null_sql(column: str) -> str:
    return f"CASE WHEN trim({column}) IN ('#N/A', 'None', '') THEN NULL ELSE {column} END"


GENERATOR_CATALOG_SQL = """
WITH techs AS (
    SELECT DISTINCT technology FROM mapping_rules
    WHERE process IN ('direct', 'subtract', 'addition', 'double addition', 'split',
                      'split addition', 'split and split addition')
), regions AS (
    SELECT DISTINCT area, region FROM regional_shares
), dim AS (
    SELECT technology, """ + ", ".join(
    f"{_token_null_sql(c)} AS {c}"
    for c in ("object_type", "operating_class", "category", "flex_category", "scale_category")) + """,
           inertia_low, inertia_high
    FROM tech_dimension
)
SELECT DISTINCT r.area, t.technology || '_' || r.region AS name, t.technology, r.region,
       d.object_type, d.operating_class, d.category, d.flex_category, d.scale_category,
       d.inertia_low, d.inertia_high
FROM regions r CROSS JOIN techs t LEFT JOIN dim d USING (technology)
"""

FLEX_CATALOG_DECLARED_SQL = """
WITH classes AS (
    SELECT DISTINCT technology, object_type, flex_category FROM tech_dimension
    WHERE flex_category IN ('Shift', 'Shed')
), regions AS (
    SELECT DISTINCT area, region FROM regional_shares
)
SELECT r.area, r.region || '_' || c.technology AS name, r.region, c.technology, c.object_type,
       c.flex_category
FROM regions r CROSS JOIN classes c
"""

NODE_CATALOG_DECLARED_SQL = """
WITH dim AS (
    SELECT technology, """ + ", ".join(
    f"{_token_null_sql(c)} AS {c}" for c in ("object_type", "operating_class", "category")) + """
    FROM tech_dimension
), regions AS (
    SELECT DISTINCT area, region FROM regional_shares
)
SELECT DISTINCT * FROM (
    SELECT r.area, r.region AS name, d.object_type, r.region, d.operating_class, d.category
    FROM regions r CROSS JOIN dim d WHERE d.technology IN ('Region', 'Node')
    UNION ALL
    SELECT a.area, a.area AS name, d.object_type, NULL AS region, d.operating_class, d.category
    FROM (SELECT DISTINCT area FROM regions) a CROSS JOIN dim d
    WHERE d.technology IN ('Zone', 'Area')
)
"""
