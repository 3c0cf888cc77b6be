"""Capacity jobs: map scenario statistics to technologies by rule, calibrate and allocate.

Rules are data.  Each rule names a process and up to three (product, flow)
operands.  For every database portfolio the plan

1. slices the statistics (pushed-down filter on category, a broadcast
   semi-join on the portfolio keys, latest restatement per key);
2. pairs each portfolio with each rule (both are small configuration
   tables, the product is checked for size) and explodes the operands the
   process uses;
3. joins all operands to the slice at once and folds them back into
   ``v1, v2, v3`` with one grouped aggregate;
4. applies the technology share, then the pool of the pooled processes
   (a window over the tiny per-portfolio rule grid), then the formula of
   the process.

Everything downstream (regional allocation, checks, comparisons) starts from
:func:`technology_capacity` and carries ``rule_id`` and ``classification``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcase.functions.labels import normalize_key, object_name
from gridcase.functions.numeric import round_half_even
from gridcase.operators.relational import (broadcast_if_small, expand_by, latest_version,
                                           union_tables)

CASE_KEYS = ["publication", "scenario_code", "area", "year"]

# Rule processes and the operands each one reads.
OPERANDS = {
    "direct": 1,
    "subtract": 2,
    "addition": 2,
    "double addition": 3,
    "split": 1,
    "split addition": 2,
    "split and split addition": 2,
}
# Processes of the current mapping; "addition" belongs to the older one.
CURRENT_PROCESSES = ("direct", "subtract", "double addition", "split", "split addition",
                     "split and split addition")
POOLED = ("split addition", "split and split addition")


def database_cases(portfolios: DataFrame) -> DataFrame:
    """Portfolios whose capacity comes from the statistics database."""
    return (portfolios.where(F.col("setup_method") == "database")
            .select("portfolio_id", *CASE_KEYS))


def fact_slice(portfolios: DataFrame, scenario_facts: DataFrame, category: str = "Capacity",
               unit: str | None = None) -> DataFrame:
    """Statistics of each database portfolio: one value per (product, flow).

    The product is trimmed and upper-cased; the latest restatement wins.
    Columns: portfolio_id, product, flow, value.
    """
    cases = broadcast_if_small(database_cases(portfolios))
    facts = scenario_facts.where(F.col("category") == category)
    if unit is not None:
        facts = facts.where(F.col("unit") == unit)
    facts = (facts.join(cases.select(*CASE_KEYS).distinct(), CASE_KEYS, "left_semi")
             .withColumn("product", normalize_key("product")))
    latest = latest_version(facts, CASE_KEYS + ["product", "flow"], ["loaded_at", "fact_id"],
                            ["value"])
    return latest.join(cases, CASE_KEYS).select("portfolio_id", "product", "flow", "value")


def rule_grid(portfolios: DataFrame, mapping_rules: DataFrame,
              processes: Sequence[str]) -> DataFrame:
    """Every database portfolio paired with every rule of ``processes``."""
    rules = mapping_rules.where(F.col("process").isin(list(processes)))
    return expand_by(database_cases(portfolios), rules)


def _operand_values(grid: DataFrame, slice_: DataFrame) -> DataFrame:
    """Attach v1, v2, v3 (null when the operand is unused, absent or null)."""
    used = F.coalesce(*[F.when(F.col("process") == p, F.lit(n)) for p, n in OPERANDS.items()],
                      F.lit(1))
    operands = F.array(
        F.struct(F.lit(1).alias("idx"), F.col("product").alias("op_product"),
                 F.col("flow").alias("op_flow")),
        F.struct(F.lit(2).alias("idx"), F.col("product2").alias("op_product"),
                 F.col("flow2").alias("op_flow")),
        F.struct(F.lit(3).alias("idx"), F.col("product3").alias("op_product"),
                 F.col("flow3").alias("op_flow")))
    keys = [c for c in grid.columns]
    exploded = (grid.withColumn("_op", F.explode(F.slice(operands, 1, used)))
                .select(*keys, "_op.*"))
    values = slice_.select("portfolio_id", F.col("product").alias("op_product"),
                           F.col("flow").alias("op_flow"), "value")
    joined = exploded.join(values, ["portfolio_id", "op_product", "op_flow"], "left")
    return joined.groupBy(*keys).agg(
        *[F.max(F.when(F.col("idx") == i, F.col("value"))).alias(f"v{i}") for i in (1, 2, 3)])


def _shares(tech_shares: DataFrame) -> DataFrame:
    return broadcast_if_small(
        tech_shares.select("scenario_code", "year", "technology", "split").distinct())


def mapped_capacity(portfolios: DataFrame, scenario_facts: DataFrame, mapping_rules: DataFrame,
                    tech_shares: DataFrame,
                    processes: Sequence[str] = CURRENT_PROCESSES) -> DataFrame:
    """Capacity in MW per database portfolio and rule.

    Columns: portfolio_id, area, scenario_code, year, rule_id, technology,
    process, classification, v1, v2, v3, split, result_gw, capacity_mw.
    A missing operand, share or pool leaves ``result_gw`` null and makes
    ``capacity_mw`` 0.
    """
    grid = rule_grid(portfolios, mapping_rules, processes)
    with_v = _operand_values(grid, fact_slice(portfolios, scenario_facts))
    with_split = with_v.join(_shares(tech_shares), ["scenario_code", "year", "technology"], "left")
    base = F.when(F.col("process") == "split and split addition",
                  F.col("v1") * F.col("split")).otherwise(F.col("v1"))
    pool = Window.partitionBy("portfolio_id", "product2", "flow2")
    pooled = (with_split.withColumn("_base", base)
              .withColumn("_pool", F.sum(F.when(F.col("process").isin(list(POOLED)),
                                                F.col("_base"))).over(pool)))
    v1, v2, v3, b = F.col("v1"), F.col("v2"), F.col("v3"), F.col("_base")
    result = (F.when(F.col("process") == "direct", v1)
              .when(F.col("process") == "subtract", v1 - v2)
              .when(F.col("process") == "addition", v1 + v2)
              .when(F.col("process") == "double addition", v1 + v2 + v3)
              .when(F.col("process") == "split", v1 * F.col("split"))
              .when(F.col("process").isin(list(POOLED)),
                    b + F.try_divide(v2 * b, F.col("_pool"))))
    return (pooled.withColumn("result_gw", result)
            .withColumn("capacity_mw",
                        F.coalesce(F.lit(1000.0) * F.col("result_gw"), F.lit(0.0)))
            .select("portfolio_id", "area", "scenario_code", "year", "rule_id", "technology",
                    "process", "classification", "v1", "v2", "v3", "split", "result_gw",
                    "capacity_mw"))


def technology_capacity(portfolios, scenario_facts, mapping_rules, tech_shares) -> DataFrame:
    """Capacity in MW of every technology of the current mapping, per database portfolio."""
    return mapped_capacity(portfolios, scenario_facts, mapping_rules, tech_shares) \
        .select("portfolio_id", "technology", "classification", "capacity_mw")


def capacity_of_process(portfolios, scenario_facts, mapping_rules, tech_shares,
                        processes: Sequence[str]) -> DataFrame:
    """Capacity in MW of the technologies defined by the given processes."""
    return mapped_capacity(portfolios, scenario_facts, mapping_rules, tech_shares, processes) \
        .select("portfolio_id", "technology", "capacity_mw")


def technology_efficiency(portfolios, scenario_facts, mapping_rules) -> DataFrame:
    """Efficiency (%) of each mapped technology by its rule's first operand; null when absent."""
    grid = rule_grid(portfolios, mapping_rules, CURRENT_PROCESSES)
    eff = fact_slice(portfolios, scenario_facts, category="Efficiency", unit="%")
    return (grid.join(eff, ["portfolio_id", "product", "flow"], "left")
            .select("portfolio_id", "technology", "classification",
                    F.col("value").alias("efficiency_pct")))


def efficiency_comparison(portfolios, scenario_facts, mapping_rules) -> DataFrame:
    """Efficiency (%) of every technology of an area in each of the area's portfolios.

    All technologies that any database portfolio of the area maps are listed for every such
    portfolio, with null where it has no value.  Of several rules for a technology and
    classification the first counts.
    """
    rules = (mapping_rules.where(F.col("process").isin(list(CURRENT_PROCESSES)))
             .groupBy("technology", "classification")
             .agg(F.min_by(F.struct("product", "flow"), "rule_id").alias("operand")))
    cases = portfolios.where(F.col("setup_method") == "database").select(
        "area", "portfolio_id", F.col("name").alias("portfolio_name"))
    eff = fact_slice(portfolios, scenario_facts, category="Efficiency", unit="%")
    return (expand_by(cases, rules).select("*", "operand.*")
            .join(eff, ["portfolio_id", "product", "flow"], "left")
            .select("area", "technology", "classification", "portfolio_id", "portfolio_name",
                    F.col("value").alias("efficiency_pct")))


def hydro_resplit(portfolios, scenario_facts, mapping_rules, tech_shares,
                  members: Sequence[tuple[str, str]] = (("HYDRO", "LARGE"), ("HYDRO", "SMALL")),
                  classification: str = "Hydro") -> DataFrame:
    """Pool large and small hydro and redistribute the pool to hydro subtypes by share.

    The pool is the sum of the members' non-null values (0 if none); each
    split rule of the hydro classification gets ``pool * split`` when its
    share for the scenario and year is known.
    """
    member = F.lit(False)
    for product, flow in members:
        member = member | ((F.col("product") == product) & (F.col("flow") == flow))
    cases = database_cases(portfolios)
    pools = (fact_slice(portfolios, scenario_facts).where(member)
             .groupBy("portfolio_id").agg(F.sum("value").alias("_pool")))
    subtypes = mapping_rules.where((F.col("process") == "split")
                                   & (F.col("classification") == classification))
    grid = expand_by(cases, subtypes.select("technology"))
    shares = _shares(tech_shares).where(F.col("split").isNotNull())
    return (grid.join(shares, ["scenario_code", "year", "technology"])
            .join(pools, "portfolio_id", "left")
            .select("portfolio_id", "technology",
                    (F.lit(1000.0) * F.coalesce(F.col("_pool"), F.lit(0.0)) * F.col("split"))
                    .alias("capacity_mw")))


# ---- regional allocation ------------------------------------------------------

def regional_allocation(capacity: DataFrame, tech_dimension: DataFrame,
                        regional_shares: DataFrame) -> DataFrame:
    """Split technology capacity over regions by the shares of its split category.

    ``capacity`` carries portfolio_id, area, scenario_code, year, technology
    and capacity_mw.  Each technology takes the factors of its
    (scenario, year, area, split category); a technology without factors
    keeps one row with null region, name and value.  Factors are not
    normalized.
    """
    keys = tech_dimension.select("technology", "reg_split_category").distinct()
    shares = regional_shares.select(
        "scenario_code", "year", "area", F.col("split_key").alias("reg_split_category"),
        "region", "factor")
    # Joined first, so that one split category without factors leaves no empty row beside another.
    factors = broadcast_if_small(keys.join(shares, "reg_split_category"))
    return (capacity.join(factors, ["scenario_code", "year", "area", "technology"], "left")
            .withColumn("name", object_name("technology", "region"))
            .withColumn("value_mw", F.col("capacity_mw") * F.col("factor")))


def regional_rows(portfolios, scenario_facts, mapping_rules, tech_shares, tech_dimension,
                  regional_shares) -> DataFrame:
    """Regional allocation of the current mapping, with the rule columns carried along."""
    cap = mapped_capacity(portfolios, scenario_facts, mapping_rules, tech_shares)
    return regional_allocation(cap, tech_dimension, regional_shares)


def regional_capacity(*tables) -> DataFrame:
    """One row per technology and region: name ``{technology}_{region}`` and value in MW."""
    return regional_rows(*tables).select("portfolio_id", "technology", "region", "name",
                                         "capacity_mw", "value_mw")


def renewable_capacity(*tables, classes: Sequence[str] = ("Wind", "Solar")) -> DataFrame:
    """Regional wind and solar rows with capacity above zero."""
    return (regional_rows(*tables)
            .where(F.col("classification").isin(list(classes)) & (F.col("value_mw") > 0))
            .select("portfolio_id", "technology", "region", "name", "value_mw"))


def capacity_comparison(portfolios, *tables) -> DataFrame:
    """Regional capacity per object name and database portfolio of each area.

    Every name seen for any database portfolio of an area gets a row for
    each of the area's database portfolios; the value is the portfolio's sum
    for the name rounded half to even to 3 decimals, or null.
    """
    rows = regional_rows(portfolios, *tables).where(F.col("name").isNotNull())
    sums = rows.groupBy("portfolio_id", "name").agg(F.sum("value_mw").alias("_sum"))
    names = rows.select("area", "name").distinct()
    cases = broadcast_if_small(database_cases(portfolios).select("area", "portfolio_id"))
    return (names.join(cases, "area")
            .join(sums, ["portfolio_id", "name"], "left")
            .select("area", "name", "portfolio_id",
                    round_half_even(F.col("_sum"), 3).alias("capacity_mw")))


# ---- calibration and remapping ----------------------------------------------

def calibrate_to_totals(df: DataFrame, keys: Sequence[str], group: str, value: str,
                        targets: DataFrame, target: str = "target") -> DataFrame:
    """Scale each row by ``target / group sum`` within ``keys``.

    A group with no target is zeroed; a row with no group is unchanged; a
    zero group sum gives 0.  ``targets`` holds ``keys``, ``group`` and
    ``target``.
    """
    sums = (df.where(F.col(group).isNotNull()).groupBy(*keys, group)
            .agg(F.sum(value).alias("_group_sum")))
    factors = (sums.join(targets, list(keys) + [group], "left")
               .withColumn("_factor", F.coalesce(F.try_divide(F.col(target), F.col("_group_sum")),
                                                 F.lit(0.0))))
    out = df.join(factors.select(*keys, group, "_factor"), list(keys) + [group], "left")
    scale = F.when(F.col(group).isNull(), F.lit(1.0)).otherwise(F.col("_factor"))
    return out.withColumn(value, F.col(value) * scale).drop("_factor")


def calibrated_capacity(portfolios, scenario_facts, mapping_rules, tech_shares,
                        tech_dimension, total_flow: str = "TOTAL") -> DataFrame:
    """Technology capacity calibrated to the statistics' totals of its category.

    The group of a technology is its category in the technology dimension, the
    first in alphabetical order if there are several;
    the control total of a group is the portfolio's statistic
    (upper-cased category, ``TOTAL``) in MW.
    """
    cap = mapped_capacity(portfolios, scenario_facts, mapping_rules, tech_shares)
    groups = broadcast_if_small(
        tech_dimension.groupBy("technology").agg(F.min("category").alias("group")))
    totals = (fact_slice(portfolios, scenario_facts).where(F.col("flow") == total_flow)
              .select("portfolio_id", F.col("product").alias("_upper_group"),
                      (F.col("value") * F.lit(1000.0)).alias("target")))
    rows = cap.join(groups, "technology", "left").withColumn("_upper_group", F.upper("group"))
    targets = (rows.select("portfolio_id", "group", "_upper_group").distinct()
               .join(totals, ["portfolio_id", "_upper_group"])
               .select("portfolio_id", "group", "target"))
    out = calibrate_to_totals(rows, ["portfolio_id"], "group", "capacity_mw", targets)
    return out.select("portfolio_id", "technology", "group", "capacity_mw")


def weighted_remap(df: DataFrame, crosswalk: DataFrame, source: str, value: str) -> DataFrame:
    """Replace ``source`` labels by weighted targets; unmatched rows pass through.

    ``crosswalk`` holds (source, target, weight).  A source with several
    targets gives one row per target with ``value * weight``.
    """
    cw = broadcast_if_small(crosswalk.select(F.col("source").alias(source), "target", "weight"))
    out = df.join(cw, source, "left")
    return (out.withColumn("technology", F.coalesce(F.col("target"), F.col(source)))
            .withColumn(value, F.col(value) * F.coalesce(F.col("weight"), F.lit(1.0)))
            .drop("target", "weight"))


# Fixed remap of older hydro statistics to model technologies: (statistic, technology, weight).
# Small hydro goes half to run-of-river and half to pondage, large hydro to reservoir, and
# pumped storage keeps its capacity under the model name.
HYDRO_CROSSWALK = [("HYDRO/SMALL", "Hydro_RunOfRiver", 0.5), ("HYDRO/SMALL", "Hydro_Pondage", 0.5),
                   ("HYDRO/LARGE", "Hydro_Reservoir", 1.0), ("STORAGE/PUMPED", "Pumped_Storage", 1.0)]


def hydro_crosswalk(spark) -> DataFrame:
    """The fixed hydro remap (:data:`HYDRO_CROSSWALK`) as a DataFrame."""
    return spark.createDataFrame(HYDRO_CROSSWALK, "source string, target string, weight double")


def remapped_statistics(portfolios, scenario_facts, crosswalk: DataFrame) -> DataFrame:
    """Capacity statistics in MW labelled ``PRODUCT/FLOW``, remapped by the crosswalk."""
    stats = (fact_slice(portfolios, scenario_facts)
             .select("portfolio_id", F.concat_ws("/", "product", "flow").alias("source"),
                     (F.col("value") * F.lit(1000.0)).alias("capacity_mw")))
    return weighted_remap(stats, crosswalk, "source", "capacity_mw") \
        .select("portfolio_id", "source", "technology", "capacity_mw")


def residual_hydro_allocation(portfolios, scenario_facts, mapping_rules, tech_shares,
                              tech_dimension, regional_shares,
                              members: Sequence[tuple[str, str]] = (("HYDRO", "LARGE"),
                                                                    ("HYDRO", "SMALL")),
                              classification: str = "Hydro", pond_key: str = "HYDRO_POND",
                              pond_technology: str = "Hydro_Pondage") -> DataFrame:
    """Keep existing regional hydro and spread the rest of the national total by pondage shares.

    Existing: regional rows of the hydro technologies.  Residual: national
    hydro (sum of the members, GW) * 1000 minus the existing sum; it may be
    negative.  It is spread over regions by the pondage factors, named
    ``{pond_technology}_{region}``, and every name is summed.
    """
    rows = regional_rows(portfolios, scenario_facts, mapping_rules, tech_shares, tech_dimension,
                         regional_shares)
    existing = (rows.where((F.col("classification") == classification)
                           & F.col("name").isNotNull())
                .select("portfolio_id", "area", "scenario_code", "year", "name",
                        F.coalesce(F.col("value_mw"), F.lit(0.0)).alias("value_mw")))
    member = F.lit(False)
    for product, flow in members:
        member = member | ((F.col("product") == product) & (F.col("flow") == flow))
    national = (fact_slice(portfolios, scenario_facts).where(member).groupBy("portfolio_id")
                .agg((F.coalesce(F.sum("value"), F.lit(0.0)) * F.lit(1000.0)).alias("_total")))
    kept = existing.groupBy("portfolio_id").agg(F.sum("value_mw").alias("_kept"))
    cases = broadcast_if_small(database_cases(portfolios))
    residual = (cases.join(national, "portfolio_id", "left").join(kept, "portfolio_id", "left")
                .withColumn("_residual", F.coalesce(F.col("_total"), F.lit(0.0))
                            - F.coalesce(F.col("_kept"), F.lit(0.0))))
    pond = regional_shares.where(F.col("split_key") == pond_key)
    spread = (residual.join(pond, ["scenario_code", "year", "area"])
              .select("portfolio_id",
                      F.concat(F.lit(pond_technology + "_"), F.col("region")).alias("name"),
                      (F.col("_residual") * F.col("factor")).alias("value_mw")))
    return (union_tables([existing.select("portfolio_id", "name", "value_mw"), spread])
            .groupBy("portfolio_id", "name").agg(F.sum("value_mw").alias("value_mw")))


# ---- workbook capacity sheets --------------------------------------------------

SHEET_KEYS = ("capacity_sheet", "label", "technology")

# How the labels of a capacity sheet's rows begin, and the category each means.
LABEL_CATEGORIES = {"net capacity": "Capacity", "stand-alone battery power": "Battery_Capacity",
                    "battery power at solar sites": "Battery_Capacity"}


def yearly_sheets(capacity_sheets: DataFrame) -> DataFrame:
    """The table of capacity sheets with its year columns named by the year."""
    years = [F.col(c).alias(c[1:]) for c in capacity_sheets.columns if c[0] == "y" and c[1:].isdigit()]
    return capacity_sheets.select("area", *SHEET_KEYS, *years)


def label_categories(sheets: DataFrame) -> DataFrame:
    """``label`` and ``category`` of the labels that mean capacity; case and outer blanks don't matter."""
    category = F.coalesce(*[F.when(F.lower(F.trim("label")).startswith(start), F.lit(name))
                            for start, name in LABEL_CATEGORIES.items()])
    return sheets.select("label", category.alias("category")).distinct().where("category is not null")


def workbook_cases(portfolios: DataFrame) -> DataFrame:
    """Portfolios whose capacity comes from a labelled capacity sheet."""
    return (portfolios.where((F.col("setup_method") == "workbook")
                             & F.col("capacity_sheet").isNotNull())
            .select("portfolio_id", *[c for c in ["area"] if c in portfolios.columns], "capacity_sheet", "year"))


def sheet_rows(sheet: DataFrame, labels: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Labelled sheet rows of each workbook portfolio's year, with their category.

    ``sheet`` is wide as delivered: ``area`` (optional; sheets of several areas may share a name),
    ``capacity_sheet``, ``label`` (the row
    label), ``technology`` (raw text) and one column per year named by the
    year; or already long with ``year`` and ``value`` columns (see
    :func:`sheet_from_cells`).  ``labels`` maps ``label`` to ``category``;
    labels match case-sensitively.  Technology names are cleaned (brackets
    removed, spaces to underscores).  Columns: portfolio_id, technology,
    category, value (as delivered, GW).
    """
    from gridcase.functions.labels import clean_label
    area = [c for c in ["area"] if c in sheet.columns]
    if "year" in sheet.columns and "value" in sheet.columns:
        long = sheet.select(*area, *SHEET_KEYS, "year", "value")
    else:
        years = [c for c in sheet.columns if c.isdigit()]
        long = (sheet.unpivot([*area, *SHEET_KEYS], years, "year", "value")
                .withColumn("year", F.col("year").cast("int")))
    cases = broadcast_if_small(workbook_cases(portfolios))
    return (long.join(broadcast_if_small(labels.select("label", "category").distinct()), "label")
            .join(cases, [*area, "capacity_sheet", "year"])
            .select("portfolio_id", clean_label("technology").alias("technology"), "category",
                    "value"))


def sheet_from_cells(cells: DataFrame, label_header: str = "Unnamed: 0",
                     technology_header: str = "Unnamed: 1", header_row: int = 1) -> DataFrame:
    """Long capacity sheet rows from workbook cells (:mod:`gridcase.sources.workbooks`).

    The sheet name is the capacity sheet's name.  Each row below the header
    row gives its label and technology cells and one value per column whose
    header is a year.  Columns: capacity_sheet, label, technology, year, value.
    """
    from gridcase.sources.workbooks import sheet_table
    table = sheet_table(cells, header_row)
    row_key = ["path", "sheet", "row"]
    labels = table.where(F.col("header") == label_header) \
        .select(*row_key, F.col("value").alias("label"))
    techs = table.where(F.col("header") == technology_header) \
        .select(*row_key, F.col("value").alias("technology"))
    years = (table.where(F.col("header").rlike(r"^[0-9]{4}(\.0)?$"))
             .select(*row_key, F.col("header").try_cast("double").cast("int").alias("year"),
                     F.when(F.col("kind") == "n", F.col("value").try_cast("double"))
                     .alias("value")))
    return (years.join(labels, row_key).join(techs, row_key)
            .select(F.col("sheet").alias("capacity_sheet"), "label", "technology", "year",
                    "value"))


def labelled_capacity(sheet: DataFrame, labels: DataFrame, portfolios: DataFrame,
                      category: str = "Capacity") -> DataFrame:
    """One year's technology capacity in MW from each workbook portfolio's sheet.

    Keeps the rows whose label maps to ``category`` and converts GW to MW.
    Columns: portfolio_id, technology, capacity_mw.
    """
    rows = sheet_rows(sheet, labels, portfolios).where(F.col("category") == category)
    return rows.select("portfolio_id", "technology",
                       (F.col("value") * F.lit(1000.0)).alias("capacity_mw"))


def collapse_category(rows: DataFrame, cases: DataFrame, member: str, name: str,
                      keep: str = "Capacity", value: str = "value") -> DataFrame:
    """Rows of category ``keep`` plus, per case, one row ``name`` summing category ``member``.

    The appended row is 0 when a case has no ``member`` rows (or only null
    values).  Columns: portfolio_id, technology, ``value``.
    """
    kept = rows.where(F.col("category") == keep).select("portfolio_id", "technology", value)
    sums = (rows.where(F.col("category") == member).groupBy("portfolio_id")
            .agg(F.sum(value).alias("_sum")))
    total = (cases.select("portfolio_id").join(sums, "portfolio_id", "left")
             .select("portfolio_id", F.lit(name).alias("technology"),
                     F.coalesce(F.col("_sum"), F.lit(0.0)).alias(value)))
    return kept.unionByName(total)


def workbook_capacity(sheet: DataFrame, labels: DataFrame, portfolios: DataFrame,
                      battery_category: str = "Battery_Capacity",
                      battery: str = "Battery") -> DataFrame:
    """Capacity in MW of each workbook portfolio: its plant rows plus one battery row."""
    rows = sheet_rows(sheet, labels, portfolios)
    out = collapse_category(rows, workbook_cases(portfolios), battery_category, battery)
    return out.select("portfolio_id", "technology",
                      (F.col("value") * F.lit(1000.0)).alias("capacity_mw"))


# ---- limits and firm capacity -----------------------------------------------------

def capacity_limits(max_capacity: DataFrame) -> DataFrame:
    """Largest capacity in MW per area, technology and region, one row per limit.

    ``max_capacity`` has one column per compass suffix; a region is named by its area and suffix.
    """
    suffixes = [c for c in max_capacity.columns if c not in ("area", "technology")]
    return (max_capacity.unpivot(["area", "technology"], suffixes, "suffix", "max_capacity_mw")
            .where(F.col("max_capacity_mw").isNotNull())
            .select("area", "technology", F.concat("area", "suffix").alias("region"), "max_capacity_mw"))


def attach_max_capacity(regional: DataFrame, max_capacity: DataFrame) -> DataFrame:
    """Align regional capacity with the limits of :func:`capacity_limits` by object name.

    A name with a limit but no capacity keeps its limit with a null portfolio; a name without a limit
    gets a null limit.
    """
    limits = capacity_limits(max_capacity).select("area", object_name("technology", "region").alias("name"), "max_capacity_mw")
    return (regional.where(F.col("name").isNotNull())
            .select("area", "portfolio_id", "name", "value_mw")
            .join(limits, ["area", "name"], "full")
            .select("area", "name", "portfolio_id", "value_mw", "max_capacity_mw"))


def firm_capacity(regional: DataFrame, tech_dimension: DataFrame, contributions: DataFrame,
                  by: str = "category") -> DataFrame:
    """Firm capacity per portfolio, region and ``by``: sum of capacity times contribution.

    Regional rows (portfolio_id, technology, region, value_mw) are matched to
    the dimension's ``by`` attribute and to ``contributions`` (technology,
    contribution; of several for one technology the smallest) with inner joins, so technologies missing from either are
    left out, as they contribute nothing firm.
    """
    dim = broadcast_if_small(tech_dimension.select("technology", F.col(by).alias("group"))
                             .distinct())
    contrib = broadcast_if_small(contributions.groupBy("technology")
                                 .agg(F.min("contribution").alias("contribution")))
    rows = (regional.where(F.col("region").isNotNull())
            .join(dim, "technology").join(contrib, "technology"))
    return (rows.groupBy("portfolio_id", "region", "group")
            .agg(F.coalesce(F.sum(F.col("value_mw") * F.col("contribution")), F.lit(0.0))
                 .alias("firm_mw"))
            .withColumnRenamed("group", by))


# ---- SQL statements of the same results (DuckDB dialect) --------------------
# Independent restatements over the raw tables, used to check the plans.

_CURRENT = "('direct', 'subtract', 'double addition', 'split', 'split addition', " \
           "'split and split addition')"
_POOLED = "('split addition', 'split and split addition')"

CAPACITY_CTE = """
WITH cases AS (
    SELECT portfolio_id, publication, scenario_code, area, year FROM portfolios
    WHERE setup_method = 'database'
), ranked AS (
    SELECT c.portfolio_id, upper(trim(f.product)) AS product, f.flow, f.value,
           row_number() OVER (PARTITION BY c.portfolio_id, upper(trim(f.product)), f.flow
                              ORDER BY f.loaded_at DESC, f.fact_id DESC) AS version_rank
    FROM scenario_facts f
    JOIN cases c USING (publication, scenario_code, area, year)
    WHERE f.category = 'Capacity'
), slice AS (
    SELECT portfolio_id, product, flow, value FROM ranked WHERE version_rank = 1
), shares AS (
    SELECT DISTINCT scenario_code, year, technology, split FROM tech_shares
), grid AS (
    SELECT c.*, r.rule_id, r.technology, r.process, r.classification,
           r.product AS p1, r.flow AS f1, r.product2 AS p2, r.flow2 AS f2,
           r.product3 AS p3, r.flow3 AS f3
    FROM cases c CROSS JOIN mapping_rules r
), vals AS (
    SELECT g.*, s1.value AS v1,
           CASE WHEN g.process IN ('subtract', 'addition', 'double addition', 'split addition',
                                   'split and split addition') THEN s2.value END AS v2,
           CASE WHEN g.process = 'double addition' THEN s3.value END AS v3,
           sh.split
    FROM grid g
    LEFT JOIN slice s1 ON s1.portfolio_id = g.portfolio_id AND s1.product = g.p1
                      AND s1.flow = g.f1
    LEFT JOIN slice s2 ON s2.portfolio_id = g.portfolio_id AND s2.product = g.p2
                      AND s2.flow = g.f2
    LEFT JOIN slice s3 ON s3.portfolio_id = g.portfolio_id AND s3.product = g.p3
                      AND s3.flow = g.f3
    LEFT JOIN shares sh ON sh.scenario_code = g.scenario_code AND sh.year = g.year
                       AND sh.technology = g.technology
), based AS (
    SELECT *, CASE WHEN process = 'split and split addition' THEN v1 * split ELSE v1 END AS base
    FROM vals
), pooled AS (
    SELECT *, sum(CASE WHEN process IN """ + _POOLED + """ THEN base END)
                  OVER (PARTITION BY portfolio_id, p2, f2) AS pool
    FROM based
), mapped AS (
    SELECT *, coalesce(1000.0 * CASE process
        WHEN 'direct' THEN v1
        WHEN 'subtract' THEN v1 - v2
        WHEN 'addition' THEN v1 + v2
        WHEN 'double addition' THEN v1 + v2 + v3
        WHEN 'split' THEN v1 * split
        WHEN 'split addition' THEN base + CASE WHEN pool <> 0 THEN v2 * base / pool END
        WHEN 'split and split addition' THEN base + CASE WHEN pool <> 0 THEN v2 * base / pool END
        END, 0.0) AS capacity_mw
    FROM pooled
), keys AS (
    SELECT d.technology, s.*
    FROM (SELECT DISTINCT technology, reg_split_category FROM tech_dimension) d
    JOIN regional_shares s ON s.split_key = d.reg_split_category
), regional AS (
    SELECT m.portfolio_id, m.area, m.rule_id, m.technology, m.classification, m.capacity_mw,
           rs.region, rs.factor, m.technology || '_' || rs.region AS name,
           m.capacity_mw * rs.factor AS value_mw
    FROM mapped m
    LEFT JOIN keys rs ON rs.technology = m.technology AND rs.scenario_code = m.scenario_code
                     AND rs.year = m.year AND rs.area = m.area
    WHERE m.process IN """ + _CURRENT + """
)
"""


def _process_sql(processes: str) -> str:
    return CAPACITY_CTE + f"""
SELECT portfolio_id, technology, capacity_mw FROM mapped WHERE process IN {processes}
"""


TECHNOLOGY_CAPACITY_SQL = CAPACITY_CTE + """
SELECT portfolio_id, technology, classification, capacity_mw FROM mapped
WHERE process IN """ + _CURRENT + "\n"
CAPACITY_DIRECT_SQL = _process_sql("('direct')")
CAPACITY_DIFFERENCE_SQL = _process_sql("('subtract')")
CAPACITY_SUM2_SQL = _process_sql("('addition')")
CAPACITY_SUM3_SQL = _process_sql("('double addition')")
CAPACITY_SPLIT_SQL = _process_sql("('split')")
CAPACITY_POOLED_SQL = _process_sql(_POOLED)

TECHNOLOGY_EFFICIENCY_SQL = CAPACITY_CTE + """, eff_ranked AS (
    SELECT c.portfolio_id, upper(trim(f.product)) AS product, f.flow, f.value,
           row_number() OVER (PARTITION BY c.portfolio_id, upper(trim(f.product)), f.flow
                              ORDER BY f.loaded_at DESC, f.fact_id DESC) AS version_rank
    FROM scenario_facts f
    JOIN cases c USING (publication, scenario_code, area, year)
    WHERE f.category = 'Efficiency' AND f.unit = '%'
)
SELECT g.portfolio_id, g.technology, g.classification, e.value AS efficiency_pct
FROM grid g
LEFT JOIN eff_ranked e ON e.portfolio_id = g.portfolio_id AND e.product = g.p1
                      AND e.flow = g.f1 AND e.version_rank = 1
WHERE g.process IN """ + _CURRENT + "\n"

HYDRO_RESPLIT_SQL = CAPACITY_CTE + """, pools AS (
    SELECT portfolio_id, sum(value) AS pool FROM slice
    WHERE (product = 'HYDRO' AND flow = 'LARGE') OR (product = 'HYDRO' AND flow = 'SMALL')
    GROUP BY portfolio_id
)
SELECT c.portfolio_id, r.technology, 1000.0 * coalesce(p.pool, 0.0) * sh.split AS capacity_mw
FROM cases c
CROSS JOIN (SELECT technology FROM mapping_rules
            WHERE process = 'split' AND classification = 'Hydro') r
JOIN shares sh ON sh.scenario_code = c.scenario_code AND sh.year = c.year
              AND sh.technology = r.technology AND sh.split IS NOT NULL
LEFT JOIN pools p ON p.portfolio_id = c.portfolio_id
"""

REGIONAL_CAPACITY_SQL = CAPACITY_CTE + """
SELECT portfolio_id, technology, region, name, capacity_mw, value_mw FROM regional
"""

RENEWABLE_CAPACITY_SQL = CAPACITY_CTE + """
SELECT portfolio_id, technology, region, name, value_mw FROM regional
WHERE classification IN ('Wind', 'Solar') AND value_mw > 0
"""

CAPACITY_COMPARISON_SQL = CAPACITY_CTE + """, named AS (
    SELECT * FROM regional WHERE name IS NOT NULL
), sums AS (
    SELECT portfolio_id, name, sum(value_mw) AS total FROM named GROUP BY portfolio_id, name
)
SELECT n.area, n.name, c.portfolio_id, round_even(s.total * 1000, 0) / 1000 AS capacity_mw
FROM (SELECT DISTINCT area, name FROM named) n
JOIN cases c ON c.area = n.area
LEFT JOIN sums s ON s.portfolio_id = c.portfolio_id AND s.name = n.name
"""

CALIBRATE_TO_TOTALS_SQL = CAPACITY_CTE + """, groups AS (
    SELECT technology, min(category) AS grp FROM tech_dimension GROUP BY technology
), grouped AS (
    SELECT m.portfolio_id, m.technology, g.grp, m.capacity_mw
    FROM mapped m LEFT JOIN groups g USING (technology)
    WHERE m.process IN """ + _CURRENT + """
), totals AS (
    SELECT portfolio_id, product AS upper_grp, value * 1000.0 AS target FROM slice
    WHERE flow = 'TOTAL'
), sums AS (
    SELECT portfolio_id, grp, sum(capacity_mw) AS total FROM grouped
    WHERE grp IS NOT NULL GROUP BY portfolio_id, grp
), factors AS (
    SELECT s.portfolio_id, s.grp,
           coalesce(CASE WHEN s.total <> 0 THEN t.target / s.total END, 0.0) AS factor
    FROM sums s LEFT JOIN totals t ON t.portfolio_id = s.portfolio_id
                                  AND t.upper_grp = upper(s.grp)
)
SELECT r.portfolio_id, r.technology, r.grp AS "group",
       r.capacity_mw * CASE WHEN r.grp IS NULL THEN 1.0 ELSE f.factor END AS capacity_mw
FROM grouped r LEFT JOIN factors f ON f.portfolio_id = r.portfolio_id AND f.grp = r.grp
"""

WEIGHTED_REMAP_SQL = CAPACITY_CTE + """, crosswalk(source, target, weight) AS (
    VALUES """ + ", ".join(f"('{a}', '{b}', {w})" for a, b, w in HYDRO_CROSSWALK) + """
), stats AS (
    SELECT portfolio_id, product || '/' || flow AS source, value * 1000.0 AS capacity_mw
    FROM slice
)
SELECT s.portfolio_id, s.source, coalesce(c.target, s.source) AS technology,
       s.capacity_mw * coalesce(c.weight, 1.0) AS capacity_mw
FROM stats s LEFT JOIN crosswalk c USING (source)
"""

RESIDUAL_HYDRO_ALLOCATION_SQL = CAPACITY_CTE + """, existing AS (
    SELECT portfolio_id, name, coalesce(value_mw, 0.0) AS value_mw FROM regional
    WHERE classification = 'Hydro' AND name IS NOT NULL
), national AS (
    SELECT portfolio_id, coalesce(sum(value), 0.0) * 1000.0 AS total FROM slice
    WHERE product = 'HYDRO' AND flow IN ('LARGE', 'SMALL') GROUP BY portfolio_id
), kept AS (
    SELECT portfolio_id, sum(value_mw) AS kept FROM existing GROUP BY portfolio_id
), residual AS (
    SELECT c.portfolio_id, c.scenario_code, c.year, c.area,
           coalesce(n.total, 0.0) - coalesce(k.kept, 0.0) AS residual
    FROM cases c LEFT JOIN national n USING (portfolio_id) LEFT JOIN kept k USING (portfolio_id)
), spread AS (
    SELECT r.portfolio_id, 'Hydro_Pondage_' || p.region AS name, r.residual * p.factor AS value_mw
    FROM residual r JOIN regional_shares p
      ON p.scenario_code = r.scenario_code AND p.year = r.year AND p.area = r.area
     AND p.split_key = 'HYDRO_POND'
)
SELECT portfolio_id, name, sum(value_mw) AS value_mw
FROM (SELECT * FROM existing UNION ALL SELECT * FROM spread)
GROUP BY portfolio_id, name
"""


LABELLED_CAPACITY_SQL = """
WITH cells AS (
    FROM capacity_sheets UNPIVOT INCLUDE NULLS (value FOR column_year IN (y2023, y2030, y2035, y2040, y2050))
)
SELECT portfolio_id, replace(translate(technology, '[]', ''), ' ', '_') AS technology, 1000 * value AS capacity_mw
FROM portfolios p JOIN cells c ON c.area = p.area AND c.capacity_sheet = p.capacity_sheet AND column_year = 'y' || year
WHERE setup_method = 'workbook' AND lower(trim(label)) LIKE 'net capacity%'
"""

BATTERY_COLLAPSE_SQL = LABELLED_CAPACITY_SQL + """
UNION ALL
SELECT p.portfolio_id, 'Battery', coalesce(1000 * sum(value), 0)
FROM portfolios p LEFT JOIN (UNPIVOT capacity_sheets ON COLUMNS('y[0-9]+') INTO NAME column_year VALUE value) c
  ON c.area = p.area AND c.capacity_sheet = p.capacity_sheet AND column_year = 'y' || year
 AND (lower(trim(label)) LIKE 'stand-alone battery power%' OR lower(trim(label)) LIKE 'battery power at solar sites%')
WHERE setup_method = 'workbook' AND p.capacity_sheet IS NOT NULL
GROUP BY p.portfolio_id
"""

FIRM_CAPACITY_SQL = f"""
SELECT portfolio_id, region, category, coalesce(sum(value_mw * contribution), 0) AS firm_mw
FROM ({REGIONAL_CAPACITY_SQL}) JOIN (SELECT DISTINCT technology, category FROM tech_dimension) USING (technology)
JOIN (SELECT technology, min(contribution) AS contribution FROM capacity_contributions GROUP BY technology) USING (technology)
WHERE region IS NOT NULL
GROUP BY portfolio_id, region, category
"""

MAX_CAPACITY_ALIGNMENT_SQL = f"""
WITH limits AS (
    SELECT area, technology || '_' || area || suffix AS name, max_capacity_mw
    FROM (UNPIVOT max_capacity ON COLUMNS(* EXCLUDE (area, technology)) INTO NAME suffix VALUE max_capacity_mw)
), planned AS (
    SELECT area, portfolio_id, r.name, value_mw FROM ({REGIONAL_CAPACITY_SQL}) r JOIN portfolios p USING (portfolio_id)
    WHERE r.name IS NOT NULL
)
SELECT area, name, portfolio_id, value_mw, max_capacity_mw FROM planned FULL JOIN limits USING (area, name)
"""
