"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads the raw tables with declared schemas
(``sources.tables``), runs one plan from ``gridcase.plans`` and returns the
result as a lazy DataFrame.  Writers in ``gridcase.sources.files`` turn the
results into the files a model expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.operators.relational import union_tables
from gridcase.plans import calendar as cl
from gridcase.plans import capacity as cp
from gridcase.plans import catalog as ct
from gridcase.plans import checks as ck
from gridcase.plans import demand as dm
from gridcase.plans import ingest as ig
from gridcase.plans import models as md
from gridcase.plans import portfolio_tables as pt
from gridcase.plans import setup as su
from gridcase.session import checkpoint_dir, scratch_folder
from gridcase.sources import files
from gridcase.sources.tables import CSV_LOAD_SCHEMA, Tables, read_csv_table
from gridcase.sources.workbooks import workbook_files
from gridcase.sources.xml_exports import (read_documents, read_merged_document, shred_exports, update_documents,
                                          write_documents, write_merged_document)


def _demand_load(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return dm.allocated_load(t.hourly_load, t.portfolios, t.flex_index, t.demand_shares), t


# ---- ingest -----------------------------------------------------------------

def load_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean, de-duplicated hourly demand with normalized end-use names."""
    return ig.load_ingest(Tables(spark, base).hourly_load)


def workbook_load_ingest(spark: SparkSession, base: str, workbooks: str) -> DataFrame:
    """Hourly demand of each portfolio, read from the demand workbooks below ``workbooks``."""
    return ig.workbook_load(workbook_files(spark, workbooks), Tables(spark, base).portfolios)


def csv_load_ingest(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Hourly demand from CSV files at ``path``; lines with impossible dates are written to ``quarantine``."""
    load, impossible = ig.dated_load(read_csv_table(
        spark, path, CSV_LOAD_SCHEMA, exact=("area", "scenario_code", "end_use")))
    impossible.write.mode("overwrite").parquet(quarantine or scratch_folder(spark, "impossible-dates"))
    return load


def hourly_load_check(spark: SparkSession, base: str) -> DataFrame:
    """Missing, negative and far too large hours of each series, as runs of consecutive hours."""
    return ck.hourly_load_check(ig.load_by_year(Tables(spark, base).hourly_load))


def load_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw hourly rows the ingest rejects or supersedes, with the reason."""
    return ig.load_quarantine(Tables(spark, base).hourly_load)


def load_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every repeated delivery of an hour's demand after the first."""
    return ig.load_revisions(Tables(spark, base).hourly_load, scratch_folder(spark, "load-revisions"))


def facts_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current scenario statistics: one value per natural key, latest restatement winning."""
    return ig.facts_current(Tables(spark, base).scenario_facts)


# ---- demand -----------------------------------------------------------------

def regional_demand(spark: SparkSession, base: str) -> DataFrame:
    """Hourly end-use demand per portfolio split over regions and scaled."""
    t = Tables(spark, base)
    return dm.regional_demand(t.hourly_load, t.portfolios, t.flex_index, t.demand_shares)


def total_load(spark: SparkSession, base: str) -> DataFrame:
    """Rounded hourly total load per portfolio and region with its hour pattern."""
    load, _ = _demand_load(spark, base)
    return dm.total_load_from(load)


def end_use_load(spark: SparkSession, base: str) -> DataFrame:
    """Hourly load per portfolio and end use over all regions (check output)."""
    load, _ = _demand_load(spark, base)
    return dm.end_use_load_from(load)


def shiftable_load(spark: SparkSession, base: str) -> DataFrame:
    """Hourly shiftable demand per portfolio, region and shift class."""
    load, t = _demand_load(spark, base)
    return dm.shiftable_load_from(load, t.flex_index)


def sheddable_load(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sheddable demand per portfolio, region and shed class."""
    load, t = _demand_load(spark, base)
    return dm.sheddable_load_from(load, t.flex_index)


def native_load(spark: SparkSession, base: str) -> DataFrame:
    """Hourly native load: rounded total minus unrounded shiftable load."""
    load, t = _demand_load(spark, base)
    return dm.native_load_from(load, t.flex_index)


def daily_shift_limits(spark: SparkSession, base: str) -> DataFrame:
    """Daily energy limit (GWh) of each shift object, dense over its days."""
    load, t = _demand_load(spark, base)
    return dm.daily_shift_limits_from(load, t.flex_index)


def bid_quantities(spark: SparkSession, base: str) -> DataFrame:
    """Bid quantity of each shift object: peak shiftable load times max scale."""
    load, t = _demand_load(spark, base)
    return dm.bid_quantities_from(load, t.flex_index)


def shift_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Max and min shift bounds per region and shift duration."""
    load, t = _demand_load(spark, base)
    return dm.shift_bounds_from(load, t.flex_index)


def aluminium_energy_limit(spark: SparkSession, base: str) -> DataFrame:
    """Annual energy limit of each aluminium shift object."""
    load, t = _demand_load(spark, base)
    return dm.aluminium_energy_limit_from(load, t.flex_index)


def flex_class_limits(spark: SparkSession, base: str) -> DataFrame:
    """Standardized flexibility index rolled up per shift and shed class."""
    return dm.flex_class_limits(Tables(spark, base).flex_index)


def shed_units(spark: SparkSession, base: str) -> DataFrame:
    """Number of shed units per shed object."""
    load, t = _demand_load(spark, base)
    return dm.shed_units_from(load, t.flex_index)


def shed_unit_size(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of one shed unit per shed object."""
    load, t = _demand_load(spark, base)
    return dm.shed_unit_size_from(load, t.flex_index)


def shed_unit_rating(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rating of one shed unit per shed object."""
    load, t = _demand_load(spark, base)
    return dm.shed_unit_rating_from(load, t.flex_index)


def end_use_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Hourly load scaled so each end use meets its annual energy target."""
    t = Tables(spark, base)
    return dm.end_use_calibration(t.hourly_load, t.end_use_targets)


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive statistics of current hourly load per series."""
    return dm.load_summary(Tables(spark, base).hourly_load)


def regional_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Energy by end use and region per portfolio, zero-filled, with a TOTAL column."""
    load, _ = _demand_load(spark, base)
    return dm.regional_crosstab_from(load)


def load_profile_export(spark: SparkSession, base: str) -> DataFrame:
    """Long form of the hourly profile files (total, native, shift, shed)."""
    load, t = _demand_load(spark, base)
    return dm.load_profiles_long(load, t.flex_index)


def load_profile_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the hourly profile files and return their lines as they stand in the files.

    One file per portfolio and kind (total, native, shift, shed) below ``folder`` (default: the shared
    checkpoint folder, where they are compressed).  ``first_field`` is the hour's pattern and ``n_fields``
    the number of fields.
    """
    t, compression = Tables(spark, base), "none" if folder else "gzip"
    folder = folder or scratch_folder(spark, "load-profile-files")
    load = dm.allocated_load(t.hourly_load, t.portfolios, t.flex_index, t.demand_shares, whole_years=True)
    hours = dm.rounded_cells(dm.hourly_cells(load, t.flex_index)).withColumnRenamed("kind", "file")
    su.write_years(hours, t.portfolios, folder, ["portfolio_id", "file"], compression)
    return files.read_numbered_lines(spark, folder).select(
        F.col("portfolio_id").cast("long"), "file", "line_no", "line", files.first_field("line").alias("first_field"),
        files.field_count("line").alias("n_fields"))


def regional_series_fill(spark: SparkSession, base: str) -> DataFrame:
    """Per-region demand profiles with zero-filled missing regions."""
    load = _stored(load_ingest(spark, base).drop("reading_id"), scratch_folder(spark, "clean-load"))
    return dm.regional_series_fill(load, Tables(spark, base).demand_shares)


# ---- capacity ---------------------------------------------------------------



def _capacity_tables(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return (t.portfolios, t.scenario_facts, t.mapping_rules, t.tech_shares, t.tech_dimension,
            t.regional_shares)


def technology_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Capacity in MW per database portfolio and technology of the rule table."""
    p, f, r, s, _, _ = _capacity_tables(spark, base)
    return cp.technology_capacity(p, f, r, s)


def _process(spark: SparkSession, base: str, processes) -> DataFrame:
    p, f, r, s, _, _ = _capacity_tables(spark, base)
    return cp.capacity_of_process(p, f, r, s, processes)


def capacity_direct(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of technologies mapped one-to-one from a statistic."""
    return _process(spark, base, ["direct"])


def capacity_difference(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of technologies defined as one statistic minus another."""
    return _process(spark, base, ["subtract"])


def capacity_sum2(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of technologies defined as the sum of two statistics."""
    return _process(spark, base, ["addition"])


def capacity_sum3(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of technologies defined as the sum of three statistics."""
    return _process(spark, base, ["double addition"])


def capacity_split(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of technologies taking a scenario and year share of one statistic."""
    return _process(spark, base, ["split"])


def capacity_pooled(spark: SparkSession, base: str) -> DataFrame:
    """Capacity of technologies receiving a pro-rata part of a pooled statistic."""
    p, f, r, s, _, _ = _capacity_tables(spark, base)
    return cp.capacity_of_process(p, f, r, s, cp.POOLED)


def technology_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Efficiency in percent of each mapped technology."""
    p, f, r, _, _, _ = _capacity_tables(spark, base)
    return cp.technology_efficiency(p, f, r)


def efficiency_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Efficiency of each technology side by side for the portfolios of an area."""
    p, f, r, _, _, _ = _capacity_tables(spark, base)
    return cp.efficiency_comparison(p, f, r)


def hydro_resplit(spark: SparkSession, base: str) -> DataFrame:
    """Pooled large and small hydro redistributed to hydro subtypes by share."""
    p, f, r, s, _, _ = _capacity_tables(spark, base)
    return cp.hydro_resplit(p, f, r, s)


def regional_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Technology capacity allocated to the regions of each portfolio's area."""
    return cp.regional_capacity(*_capacity_tables(spark, base))


def renewable_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Regional wind and solar capacity above zero."""
    return cp.renewable_capacity(*_capacity_tables(spark, base))


def capacity_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Regional capacity per object name across the portfolios of each area."""
    return cp.capacity_comparison(*_capacity_tables(spark, base))


def calibrate_to_totals(spark: SparkSession, base: str) -> DataFrame:
    """Technology capacity calibrated to the statistics' category totals."""
    p, f, r, s, d, _ = _capacity_tables(spark, base)
    return cp.calibrated_capacity(p, f, r, s, d)


def weighted_remap(spark: SparkSession, base: str) -> DataFrame:
    """Hydro statistics remapped to model technologies by fixed weights."""
    p, f, _, _, _, _ = _capacity_tables(spark, base)
    return cp.remapped_statistics(p, f, cp.hydro_crosswalk(spark))


def residual_hydro_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Existing regional hydro kept, the national residual spread by pondage shares."""
    return cp.residual_hydro_allocation(*_capacity_tables(spark, base))


def labelled_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Technology capacity of each workbook portfolio from the labelled sheet it names."""
    t = Tables(spark, base)
    sheets = cp.yearly_sheets(t.capacity_sheets)
    return cp.labelled_capacity(sheets, cp.label_categories(sheets), t.portfolios)


def battery_collapse(spark: SparkSession, base: str) -> DataFrame:
    """The same capacity with all battery rows of a portfolio summed into one."""
    t = Tables(spark, base)
    sheets = cp.yearly_sheets(t.capacity_sheets)
    return cp.workbook_capacity(sheets, cp.label_categories(sheets), t.portfolios)


def firm_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Firm capacity per portfolio, region and technology category."""
    t = Tables(spark, base)
    return cp.firm_capacity(cp.regional_rows(*_capacity_tables(spark, base)), t.tech_dimension, t.capacity_contributions)


def max_capacity_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Regional capacity beside the largest capacity that may be built, by object name."""
    return cp.attach_max_capacity(cp.regional_rows(*_capacity_tables(spark, base)), Tables(spark, base).max_capacity)


def missing_factor_check(spark: SparkSession, base: str) -> DataFrame:
    """Technologies with positive capacity and no regional factor."""
    return ck.missing_factor_check(cp.regional_rows(*_capacity_tables(spark, base)))


def capacity_conservation_check(spark: SparkSession, base: str) -> DataFrame:
    """Technologies whose regional sum misses the national value by more than 0.5 MW."""
    return ck.capacity_conservation_check(cp.regional_rows(*_capacity_tables(spark, base)))


def capacity_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Capacity totals per classification before and after regional allocation."""
    return ck.capacity_reconciliation(cp.regional_rows(*_capacity_tables(spark, base)))


def empty_portfolio_check(spark: SparkSession, base: str) -> DataFrame:
    """Database portfolios whose statistics slice is empty."""
    t = Tables(spark, base)
    return ck.empty_portfolio_check(t.portfolios, t.scenario_facts)


def duplicate_keys_check(spark: SparkSession, base: str) -> DataFrame:
    """Keys occurring more than once in the lookup tables."""
    t = Tables(spark, base)
    return ck.duplicate_keys_check(t.tech_dimension, t.flex_index, t.tech_shares,
                                   t.demand_shares, t.mapping_rules)


# ---- catalog ----------------------------------------------------------------

def _stored_elements(spark: SparkSession, base: str) -> DataFrame:
    """The elements of all exports, parsed once and kept below the checkpoint folder."""
    folder = scratch_folder(spark, "export-elements")
    shred_exports(Tables(spark, base).model_exports).write.parquet(folder)
    return spark.read.parquet(folder)


def export_objects(spark: SparkSession, base: str) -> DataFrame:
    """Every named object of the model exports with type, identifiers and first node."""
    return ct.export_objects(_stored_elements(spark, base))


def generator_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every mapped technology in every region, with class attributes."""
    t = Tables(spark, base)
    return ct.generator_catalog(t.mapping_rules, t.regional_shares, t.tech_dimension)


def plant_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every plant of the model exports with its region and class attributes."""
    return ct.plant_catalog(_stored_elements(spark, base), Tables(spark, base).tech_dimension)


def flex_catalog_declared(spark: SparkSession, base: str) -> DataFrame:
    """Every shift and shed class in every region."""
    t = Tables(spark, base)
    return ct.flex_catalog_declared(t.tech_dimension, t.regional_shares)


def flex_catalog_exported(spark: SparkSession, base: str) -> DataFrame:
    """Demand-flexibility objects of the exports with region and class."""
    t = Tables(spark, base)
    return ct.flex_catalog_exported(t.model_exports, t.tech_dimension)


def node_catalog_exported(spark: SparkSession, base: str) -> DataFrame:
    """Network objects of the exports with class attributes."""
    t = Tables(spark, base)
    return ct.node_catalog_exported(t.model_exports, t.tech_dimension)


def node_catalog_declared(spark: SparkSession, base: str) -> DataFrame:
    """Declared network objects per region and per area."""
    t = Tables(spark, base)
    return ct.node_catalog_declared(t.tech_dimension, t.regional_shares)


def line_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Transmission lines of the exports with their end nodes."""
    return ct.line_catalog(Tables(spark, base).model_exports)


def emission_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Emission objects with the pollutant derived from the name."""
    return ct.emission_catalog(Tables(spark, base).model_exports)


def class_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Reserves, variables, fuels and fuel contracts with class attributes."""
    t = Tables(spark, base)
    return ct.class_catalog(t.model_exports, t.tech_dimension)


def object_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Per generator, every descendant attribute with its values in document order."""
    return ct.object_attributes(Tables(spark, base).model_exports)


def property_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct property names used by generators across all exports."""
    return ct.property_vocabulary(Tables(spark, base).model_exports)


def property_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Generators grouped by the multiset of their property names."""
    return ct.property_signatures(Tables(spark, base).model_exports)


def subset_names(model_exports: DataFrame, technology: str = "Wind_Onshore") -> DataFrame:
    """Default subset: the generators of one technology, in every region."""
    objs = ct.objects(shred_exports(model_exports), ["Generator"])
    return objs.where(objs["name"].startswith(technology + "_")).select("name").distinct()


def export_subset(spark: SparkSession, base: str) -> DataFrame:
    """Generators copied into subset documents (default: onshore wind in every region)."""
    exports = Tables(spark, base).model_exports
    return ct.export_subset(exports, subset_names(exports))


def regional_share_derivation(spark: SparkSession, base: str) -> DataFrame:
    """Each region's share of a technology's exported generator capacity."""
    return ct.regional_share_derivation(Tables(spark, base).model_exports)


def solution_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Declared and exported object families stacked into one catalog."""
    t = Tables(spark, base)
    return ct.solution_catalog(t.mapping_rules, t.regional_shares, t.tech_dimension,
                               _stored_elements(spark, base))


def generator_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Parameters of the technology dimension attached to every declared generator and battery."""
    t = Tables(spark, base)
    return ct.catalog_parameters(t.mapping_rules, t.regional_shares, t.tech_dimension)


# ---- calendar ---------------------------------------------------------------

def calendar_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Calendar attributes of every hour present in the demand data."""
    return cl.calendar_attributes(Tables(spark, base).hourly_load)


def pattern_parse(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Hour patterns of the demand data as timestamps of a year (default: leap year 2020)."""
    return cl.pattern_parse(Tables(spark, base).hourly_load, year)


def chp_min_profile(spark: SparkSession, base: str, year: int = 2030) -> DataFrame:
    """Hourly minimum stable level of each CHP technology for a year (default 2030)."""
    return cl.chp_min_profile(Tables(spark, base).tech_dimension, year)


def load_sheet_matching(spark: SparkSession, base: str) -> DataFrame:
    """The hourly demand sheet chosen for each portfolio."""
    t = Tables(spark, base)
    return cl.load_sheet_matching(t.portfolios, cl.sheet_catalog(t.hourly_load))


# ---- streaming ----------------------------------------------------------------

def load_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw hourly demand into an upserted current table and return that table.

    The stream runs to the end of the available files; its progress and the
    table live in a new folder below the session's checkpoint folder.
    """
    from gridcase import streaming as st
    folder = scratch_folder(spark, "load-upsert")
    stream = st.read_load_stream(spark, f"{base}/hourly_load.parquet")
    st.start_load_upsert(stream, f"{folder}/table", f"{folder}/progress").awaitTermination()
    return st.current_from_versions(spark, f"{folder}/table")


def load_stream_daily_energy(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw hourly demand into daily energy corrected by late rows; return the table."""
    from gridcase import streaming as st
    folder = scratch_folder(spark, "daily-energy")
    stream = st.read_load_stream(spark, f"{base}/hourly_load.parquet")
    st.start_daily_energy(stream, f"{folder}/table", f"{folder}/progress").awaitTermination()
    return st.daily_from_versions(spark, f"{folder}/table")


# ---- whole jobs -----------------------------------------------------------------

def run_capacity_setup(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Write regional capacity and efficiency per portfolio and the comparison per area.

    Returns the number of lines written per output and portfolio (or area).
    """
    checkpoint_dir(spark)
    t = Tables(spark, base)
    outputs = su.capacity_outputs(t.portfolios, t.scenario_facts, t.mapping_rules,
                                  t.tech_shares, t.tech_dimension, t.regional_shares)
    return su.written_files(spark, su.write_capacity_setup(outputs, folder))


def capacity_setup(spark: SparkSession, base: str) -> DataFrame:
    """The whole capacity job, written to a new folder below the checkpoint folder."""
    return run_capacity_setup(spark, base, scratch_folder(spark, "capacity-setup"))


def run_demand_setup(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Write every demand file of every portfolio below ``folder``.

    Returns the number of lines written per output and portfolio.
    """
    checkpoint_dir(spark)
    t = Tables(spark, base)
    outputs = su.demand_outputs(t.hourly_load, t.portfolios, t.flex_index, t.demand_shares)
    return su.written_files(spark, su.write_demand_setup(outputs, folder))


def demand_setup(spark: SparkSession, base: str) -> DataFrame:
    """The whole demand job, written to a new folder below the checkpoint folder."""
    return run_demand_setup(spark, base, scratch_folder(spark, "demand-setup"))


# ---- writers of single outputs ------------------------------------------------------

def write_comparison(rows: DataFrame, portfolios: DataFrame, folder: str, label: str, value: str, **options) -> None:
    """One wide CSV file per area: ``label``, then one column per portfolio of the area.

    A column is named after its portfolio, with the portfolio's id where several have the same name.
    """
    shared = portfolios.groupBy("area", "name").agg((F.count("*") > 1).alias("shared"))
    names = portfolios.join(shared, ["area", "name"]).select("portfolio_id", F.when(
        F.col("shared"), F.concat_ws("_", "name", "portfolio_id")).otherwise(F.col("name")).alias("portfolio"))
    files.write_wide(rows.join(names, "portfolio_id"), folder, ["area"], options.pop("order", label), label, "portfolio",
                     value, label_header=label, drop_nulls=False, **options)


def write_export_objects(spark: SparkSession, base: str, path: str) -> None:
    """The object table of all exports as Parquet, one folder per area."""
    files.write_table(export_objects(spark, base), path, ["area"], fmt="parquet")


def write_export_subset(spark: SparkSession, base: str, folder: str, names=None) -> None:
    """One XML document per export holding the chosen generators (default: onshore wind)."""
    exports = Tables(spark, base).model_exports
    chosen = names if names is not None else subset_names(exports)
    write_documents(ct.export_subset_documents(exports, chosen), folder)


def write_solution_catalog(spark: SparkSession, base: str, path: str,
                           force: bool = False) -> DataFrame:
    """Write the object catalog as CSV unless one exists (or ``force``); return what is there."""
    files.write_table(solution_catalog(spark, base), path, mode="overwrite" if force else "ignore")
    return spark.read.option("header", True).schema(solution_catalog(spark, base).schema).csv(path)


def write_export_elements(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Shred every export once into a Parquet element table at ``path``, one folder per area.

    Catalog jobs accept this table in place of ``model_exports`` (see
    :func:`gridcase.plans.catalog.elements_of`), so documents are parsed once
    however many object families are built from them.
    """
    files.write_table(shred_exports(Tables(spark, base).model_exports), path, ["area"],
                      fmt="parquet")
    return read_export_elements(spark, path)


def read_export_elements(spark: SparkSession, path: str) -> DataFrame:
    """A stored element table with its declared schema."""
    from gridcase.sources.xml_exports import ELEMENT_SCHEMA
    return spark.read.schema(ELEMENT_SCHEMA).parquet(path)


def solution_catalog_from_elements(spark: SparkSession, base: str, path: str) -> DataFrame:
    """The object catalog built from a stored element table instead of re-parsing exports."""
    t = Tables(spark, base)
    return ct.solution_catalog(t.mapping_rules, t.regional_shares, t.tech_dimension,
                               read_export_elements(spark, path))


def write_load_ingest(spark: SparkSession, base: str, clean_path: str,
                      quarantine_path: str) -> None:
    """Clean hourly table partitioned by area, and the quarantine table with reasons."""
    ig.write_load_ingest(spark, Tables(spark, base).hourly_load, clean_path, quarantine_path)


def upsert_facts(spark: SparkSession, base: str, table_path: str) -> DataFrame:
    """Merge the statistics of ``base`` into the current facts table at ``table_path``."""
    return ig.upsert_facts(spark, Tables(spark, base).scenario_facts, table_path)


# ---- jobs that write their tables and return them -------------------------------

def _stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it again, so that later steps don't compute it anew."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def workbook_capacity_setup(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Regional capacity of workbook portfolios.

    Writes CSV tables below ``folder`` (default: the shared checkpoint folder): ``capacity`` per
    portfolio, ``repeated`` (technologies named by several rows of a sheet) and ``without_factor``
    (technologies with capacity that no region receives).
    """
    t = Tables(spark, base)
    folder = folder or scratch_folder(spark, "workbook-capacity")
    rows = pt.sheet_values(t.portfolios, t.capacity_sheets)
    technologies = pt.workbook_technologies(rows, t.mapping_rules, t.tech_shares)
    regional = _stored(pt.workbook_regions(technologies, t.tech_dimension, t.regional_shares),
                       scratch_folder(spark, "workbook-regions"))
    files.write_table(pt.repeated_technologies(rows), f"{folder}/repeated")
    files.write_table(regional.where("region is null and capacity_mw > 0"), f"{folder}/without_factor")
    files.write_table(regional, f"{folder}/capacity", ["portfolio_id"])
    return regional


def generator_property_tables(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """All properties of every regional generator; writes one CSV table per portfolio."""
    t = Tables(spark, base)
    regional = _stored(regional_capacity(spark, base), scratch_folder(spark, "regional-capacity"))
    found = _stored(pt.generator_properties(regional, t.portfolios, t.scenario_facts, t.mapping_rules,
                                            t.max_capacity, t.generator_parameter_tables),
                    scratch_folder(spark, "generator-properties"))
    files.write_table(found, folder or scratch_folder(spark, "property-tables"), ["portfolio_id"])
    return found


def regional_adequacy(spark: SparkSession, base: str) -> DataFrame:
    """Firm capacity against peak load per portfolio and region."""
    t = Tables(spark, base)
    return pt.regional_adequacy(regional_capacity(spark, base), total_load(spark, base),
                                t.capacity_contributions, t.portfolios)


def older_index_demand_setup(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Hourly load by a flexibility index in the older layout; one wide file per portfolio and kind."""
    t = Tables(spark, base)
    hours = _stored(pt.hours_by_older_index(t.hourly_load, t.portfolios, t.older_flex_index, t.demand_shares),
                    scratch_folder(spark, "older-index-demand"))
    su.write_hours(hours, t.portfolios, folder or scratch_folder(spark, "older-index-files"), ["portfolio_id", "kind"])
    return pt.older_index_rows(hours).drop("pattern")


def export_objects_written(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the object table of all exports, one folder per area, and count what can be read back."""
    elements = _stored_elements(spark, base)
    folder = folder or scratch_folder(spark, "export-objects")
    # The folder's name is a copy, since Spark changes the values of columns that it takes from names.
    files.write_table(ct.export_objects(elements).withColumn("area_folder", F.col("area")), folder,
                      ["area_folder"], fmt="parquet")
    read = spark.read.parquet(folder).groupBy("export_id", "area").agg(F.count("*").alias("n_read"))
    expected = ct.objects(elements, ct.EXPORTED_TYPES).groupBy("export_id").agg(F.count("*").alias("n_expected"))
    count = {c: F.coalesce(c, F.lit(0)) for c in ("n_expected", "n_read")}
    return (Tables(spark, base).model_exports.select("export_id", "area")
            .join(expected, "export_id", "left").join(read, ["export_id", "area"], "left")
            .select("export_id", "area", *[c.alias(name) for name, c in count.items()],
                    (count["n_expected"] == count["n_read"]).alias("complete")))


def ingest_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the clean hourly table and the rejected rows below ``folder``; return the clean table.

    Running it again over the same folder replaces both tables.
    """
    folder = folder or scratch_folder(spark, "load-ingest")
    write_load_ingest(spark, base, f"{folder}/clean", f"{folder}/quarantine")
    written = spark.read.schema(load_ingest(spark, base).schema).parquet(f"{folder}/clean")
    return written.select(*ig.LOAD_KEY, "value_mwh", "reading_id")


def merge_facts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Merge the statistics into the current facts table at ``folder`` and return it."""
    return upsert_facts(spark, base, folder or scratch_folder(spark, "facts")).select(
        *ig.FACT_KEY, "scenario", "value", "fact_id")


def _kept_hours(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    """The hourly values of the given kinds, computed once and kept below the checkpoint folder."""
    load, t = _demand_load(spark, base)
    return _stored(dm.hourly_cells(load, t.flex_index, kinds), scratch_folder(spark, "hourly-load"))


def total_load_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Total load, written as one profile file per portfolio with a column per region."""
    hours = _kept_hours(spark, base, "total")
    su.write_hours(hours, Tables(spark, base).portfolios, folder or scratch_folder(spark, "total-load-files"))
    return dm.cells_of(hours, "total").select("portfolio_id", "ts", "pattern", "region", F.col("value").alias("total_mw"))


def _flexible_load_files(spark: SparkSession, base: str, folder: str | None, kind: str) -> DataFrame:
    hours = _kept_hours(spark, base, kind)
    su.write_hours(dm.rounded_cells(hours), Tables(spark, base).portfolios, folder or scratch_folder(spark, f"{kind}-load-files"))
    return dm.cells_of(hours, kind).select("portfolio_id", "ts", "region", F.col("header").alias(f"{kind}_header"),
                                           F.col("object").alias("name"), F.col("value").alias(f"{kind}_mw"))


def shiftable_load_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Shiftable load, written as one profile file per portfolio with values rounded to 2 places."""
    return _flexible_load_files(spark, base, folder, "shift")


def sheddable_load_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Sheddable load, written as one profile file per portfolio."""
    return _flexible_load_files(spark, base, folder, "shed")


def load_profiles_written(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """All hourly profiles, written as one wide file per portfolio and kind."""
    hours = _kept_hours(spark, base, *dm.PROFILES)
    su.write_hours(dm.rounded_cells(hours).withColumnRenamed("kind", "file"), Tables(spark, base).portfolios,
                   folder or scratch_folder(spark, "load-profile-files"), ["portfolio_id", "file"])
    return dm.load_profiles_from(hours)


def regional_capacity_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Regional capacity, written as one CSV file per portfolio."""
    rows = _stored(regional_capacity(spark, base), scratch_folder(spark, "regional-capacity"))
    files.write_table(rows, folder or scratch_folder(spark, "regional-capacity-files"), ["portfolio_id"])
    return rows


def capacity_comparison_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The comparison of regional capacity, written as one wide file per area."""
    rows = _stored(capacity_comparison(spark, base), scratch_folder(spark, "capacity-comparison"))
    write_comparison(rows, Tables(spark, base).portfolios, folder or scratch_folder(spark, "capacity-comparison-files"),
                     "name", "capacity_mw")
    return rows


def efficiency_comparison_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The comparison of efficiency, written as one wide file per area."""
    rows = _stored(efficiency_comparison(spark, base), scratch_folder(spark, "efficiency-comparison"))
    write_comparison(rows, Tables(spark, base).portfolios, folder or scratch_folder(spark, "efficiency-comparison-files"),
                     "technology", "efficiency_pct", order="classification", extra_label="classification")
    return rows


def export_objects_table(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The object table of all exports, written as Parquet and read back."""
    return _stored(export_objects(spark, base), folder or scratch_folder(spark, "object-table"))


def export_subset_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The chosen generators of each export, written as one XML document per export."""
    write_export_subset(spark, base, folder or scratch_folder(spark, "export-subset"))
    return export_subset(spark, base)


# ---- whole models -----------------------------------------------------------------

def _case_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Regional capacity of all portfolios, from statistics or from their capacity sheet."""
    t = Tables(spark, base)
    sheets = pt.workbook_technologies(pt.sheet_values(t.portfolios, t.capacity_sheets), t.mapping_rules, t.tech_shares)
    columns = ["portfolio_id", "name", "value_mw"]
    return regional_capacity(spark, base).select(columns).union(
        pt.workbook_regions(sheets, t.tech_dimension, t.regional_shares).select(columns))


def merged_model(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the latest exports of all areas as one model document and list the objects read back from it.

    Below ``folder``: ``model`` holds the document, ``left_out`` a table of the objects whose type and
    name an earlier export has already.
    """
    folder = folder or scratch_folder(spark, "merged-model")
    exports = md.latest_exports(Tables(spark, base).model_exports)
    elements = _stored(shred_exports(exports, ct.EXPORTED_TYPES), scratch_folder(spark, "merged-elements"))
    kept, left_out = md.merged_objects(md.outer_objects(elements))
    root = elements.where("depth = 0").select("tag", "ns").orderBy("export_id").first() or ("Model", None)
    write_merged_document(kept, f"{folder}/model", *root)
    left_out.drop("fragment", "ns").write.parquet(f"{folder}/left_out")
    return md.object_sizes(read_merged_document(spark, f"{folder}/model"))


def model_capacity_update(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write each portfolio's regional capacity into the latest model of its area; list all generators.

    Below ``folder``: ``models`` holds one document per portfolio, ``not_in_model`` a table of capacities
    whose generator the model lacks.
    """
    folder = folder or scratch_folder(spark, "case-models")
    t = Tables(spark, base)
    exports = md.latest_exports(t.model_exports)
    capacities = _stored(md.case_capacities(_case_capacity(spark, base)), scratch_folder(spark, "case-capacities"))
    models = md.case_models(t.portfolios, exports, capacities)
    write_documents(update_documents(models, md.CAPACITY), f"{folder}/models")
    after = md.generators(shred_exports(read_documents(spark, f"{folder}/models")))
    found = _stored(md.updated_generators(models, md.generators(shred_exports(exports)), after), scratch_folder(spark, "case-generators"))
    capacities.join(found, ["portfolio_id", "name"], "left_anti").write.parquet(f"{folder}/not_in_model")
    return found


def model_input_check(spark: SparkSession, base: str) -> DataFrame:
    """Object names that only a portfolio's inputs or only the model of its area have."""
    t = Tables(spark, base)
    load = _stored(_demand_load(spark, base)[0], scratch_folder(spark, "allocated-load"))
    inputs = [(_case_capacity(spark, base), "capacity", "name"), (dm.total_load_from(load), "region", "region"),
              (dm.shiftable_load_from(load, t.flex_index), "shift", "name"),
              (dm.sheddable_load_from(load, t.flex_index), "shed", "name")]
    names = union_tables([rows.select("portfolio_id", F.lit(kind).alias("kind"), F.col(column).alias("name")).distinct()
                          for rows, kind, column in inputs])
    model = md.model_names(shred_exports(md.latest_exports(t.model_exports)))
    return md.one_sided_names(t.portfolios, names, _stored(model, scratch_folder(spark, "model-names")))


def export_version_changes(spark: SparkSession, base: str) -> DataFrame:
    """What changed from one version of an area's export to the next."""
    return md.version_changes(Tables(spark, base).model_exports, _stored_elements(spark, base))
