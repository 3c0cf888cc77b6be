"""Whole jobs: every output of the capacity and the demand setup, written per portfolio.

Each job computes its shared intermediate once, cuts its lineage with
``DataFrame.checkpoint`` (reliable storage below ``spark.checkpoint.dir``,
so a lost executor costs a re-read, not a recomputation from the raw
tables), and derives all outputs from it.  Files are written with the
writers of :mod:`gridcase.sources.files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.functions.numeric import round_half_even
from gridcase.operators.relational import union_tables
from gridcase.plans import capacity as cp
from gridcase.plans import demand as dm
from gridcase.session import checkpoint_dir, scratch_folder
from gridcase.sources import files

PORTFOLIO = ["portfolio_id"]


# ---- capacity ---------------------------------------------------------------

def capacity_outputs(portfolios, scenario_facts, mapping_rules, tech_shares, tech_dimension,
                     regional_shares) -> dict[str, DataFrame]:
    """Regional capacity, efficiency and the portfolio comparison from one shared allocation."""
    rows = cp.regional_rows(portfolios, scenario_facts, mapping_rules, tech_shares,
                            tech_dimension, regional_shares).checkpoint()
    regional = rows.select("portfolio_id", "technology", "classification", "region", "name",
                           "capacity_mw", "value_mw")
    named = rows.where(F.col("name").isNotNull())
    sums = named.groupBy("portfolio_id", "name").agg(F.sum("value_mw").alias("_sum"))
    cases = cp.database_cases(portfolios).join(
        portfolios.select("portfolio_id", F.col("name").alias("portfolio")), "portfolio_id")
    comparison = (named.select("area", "name").distinct()
                  .join(cases.select("area", "portfolio_id", "portfolio"), "area")
                  .join(sums, ["portfolio_id", "name"], "left")
                  .select("area", "name", "portfolio",
                          round_half_even(F.col("_sum"), 3).alias("capacity_mw")))
    efficiency = cp.technology_efficiency(portfolios, scenario_facts, mapping_rules)
    return {"regional_capacity": regional, "technology_efficiency": efficiency,
            "capacity_comparison": comparison}


def write_capacity_setup(outputs: dict[str, DataFrame], folder: str) -> dict[str, tuple]:
    """Write the capacity outputs below ``folder``; returns each output's path and group."""
    run_all([
        lambda: files.write_table(outputs["regional_capacity"], f"{folder}/regional_capacity",
                                  PORTFOLIO),
        lambda: files.write_table(outputs["technology_efficiency"],
                                  f"{folder}/technology_efficiency", PORTFOLIO),
        lambda: files.write_wide(outputs["capacity_comparison"], f"{folder}/capacity_comparison",
                                 ["area"], "name", "name", "portfolio", "capacity_mw",
                                 label_header="name", drop_nulls=False),
    ], 3)
    return {"regional_capacity": (f"{folder}/regional_capacity", "portfolio_id"),
            "technology_efficiency": (f"{folder}/technology_efficiency", "portfolio_id"),
            "capacity_comparison": (f"{folder}/capacity_comparison", "area")}


# ---- demand -----------------------------------------------------------------

def demand_outputs(hourly_load, portfolios, flex_index, demand_shares) -> dict[str, DataFrame]:
    """The hourly values of every portfolio, and every demand output that is derived from them.

    The values are computed once, in one pass over the allocated load, and kept as a table below the
    checkpoint folder.  ``hours`` and ``portfolios`` are what the profile files are written from.
    """
    load = dm.allocated_load(hourly_load, portfolios, flex_index, demand_shares)
    spark, folder = hourly_load.sparkSession, scratch_folder(hourly_load.sparkSession, "demand-hours")
    dm.hourly_cells(load, flex_index, (*dm.PROFILES, "use")).write.parquet(folder)
    hours = spark.read.parquet(folder)
    shift, shed = (dm.cells_of(hours, kind).select(*dm.HOUR_KEYS, "region", F.col("header").alias(f"{kind}_header"),
                                                   F.col("value").alias(f"{kind}_mw"), F.col("object").alias("name"))
                   for kind in ("shift", "shed"))
    return {"hours": hours, "portfolios": portfolios,
            "daily_shift_limits": dm.daily_shift_limits_from(load, flex_index, shift),
            "bid_quantities": dm.bid_quantities_from(load, flex_index, shift),
            "shift_bounds": dm.shift_bounds_from(load, flex_index, shift),
            "aluminium_energy_limit": dm.aluminium_energy_limit_from(load, flex_index, shift=shift),
            "shed_units": dm.shed_units_from(load, flex_index, shed),
            "shed_unit_size": dm.shed_unit_size_from(load, flex_index, shed)}


def write_demand_setup(outputs: dict[str, DataFrame], folder: str,
                       parallel_writes: int = 4) -> dict[str, tuple]:
    """Write the demand files of every portfolio below ``folder``.

    Profiles (one wide file per portfolio, rows in time order): total,
    native, shiftable (rounded to 2 places), sheddable, the end-use check
    (with its timestamp) and the daily shift limits.  Properties
    (``NAME, pattern, 1``): bid quantities, shift bounds, shed units, shed
    unit sizes and the aluminium annual limit.  The files are independent,
    so up to ``parallel_writes`` of their Spark jobs run at the same time.
    """
    hours = dm.rounded_cells(outputs["hours"])
    profiles = {"total_load": ("total", {}), "native_load": ("native", {}), "DSM_shift": ("shift", {}),
                "DSM_shed": ("shed", {}), "end_use_load_check": ("use", {"extra_label": "datetime"})}
    properties = {
        "DSM_bidQuantities": (outputs["bid_quantities"], "bid_mw"),
        "DSM_MaxShift": (outputs["shift_bounds"], "value_mw"),
        "Al_AnnualLim": (outputs["aluminium_energy_limit"], "limit_gwh"),
        "shed_units": (outputs["shed_units"], "units"),
        "shed_max_cap": (outputs["shed_unit_size"], "unit_mw"),
    }
    writes = [lambda name=name, kind=kind, options=options: write_hours(
        hours.where(F.col("kind") == kind), outputs["portfolios"], f"{folder}/{name}", **options)
        for name, (kind, options) in profiles.items()]
    writes.append(lambda: files.write_wide(
        outputs["daily_shift_limits"].withColumnRenamed("day", "ts"), f"{folder}/DSM_dayLimits", PORTFOLIO, "ts", "pattern",
        "name", "limit_gwh", label_header="Pattern", drop_nulls=False))
    for name, (df, value) in properties.items():
        writes.append(lambda df=df, name=name, value=value: files.write_properties(
            df, f"{folder}/{name}", PORTFOLIO, "name", value))
    run_all(writes, parallel_writes)
    return {name: (f"{folder}/{name}", "portfolio_id") for name in [*profiles, "DSM_dayLimits", *properties]}


def run_all(writes, parallel: int) -> None:
    """Run independent write actions, ``parallel`` at a time; re-raise the first failure."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def write_hours(hours: DataFrame, portfolios: DataFrame, folder: str, group=PORTFOLIO, **options) -> None:
    """Write rows of :func:`demand.hourly_cells` as one wide file per ``group``, in time order.

    An hour is one row for each area and scenario of a portfolio.  Only a portfolio that is listed with
    several of them needs its rows joined.
    """
    several = portfolios.groupBy("portfolio_id").agg(F.count_distinct("area", "scenario_code").alias("n")).where("n > 1")
    if not several.isEmpty():
        hours = hours.groupBy(*group, "ts", "pattern").agg(F.flatten(F.collect_list("cells")).alias("cells"))
    files.write_packed(hours, folder, group, "ts", "pattern", **options)


def write_years(hours: DataFrame, portfolios: DataFrame, folder: str, group=PORTFOLIO, compression: str = "none") -> None:
    """Write the files of :func:`write_hours` from hours that have their ``year`` and lie together by it.

    A portfolio's hours are in one place then, so the files are written there and nothing is moved or kept
    on the way.  Only if a portfolio is listed with several years, areas or scenarios, all rows are
    brought together by portfolio first.
    """
    place = ["area", "scenario_code", "year"]
    several = portfolios.groupBy("portfolio_id").agg(F.count_distinct(*place).alias("n")).where("n > 1")
    if not several.isEmpty():
        place = []
        hours = hours.groupBy(*group, "ts", "pattern").agg(F.flatten(F.collect_list("cells")).alias("cells"))
    files.write_groups(hours, folder, group, "ts", "pattern", place, compression)


# ---- what was written -----------------------------------------------------------

def written_files(spark: SparkSession, written: dict[str, tuple]) -> DataFrame:
    """Lines written per output and group value: output, group_key, group_value, lines."""
    frames = []
    for name, (path, group) in written.items():
        lines = spark.read.text(path)
        frames.append(lines.groupBy(F.col(group).cast("string").alias("group_value"))
                      .agg(F.count("*").alias("lines"))
                      .select(F.lit(name).alias("output"), F.lit(group).alias("group_key"),
                              "group_value", "lines"))
    return union_tables(frames)


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has its reliable folder (see :mod:`gridcase.session`)."""
    checkpoint_dir(spark)
