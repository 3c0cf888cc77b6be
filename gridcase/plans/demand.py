"""Demand jobs: regional hourly load, its scaling, and demand flexibility.

Pipeline, all cases (portfolios) in one plan:

1. current hourly load (``plans.ingest.current_load``), shuffled once on
   (area, scenario_code, ts);
2. the portfolio's year and scenario are selected with a broadcast join of
   the portfolio table, end uses are kept when the flexibility index lists
   them, and each hour is split over regions by a broadcast join of the
   demand shares;
3. the load is scaled by a multiplier or to an energy target; the target
   factor comes from a per-portfolio total that is aggregated and broadcast
   back (no window over a whole portfolio);
4. hourly totals, shiftable and sheddable load group by keys that include
   (area, scenario_code, ts), so they reuse the shuffle of step 1.

Downstream limits (daily energy, bids, shift bounds, shed units) aggregate the
much smaller hourly results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.functions.labels import NULL_TOKENS, normalize_key, null_if_token
from gridcase.functions.numeric import round_half_even, safe_ratio
from gridcase.functions.timekeys import day_pattern, hour_pattern
from gridcase.operators.relational import (broadcast_bounded_by, broadcast_if_small, dense_daily,
                                           summarize, union_tables)
from gridcase.plans.ingest import CURRENT_LOAD_CTE, current_load, load_of_years

# Grain of the allocated load inside the plans; area and scenario_code ride
# along so that later groupings stay within the partitioning of the dedup.
HOUR_KEYS = ["portfolio_id", "area", "scenario_code", "ts"]
HEADER_TOKENS = ("#N/A", "")
ALUMINIUM_HEADER = "Al"


def _with_headers(flex_index: DataFrame) -> DataFrame:
    return (flex_index.withColumn("end_use", normalize_key("end_use"))
            .withColumn("shift_header", null_if_token("shift_header", HEADER_TOKENS))
            .withColumn("shed_header", null_if_token("shed_header", HEADER_TOKENS)))


def flex_rows(flex_index: DataFrame) -> DataFrame:
    """The flexibility index with a join key and null for placeholder headers.

    Rows with a null, empty or blank end use are dropped.  ``#N/A`` and empty
    headers count as null.  Repeated end uses are kept: every row counts.
    """
    return _with_headers(flex_index).where(F.col("end_use").isNotNull() & (F.col("end_use") != ""))


def class_limits(rows: DataFrame) -> DataFrame:
    """Per shift class its largest max_scale and max_shift; per shed class its largest approx_unit."""
    shift = (rows.where(F.col("shift_header").isNotNull()).groupBy("shift_header")
             .agg(F.max("max_scale").alias("max_scale"), F.max("max_shift").alias("max_shift"))
             .select(F.lit("shift").alias("kind"), F.col("shift_header").alias("header"),
                     "max_scale", "max_shift", F.lit(None).cast("double").alias("approx_unit")))
    shed = (rows.where(F.col("shed_header").isNotNull()).groupBy("shed_header")
            .agg(F.max("approx_unit").alias("approx_unit"))
            .select(F.lit("shed").alias("kind"), F.col("shed_header").alias("header"),
                    F.lit(None).cast("double").alias("max_scale"),
                    F.lit(None).cast("double").alias("max_shift"), "approx_unit"))
    return shift.unionByName(shed)


def flex_class_limits(flex_index: DataFrame) -> DataFrame:
    """Standardized index rolled up per class (rows without an end use are dropped first)."""
    return class_limits(flex_rows(flex_index))


def header_limits(flex_index: DataFrame) -> DataFrame:
    """Per-class limits over every index row of the class, whatever its end use."""
    return class_limits(_with_headers(flex_index))


def load_scale(load_scaling, total_mwh) -> F.Column:
    """Multiplier of a portfolio's load.

    ``load_scaling`` up to 2 is a multiplier (null means 1); above 2 it is an
    energy target in TWh, reached by ``target / (total MWh / 1e6)``.
    """
    scaling = F.col(load_scaling) if isinstance(load_scaling, str) else load_scaling
    total = F.col(total_mwh) if isinstance(total_mwh, str) else total_mwh
    return (F.when(scaling.isNull(), F.lit(1.0))
             .when(scaling <= 2, scaling)
             .otherwise(F.try_divide(scaling, F.try_divide(total, F.lit(1e6)))))


def allocated_load(hourly_load: DataFrame, portfolios: DataFrame, flex_index: DataFrame,
                   demand_shares: DataFrame, whole_years: bool = False) -> DataFrame:
    """Current load of each portfolio's year and scenario, split over regions and scaled.

    Columns: portfolio_id, area, scenario_code, ts, region, end_use, load_mw.  With ``whole_years`` there
    is the ``year`` too, and all hours of an area's and scenario's year are in one partition.
    """
    cases = broadcast_if_small(
        portfolios.select("portfolio_id", "area", "scenario_code", "year", "load_scaling"))
    listed = broadcast_bounded_by(flex_rows(flex_index).select("end_use").distinct(), flex_index)
    shares = broadcast_if_small(
        demand_shares.select("area", F.trim("end_use").alias("end_use"), "region", "factor")
        .distinct())
    # Hours that no portfolio uses are left out before their versions are brought together.
    wanted = broadcast_bounded_by(cases.select("area", "scenario_code", "year").distinct(), portfolios)
    used = hourly_load.withColumn("year", F.year("ts")).join(wanted, ["area", "scenario_code", "year"], "left_semi").drop("year")
    current = load_of_years(used) if whole_years else current_load(used).withColumn("year", F.year("ts"))
    load = (current
            .where(F.col("end_use") != "TOTAL")
            .join(listed, "end_use", "left_semi")
            .join(cases, ["area", "scenario_code", "year"])
            .join(shares, ["area", "end_use"])
            .withColumn("raw_mw", F.col("value_mwh") * F.col("factor")))
    totals = broadcast_bounded_by(
        load.groupBy("portfolio_id").agg(F.sum("raw_mw").alias("_total_mwh")), portfolios)
    return (load.join(totals, "portfolio_id", "left")
            .withColumn("load_mw", F.col("raw_mw") * load_scale("load_scaling", "_total_mwh"))
            .select(*HOUR_KEYS, *["year"] * whole_years, "region", "end_use", "load_mw"))


def regional_demand(hourly_load, portfolios, flex_index, demand_shares) -> DataFrame:
    """Hourly load per portfolio, region and end use, allocated and scaled."""
    return allocated_load(hourly_load, portfolios, flex_index, demand_shares) \
        .select("portfolio_id", "ts", "region", "end_use", "load_mw")


def hourly_total(load: DataFrame) -> DataFrame:
    """Rounded hourly total per portfolio and region (internal keys kept)."""
    return (load.groupBy(*HOUR_KEYS, "region")
            .agg(round_half_even(F.coalesce(F.sum("load_mw"), F.lit(0.0)), 2).alias("total_mw")))


def total_load_from(load: DataFrame, total: DataFrame | None = None) -> DataFrame:
    """Hourly total per portfolio and region, rounded half to even to 2 decimals."""
    total = hourly_total(load) if total is None else total
    return total.select("portfolio_id", "ts", hour_pattern("ts").alias("pattern"),
                               "region", "total_mw")


def end_use_load_from(load: DataFrame) -> DataFrame:
    """Hourly load per portfolio and end use summed over regions, unrounded."""
    return (load.groupBy(*HOUR_KEYS, "end_use")
            .agg(F.coalesce(F.sum("load_mw"), F.lit(0.0)).alias("load_mw"))
            .select("portfolio_id", "ts", "end_use", "load_mw"))


def _flex_load(load: DataFrame, flex_index: DataFrame, kind: str) -> DataFrame:
    header, factor = f"{kind}_header", f"{kind}_factor"
    rows = broadcast_bounded_by(flex_rows(flex_index).where(F.col(header).isNotNull())
                                .select("end_use", header, factor, "availability_factor"), flex_index)
    term = F.col("load_mw") * F.col(factor) * F.col("availability_factor")
    return (load.join(rows, "end_use")
            .groupBy(*HOUR_KEYS, "region", header)
            .agg(F.coalesce(F.sum(term), F.lit(0.0)).alias(f"{kind}_mw"))
            .withColumn("name", F.concat(F.col("region"), F.lit("_"), F.col(header))))


def shiftable_hourly(load: DataFrame, flex_index: DataFrame) -> DataFrame:
    """Hourly shiftable load per portfolio, region and shift class (internal keys kept)."""
    return _flex_load(load, flex_index, "shift")


def sheddable_hourly(load: DataFrame, flex_index: DataFrame) -> DataFrame:
    """Hourly sheddable load per portfolio, region and shed class (internal keys kept)."""
    return _flex_load(load, flex_index, "shed")


def shiftable_load_from(load, flex_index, shift: DataFrame | None = None) -> DataFrame:
    shift = shiftable_hourly(load, flex_index) if shift is None else shift
    return shift.select(
        "portfolio_id", "ts", "region", "shift_header", "name", "shift_mw")


def sheddable_load_from(load, flex_index, shed: DataFrame | None = None) -> DataFrame:
    shed = sheddable_hourly(load, flex_index) if shed is None else shed
    return shed.select(
        "portfolio_id", "ts", "region", "shed_header", "name", "shed_mw")


def native_load_from(load: DataFrame, flex_index: DataFrame, shift: DataFrame | None = None,
                     total: DataFrame | None = None) -> DataFrame:
    """Rounded total minus unrounded shiftable load; 0 is subtracted where there is none.

    Both sides group by keys within the partitioning of the dedup, so the
    join is co-partitioned and adds no shuffle.
    """
    shift = shiftable_hourly(load, flex_index) if shift is None else shift
    total = hourly_total(load) if total is None else total
    shift = shift.groupBy(*HOUR_KEYS, "region").agg(F.sum("shift_mw").alias("_shift"))
    return (total.join(shift, HOUR_KEYS + ["region"], "left")
            .select("portfolio_id", "ts", hour_pattern("ts").alias("pattern"), "region",
                    (F.col("total_mw") - F.coalesce(F.col("_shift"), F.lit(0.0)))
                    .alias("native_mw")))


def daily_shift_limits_from(load: DataFrame, flex_index: DataFrame,
                            shift: DataFrame | None = None) -> DataFrame:
    """Daily energy of each shift object in GWh from its rounded hourly values, dense over days."""
    shift = shiftable_hourly(load, flex_index) if shift is None else shift
    hourly = (shift
              .select("portfolio_id", "name", F.to_date("ts").alias("day"),
                      round_half_even(F.col("shift_mw"), 2).alias("shift_mw")))
    daily = dense_daily(hourly, ["portfolio_id", "name"], "day", "shift_mw", "_sum")
    return daily.select("portfolio_id", "name", "day", day_pattern("day").alias("pattern"),
                        round_half_even(F.col("_sum") / F.lit(1000.0), 5).alias("limit_gwh"))


def _shift_classes(flex_index: DataFrame) -> DataFrame:
    return broadcast_bounded_by(header_limits(flex_index).where(F.col("kind") == "shift").select(
        F.col("header").alias("shift_header"), "max_scale", "max_shift"), flex_index)


def bid_quantities_from(load: DataFrame, flex_index: DataFrame,
                        shift: DataFrame | None = None) -> DataFrame:
    """Peak of shift_mw * max_scale per shift object, over all hours."""
    shift = shiftable_hourly(load, flex_index) if shift is None else shift
    classes = _shift_classes(flex_index).where(F.col("max_scale").isNotNull())
    return (shift.join(classes, "shift_header")
            .groupBy("portfolio_id", "name")
            .agg(F.max(F.col("shift_mw") * F.col("max_scale")).alias("bid_mw")))


def shift_bounds_from(load: DataFrame, flex_index: DataFrame,
                      shift: DataFrame | None = None) -> DataFrame:
    """Upper and lower shift bounds per region and whole shift duration in hours.

    Classes of equal duration combine by maximum, not by sum.
    """
    classes = (_shift_classes(flex_index).where(F.col("max_shift").isNotNull())
               .withColumn("hours", F.col("max_shift").cast("int")))
    shift = shiftable_hourly(load, flex_index) if shift is None else shift
    peaks = (shift.join(classes, "shift_header")
             .groupBy("portfolio_id", "region", "hours")
             .agg(F.max(F.col("shift_mw") * F.col("max_shift")).alias("bound")))
    prefix = F.concat(F.col("region"), F.lit("_"))
    suffix = F.concat(F.col("hours").cast("string"), F.lit("h"))
    both = F.array(
        F.struct(F.concat(prefix, F.lit("MaxShift"), suffix).alias("name"),
                 F.col("bound").alias("value_mw")),
        F.struct(F.concat(prefix, F.lit("MinShift"), suffix).alias("name"),
                 (-F.col("bound")).alias("value_mw")))
    return peaks.select("portfolio_id", F.inline(both))


def aluminium_energy_limit_from(load: DataFrame, flex_index: DataFrame,
                                header: str = ALUMINIUM_HEADER,
                                shift: DataFrame | None = None) -> DataFrame:
    """Annual energy (GWh) of each object of the aluminium shift class."""
    shift = shiftable_hourly(load, flex_index) if shift is None else shift
    return (shift.where(F.col("shift_header") == header)
            .groupBy("portfolio_id", "name")
            .agg((F.sum("shift_mw") / F.lit(1000.0)).alias("limit_gwh")))


def shed_units_from(load: DataFrame, flex_index: DataFrame,
                    shed: DataFrame | None = None) -> DataFrame:
    """Number of shed units per shed object: peak / approx_unit, half to even, at least 1."""
    classes = broadcast_bounded_by(header_limits(flex_index).where(F.col("kind") == "shed").select(
        F.col("header").alias("shed_header"), "approx_unit"), flex_index)
    shed = sheddable_hourly(load, flex_index) if shed is None else shed
    peaks = (shed.groupBy("portfolio_id", "name", "shed_header")
             .agg(F.max("shed_mw").alias("peak_mw")))
    ratio = F.rint(F.try_divide(F.col("peak_mw"), F.col("approx_unit")))
    units = (F.when(F.col("approx_unit").isNull() | (F.col("approx_unit") == 0),
                    F.lit(None).cast("double"))
              .when((ratio == 0) & (F.col("peak_mw") > 0), F.lit(1.0))
              .otherwise(ratio))
    return (peaks.join(classes, "shed_header", "left")
            .select("portfolio_id", "name", "peak_mw", units.alias("units")))


def shed_unit_size_from(load: DataFrame, flex_index: DataFrame,
                        shed: DataFrame | None = None) -> DataFrame:
    """Capacity of one shed unit: peak / units, 0 for no units, null when units is null."""
    units = shed_units_from(load, flex_index, shed)
    return units.select("portfolio_id", "name",
                        safe_ratio(F.col("peak_mw"), F.col("units")).alias("unit_mw"))


def shed_unit_rating_from(load: DataFrame, flex_index: DataFrame) -> DataFrame:
    """Hourly rating of one shed unit per shed object."""
    units = shed_units_from(load, flex_index).select("portfolio_id", "name", "units")
    hourly = sheddable_hourly(load, flex_index)
    return (hourly.join(units, ["portfolio_id", "name"], "left")
            .select("portfolio_id", "ts", "name",
                    safe_ratio(F.col("shed_mw"), F.col("units")).alias("rating_mw")))


def regional_crosstab_from(load: DataFrame) -> DataFrame:
    """Energy by end use and region per portfolio with zero fill, plus a TOTAL region."""
    from gridcase.operators.relational import crosstab_totals
    out = crosstab_totals(load, ["portfolio_id"], "end_use", "region", "load_mw",
                          total_label="TOTAL", alias="energy_mwh")
    return out.select("portfolio_id", "end_use", "region", "energy_mwh")


def end_use_calibration(hourly_load: DataFrame, end_use_targets: DataFrame) -> DataFrame:
    """Scale each end use's hourly load so that its year's energy meets the target.

    The group sum is treated as GWh (``sum / 1000``), as the older method does;
    groups without a target are dropped; a zero sum gives factor 0.  Group
    totals are aggregated and joined back rather than computed by a window,
    so no task holds a whole series.
    """
    load = current_load(hourly_load).withColumn("year", F.year("ts"))
    targets = (end_use_targets.where(F.col("target_twh").isNotNull())
               .select("area", normalize_key("end_use").alias("end_use"), "year", "target_twh"))
    keys = ["area", "scenario_code", "end_use", "year"]
    sums = (load.groupBy(*keys).agg(F.sum("value_mwh").alias("_sum"))
            .join(targets, ["area", "end_use", "year"])
            .withColumn("_factor", safe_ratio(F.col("target_twh"), F.col("_sum") / F.lit(1000.0))))
    return (load.join(sums.select(*keys, "_factor"), keys)
            .select("area", "scenario_code", "end_use", "ts",
                    (F.col("value_mwh") * F.col("_factor")).alias("calibrated")))


def load_summary(hourly_load: DataFrame) -> DataFrame:
    """Descriptive statistics of current hourly load per area, scenario and end use."""
    return summarize(current_load(hourly_load), ["area", "scenario_code", "end_use"], "value_mwh")


PROFILES = ("total", "native", "shift", "shed")


def hourly_cells(load: DataFrame, flex_index: DataFrame, kinds=PROFILES) -> DataFrame:
    """All hourly values of each portfolio, one row per hour and kind.

    Columns: the hour's keys, ``kind``, ``pattern`` and ``cells``, a list of ``region``, ``header`` (the
    flexibility class or null), ``object`` (their name in files) and ``value``.  Kinds are ``total``
    (rounded), ``native``, ``shift``, ``shed`` and ``use``, the load of each end use over all regions.

    Every value is computed in one pass over the allocated load, and the rows of an hour are where
    the deduplication has brought them, so nothing is moved between machines.
    """
    rows, none = flex_rows(flex_index), F.lit(None)
    shifted = F.sum(F.when(F.col("shift_header").isNotNull(), F.col("shift_factor") * F.col("availability_factor")))
    whole = none.cast("double")
    parts = []
    if {"total", "native"} & set(kinds):
        parts.append(rows.groupBy("end_use").agg(shifted.alias("shifted")).select(
            "end_use", F.lit("total").alias("kind"), none.cast("string").alias("header"), whole.alias("factor"),
            whole.alias("availability"), "shifted"))
    if "use" in kinds:
        parts.append(rows.select("end_use").distinct().select(
            "end_use", F.lit("use").alias("kind"), F.col("end_use").alias("header"), whole.alias("factor"),
            whole.alias("availability"), whole.alias("shifted")))
    parts += [rows.where(F.col(f"{kind}_header").isNotNull()).select(
        "end_use", F.lit(kind).alias("kind"), F.col(f"{kind}_header").alias("header"), F.col(f"{kind}_factor").alias("factor"),
        F.col("availability_factor").alias("availability"), whole.alias("shifted")) for kind in ("shift", "shed") if kind in kinds]
    return cells_by_hour(load, broadcast_bounded_by(union_tables(parts), flex_index), kinds, places=2)


def cells_by_hour(load: DataFrame, parts: DataFrame, kinds, places: int | None = None) -> DataFrame:
    """The hourly values to which the ``parts`` of each end use add up (see :func:`hourly_cells`).

    A part has ``end_use``, ``kind``, ``header``, ``factor``, ``availability`` and, for the kind ``total``,
    the share ``shifted`` that is not native load.  Totals are rounded to ``places``.  A ``year`` of the
    load is kept.
    """
    keys = [*HOUR_KEYS, *(c for c in load.columns if c == "year")]
    flexible = F.col("kind").isin("shift", "shed")
    term = F.when(flexible, F.col("load_mw") * F.col("factor") * F.col("availability")).otherwise(F.col("load_mw"))
    sums = (load.join(parts, "end_use")
            .withColumn("region", F.when(F.col("kind") != "use", F.col("region")))
            .groupBy(*keys, "kind", "region", "header")
            .agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("value"),
                 F.coalesce(F.sum(F.col("load_mw") * F.col("shifted")), F.lit(0.0)).alias("shifted")))
    total = F.col("value") if places is None else round_half_even(F.col("value"), places)
    values = F.when(F.col("kind") == "total", F.array(
        F.struct(F.lit("total").alias("kind"), total.alias("value")),
        F.struct(F.lit("native").alias("kind"), (total - F.col("shifted")).alias("value")))).otherwise(
        F.array(F.struct("kind", "value")))
    name = F.when(F.col("kind") == "total", F.col("region")).when(F.col("kind") == "use", F.col("header")).otherwise(
        F.concat("region", F.lit("_"), "header"))
    return (sums.select(*keys, "region", "header", name.alias("object"), F.inline(values))
            .where(F.col("kind").isin(*kinds)).groupBy(*keys, "kind")
            .agg(F.collect_list(F.struct("region", "header", "object", "value")).alias("cells"))
            .withColumn("pattern", hour_pattern("ts")))


def cells_of(hours: DataFrame, *kinds: str) -> DataFrame:
    """The values of :func:`hourly_cells` of the given kinds, one per row."""
    return hours.where(F.col("kind").isin(*kinds)).select(*HOUR_KEYS, "kind", "pattern", F.inline("cells"))


def rounded_cells(hours: DataFrame, kind: str = "shift") -> DataFrame:
    """The same rows with the values of one kind rounded to 2 places, as they stand in files."""
    rounded = F.transform("cells", lambda x: x.withField("value", round_half_even(x["value"], 2)))
    return hours.withColumn("cells", F.when(F.col("kind") == kind, rounded).otherwise(F.col("cells")))


def load_profiles_from(hours: DataFrame) -> DataFrame:
    """Long form of the profile files: total, native, shift (rounded) and shed per object."""
    return cells_of(rounded_cells(hours), *PROFILES).select(
        "portfolio_id", F.col("kind").alias("file"), "ts", "pattern", "object", "value")


def load_profiles_long(load: DataFrame, flex_index: DataFrame) -> DataFrame:
    """Long form of the profile files, computed from an allocated load."""
    return load_profiles_from(hourly_cells(load, flex_index))


def regional_series_fill(load: DataFrame, demand_shares: DataFrame) -> DataFrame:
    """Per-region demand profiles stacked, with missing regions filled by zeros.

    ``load`` is the clean hourly table; it is read several times.
    Each (area, scenario, end use) series is split over the regions of its
    area by the demand shares.  A region of the area that has no rows of a
    scenario gets the hours and end uses of the scenario's first region
    (smallest region code) with value 0.
    """
    shares = broadcast_if_small(
        demand_shares.select("area", F.trim("end_use").alias("end_use"), "region", "factor")
        .distinct())
    load = load.where(F.col("end_use") != "TOTAL")
    series = (load.join(shares, ["area", "end_use"])
              .select("area", "scenario_code", "region", "end_use", "ts",
                      (F.col("value_mwh") * F.col("factor")).alias("value_mw")))
    regions = shares.select("area", "region").distinct()
    # Which regions a scenario has follows from its end uses, which are few, so these tables stay small.
    present = (load.select("area", "scenario_code", "end_use").distinct().join(shares, ["area", "end_use"])
               .select("area", "scenario_code", "region").distinct())
    scenarios = present.select("area", "scenario_code").distinct()
    missing = broadcast_if_small(scenarios.join(regions, "area").join(
        present, ["area", "scenario_code", "region"], "left_anti"))
    first = broadcast_if_small(present.groupBy("area", "scenario_code").agg(F.min("region").alias("region")))
    template = (series.join(first, ["area", "scenario_code", "region"], "left_semi")
                .select("area", "scenario_code", "end_use", "ts"))
    filled = (template.join(missing, ["area", "scenario_code"])
              .select("area", "scenario_code", "region", "end_use", "ts",
                      F.lit(0.0).alias("value_mw")))
    return series.unionByName(filled)


def demand_outputs(hourly_load, portfolios, flex_index, demand_shares) -> dict[str, DataFrame]:
    """Every demand output of the whole job, from one shared allocation."""
    load = allocated_load(hourly_load, portfolios, flex_index, demand_shares)
    return demand_outputs_from(load, flex_index)


def demand_outputs_from(load: DataFrame, flex_index: DataFrame, total: DataFrame | None = None,
                        shift: DataFrame | None = None,
                        shed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every demand output derived from an allocated load (see :func:`allocated_load`).

    ``total``, ``shift`` and ``shed`` may be given precomputed (the hourly
    aggregates of :func:`hourly_total`, :func:`shiftable_hourly` and
    :func:`sheddable_hourly`), so that outputs sharing them read them once.
    """
    return {
        "total_load": total_load_from(load, total),
        "native_load": native_load_from(load, flex_index, shift, total),
        "end_use_load": end_use_load_from(load),
        "shiftable_load": shiftable_load_from(load, flex_index, shift),
        "sheddable_load": sheddable_load_from(load, flex_index, shed),
        "daily_shift_limits": daily_shift_limits_from(load, flex_index, shift),
        "bid_quantities": bid_quantities_from(load, flex_index, shift),
        "shift_bounds": shift_bounds_from(load, flex_index, shift),
        "aluminium_energy_limit": aluminium_energy_limit_from(load, flex_index, shift=shift),
        "shed_units": shed_units_from(load, flex_index, shed),
        "shed_unit_size": shed_unit_size_from(load, flex_index, shed),
    }


# ---- SQL statements of the same results (DuckDB dialect) --------------------
# Independent restatements of each result over the raw tables, used to check
# the DataFrame plans.


_HEADER = "CASE WHEN trim({0}) IN ('#N/A', '') THEN NULL ELSE {0} END"
_PATTERN = "'M' || month(ts) || ',D' || day(ts) || ',H' || (hour(ts) + 1)"

DEMAND_CTE = "WITH " + CURRENT_LOAD_CTE + """, flex_all AS (
    SELECT upper(trim(end_use)) AS end_use,
           """ + _HEADER.format("shift_header") + """ AS shift_header,
           """ + _HEADER.format("shed_header") + """ AS shed_header,
           shift_factor, shed_factor, availability_factor, approx_unit, max_scale, max_shift
    FROM flex_index
), flex AS (
    SELECT * FROM flex_all WHERE end_use IS NOT NULL AND end_use <> ''
), shares AS (
    SELECT DISTINCT area, trim(end_use) AS end_use, region, factor FROM demand_shares
), alloc AS (
    SELECT p.portfolio_id, p.load_scaling, c.area, c.scenario_code, c.ts, s.region, c.end_use,
           c.value_mwh * s.factor AS raw_mw
    FROM cur c
    JOIN portfolios p ON c.area = p.area AND c.scenario_code = p.scenario_code
                     AND year(c.ts) = p.year
    JOIN shares s ON s.area = c.area AND s.end_use = c.end_use
    WHERE c.end_use <> 'TOTAL' AND c.end_use IN (SELECT end_use FROM flex)
), totals AS (
    SELECT portfolio_id, sum(raw_mw) AS total_mwh FROM alloc GROUP BY portfolio_id
), load AS (
    SELECT a.portfolio_id, a.ts, a.region, a.end_use,
           a.raw_mw * CASE WHEN a.load_scaling IS NULL THEN 1.0
                           WHEN a.load_scaling <= 2 THEN a.load_scaling
                           ELSE a.load_scaling / (t.total_mwh / 1e6) END AS load_mw
    FROM alloc a JOIN totals t USING (portfolio_id)
), total AS (
    SELECT portfolio_id, ts, region,
           round_even(coalesce(sum(load_mw), 0) * 100, 0) / 100 AS total_mw
    FROM load GROUP BY portfolio_id, ts, region
), shift AS (
    SELECT l.portfolio_id, l.ts, l.region, f.shift_header,
           l.region || '_' || f.shift_header AS name,
           coalesce(sum(l.load_mw * f.shift_factor * f.availability_factor), 0) AS shift_mw
    FROM load l JOIN flex f ON f.end_use = l.end_use
    WHERE f.shift_header IS NOT NULL
    GROUP BY l.portfolio_id, l.ts, l.region, f.shift_header
), shed AS (
    SELECT l.portfolio_id, l.ts, l.region, f.shed_header,
           l.region || '_' || f.shed_header AS name,
           coalesce(sum(l.load_mw * f.shed_factor * f.availability_factor), 0) AS shed_mw
    FROM load l JOIN flex f ON f.end_use = l.end_use
    WHERE f.shed_header IS NOT NULL
    GROUP BY l.portfolio_id, l.ts, l.region, f.shed_header
), shift_class AS (
    SELECT shift_header, max(max_scale) AS max_scale, max(max_shift) AS max_shift
    FROM flex_all WHERE shift_header IS NOT NULL GROUP BY shift_header
), shed_class AS (
    SELECT shed_header, max(approx_unit) AS approx_unit
    FROM flex_all WHERE shed_header IS NOT NULL GROUP BY shed_header
), units AS (
    SELECT s.portfolio_id, s.name, max(s.shed_mw) AS peak_mw, any_value(c.approx_unit) AS unit
    FROM shed s LEFT JOIN shed_class c USING (shed_header)
    GROUP BY s.portfolio_id, s.name
), unit_counts AS (
    SELECT portfolio_id, name, peak_mw,
           CASE WHEN unit IS NULL OR unit = 0 THEN NULL
                WHEN round_even(peak_mw / unit, 0) = 0 AND peak_mw > 0 THEN 1.0
                ELSE round_even(peak_mw / unit, 0) END AS units
    FROM units
)
"""

REGIONAL_DEMAND_SQL = DEMAND_CTE + "SELECT portfolio_id, ts, region, end_use, load_mw FROM load"

TOTAL_LOAD_SQL = DEMAND_CTE + """
SELECT portfolio_id, ts, """ + _PATTERN + """ AS pattern, region, total_mw FROM total
"""

END_USE_LOAD_SQL = DEMAND_CTE + """
SELECT portfolio_id, ts, end_use, coalesce(sum(load_mw), 0) AS load_mw
FROM load GROUP BY portfolio_id, ts, end_use
"""

SHIFTABLE_LOAD_SQL = DEMAND_CTE + """
SELECT portfolio_id, ts, region, shift_header, name, shift_mw FROM shift
"""

SHEDDABLE_LOAD_SQL = DEMAND_CTE + """
SELECT portfolio_id, ts, region, shed_header, name, shed_mw FROM shed
"""

NATIVE_LOAD_SQL = DEMAND_CTE + """
SELECT t.portfolio_id, t.ts, 'M' || month(t.ts) || ',D' || day(t.ts) || ',H' || (hour(t.ts) + 1)
       AS pattern, t.region, t.total_mw - coalesce(s.shift_mw, 0) AS native_mw
FROM total t
LEFT JOIN (SELECT portfolio_id, ts, region, sum(shift_mw) AS shift_mw
           FROM shift GROUP BY portfolio_id, ts, region) s
       USING (portfolio_id, ts, region)
"""

DAILY_SHIFT_LIMITS_SQL = DEMAND_CTE + """, daily AS (
    SELECT portfolio_id, name, CAST(ts AS DATE) AS day,
           sum(round_even(shift_mw * 100, 0) / 100) AS energy
    FROM shift GROUP BY portfolio_id, name, CAST(ts AS DATE)
), spans AS (
    SELECT portfolio_id, name,
           CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY portfolio_id, name
)
SELECT s.portfolio_id, s.name, s.day, 'M' || month(s.day) || ',D' || day(s.day) AS pattern,
       round_even(coalesce(d.energy, 0) / 1000 * 100000, 0) / 100000 AS limit_gwh
FROM spans s LEFT JOIN daily d USING (portfolio_id, name, day)
"""

BID_QUANTITIES_SQL = DEMAND_CTE + """
SELECT s.portfolio_id, s.name, max(s.shift_mw * c.max_scale) AS bid_mw
FROM shift s JOIN shift_class c USING (shift_header)
WHERE c.max_scale IS NOT NULL
GROUP BY s.portfolio_id, s.name
"""

SHIFT_BOUNDS_SQL = DEMAND_CTE + """, peaks AS (
    SELECT s.portfolio_id, s.region, CAST(trunc(c.max_shift) AS INTEGER) AS hours,
           max(s.shift_mw * c.max_shift) AS bound
    FROM shift s JOIN shift_class c USING (shift_header)
    WHERE c.max_shift IS NOT NULL
    GROUP BY s.portfolio_id, s.region, CAST(trunc(c.max_shift) AS INTEGER)
)
SELECT portfolio_id, region || '_MaxShift' || hours || 'h' AS name, bound AS value_mw FROM peaks
UNION ALL
SELECT portfolio_id, region || '_MinShift' || hours || 'h' AS name, -bound AS value_mw FROM peaks
"""

ALUMINIUM_ENERGY_LIMIT_SQL = DEMAND_CTE + """
SELECT portfolio_id, name, sum(shift_mw) / 1000 AS limit_gwh
FROM shift WHERE shift_header = 'Al' GROUP BY portfolio_id, name
"""

FLEX_CLASS_LIMITS_SQL = """
WITH flex AS (
    SELECT upper(trim(end_use)) AS end_use,
           """ + _HEADER.format("shift_header") + """ AS shift_header,
           """ + _HEADER.format("shed_header") + """ AS shed_header,
           approx_unit, max_scale, max_shift
    FROM flex_index
    WHERE end_use IS NOT NULL AND trim(end_use) <> ''
)
SELECT 'shift' AS kind, shift_header AS header, max(max_scale) AS max_scale,
       max(max_shift) AS max_shift, CAST(NULL AS DOUBLE) AS approx_unit
FROM flex WHERE shift_header IS NOT NULL GROUP BY shift_header
UNION ALL
SELECT 'shed', shed_header, NULL, NULL, max(approx_unit)
FROM flex WHERE shed_header IS NOT NULL GROUP BY shed_header
"""

SHED_UNITS_SQL = DEMAND_CTE + "SELECT portfolio_id, name, peak_mw, units FROM unit_counts"

SHED_UNIT_SIZE_SQL = DEMAND_CTE + """
SELECT portfolio_id, name,
       CASE WHEN units = 0 THEN 0.0 ELSE peak_mw / units END AS unit_mw
FROM unit_counts
"""

SHED_UNIT_RATING_SQL = DEMAND_CTE + """
SELECT s.portfolio_id, s.ts, s.name,
       CASE WHEN u.units = 0 THEN 0.0 ELSE s.shed_mw / u.units END AS rating_mw
FROM shed s LEFT JOIN unit_counts u USING (portfolio_id, name)
"""

REGIONAL_CROSSTAB_SQL = DEMAND_CTE + """, cells AS (
    SELECT e.portfolio_id, e.end_use, r.region, coalesce(sum(l.load_mw), 0) AS energy_mwh
    FROM (SELECT DISTINCT portfolio_id, end_use FROM load) e
    JOIN (SELECT DISTINCT portfolio_id, region FROM load) r USING (portfolio_id)
    LEFT JOIN load l ON l.portfolio_id = e.portfolio_id AND l.end_use = e.end_use
                    AND l.region = r.region
    GROUP BY e.portfolio_id, e.end_use, r.region
)
SELECT portfolio_id, end_use, region, energy_mwh FROM cells
UNION ALL
SELECT portfolio_id, end_use, 'TOTAL', sum(energy_mwh) FROM cells GROUP BY portfolio_id, end_use
"""

LOAD_PROFILE_EXPORT_SQL = DEMAND_CTE + """
SELECT portfolio_id, 'total' AS file, ts, """ + _PATTERN + """ AS pattern, region AS object,
       total_mw AS value
FROM total
UNION ALL
SELECT t.portfolio_id, 'native', t.ts, """ + _PATTERN.replace("ts", "t.ts") + """, t.region,
       t.total_mw - coalesce(s.shift_mw, 0)
FROM total t
LEFT JOIN (SELECT portfolio_id, ts, region, sum(shift_mw) AS shift_mw
           FROM shift GROUP BY portfolio_id, ts, region) s USING (portfolio_id, ts, region)
UNION ALL
SELECT portfolio_id, 'shift', ts, """ + _PATTERN + """, name, round_even(shift_mw * 100, 0) / 100
FROM shift
UNION ALL
SELECT portfolio_id, 'shed', ts, """ + _PATTERN + """, name, shed_mw FROM shed
"""

END_USE_CALIBRATION_SQL = "WITH " + CURRENT_LOAD_CTE + """, targets AS (
    SELECT area, upper(trim(end_use)) AS end_use, year, target_twh
    FROM end_use_targets WHERE target_twh IS NOT NULL
), sums AS (
    SELECT area, scenario_code, end_use, year(ts) AS year, sum(value_mwh) AS total
    FROM cur GROUP BY area, scenario_code, end_use, year(ts)
), factors AS (
    SELECT s.area, s.scenario_code, s.end_use, s.year,
           CASE WHEN s.total = 0 THEN 0.0 ELSE t.target_twh / (s.total / 1000) END AS factor
    FROM sums s JOIN targets t ON t.area = s.area AND t.end_use = s.end_use AND t.year = s.year
)
SELECT c.area, c.scenario_code, c.end_use, c.ts, c.value_mwh * f.factor AS calibrated
FROM cur c JOIN factors f ON f.area = c.area AND f.scenario_code = c.scenario_code
                         AND f.end_use = c.end_use AND f.year = year(c.ts)
"""

LOAD_SUMMARY_SQL = "WITH " + CURRENT_LOAD_CTE + """
SELECT area, scenario_code, end_use, count(value_mwh) AS n, avg(value_mwh) AS mean,
       stddev_samp(value_mwh) AS std, min(value_mwh) AS min,
       quantile_cont(value_mwh, 0.25) AS p25, quantile_cont(value_mwh, 0.5) AS p50,
       quantile_cont(value_mwh, 0.75) AS p75, max(value_mwh) AS max
FROM cur GROUP BY area, scenario_code, end_use
"""

REGIONAL_SERIES_FILL_SQL = "WITH " + CURRENT_LOAD_CTE + """, shares AS (
    SELECT DISTINCT area, trim(end_use) AS end_use, region, factor FROM demand_shares
), series AS (
    SELECT c.area, c.scenario_code, s.region, c.end_use, c.ts, c.value_mwh * s.factor AS value_mw
    FROM cur c JOIN shares s ON s.area = c.area AND s.end_use = c.end_use
    WHERE c.end_use <> 'TOTAL'
), regions AS (
    SELECT DISTINCT area, region FROM shares
), present AS (
    SELECT DISTINCT area, scenario_code, region FROM series
), missing AS (
    SELECT s.area, s.scenario_code, r.region
    FROM (SELECT DISTINCT area, scenario_code FROM present) s JOIN regions r USING (area)
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.area = s.area
                      AND p.scenario_code = s.scenario_code AND p.region = r.region)
), firsts AS (
    SELECT area, scenario_code, min(region) AS region FROM present GROUP BY area, scenario_code
), template AS (
    SELECT s.area, s.scenario_code, s.end_use, s.ts
    FROM series s JOIN firsts f USING (area, scenario_code, region)
)
SELECT area, scenario_code, region, end_use, ts, value_mw FROM series
UNION ALL
SELECT t.area, t.scenario_code, m.region, t.end_use, t.ts, 0.0
FROM template t JOIN missing m USING (area, scenario_code)
"""
