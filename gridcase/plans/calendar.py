"""Calendar jobs: hour patterns, calendar attributes, seasonal profiles and sheet matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.functions.timekeys import (calendar_columns, hour_pattern, hours_of_year,
                                         pattern_parts, pattern_to_timestamp)

# District-heating season of combined heat and power plants: 16 Nov to 15 Mar.
HEATING_START = (11, 16)
HEATING_END = (3, 15)


def calendar_attributes(hourly_load: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct hour of the demand data."""
    hours = hourly_load.select("ts").where(F.col("ts").isNotNull()).distinct()
    return hours.select("ts", *[c.alias(n) for n, c in calendar_columns("ts").items()])


def pattern_parse(hourly_load: DataFrame, year: int | None = None) -> DataFrame:
    """Hour patterns of the demand data turned back into timestamps of ``year``.

    Without a year the leap year 2020 is used.  Dates that do not exist in
    the year (29 February of other years) give a null timestamp.
    """
    patterns = (hourly_load.select(hour_pattern("ts").alias("pattern"))
                .where(F.col("pattern").isNotNull()).distinct())
    month, day, hour = pattern_parts("pattern")
    return patterns.select("pattern", month.alias("month"), day.alias("day"),
                           hour.alias("hour"),
                           pattern_to_timestamp("pattern", year).alias("ts_in_year"))


def in_heating_season(ts) -> F.Column:
    """True from 16 November to 15 March inclusive (the range wraps the year end)."""
    key = F.month(ts) * 100 + F.dayofmonth(ts)
    start = HEATING_START[0] * 100 + HEATING_START[1]
    end = HEATING_END[0] * 100 + HEATING_END[1]
    return (key >= start) | (key <= end)


def chp_min_profile(tech_dimension: DataFrame, year: int, heating_level: float = 60.0,
                    base_level: float = 40.0) -> DataFrame:
    """Hourly minimum stable level of each CHP technology for ``year``.

    District heating (``DH``) runs at ``heating_level`` in the heating season
    and ``base_level`` otherwise; ``Industrial`` is always at ``base_level``.
    """
    chp = (tech_dimension.where(F.col("chp_type").isin("DH", "Industrial"))
           .select("technology", "chp_type").distinct())
    hours = chp.select("technology", "chp_type", F.explode(hours_of_year(year)).alias("ts"))
    level = F.when((F.col("chp_type") == "DH") & in_heating_season(F.col("ts")),
                   F.lit(heating_level)).otherwise(F.lit(base_level))
    return hours.select("technology", "ts", hour_pattern("ts").alias("pattern"), "chp_type",
                        level.alias("min_level"))


def sheet_catalog(hourly_load: DataFrame) -> DataFrame:
    """Distinct (area, source_sheet) of the delivered demand."""
    return hourly_load.select("area", "source_sheet").distinct()


def load_sheet_matching(portfolios: DataFrame, catalog: DataFrame,
                        keyword: str = "hourly") -> DataFrame:
    """The demand sheet of each portfolio.

    Candidates are the sheets of its area that contain the keyword and its
    scenario code or year; without any keyword candidate the keyword is
    dropped.  Ranked by scenario code, then year, then name.  One row per
    portfolio; null when nothing matches.
    """
    has_code = F.col("source_sheet").contains(F.col("scenario_code"))
    has_year = F.col("source_sheet").contains(F.col("year").cast("string"))
    has_kw = F.col("source_sheet").contains(F.lit(keyword))
    rank = F.struct(F.when(has_kw, 0).otherwise(1).alias("kw"),
                    F.when(has_code, 0).otherwise(1).alias("code"),
                    F.when(has_year, 0).otherwise(1).alias("yr"),
                    F.col("source_sheet").alias("sheet"))
    cands = (portfolios.select("portfolio_id", "area", "scenario_code", "year")
             .join(catalog, "area").where(has_code | has_year)
             .groupBy("portfolio_id").agg(F.min(rank).alias("_best")))
    return (portfolios.select("portfolio_id").join(cands, "portfolio_id", "left")
            .select("portfolio_id", F.col("_best.sheet").alias("source_sheet")))


# ---- SQL statements of the same results (DuckDB dialect) --------------------

CALENDAR_ATTRIBUTES_SQL = """
SELECT ts, year(ts) AS year, month(ts) AS month, monthname(ts) AS month_name, day(ts) AS day,
       dayofyear(ts) AS day_of_year, hour(ts) AS hour,
       'M' || month(ts) || ',D' || day(ts) || ',H' || (hour(ts) + 1) AS pattern,
       isodow(ts) - 1 AS weekday,
       CASE isodow(ts) WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' ELSE 'Weekday' END AS day_type,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season_north,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Summer' WHEN month(ts) IN (3, 4, 5) THEN 'Autumn'
            WHEN month(ts) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season_south,
       CASE WHEN month(ts) BETWEEN 4 AND 9 THEN 'Summer' ELSE 'Winter' END AS season2
FROM (SELECT DISTINCT ts FROM hourly_load WHERE ts IS NOT NULL)
"""

PATTERN_PARSE_SQL = """
SELECT DISTINCT 'M' || month(ts) || ',D' || day(ts) || ',H' || (hour(ts) + 1) AS pattern,
       CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) + 1 AS INTEGER) AS hour,
       make_timestamp(2020, month(ts), day(ts), hour(ts), 0, 0) AS ts_in_year
FROM hourly_load WHERE ts IS NOT NULL
"""

CHP_MIN_PROFILE_SQL = """
WITH chp AS (
    SELECT DISTINCT technology, chp_type FROM tech_dimension
    WHERE chp_type IN ('DH', 'Industrial')
), hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2030-01-01 00:00:00',
                                  TIMESTAMP '2030-12-31 23:00:00', INTERVAL 1 HOUR)) AS ts
)
SELECT c.technology, h.ts,
       'M' || month(h.ts) || ',D' || day(h.ts) || ',H' || (hour(h.ts) + 1) AS pattern,
       c.chp_type,
       CASE WHEN c.chp_type = 'DH' AND (month(h.ts) * 100 + day(h.ts) >= 1116
                                        OR month(h.ts) * 100 + day(h.ts) <= 315)
            THEN 60.0 ELSE 40.0 END AS min_level
FROM chp c CROSS JOIN hours h
"""

LOAD_SHEET_MATCHING_SQL = """
WITH sheets AS (SELECT DISTINCT area, source_sheet FROM hourly_load),
candidates AS (
    SELECT p.portfolio_id, s.source_sheet,
           row_number() OVER (PARTITION BY p.portfolio_id ORDER BY
               CASE WHEN contains(s.source_sheet, 'hourly') THEN 0 ELSE 1 END,
               CASE WHEN contains(s.source_sheet, p.scenario_code) THEN 0 ELSE 1 END,
               CASE WHEN contains(s.source_sheet, CAST(p.year AS VARCHAR)) THEN 0 ELSE 1 END,
               s.source_sheet) AS pick
    FROM portfolios p JOIN sheets s ON s.area = p.area
    WHERE contains(s.source_sheet, p.scenario_code)
       OR contains(s.source_sheet, CAST(p.year AS VARCHAR))
)
SELECT p.portfolio_id, c.source_sheet FROM portfolios p
LEFT JOIN candidates c ON c.portfolio_id = p.portfolio_id AND c.pick = 1
"""
