"""Ingest of raw hourly demand and scenario statistics into current tables.

Raw hourly demand arrives dirty: labels differ in case and blanks, rows are
re-delivered, and late corrections restate an hour with a newer
``loaded_at``.  The *current* load keeps, per (area, scenario, end use,
hour), the latest version and drops keys whose latest value is null.

The dedup shuffles once, on (area, scenario_code, ts).  That partitioning
already satisfies every later per-hour aggregate that groups by a superset
of those columns, so the demand jobs add no second shuffle for their hourly
totals, and no key is hot: an hour of one series holds only the end uses of
that hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridcase.functions.labels import normalize_end_use, normalize_key
from gridcase.functions.timekeys import period_end_to_start, timestamp_from_parts
from gridcase.operators.relational import broadcast_if_small, latest_version, repeated_rows
from gridcase.plans.calendar import load_sheet_matching
from gridcase.sources.workbooks import excel_date, read_sheet_names, read_sheet_tables

LOAD_KEY = ["area", "scenario_code", "end_use", "ts"]
FACT_KEY = ["publication", "scenario_code", "area", "category", "year", "unit", "product", "flow"]


def tidy_load(hourly_load: DataFrame) -> DataFrame:
    """Raw rows with the end-use label normalized (see :func:`normalize_end_use`)."""
    return hourly_load.withColumn("end_use", normalize_end_use("end_use", "area"))


def current_versions(hourly_load: DataFrame) -> DataFrame:
    """Latest version of every hourly key, including keys whose latest value is null."""
    tidy = tidy_load(hourly_load).repartition("area", "scenario_code", "ts")
    return latest_version(tidy, LOAD_KEY, ["loaded_at", "reading_id"], ["value_mwh"])


def current_load(hourly_load: DataFrame) -> DataFrame:
    """Clean hourly demand: one row per key with the latest non-null value.

    Columns: area, scenario_code, end_use, ts, value_mwh, reading_id, loaded_at.
    """
    return current_versions(hourly_load).where(F.col("value_mwh").isNotNull())


def load_by_year(hourly_load: DataFrame) -> DataFrame:
    """The clean table with its ``year``, all hours of a series' year in one place."""
    return _clean_by(hourly_load, "area", "scenario_code", "end_use", "year")


def load_of_years(hourly_load: DataFrame) -> DataFrame:
    """The clean table with its ``year``, all end uses of an area's and scenario's year in one place."""
    return _clean_by(hourly_load, "area", "scenario_code", "year")


def _clean_by(hourly_load: DataFrame, *place: str) -> DataFrame:
    tidy = tidy_load(hourly_load).withColumn("year", F.year("ts")).repartition(*place)
    latest = latest_version(tidy, [*LOAD_KEY, "year"], ["loaded_at", "reading_id"], ["value_mwh"])
    return latest.where(F.col("value_mwh").isNotNull()).select(*LOAD_KEY, "year", "value_mwh")


def load_ingest(hourly_load: DataFrame) -> DataFrame:
    """The clean table written by the ingest."""
    return current_load(hourly_load).select(*LOAD_KEY, "value_mwh", "reading_id")


def load_quarantine(hourly_load: DataFrame) -> DataFrame:
    """Rows the ingest does not keep, one per reading_id, with the reason.

    ``superseded``: a newer version of the same key exists.  ``null_value``:
    the row is the latest version but carries no value.  Versions of one key
    are few, so the ranking window holds a handful of rows per partition key.
    """
    tidy = tidy_load(hourly_load).repartition("area", "scenario_code", "ts")
    by_key = Window.partitionBy(*LOAD_KEY).orderBy(F.col("loaded_at").desc(),
                                                   F.col("reading_id").desc())
    copies = Window.partitionBy(*LOAD_KEY, "reading_id").orderBy("reading_id")
    ranked = (tidy.withColumn("_rank", F.dense_rank().over(by_key))
                  .withColumn("_copy", F.row_number().over(copies))
                  .where("_copy = 1"))
    reason = (F.when(F.col("_rank") > 1, F.lit("superseded"))
               .when(F.col("value_mwh").isNull(), F.lit("null_value")))
    return (ranked.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("reading_id", "area", "scenario_code", "end_use", "ts", "value_mwh",
                          "loaded_at", "reason"))


def write_load_ingest(spark: SparkSession, hourly_load: DataFrame, clean_path: str,
                      quarantine_path: str) -> None:
    """Write the clean table partitioned by area, and the quarantine table.

    Both writes replace only the partitions present in this run (dynamic
    partition overwrite), and a Spark write commits its files at job end, so
    a stopped run leaves the previous table and a re-run never duplicates rows.
    """
    for table, path in ((load_ingest(hourly_load), clean_path),
                        (load_quarantine(hourly_load), quarantine_path)):
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("area").parquet(path))


def load_revisions(hourly_load: DataFrame, folder: str) -> DataFrame:
    """Every delivery of an hour's demand after the first, numbered, with the value that it followed.

    Copies of a row and rows without a value count as deliveries.  The repeated rows are kept in
    ``folder`` on the way.
    """
    found = repeated_rows(tidy_load(hourly_load), LOAD_KEY, ["loaded_at", "reading_id"], "value_mwh", folder)
    return found.select(*LOAD_KEY, "occurrence", "reading_id", "loaded_at", "value_mwh",
                        F.col("previous").alias("previous_mwh"))


def dated_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hourly demand from lines that give the end of each hour in parts, and the lines with impossible dates.

    Repeated lines count once.  Equal lines are brought together before they are compared: few lines
    repeat, so comparing them within each file first would fill the memory and drop next to nothing.
    Every shuffle partition stays on its own for the same reason.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = lines.repartition(parts, *lines.columns).distinct().withColumn(
        "period_end", timestamp_from_parts("year", "month", "day", "hour"))
    load = dated.where("period_end is not null").select(
        "reading_id", "area", "scenario_code", "end_use", "period_end", period_end_to_start("period_end").alias("ts"),
        F.col("value").alias("value_mwh"))
    return load, dated.where("period_end is null").drop("period_end")


# Sheets of a demand workbook that hold other inputs than hourly demand.
OTHER_SHEETS = ("DSM_index", "RegionalFactors")


def workbook_load(files: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Hourly demand of each portfolio from the demand workbook of its area, ``{area}.xlsx``.

    ``files`` are those of :func:`gridcase.sources.workbooks.workbook_files`.  The sheet names are read
    first, and only sheets that a portfolio uses are opened.  A portfolio uses the sheet that names
    its scenario code or year (:func:`gridcase.plans.calendar.load_sheet_matching`) and is none of
    ``OTHER_SHEETS``; without one it has no rows.  A sheet has a title line, a line of end uses and a
    line per hour; empty cells and cells without a number are left out.
    """
    sheets = read_sheet_names(files).select("path", F.regexp_extract("path", r"([^/]+)\.xlsx$", 1).alias("area"),
                                            F.col("sheet").alias("source_sheet"))
    for other in OTHER_SHEETS:
        sheets = sheets.where(~F.col("source_sheet").contains(other))
    matched = load_sheet_matching(portfolios, sheets, keyword="").join(portfolios.select("portfolio_id", "area"), "portfolio_id")
    matched = matched.join(sheets, ["area", "source_sheet"]).select("portfolio_id", "path", "source_sheet")
    cells = read_sheet_tables(files, matched.select("path", F.col("source_sheet").alias("sheet")), header_row=2)
    return (cells.withColumnRenamed("sheet", "source_sheet").join(broadcast_if_small(matched), ["path", "source_sheet"])
            .select("portfolio_id", "source_sheet", excel_date(F.col("label")).alias("ts"),
                    F.col("header").alias("end_use"), F.col("value").try_cast("double").alias("value_mwh"))
            .where("value_mwh is not null"))


def facts_versions(scenario_facts: DataFrame) -> DataFrame:
    """Latest restatement per natural key, keeping ``loaded_at`` for later merges."""
    tidy = scenario_facts.withColumn("product", normalize_key("product"))
    return latest_version(tidy, FACT_KEY, ["loaded_at", "fact_id"], ["scenario", "value"])


def facts_current(scenario_facts: DataFrame) -> DataFrame:
    """One value per natural key of the statistics, the latest restatement winning.

    The product is trimmed and upper-cased before keying.  Null values are
    kept.  Feeding rows twice or in another order gives the same table.
    """
    return facts_versions(scenario_facts).select(*FACT_KEY, "scenario", "value", "fact_id")


def current_facts_version(spark: SparkSession, table_path: str) -> str | None:
    """The committed snapshot version of the facts table, or None when nothing is committed.

    Only a missing commit folder means that.  A commit file that cannot be read raises, so that no
    merge goes on without the rows already in the table.
    """
    try:
        commits = spark.read.schema("version string").parquet(f"{table_path}/commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.agg(F.max("version")).first()[0]


def read_current_facts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The committed facts table, or None when nothing is committed yet."""
    version = current_facts_version(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(f"{table_path}/snapshots/v={version}")


def upsert_facts(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge new statistics into the current facts table at ``table_path``.

    The table is a folder of immutable snapshots plus a commit log: the
    merged table is written in full as a new snapshot, and only after that
    write has succeeded is its version appended to ``commits``.  Readers
    take the newest committed version, so a run stopped at any point leaves
    the previous table readable and complete; the next run merges again.
    The merge is idempotent: merging the same rows twice, or in another
    order, gives the same table.
    """
    import time
    import uuid
    new = facts_versions(incoming)
    existing = read_current_facts(spark, table_path)
    if existing is not None:
        both = existing.select(*new.columns).unionByName(new)
        merged = latest_version(both, FACT_KEY, ["loaded_at", "fact_id"], ["scenario", "value"])
    else:
        merged = new
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(f"{table_path}/snapshots/v={version}")
    (spark.createDataFrame([(version,)], "version string").coalesce(1)
     .write.mode("append").parquet(f"{table_path}/commits"))
    return read_current_facts(spark, table_path)


# ---- SQL statements of the same results (DuckDB dialect) --------------------
# They restate each result in plain SQL over the raw tables and serve as an
# independent check of the DataFrame plans.

CURRENT_LOAD_CTE = """
tidy AS (
    SELECT reading_id, area, scenario_code,
           trim(replace(upper(end_use), '_' || upper(area), '')) AS end_use,
           ts, value_mwh, loaded_at
    FROM hourly_load
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY area, scenario_code, end_use, ts
                                 ORDER BY loaded_at DESC, reading_id DESC) AS version_rank
    FROM tidy
), cur AS (
    SELECT area, scenario_code, end_use, ts, value_mwh, reading_id, loaded_at
    FROM versions WHERE version_rank = 1 AND value_mwh IS NOT NULL
)"""

LOAD_INGEST_SQL = "WITH " + CURRENT_LOAD_CTE + """
SELECT area, scenario_code, end_use, ts, value_mwh, reading_id FROM cur
"""

LOAD_QUARANTINE_SQL = """
WITH tidy AS (
    SELECT DISTINCT reading_id, area, scenario_code,
           trim(replace(upper(end_use), '_' || upper(area), '')) AS end_use,
           ts, value_mwh, loaded_at
    FROM hourly_load
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY area, scenario_code, end_use, ts
                                 ORDER BY loaded_at DESC, reading_id DESC) AS version_rank
    FROM tidy
)
SELECT reading_id, area, scenario_code, end_use, ts, value_mwh, loaded_at,
       CASE WHEN version_rank > 1 THEN 'superseded' ELSE 'null_value' END AS reason
FROM ranked
WHERE version_rank > 1 OR value_mwh IS NULL
"""

LOAD_REVISIONS_SQL = """
WITH tidy AS (
    SELECT area, scenario_code, trim(replace(upper(end_use), '_' || upper(area), '')) AS end_use, ts,
           reading_id, loaded_at, value_mwh
    FROM hourly_load
), numbered AS (
    SELECT *, row_number() OVER deliveries AS occurrence, lag(value_mwh) OVER deliveries AS previous_mwh
    FROM tidy
    WINDOW deliveries AS (PARTITION BY area, scenario_code, end_use, ts ORDER BY loaded_at, reading_id)
)
SELECT area, scenario_code, end_use, ts, occurrence, reading_id, loaded_at, value_mwh, previous_mwh
FROM numbered WHERE occurrence > 1
"""

FACTS_UPSERT_SQL = """
WITH tidy AS (
    SELECT fact_id, publication, scenario, scenario_code, area, category, year, unit,
           upper(trim(product)) AS product, flow, value, loaded_at
    FROM scenario_facts
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY publication, scenario_code, area, category, year, unit, product, flow
        ORDER BY loaded_at DESC, fact_id DESC) AS version_rank
    FROM tidy
)
SELECT publication, scenario_code, area, category, year, unit, product, flow, scenario,
       value, fact_id
FROM ranked WHERE version_rank = 1
"""

LOAD_STREAM_UPSERT_SQL = "WITH " + CURRENT_LOAD_CTE + """
SELECT area, scenario_code, end_use, ts, value_mwh, reading_id, loaded_at FROM cur
"""

LOAD_STREAM_DAILY_ENERGY_SQL = "WITH " + CURRENT_LOAD_CTE + """
SELECT area, scenario_code, end_use, CAST(ts AS DATE) AS day, sum(value_mwh) AS energy_mwh,
       CAST(count(*) AS INTEGER) AS hours
FROM cur GROUP BY area, scenario_code, end_use, CAST(ts AS DATE)
"""
