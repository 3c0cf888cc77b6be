"""Declared schemas of the raw input tables and a reader that applies them.

Inputs are read with these schemas instead of inferring them, so a column
that changes type upstream fails at the scan, and the scan reads only the
columns a plan uses (Parquet column pruning) with its filters pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    # Hourly demand per end use, as delivered from workbooks.
    "hourly_load": _schema(("reading_id", L), ("source_sheet", S), ("area", S),
                           ("scenario_code", S), ("end_use", S), ("ts", T),
                           ("value_mwh", D), ("loaded_at", T)),
    # Scenario statistics by area.
    "scenario_facts": _schema(("fact_id", L), ("publication", S), ("scenario", S),
                              ("scenario_code", S), ("area", S), ("category", S), ("year", I),
                              ("unit", S), ("product", S), ("flow", S), ("value", D),
                              ("loaded_at", T)),
    # Model cases.
    "portfolios": _schema(("portfolio_id", L), ("area", S), ("name", S), ("year", I),
                          ("setup_method", S), ("publication", S), ("scenario_code", S),
                          ("capacity_sheet", S), ("load_scaling", D)),
    # Statistic-to-technology rules.
    "mapping_rules": _schema(("rule_id", I), ("technology", S), ("process", S), ("product", S),
                             ("flow", S), ("product2", S), ("flow2", S), ("product3", S),
                             ("flow3", S), ("classification", S), ("merge_group", I),
                             ("note", S)),
    # Technology split shares per scenario and year.
    "tech_shares": _schema(("scenario_code", S), ("year", I), ("technology", S), ("split", D)),
    # Technology and object-class attributes.
    "tech_dimension": _schema(("technology", S), ("source_tech", S), ("object_type", S),
                              ("operating_class", S), ("chp_type", S), ("category", S),
                              ("flex_category", S), ("scale_category", S),
                              ("reg_split_category", S), ("inertia_low", D),
                              ("inertia_high", D), ("storage_hours", D)),
    # Regional capacity shares per scenario, year, area and split key.
    "regional_shares": _schema(("scenario_code", S), ("year", I), ("area", S),
                               ("split_key", S), ("region", S), ("factor", D)),
    # Regional shares of each end use.
    "demand_shares": _schema(("area", S), ("end_use", S), ("region", S), ("factor", D)),
    # Annual energy targets per end use.
    "end_use_targets": _schema(("area", S), ("end_use", S), ("year", I), ("target_twh", D)),
    # Demand flexibility by end use.
    "flex_index": _schema(("end_use", S), ("shift_header", S), ("shed_header", S),
                          ("shift_factor", D), ("shed_factor", D), ("availability_factor", D),
                          ("approx_unit", D), ("max_scale", D), ("max_shift", D)),
    # Model database exports as XML text.
    "model_exports": _schema(("export_id", L), ("area", S), ("file_name", S),
                             ("exported_at", T), ("document", S)),
    # Labelled capacity sheets of workbook portfolios, GW per year.
    "capacity_sheets": _schema(("row_id", L), ("area", S), ("capacity_sheet", S), ("label", S),
                               ("technology", S), *[(f"y{y}", D) for y in (2023, 2030, 2035, 2040, 2050)]),
    # Share of a technology's capacity that counts as firm.
    "capacity_contributions": _schema(("technology", S), ("contribution", D)),
    # Largest capacity that may be built, in MW, one column per compass suffix of a region.
    "max_capacity": _schema(("area", S), ("technology", S), *[
        (suffix, D) for suffix in ("N", "NE", "E", "SE", "S", "SW", "W", "NW", "C", "NC")]),
    # Operating parameters by technology.
    "generator_parameter_tables": _schema(("technology", S), ("parameter", S), ("value", D)),
    # Demand flexibility by end use, one factor and type per row.
    "older_flex_index": _schema(("end_use", S), ("flex_factor", D), ("flex_type", S), ("header", S),
                                ("approx_unit", D), ("max_scale", D), ("max_shift", D)),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the input tables below one folder.

    ``Tables(spark, base).hourly_load`` reads the table on first use; every
    read is a lazy scan, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


# Lines of hourly demand that name the end of the hour in separate columns.
CSV_LOAD_SCHEMA = _schema(("reading_id", L), ("area", S), ("scenario_code", S), ("end_use", S), ("year", I), ("month", I),
                          ("day", I), ("hour", I), ("value", D))

# Text that spreadsheet exports use for "no value" in lookup sheets.
CSV_NULL_TOKENS = ("#N/A", "None", "NA", "")


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   null_tokens=CSV_NULL_TOKENS, exact: tuple[str, ...] = ()) -> DataFrame:
    """Read headed CSV files with ``schema``, nulling spreadsheet null tokens.

    Every column is read as text first, so a token such as ``#N/A`` in a
    numeric column becomes null instead of failing the cast; values are then
    trimmed of the tokens and cast to the declared types, and text that is no
    such value becomes null.  Columns in ``exact`` keep their text whatever
    it is: an empty text and ``NA`` stay as they are.  Quotes inside quotes
    are doubled, and a quoted text may hold line breaks.
    """
    from pyspark.sql import functions as F
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("nullValue", "\u0000").schema(text).csv(path))  # no text is taken for null here
    tokens = list(null_tokens)
    return raw.select(*[
        F.col(f.name) if f.name in exact else
        F.when(F.trim(F.col(f.name)).isin(tokens), F.lit(None)).otherwise(F.col(f.name))
        .try_cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(source: DataFrame, columns=None, conditions: dict | None = None) -> DataFrame:
    """Projection plus ANDed equality (scalar) or IN (list) conditions over a source.

    ``source`` is any scan (Parquet, or ``spark.read.jdbc`` for a statistics
    database); the conditions are column predicates, so they reach the
    source as pushed filters instead of being written into query text.
    Raises ``ValueError`` when a requested or filtered column is absent.
    """
    from pyspark.sql import functions as F
    wanted = list(columns) if columns else list(source.columns)
    missing = [c for c in wanted + list(conditions or {}) if c not in source.columns]
    if missing:
        raise ValueError(f"columns not in the source: {missing}")
    cond = F.lit(True)
    for name, value in (conditions or {}).items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return source.where(cond).select(*wanted)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    columns=None, conditions: dict | None = None) -> DataFrame:
    """A database table through Spark's JDBC source, projected and filtered at the database."""
    source = spark.read.jdbc(url, table, properties=properties or {})
    return scan_table(source, columns, conditions)
