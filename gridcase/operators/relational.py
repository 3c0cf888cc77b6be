"""Generic relational building blocks shared by the jobs.

Each function is a lazy ``DataFrame -> DataFrame`` step.  Broadcasts are
only hinted behind an explicit size check; beyond the bound the planner's
shuffle join (and AQE's runtime re-planning) takes over.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast on our say-so.
DEFAULT_BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven to be within ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def broadcast_bounded_by(df: DataFrame, bound: DataFrame,
                         max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` whose row count cannot exceed that of ``bound``.

    Used for aggregates with one row per key of a small table (for example
    one total per portfolio): checking the small base table is cheaper than
    computing the aggregate twice.
    """
    return F.broadcast(df) if row_count_at_most(bound, max_rows) else df


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, with ``carry`` columns.

    Implemented as ``max(struct(order..., carry...))``, a plain aggregate, so
    Spark combines map-side before the shuffle and never sorts a group.
    Exact copies of a row collapse into one.  (Packing the order into one
    exact decimal turns this into a hash aggregate, but 38-digit decimal
    arithmetic per row costs more than the sort it saves.)
    """
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + list(carry)])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in list(order) + list(carry)])


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str],
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join to a dimension where null keys match each other, as spreadsheet merges do.

    Repeated dimension keys multiply rows.  The dimension is broadcast only
    when its row count is proven within ``max_rows``; otherwise the planner
    picks a shuffle join.
    """
    right = dim.select(*[F.col(k).alias(f"_dim_{k}") for k in on],
                       *[c for c in dim.columns if c not in on])
    cond = None
    for k in on:
        part = df[k].eqNullSafe(right[f"_dim_{k}"])
        cond = part if cond is None else cond & part
    joined = df.join(broadcast_if_small(right, max_rows), cond, "left")
    return joined.drop(*[f"_dim_{k}" for k in on])


def order_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by ``keys`` with nulls last (a global sort, for final reports only)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def union_tables(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(frames))


COPIES_AT_ONCE = 100_000


def repeated_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  folder: str) -> DataFrame:
    """Every occurrence of a key after its first: ``keys``, ``order``, ``value``, ``occurrence``, ``previous``.

    Occurrences are numbered by ``order`` from 1, copies of a row one after another, and ``previous`` is
    the value of the one before.  Keys and order may not be null.

    No task holds all rows of a key.  Only keys that occur repeatedly go on, copies are counted as one
    row, and the rows are dealt by ranges of key and order and kept in ``folder``.  They are numbered
    within their range; what the ranges before it hold of the same key is added, which concerns no
    more keys than there are ranges.
    """
    keys, sorting = list(keys), [*order, value]
    often = df.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    rows = df.join(often, keys, "left_semi").groupBy(*keys, *sorting).agg(F.count("*").alias("_copies"))
    (rows.repartitionByRange(*keys, *sorting).withColumn("_range", F.spark_partition_id())
     .write.mode("error").parquet(folder))
    rows = df.sparkSession.read.parquet(folder)

    in_range = Window.partitionBy("_range", *keys).orderBy(*sorting)
    upto = in_range.rowsBetween(Window.unboundedPreceding, 0)
    ranges = Window.partitionBy(*keys).orderBy("_range")
    ends = rows.groupBy("_range", *keys).agg(F.sum("_copies").alias("_n"), F.max_by(
        F.struct(F.col(value).alias("value")), F.struct(*sorting)).alias("_last"))
    earlier = ends.select("_range", *keys, F.sum("_n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                          F.lag("_last").over(ranges).alias("_carried")).where("_before is not null")
    numbered = rows.select("*", F.sum("_copies").over(upto).alias("_upto"), F.lag(
        F.struct(F.col(value).alias("value"))).over(in_range).alias("_previous"))
    numbered = numbered.join(broadcast_if_small(earlier), ["_range", *keys], "left").withColumn(
        "_first", F.coalesce("_before", F.lit(0)) + F.col("_upto") - F.col("_copies") + 1)
    # One row per copy, first in blocks, so that a row with very many copies is dealt to several tasks.
    blocks = numbered.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE))))
    copies = blocks.repartition(*keys, "_block").withColumn("_copy", F.explode(F.sequence(
        "_block", F.least(F.col("_block") + COPIES_AT_ONCE, "_copies") - 1)))
    before = F.coalesce("_previous", "_carried")["value"]
    return copies.select(*keys, *sorting, (F.col("_first") + F.col("_copy")).alias("occurrence"), F.when(
        F.col("_copy") == 0, before).otherwise(F.col(value)).alias("previous")).where("occurrence > 1")


def dense_daily(df: DataFrame, keys: Sequence[str], day: str, value: str,
                alias: str) -> DataFrame:
    """Daily sums, dense from each key's first day to its last; missing days give 0."""
    sums = df.groupBy(*keys, day).agg(F.sum(value).alias(alias))
    spans = (sums.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
                 .select(*keys, F.explode(F.sequence("_first", "_last")).alias(day)))
    return (spans.join(sums, list(keys) + [day], "left")
                 .withColumn(alias, F.coalesce(F.col(alias), F.lit(0.0))))


def summarize(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per group.

    Quartiles are exact with linear interpolation between closest ranks
    (see :func:`exact_quantiles`), computed without holding a large group's
    values in one task.  The plain statistics ride along in the first pass.
    """
    v = F.col("_v")
    extra = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
             F.min(v).alias("min"), F.max(v).alias("max")]
    out = exact_quantiles(df, keys, value, (0.25, 0.5, 0.75), ("p25", "p50", "p75"), extra)
    return out.select(*keys, "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Exact quantiles (linear interpolation between closest ranks) of ``value`` per group.

    Equal values are counted first, with map-side combining, so a value that fills most of a
    group is one row from then on.  Running counts over the distinct values give the ranks.
    Groups of any size take the same path, and none is held in memory as a whole.

    ``extra`` are further aggregates over the non-null values (column ``_v``), returned alongside.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    stats = rows.groupBy(*keys).agg(F.count("_v").alias("_n"), *extra)
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_upto", F.sum("_c").over(upto))
              .join(stats.select(*keys, "_n"), list(keys)))
    at = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ends = ranked.groupBy(*keys).agg(
        *[F.min(F.when(F.col("_upto") > rank(p), F.col("_v"))).alias(f"_{side}{i}")
          for i, p in enumerate(at) for side, rank in (("low", F.floor), ("high", F.ceil))])
    carried = [c for c in stats.columns if c not in [*keys, "_n"]]
    return stats.join(ends, list(keys)).select(*keys, *carried, *[
        (F.col(f"_low{i}") + (p - F.floor(p)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name)
        for i, (p, name) in enumerate(zip(at, names))])


def crosstab_totals(df: DataFrame, keys: Sequence[str], row: str, column: str, value: str,
                    total_label: str = "TOTAL", alias: str = "value") -> DataFrame:
    """Row by column sums with zero fill over all pairs seen per ``keys``, plus a total column.

    The result stays long: one row per (keys, row, column) and one per
    (keys, row) with ``column = total_label``.  Pivot it at the sink.
    """
    sums = df.groupBy(*keys, row, column).agg(F.sum(value).alias(alias))
    rows = df.select(*keys, row).distinct()
    cols = df.select(*keys, column).distinct()
    grid = rows.join(cols, list(keys))
    cells = (grid.join(sums, list(keys) + [row, column], "left")
                 .withColumn(alias, F.coalesce(F.col(alias), F.lit(0.0))))
    totals = cells.groupBy(*keys, row).agg(F.sum(alias).alias(alias)) \
                  .withColumn(column, F.lit(total_label))
    return cells.unionByName(totals)


def expand_by(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every row of a dimension.

    Used only where the output grain is defined as such a product, for example every technology
    in every region.  The planner broadcasts the smaller side if it is small.
    """
    return df.crossJoin(dim)
