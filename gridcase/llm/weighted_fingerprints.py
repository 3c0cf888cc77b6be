"""Fingerprints whose agreement estimates the generalised Jaccard similarity of word counts.

Every text is a set of words weighted by their counts.  For each of the fingerprint's samples a
word draws three numbers from its hash, two of them gamma distributed; they turn its weight into a
level and a rank, and the word with the lowest rank gives the sample.  Two texts draw the same word
and level with a probability equal to the sum of the smaller weights over the sum of the larger
ones.  All of it is column expressions, and a document's words never leave its partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcase.session import scratch_folder

SAMPLES = 32
CELLS = 256
SPACE = " \t\n\u000b\f\r"


def _gamma_quantile(share: float) -> float:
    """The value below which a gamma variable of shape 2 falls with this probability."""
    low, high = 0.0, 40.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - (1 + middle) * math.exp(-middle) < share else (low, middle)
    return high


def _table(values: list[float]) -> Column:
    """A constant array, which the planner folds into one literal."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


_STEP = [_gamma_quantile((i + 0.5) / CELLS) for i in range(CELLS)]


def _bits(name: str, low: int, width: int) -> Column:
    return F.shiftrightunsigned(name, low).bitwiseAND(F.lit((1 << width) - 1))


def _rank(sample: int) -> Column:
    """Rank of a word in one sample.

    It depends on the word, the sample and the level of the word's weight only, so two texts with
    the same lowest rank have drawn the same word at the same level.  ``b`` holds the word's hash for
    the sample, ``r`` a gamma variable from a table of quantiles.  The second gamma variable follows
    from the expansion of its quantile function at 0, where the lowest ranks come from.
    """
    bits, step = f"b{sample}", F.col(f"r{sample}")
    shift = _bits(bits, 8, 20) / F.lit(float(1 << 20))
    root = F.sqrt((_bits(bits, 28, 36) + F.lit(0.5)) / F.lit(float(1 << 35)))
    luck = F.log(root * (root * (root * (root * (43 / 540) + 11 / 72) + 1 / 3) + 1))
    return luck - step * (F.floor(F.col("weight") / step + shift) - shift + 1)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples``, an array of integers, for each distinct combination of keys.

    Words are separated by ASCII white space, and upper case counts as lower case.  A null text is
    empty, and all texts without words are alike.  If the rows are already partitioned by one of the
    keys, nothing is shuffled.
    """
    words = F.split(F.lower(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))), f"[{SPACE}]+")
    counted = (texts.select(*keys, F.explode(words).alias("word"))
               .groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.log(F.count("*")).alias("weight")))
    hashed = counted.select(*keys, "weight", *[F.xxhash64("term", F.lit(i)).alias(f"b{i}") for i in range(samples)])
    stepped = hashed.select("*", *[_table(_STEP)[_bits(f"b{i}", 0, 8).cast("int")].alias(f"r{i}")
                                   for i in range(samples)])
    drawn = stepped.groupBy(*keys).agg(*[F.min(_rank(i)).alias(f"s{i}") for i in range(samples)])
    return drawn.select(*keys, F.array(*[F.xxhash64(f"s{i}").bitwiseAND(F.lit(0xFFFF)).cast("int")
                                         for i in range(samples)]).alias("samples"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree."""
    same = [F.when(F.col(a)[i] == F.col(b)[i], 1).otherwise(0) for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))


def as_text(samples: Column) -> Column:
    """Four hexadecimal digits for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def following(keys: DataFrame, key: str) -> DataFrame:
    """``key`` and ``next``, the next smaller key; after the smallest comes the largest.

    Keys are ranked within ranges of neighbouring keys, and only the ends of the ranges meet.
    """
    folder = scratch_folder(keys.sparkSession, "key-ranges")
    keys.repartitionByRange(key).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    placed = keys.sparkSession.read.parquet(folder)
    ends = placed.groupBy("range").agg(F.max(key).alias("top"))
    order = Window.orderBy("range")  # one row per range
    largest = F.max("top").over(Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("range", F.coalesce(F.lag("top").over(order), largest).alias("below"))
    within = F.lag(key).over(Window.partitionBy("range").orderBy(key))
    return placed.withColumn("within", within).join(ends, "range").drop("range").select(
        *keys.columns, F.coalesce("within", "below").alias("next"))


def edit_fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a copy whose second half is taken from the next document.

    The next document is the one with the next smaller key.  Returns ``key``, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next`` (agreement with the
    edited copy and with the next document).  A null text is empty.  Keys should be unique: rows that
    share one are fingerprinted as one text of all their words.
    """
    folder = scratch_folder(docs.sparkSession, "fingerprints")
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    half = F.floor(F.col("size") / 2).cast("int")
    links = following(source.select("key", F.char_length("text").alias("size")), "key").withColumn("half", half)
    heads = links.select(F.col("next").alias("key"), F.col("key").alias("asks"), "half").join(source, "key").select(
        F.col("asks").alias("key"), F.expr("substring(text, 1, half)").alias("head"))
    edited = F.concat(F.expr("substring(text, 1, size - half)"), "head")
    both = source.join(links, "key").join(heads, "key").select("key", "size", "next", "text", edited.alias("edited"))
    facts = both.select("key", F.col("size").cast("long").alias("n_chars"), "next",
                        F.sha2("edited", 256).alias("sha"))
    rows = both.select("key", F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("text")),
        F.struct(F.lit(1).alias("copy"), F.col("edited").alias("text")))).alias("row"))
    drawn = fingerprints(rows.select("key", "row.copy", "row.text"), ["key", "copy"])
    pairs = drawn.groupBy("key").agg(
        F.max(F.when(F.col("copy") == 0, F.col("samples"))).alias("own"),
        F.max(F.when(F.col("copy") == 1, F.col("samples"))).alias("changed"))
    facts.join(pairs, "key").write.parquet(folder)
    pairs = docs.sparkSession.read.parquet(folder)
    after = pairs.select(F.col("key").alias("next"), F.col("own").alias("after"))
    return pairs.join(after, "next").select(
        F.col("key").alias(key), "n_chars", F.col("sha").alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "after").alias("near_next"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edit_fingerprints(spark.read.parquet(f"{base}/documents.parquet"))
