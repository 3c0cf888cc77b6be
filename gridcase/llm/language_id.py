"""Language of documents by Bayes' rule from the text, its declared language and its host.

Three sources of evidence are multiplied: the likelihood of the text's letter trigrams under
each language; how often texts of each language declare what this one declares; and how often
each language occurs on the host.  Host frequencies come from one grouped aggregation over all
documents and lean on those of the address suffix, which lean on the overall frequencies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.words import text_buffer
from gridcase.session import scratch_folder

TRAINING_ROWS = 5_000  # documents of every declared language that fit its trigrams, about
TABLE = 1 << 16        # trigram slots
PRIOR_ROWS = 20.0      # documents that a suffix or a whole table counts for in a host's share
OVERLAP = 3.0          # every letter is in three trigrams, which are not independent evidence
NONE = "und"           # no known language

# a-z and A-Z share codes 1-26, other ASCII is one gap, bytes of other letters have their own.
_CODES = np.zeros(256, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


def _trigrams(text) -> np.ndarray:
    codes = _CODES[np.frombuffer(text, np.uint8)]
    if codes.size < 3:
        codes = np.concatenate([codes, np.zeros(3 - codes.size, np.int32)])
    grams = (codes[:-2] * 24847 + codes[1:-1] * 157 + codes[2:])
    return (grams[grams > 0] * 40503 >> 4) & (TABLE - 1)


def primary_subtag(declared: Column) -> Column:
    """``de`` for ``de-AT``; null for anything that is not a language tag."""
    tag = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(tag != "", tag)


def markup_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's root element."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([\w-]+)""", 1)
    return F.when(found != "", found)


class TextModel:
    """Log-likelihood of trigrams under each language, and under none."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, NONE]
        smooth = counts + 0.5
        table = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        flat = np.full((1, TABLE), -math.log(TABLE))
        self.table = np.concatenate([table, flat]).T.astype(np.float32).copy()

    def likelihood(self, text) -> np.ndarray | None:
        """None for a text without letters."""
        total, letters = np.zeros(len(self.languages)), 0
        data = memoryview(text)
        for at in range(0, len(data), 1 << 20):
            grams = _trigrams(data[at:at + (1 << 20)])
            letters += grams.size
            total += self.table[grams].sum(axis=0, dtype=np.float64)
        return total / OVERLAP if letters else None


def fit_text_model(docs: DataFrame, size: int = TRAINING_ROWS) -> TextModel:
    """Trigram counts of about ``size`` documents of every declared language, chosen by hash.

    Languages with fewer documents are learned from all of them.
    """
    labelled = docs.where("declared is not null")
    frequent = labelled.groupBy("declared").count().where(F.col("count") > size).collect()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    chosen = F.lit(True)
    if frequent:
        limits = F.create_map(*[F.lit(x) for name, n in frequent
                                for x in (name, math.ceil(size / n * (1 << 20)))])
        chosen = place < F.coalesce(limits[F.col("declared")], F.lit(1 << 20))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = totals.setdefault(name, np.zeros(TABLE, np.int64))
                table += np.bincount(_trigrams(text_buffer(text)), minlength=TABLE)
        for name, table in totals.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * used.size, pa.string()), pa.array(used, pa.int32()),
                 pa.array(table[used], pa.int64())], ["declared", "gram", "n"])

    found = (labelled.where(chosen).select("declared", "text")
             .mapInArrow(count, "declared string, gram int, n long")
             .groupBy("declared", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = found["declared"].combine_chunks().dictionary_encode()
    order = np.argsort(names.dictionary.to_pylist())
    languages = [names.dictionary[int(i)].as_py() for i in order]
    counts = np.zeros((len(languages), TABLE))
    counts[np.argsort(order)[names.indices.to_numpy()], found["gram"].to_numpy()] = found["n"].to_numpy()
    return TextModel(languages, counts)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def identify_languages(docs: DataFrame, *, text: str = "text", declared: Column | None = None,
                       host: Column | None = None, size: int = TRAINING_ROWS,
                       keep_text: bool = True) -> DataFrame:
    """All columns of ``docs`` (the text only if ``keep_text``) and ``language``, ``confidence`` and ``accepted``.

    ``declared`` is a language tag and ``host`` an address without its path; both may be null or
    absent, and then say nothing.  A text without letters (null and empty ones too) has language
    ``und``.  So has one that no known language explains better than evenly spread trigrams.
    ``accepted`` is false for ``und`` alone.  Repeated rows are kept.  Columns with the name of a
    result give way.
    """
    spark = docs.sparkSession
    results = ("language", "confidence", "accepted")
    kept = [c for c in docs.columns if c not in (text, *results)]
    address = F.lower(F.coalesce(host if host is not None else F.lit(None).cast("string"), F.lit("")))
    source = docs.select(
        F.struct(*kept).alias("kept"), F.col(text).alias("text"), address.alias("host"),
        primary_subtag(declared if declared is not None else F.lit(None).cast("string"))
        .alias("declared"))
    model = fit_text_model(source, size)
    shared = spark.sparkContext.broadcast(model)
    names = model.languages

    def guess(batches):
        for batch in batches:
            best = [shared.value.likelihood(text_buffer(t)) for t in batch.column(2)]
            best = [len(names) - 1 if x is None else int(x.argmax()) for x in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(best, pa.int32())],
                ["host", "declared", "guess"])

    folder = scratch_folder(spark, "host-languages")
    (source.select("host", "declared", "text").mapInArrow(guess, "host string, declared string, guess int")
     .groupBy("host", "declared", "guess").count().write.parquet(folder))
    seen = spark.read.parquet(folder)

    # How texts of each language are declared; only known languages and "nothing" are told apart.
    say = np.ones((len(names), len(names)))
    known = F.when(F.col("declared").isin(names[:-1]), F.col("declared"))
    for name, best, n in seen.groupBy(known, "guess").agg(F.sum("count")).collect():
        say[best, names.index(name) if name else -1] += n
    say = np.log(say / say.sum(axis=1, keepdims=True))
    overall = np.ones(len(names))
    for best, n in seen.groupBy("guess").agg(F.sum("count")).collect():
        overall[best] += n
    overall = overall / overall.sum()

    suffix = F.regexp_extract("host", r"\.([^.]+)$", 1)
    counts = [F.sum(F.when(F.col("guess") == i, F.col("count")).otherwise(0)).cast("double").alias(f"n{i}")
              for i in range(len(names))]
    by_host = seen.groupBy("host").agg(*counts).withColumn("suffix", suffix)
    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(len(names))])

    def leaning(prefix: str, lower: list[Column]) -> list[Column]:
        total = sum((F.col(f"{prefix}{i}") for i in range(len(names))), F.lit(0.0))
        return [(F.col(f"{prefix}{i}") + PRIOR_ROWS * p) / (total + PRIOR_ROWS)
                for i, p in enumerate(lower)]

    shares = leaning("n", leaning("s", [F.lit(float(p)) for p in overall]))
    priors = scratch_folder(spark, "host-priors")  # stored, so its size is known to the planner
    by_host.join(by_suffix, "suffix").select("host", F.array(*shares).alias("prior")).write.parquet(priors)
    spoken = spark.sparkContext.broadcast(say)

    def decide(batches):
        for batch in batches:
            language, confidence = [], []
            for value, tag, prior in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3)):
                x = shared.value.likelihood(text_buffer(value))
                if x is None:
                    language.append(NONE)
                    confidence.append(1.0)
                    continue
                p = _softmax(x + np.log(prior.values.to_numpy())
                             + spoken.value[:, names.index(tag) if tag in names[:-1] else -1])
                language.append(names[int(p.argmax())])
                confidence.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(language, pa.string()), pa.array(confidence, pa.float64())]
                + [batch.column(1)] * keep_text,
                ["kept", "language", "confidence"] + ["text"] * keep_text)

    kind = source.schema["kept"].dataType.simpleString()
    columns = [F.col("text").alias(c) if c == text else F.col(f"kept.`{c}`") for c in docs.columns
               if c in kept or c == text and keep_text]
    return (source.join(spark.read.parquet(priors), "host", "left")
            .select("kept", "text", "declared", "prior")
            .mapInArrow(decide, f"kept {kind}, language string, confidence double"
                                + ", text string" * keep_text)
            .select(*columns, "language", "confidence", (F.col("language") != NONE).alias("accepted")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; its source stands for the host."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify_languages(docs, declared=F.col("lang"), host=F.col("source"),
                              keep_text=False)


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every page by its markup's declaration and its address."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select(
        "page_id", "url", markup_language(F.col("html")).alias("declared"),
        F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"))
    host = F.regexp_extract("url", r"://([^/?#:]*)", 1)
    return identify_languages(pages, declared=F.col("declared"), host=host, keep_text=False)
