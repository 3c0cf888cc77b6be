"""From raw documents to token ids of a training corpus, in stages that each read whole tables.

    run(spark, folder)

applies the stages in order to the table ``documents`` of the folder.  Each stage is written as
Parquet below the shared checkpoint folder and read again by the next, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.decontamination import without_passages
from gridcase.llm.jaccard_join import similar_documents
from gridcase.llm.language_id import identify_languages, primary_subtag
from gridcase.llm.pieces import decode_pieces, encode_pieces
from gridcase.session import scratch_folder, small_batches


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a known language, tagged with it; a tag that names it already stays as it is.

    Every declared language is known, so a text with a language tag that reads like none of them is no
    prose and is dropped.  Languages that no document declares cannot be known, so texts without a tag
    stay as they are if they have letters.
    """
    found = identify_languages(docs, declared=F.col("lang"), host=F.col("source"))
    declared = primary_subtag(F.col("lang"))
    tag = F.when(F.col("accepted") & ~declared.eqNullSafe(F.col("language")), F.col("language")).otherwise(F.col("lang"))
    untold = declared.isNull() & F.col("text").rlike(r"\p{L}")
    return found.where(F.col("accepted") | untold).withColumn("lang", tag).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages of the table ``benchmark`` that occur in them."""
    found = without_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Piece ids of every document, and its text as decoded from them."""
    return decode_pieces(encode_pieces(docs))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("pieces", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The documents that all stages keep, with their piece ids."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        with small_batches(spark):
            stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
