"""Tasks of the corpus pipeline hand long texts to Python in small parts."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from gridcase.session import BATCH_BYTES


def test_batches_of_long_texts_are_small(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, base):
        def measure(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})
        return docs.coalesce(1).mapInArrow(measure, "size long")

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.range(1500).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text").write.parquet(
        f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [row.size for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) >= 1500 * 10_000
    assert max(found) <= BATCH_BYTES + 100_000
    assert spark.conf.get(setting) == before
