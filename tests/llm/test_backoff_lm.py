"""Word model scores against a plain computation, and on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcase.llm import backoff_lm


def documents():
    rng = random.Random(3)
    pairs = {w: [rng.choice("abcdefghijklmnop") * 2 for _ in range(3)] for w in "abcdefghijklmnop"}
    rows = []
    for i in range(150):
        word, text = "a", []
        for _ in range(rng.randrange(1, 60)):
            word = rng.choice(pairs[word])[0] if rng.random() < 0.9 else rng.choice("abcdefghijklmnop")
            text.append(word.upper() if rng.random() < 0.1 else word)
        rows.append((i, " ".join(text)))
    return rows + [(200, None), (201, ""), (203, "new word unseen"), (204, "unseen a"), (205, rows[0][1])]


def plain(rows, held):
    texts = {k: (t or "").lower().split(" ") if t else [] for k, t in rows}
    texts = {k: [*t, None] for k, t in texts.items()}
    one, two = Counter(), Counter()
    for k, t in texts.items():
        if not held(k):
            one.update(t)
            two.update(zip([None, *t], t))
    n, v = sum(one.values()), len(one)
    spare = min(0.9, sum(c == 1 for c in one.values()) / v)
    out = {}
    for k, t in texts.items():
        base = sum(math.log10((one[w] + 1) / (n + v + 1)) for w in t)
        score = 0
        for a, w in zip([None, *t], t):
            root = (one[w] - spare if one[w] else spare * v) / n
            score += math.log10((two[a, w] + backoff_lm.TRUST * root) / (one[a] + backoff_lm.TRUST))
        out[k] = (held(k), len(t), sum(one[w] > 0 for w in t), n, base, score)
    return out


@pytest.mark.parametrize("size", [backoff_lm.BLOCK_BYTES, 500])
def test_scores_equal_a_plain_computation(spark, monkeypatch, size):
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", size)
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in documents()], "doc_id long, text string, score double")
    rows = backoff_lm.score_documents(docs, F.col("doc_id") % 5 == 3).collect()
    want = plain(documents(), lambda k: k % 5 == 3)
    assert len(rows) == len(want)
    for key, *values in rows:
        assert values[:4] == list(want[key][:4])
        assert values[4:] == pytest.approx(want[key][4:], rel=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # closer to 0 on unseen text


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert backoff_lm.score_documents(docs, F.lit(False)).count() == 0
