"""Spelling variants against a comparison of all pairs of words.

The misspelt words in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gridcase.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes one word the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(texts: list) -> set[tuple]:
    """The result by its definition."""
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(small)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def texts() -> list:
    """Texts of words that are random edits of each other, with very different frequencies."""
    some, letters = random.Random(3), "abÉéß"
    words = ["ababab", "aabbaabb", "éébéaß"]
    for _ in range(150):
        word = list(some.choice(words))
        at = some.randrange(len(word))
        word[at:at + some.randrange(2)] = some.choice(["", *letters])
        words.append("".join(word))
    counted = [w for i, w in enumerate(words) for _ in range(int(4000 / (i + 1) ** 1.3) + some.randrange(4, 7))]
    some.shuffle(counted)
    joined = [some.choice([" ", "-", "1", "漢", "\n"]).join(counted[i:i + 60]) for i in range(0, len(counted), 60)]
    return [None, "", "AbabAB", *joined]


def test_groups_equal_the_comparison_of_all_pairs(spark):
    some = texts()
    docs = spark.createDataFrame([(t, 1) for t in some], "text string, n int").repartition(5)
    expected = plain_groups(some)
    assert len({r[2] for r in expected}) < len(expected) > 50 and any(r[1] != r[2] for r in expected if r[1])
    assert {tuple(r) for r in sv.group_spellings(docs).collect()} == expected
    # A vocabulary that the filters of one round cannot hold gives the same groups.
    assert {tuple(r) for r in sv.group_spellings(docs, filter_words=40).collect()} == expected


def test_odd_rows(spark):
    long = "x" * 50_000
    docs = spark.createDataFrame([(f"{long} {long}y",)] * 5 + [("short",)] * 9, "text string")
    found = {(r.word[-1], len(r.word), r.form, r.n, r.n_near) for r in sv.group_spellings(docs).collect()}
    assert found == {("x", 50_000, None, 5, 1), ("y", 50_001, None, 5, 1)}
    assert sv.group_spellings(docs.limit(0)).count() == 0
    assert sv.group_spellings(docs.select(F.lit(None).alias("text"))).count() == 0
