"""Languages of small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import known_language
from gridcase.llm.language_id import identify_languages, markup_language, primary_subtag

WORDS = {"en": "the and this with water house under never there".split(),
         "de": "der und nicht wasser haus unter niemals sch\u00f6n dort".split()}


def documents():
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(WORDS[tag]) for _ in range(40)), tag, f"h{i % 3}.{tag}", 1)
            for i in range(60) for tag in (("en", "de")[i % 2],)]
    return rows + [
        (100, "der und nicht haus unter dort sch\u00f6n", "en", "h1.en", 1),  # declared wrongly
        (101, "a", "de-AT", "h2.de", 1), (102, "", "en", "h1.en", 1), (103, None, None, None, 1),
        (104, "#### 12 !!", "en", "h1.en", 1), (105, "\u65e5\u672c\u8a9e\u306e\u6587\u66f8\u3067\u3059" * 5, None, "x.jp", 1),
        (106, "THE AND THIS!!! ### WITH WATER", "gibberish tag", None, 1)]


def test_evidence_is_combined(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, lang string, host string, language int")
    found = identify_languages(docs, declared=F.col("lang"), host=F.col("host"))
    assert found.columns == ["doc_id", "text", "lang", "host", "language", "confidence", "accepted"]
    got = {r.doc_id: r for r in found.collect()}
    assert all(got[i].language == ("en", "de")[i % 2] for i in range(60))
    assert {i: got[i].language for i in range(100, 107)} == {
        100: "de", 101: "de", 102: "und", 103: "und", 104: "und", 105: "und", 106: "en"}
    assert all(r.accepted == (r.language != "und") for r in got.values())
    assert identify_languages(docs.limit(0), declared=F.col("lang")).count() == 0


def test_rare_languages_are_known(spark):
    rng = random.Random(2)
    text = lambda tag: " ".join(rng.choice(WORDS[tag]) for _ in range(40))
    rows = [(i, text("en"), "en") for i in range(2000)] + [(i, text("de"), "de") for i in range(2000, 2010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, declared=F.col("lang"), size=20)
    assert {(r.lang, r.language) for r in found.collect()} == {("en", "en"), ("de", "de")}


def test_texts_without_labels_stay_in_the_corpus(spark):
    rows = [(i, text, None, None) for i, (_, text, *_) in enumerate(documents())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    letters = {i for i, text, *_ in rows if any(c.isalpha() for c in text or "")}
    assert {r.doc_id for r in kept.collect()} == letters
    some = spark.createDataFrame(documents(), "doc_id long, text string, lang string, source string, n int")
    tags = {r.doc_id: r.lang for r in known_language(spark, some, "").collect()}
    assert tags[105] is None and tags[101] == "de-AT" and not {102, 103, 104} & set(tags)


def test_the_language_found_decides_what_stays_and_its_tag(spark):
    noise = "qxj zvkq xwzj jqvx kzzq wvxq"  # made up for the test: letters of no language
    rng = random.Random(3)
    rows = [(i, text, tag, host) for i, text, tag, host, _ in documents()] + [(200, noise, "en", "h1.en"), (201, noise, None, None)]
    rows += [(i, " ".join(rng.choice(WORDS["en"]) for _ in range(400)), "en", "h1.en") for i in range(300, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    tags = {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()}
    assert 200 not in tags and tags[201] is None
    assert (tags[100], tags[101], tags[106]) == ("de", "de-AT", "en")


def test_declarations(spark):
    frame = spark.createDataFrame([("<!doctype html>\n<HTML class=a lang='de-CH'>",), ("<p lang=en>",)], "html string")
    tags = [r[0] for r in frame.select(primary_subtag(markup_language(F.col("html")))).collect()]
    assert tags == ["de", None]
