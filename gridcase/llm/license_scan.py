"""Licence notices in documents, found by a trained classifier of paragraphs.

A logistic regression over hashed words and word pairs names the licence family of a paragraph.
A prediction counts only if the paragraph holds most words of one of the family's notices.  No
paragraph can do so that lacks all of a few long words of each notice, so such paragraphs, which are
nearly all, are not classified.  The classifier learns from the notices below, alone and inside other
text, and from every other paragraph that it could be asked about and that is no notice or piece of
one: two thirds of them are its class "unknown", and how sure it must be is set on the last third.

A paragraph is a line.  Notices that are wrapped over several lines are sought in the words of the
whole text, and the lines that hold one are classified together.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.session import scratch_folder

UNKNOWN = "unknown"
FEATURES = 1 << 13
FALSE_ALARMS = 0.001  # share of unseen corpus paragraphs that may pass as a licence
COVERED = 0.7         # share of a notice's words that a paragraph must hold
NOTICE_WEIGHT = 20.0  # weight of each bare notice among up to NOTICE_ROWS other paragraphs; grows with more
NOTICE_ROWS = 6_000
ROWS_AT_ONCE = 80_000  # most paragraphs in a part of the training data; every part sends a whole gradient at every step

# Usual notices of each licence family.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files, to deal in the Software without restriction"],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0",
               "You may not use this file except in compliance with the License. You may obtain a copy of"
               " the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "Released under the GPL license, version 2 or later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            " GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License", "Released under the LGPL license"],
    "AGPL": ["Licensed under the GNU Affero General Public License", "Released under the AGPL license"],
    "BSD": ["Released under the BSD License.", "Licensed under the 3-clause BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"],
    "MPL": ["Licensed under the Mozilla Public License, version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License"],
    "CC-BY": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC0": ["Released under CC0 1.0 Universal.", "Dedicated to the public domain under CC0",
            "This work has been released into the public domain"],
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _can_hold_notice(text: Column) -> Column:
    """Whether the text has one of the words of which every notice that it could hold has one.

    From each notice come its longest words, so many that less than ``COVERED`` of it is left.
    """
    needed = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = sorted(set(re.findall(r"\w+", notice.lower())), key=lambda w: (-len(w), w))
        needed.update(words[:math.floor((1 - COVERED) * len(words)) + 1])
    shortest = sorted(w for w in needed if not any(o != w and o in w for o in needed))
    # Inside a lambda the text in small letters is a value, so it is not computed anew for every word.
    return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [low.contains(w) for w in shortest]))


def _featured(rows: DataFrame) -> DataFrame:
    """Add ``features``: which words and word pairs occur in the array ``words``."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)
    both = pairs.withColumn("terms", F.concat("words", "pairs")).drop("pairs")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features"
                     ).transform(both).drop("terms")


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line of the texts: ``key``, ``paragraph`` (from 0) and ``text``."""
    return docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "text"))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(number, family, notice) for number, (family, notice) in enumerate(
        (f, n) for f, notices in NOTICES.items() for n in notices)]
    values = ", ".join(f"({i}, '{f}', '{n}')" for i, f, n in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(number, family, notice)")


def fit_notices(lines: DataFrame):
    """The classifier and the probability from which it is believed.

    Learns from two thirds of the paragraphs that hold no notice and are no piece of one; the others
    set the limit.
    """
    spark, folder = lines.sparkSession, scratch_folder(lines.sparkSession, "paragraphs")  # every pass of the fit reads them
    (lines.where(~_is_notice_or_piece(F.col("text")))
     .select("text", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3)).alias("fold")).write.parquet(folder))
    chosen = spark.read.schema("text string, fold long").parquet(folder)
    count = chosen.count()
    weight = NOTICE_WEIGHT * max(1.0, count / NOTICE_ROWS)
    notices = _notices(spark)
    total = sum(map(len, NOTICES.values()))
    known = notices.select("family", F.col("notice").alias("text"), F.explode(F.array_repeat(F.lit(weight), 5)).alias("weight"))
    inside = chosen.where("fold > 0").withColumn("number", F.pmod(F.xxhash64("text", F.lit(2)), F.lit(total)).cast("int")).join(
        F.broadcast(notices), "number").select(
        "family", F.concat_ws(" ", F.substring("text", 1, 150), "notice").alias("text"), F.lit(1.0).alias("weight"))
    none = chosen.where("fold > 0").select(F.lit(UNKNOWN).alias("family"), "text", F.lit(3.0).alias("weight"))
    names = [*NOTICES, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double") - 1
    rows = _featured(known.union(inside).union(none).withColumn("words", _words(F.col("text"))))
    model = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4, maxIter=40, family="multinomial"
                               ).fit(rows.select(number.alias("label"), "weight", "features").repartition(
                                   max(spark.sparkContext.defaultParallelism, 1 + count // ROWS_AT_ONCE)))
    rest = chosen.where("fold = 0").withColumn("words", _words(F.col("text")))
    limit = _predicted(_featured(rest), model).agg(
        F.percentile_approx(F.when(F.col("family") == UNKNOWN, 0.0).otherwise(F.col("probability")),
                            1 - FALSE_ALARMS, 100_000)).first()[0]
    return model, max(0.5, limit or 0.0)


def _predicted(rows: DataFrame, model) -> DataFrame:
    """Add the likeliest ``family`` and its ``probability``."""
    names = F.array(*map(F.lit, [*NOTICES, UNKNOWN]))
    scored = model.setPredictionCol("prediction").setProbabilityCol("chances").setRawPredictionCol("").transform(rows)
    return scored.withColumn("family", names[F.col("prediction").cast("int")]).withColumn(
        "probability", F.array_max(vector_to_array("chances"))).drop("chances", "prediction", "features")


def _holds_notice(words: Column, family: Column) -> Column:
    """Whether the words hold most of a notice of the given family."""
    found = F.lit(False)
    for name, notices in NOTICES.items():
        for notice in notices:
            own = F.array_distinct(_words(F.lit(notice)))
            fits = F.size(F.array_intersect(own, words)) >= COVERED * F.size(own)
            found = found | ((family == name) & fits)
    return found


def _is_notice_or_piece(text: Column) -> Column:
    """Whether the text holds most words of a notice, or most of its own are those of one, as in a line of a wrapped one."""
    known = [sorted(set(re.findall(r"[^\W_]+", n.lower()))) for notices in NOTICES.values() for n in notices]
    every = F.array(*map(F.lit, sorted(set().union(*known))))

    def common(words: Column) -> Column:
        """How many words of the text, and those of them that any notice has."""
        return F.struct(F.size(words).alias("size"), F.array_intersect(words, every).alias("words"))

    def close(found: Column) -> Column:
        return reduce(or_, [F.size(F.array_intersect(found["words"], F.array(*map(F.lit, own)))) >= F.least(
            F.lit(COVERED * len(own)), COVERED * found["size"]) for own in known])

    # Inside a lambda the words are a value, so they are not computed anew for every notice.
    found = F.transform(F.array(F.array_distinct(_words(text))), common)
    return F.exists(found, lambda x: (F.size(x["words"]) >= F.least(F.lit(COVERED * min(map(len, known))), COVERED * x["size"])) & close(x))


def _wrapped(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs of consecutive lines of ``docs``, texts that may hold a notice, that hold most words of a notice together, but not one of them alone.

    ``key``, ``paragraph`` (the first line), ``text``, ``wanted`` (the notice's family) and ``words``,
    which are those from the notice's first to its last word.  A notice may have so many other words
    in between that ``COVERED`` of its stretch are its own.
    """
    known = F.array(*[F.struct(
        F.lit(family).alias("family"), F.array_distinct(_words(F.lit(notice))).alias("own"),
        F.ceil(F.size(_words(F.lit(notice))) / COVERED).cast("int").alias("span"))
        for family, notices in NOTICES.items() for notice in notices])
    lines = docs.select(
        F.col(key).alias("key"), F.split(F.col(text), "\n").alias("lines"), known.alias("known"))
    # Arrays used inside lambdas are columns that the planner does not compute anew for every element.
    split = lines.withColumn("tokens", F.transform("lines", _words))
    flat = split.select("key", "lines", "known", F.flatten("tokens").alias("word"), F.flatten(F.transform(
        "tokens", lambda t, i: F.array_repeat(i, F.size(t)))).alias("line"))
    word, line = F.col("word"), F.col("line")
    last_words = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("word") - 1)),
                          lambda i: F.get(line, i - 1) < F.get(line, i))

    def holds(own: Column, words: Column) -> Column:
        return F.size(F.array_intersect(own, words)) >= COVERED * F.size(own)

    def stretches(notice: Column, end: Column) -> Column:
        """The best stretch that starts in the line whose last word is at ``end``."""
        def stretch(start: Column) -> Column:
            words = F.slice(word, start, notice["span"])
            own = F.array_intersect(notice["own"], words)
            length = F.array_max(F.transform(own, lambda w: F.array_position(words, w))).cast("int")
            return F.struct(F.size(own).alias("hits"), (-length).alias("shortness"), start.alias("start"))

        starts = F.filter(F.sequence(F.greatest(F.lit(1), end - notice["span"] + 1), end), lambda s: (
            F.get(line, s - 1) == F.get(line, end - 1)) & F.array_contains(notice["own"], F.get(word, s - 1)))
        return F.array_max(F.transform(starts, stretch))

    def runs(end: Column) -> Column:
        near = lambda n: F.slice(word, F.greatest(F.lit(1), end - n["span"] + 1), 2 * n["span"])
        return F.transform(F.filter("known", lambda n: holds(n["own"], near(n))), lambda n: F.struct(
            n["family"].alias("family"), F.size(n["own"]).alias("size"), stretches(n, end).alias("best")))

    found = flat.withColumn("runs", F.flatten(F.transform(last_words, runs)))
    found = found.withColumn("runs", F.transform(
        F.filter("runs", lambda r: r["best"]["hits"] >= COVERED * r["size"]), lambda r: F.struct(
            r["best"]["hits"].alias("hits"), r["best"]["shortness"].alias("shortness"),
            r["family"].alias("family"), r["best"]["start"].alias("start"),
            F.get(line, r["best"]["start"] - 1).alias("first"),
            F.get(line, r["best"]["start"] - r["best"]["shortness"] - 2).alias("last"))))
    found = found.withColumn("runs", F.array_distinct(F.filter("runs", lambda r: r["first"] < r["last"])))
    best = F.filter("runs", lambda r: ~F.exists("runs", lambda o: (o["family"] == r["family"]) & (
        o["first"] <= r["last"]) & (r["first"] <= o["last"]) & (o > r)))
    rows = found.select("key", "lines", "known", "word", F.explode_outer(best).alias("run")).where("run is not null")
    rows = rows.select("key", F.col("run.first").alias("paragraph"), F.col("run.family").alias("wanted"), "known",
                       F.expr("slice(lines, run.first + 1, run.last - run.first + 1)").alias("lines"),
                       F.expr("coalesce(slice(word, run.start, -run.shortness), array())").alias("words"))
    alone = F.exists("lines", lambda x: F.exists("known", lambda n: (
        n["family"] == F.col("wanted")) & holds(n["own"], _words(x))))
    return rows.where(~alone).select("key", "paragraph", F.array_join("lines", "\n").alias("text"), "wanted", "words")


def find_licences(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for every paragraph with a licence notice: ``key``, ``paragraph`` (its line, from 0),
    ``family``, ``probability`` and ``text``.  A notice wrapped over several lines is one row with
    all of them, and ``paragraph`` is the first.

    Null and empty texts have no paragraphs.  Repeated rows are reported repeatedly.  Texts that may
    hold a notice are kept below the checkpoint folder, so that all texts are searched only once.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "licence-texts")
    held = docs.where(_can_hold_notice(F.col(text))).select(F.col(key).alias("key"), F.col(text).alias("text"))
    held.write.parquet(folder)
    held = spark.read.schema(held.schema).parquet(folder)
    lines = paragraphs(held, "key", "text").where(_can_hold_notice(F.col("text")))
    model, limit = fit_notices(lines)
    likely = lines.where(_is_notice_or_piece(F.col("text"))).select("*", F.lit(None).cast("string").alias("wanted"), _words(F.col("text")).alias("words"))
    likely = likely.unionByName(_wrapped(held, "key", "text"))
    found = _predicted(_featured(likely), model).where((F.col("family") != UNKNOWN) & (F.col("probability") >= limit))
    same = F.coalesce(F.col("wanted") == F.col("family"), F.lit(True))
    return found.where(same & _holds_notice(F.col("words"), F.col("family"))).select(
        F.col("key").alias(key), "paragraph", "family", "probability", "text")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
