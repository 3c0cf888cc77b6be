"""Word-weight fingerprints and licence notices on small made-up documents."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from gridcase.llm import license_scan
from gridcase.llm.weighted_fingerprints import edit_fingerprints


def jaccard(a, b):
    a, b = (Counter((t or "").lower().split()) for t in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_fingerprints_agree_as_often_as_texts_overlap(spark):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice("abcdefghijklmnopqrst") + rng.choice("xyz") for _ in range(80))
    texts, last = [], line()
    for i in range(300):
        words = last.split()
        for _ in range(rng.choice((0, 5, 20, 60))):
            words[rng.randrange(80)] = rng.choice("uvw") + str(i)
        last = " ".join(words) if i % 10 else line()
        texts.append(last)
    texts += [None, "", "One", "日本語 é", texts[0], texts[0]]
    rows = [(5 * i, t, 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, next int").repartition(4)
    got = {r.doc_id: r for r in edit_fingerprints(frame).collect()}
    assert len(got) == len(rows)
    errors = []
    for i, (key, text, _) in enumerate(rows):
        text, after = text or "", rows[i - 1][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[key].n_chars == len(text)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [got[key].near_edited - jaccard(text, edited), got[key].near_next - jaccard(text, after)]
    assert abs(sum(errors[:600])) / 600 < 0.02  # unbiased
    assert sum(e * e for e in errors[:600]) / 600 < 0.25 / 32  # no wider than 32 samples allow
    assert got[0].fingerprint == got[5 * 304].fingerprint == got[5 * 305].fingerprint
    assert got[5 * 305].near_next == 1.0
    assert edit_fingerprints(frame.limit(0)).count() == 0


def test_licence_notices_are_found_and_named(spark):
    rng = random.Random(8)
    words = "the of river stone under open permission public general version garden work software".split()
    plain = lambda: " ".join(rng.choice(words) for _ in range(25)).capitalize() + "."
    rows = [(i, "\n".join(plain() for _ in range(5))) for i in range(80)]
    notices = {100: ("MIT", "Released under the MIT License."), 101: ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
               102: ("Apache", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0!"),
               103: ("GPL", "This work is licensed under the GNU General Public License, version 3. " + plain())}
    rows += [(k, f"{plain()}\n{t}\n{plain()}") for k, (_, t) in notices.items()] + [(200, None), (201, ""), (202, "\n\n")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.find_licences(frame).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(k, 1, f) for k, (f, _) in notices.items()}
    assert license_scan.find_licences(frame.limit(0)).count() == 0


def test_wrapped_notices_are_found(spark):
    rng = random.Random(9)
    words = "the of river stone under open permission public general version garden work software".split()
    plain = lambda: " ".join(rng.choice(words) for _ in range(25)).capitalize() + "."
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 *
 * are met:"""
    rows = [(i, "\n".join(plain() for _ in range(5))) for i in range(80)]
    rows += [(100, f"MIT License\n\nCopyright (c) Someone\n\n{mit}\n{plain()}"), (101, f"{plain()}\n{bsd}\n{plain()}"),
             (102, f"{plain()}\nReleased under the MIT License.\n{plain()}")]
    found = license_scan.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100, 4, "MIT"), (101, 1, "BSD"), (102, 1, "MIT")}
    assert len(found) == 3 and {r.text for r in found} == {mit, bsd, "Released under the MIT License."}


def test_licence_classifier_learns_from_all_paragraphs(spark, monkeypatch):
    rows = [(i, f"Version {i} of the work under stone\nriver") for i in range(9_000)] + [(9_000, "Released under the MIT License.")]
    learned = []
    fit = license_scan.LogisticRegression.fit
    monkeypatch.setattr(license_scan.LogisticRegression, "fit", lambda self, data: learned.append(
        data.where(f"label = {len(license_scan.NOTICES)}").count()) or fit(self, data))
    model, limit = license_scan.fit_notices(license_scan.paragraphs(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").where("text != 'river'"))
    assert 5_700 < learned[0] < 6_300 and 0.5 <= limit <= 1  # two thirds of 9,000; the others set the limit


def test_training_data_has_a_part_for_every_core_and_few_more(spark, monkeypatch):
    rows = [(i, f"Version {i} of the work under stone") for i in range(300)]
    parts = []
    fit = license_scan.LogisticRegression.fit
    monkeypatch.setattr(license_scan.LogisticRegression, "fit", lambda self, data: parts.append(
        data.rdd.getNumPartitions()) or fit(self, data))
    license_scan.fit_notices(license_scan.paragraphs(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text"))
    assert parts == [spark.sparkContext.defaultParallelism]
