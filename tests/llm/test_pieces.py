"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pytest

from gridcase.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both():
    from sentencepiece import SentencePieceProcessor
    with open(MODEL, "rb") as file:
        return pieces.PieceModel(file.read()), SentencePieceProcessor(model_file=MODEL)


def same(both, text):
    own, library = both
    ids = np.frombuffer(own.encode([text])[0], "<i4")
    assert own.decode(ids) == text
    if pieces.SPACE not in text:  # the library reads this sign as a space
        assert ids.tolist() == library.encode(text)


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("aabelnst  \u00e9\u00fc\u65e5\n.#\u2581"), max_size=40))
def test_any_text(both, text):
    same(both, text)


def test_words_of_all_lengths(both):
    rng = random.Random(2)
    parts = ["the", "ing", "er", "tion", "o", "u", "X", "aa", "--", "12", "\u00f1"]
    for size in (1, 5, 40, 3000):
        same(both, "".join(rng.choice(parts) for _ in range(size)))
    same(both, "word " * 5000 + "z" * 9000)


def test_frames(spark):
    rows = [(1, "Two  words", 5), (2, None, 6), (3, "", None), (4, "Two  words", 7), (None, "x", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    coded = pieces.encode_pieces(docs, MODEL)
    assert coded.columns == ["doc_id", "pieces"]
    decoded = sorted(pieces.decode_pieces(coded, MODEL).select("doc_id", "text").collect(), key=str)
    assert decoded == sorted([(a, b or "") for a, b, _ in rows], key=lambda r: f"Row(doc_id={r[0]}, ")
    assert pieces.decode_pieces(pieces.encode_pieces(docs.limit(0), MODEL), MODEL).count() == 0
