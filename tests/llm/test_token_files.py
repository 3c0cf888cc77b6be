"""Token files: exact round trips, and ids equal to those of the tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcase.llm import mixing_coder, token_files
from gridcase.session import scratch_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 65535), max_size=400), st.integers(1, 5))
def test_blocks_return_their_ids(ids, times):
    ids = np.array(ids * times, np.uint16)
    assert np.array_equal(mixing_coder.decode(mixing_coder.encode(ids)), ids)


def test_repetition_is_cheap_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(3).integers(0, 40000, 500), 60)
    block = mixing_coder.encode(ids)
    assert np.array_equal(mixing_coder.decode(block), ids)
    assert len(block) < ids.size  # under 8 bits for ids of 16
    broken = bytearray(block)
    broken[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        mixing_coder.decode(bytes(broken))


def test_files_hold_the_tokenizers_ids_in_order(spark, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1 << 21)
    texts = ["Hello, World's  end\n", None, "", "  ", "na\u00efve\u00a0caf\u00e9 \u2028 12345 \x1c x", "a<|endoftext|>b",
             "e\u0301 \u0301x", "long " * 30000, "\u65e5\u672c\u8a9e don't", "same", "same"]
    rows = [(1000 - 7 * i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    path = scratch_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, TOKENIZER)
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(got) == len(rows)
    for row, (key, text, _) in zip(got, sorted(rows)):
        want = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.doc_id, row.start) == (key, start)
        assert zlib.crc32(row.ids) == zlib.crc32(want.tobytes())
        start += want.size


LETTERS = st.text("aBcTs'<|>endofx,.-7\u0301\u00e9\u03a3 \n", max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(LETTERS | st.sampled_from(["It's", "DON'T", "x<|endoftext|>y", "x<|EndOfText|>y", "AB12cd--ef"])))
def test_words_have_the_tokenizers_ids(texts):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.word_encoder(file.read())
    for text in texts:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == want


def test_words_stay_whole_if_the_tokenizer_joins_their_parts():
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = {x: i for i, x in enumerate([*"abcdef7,A", "b,", "ab,"])}
    library = Tokenizer(models.BPE(vocabulary, [("b", ","), ("a", "b,")]))
    library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = token_files.WordEncoder(library.to_str())
    assert np.frombuffer(encoder.encode(b"ab,c Ab a"), "<u2").tolist() == library.encode("ab,c Ab a").ids


def test_an_empty_table_gives_empty_files(spark):
    path = scratch_folder(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert token_files.read_token_files(spark, path).count() == 0
