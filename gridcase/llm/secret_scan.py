"""Secrets in documents: assigned passwords, access keys, long hex strings and checksummed tokens.

One pass of an Aho-Corasick automaton over a text finds the few words that secrets start with.
A regular expression is tried only there, anchored at the word, so texts without such a word cost
no more than that pass.  Hex strings have no word of their own: for them the keyword is 32 hex
digits in a row, sought in a copy of the text in which all hex digits are one letter.  Tokens that
carry a checksum count only if it is right, which leaves out placeholders and examples.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.words import text_buffer

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
HEX_DIGITS = 32


def _long_value(match: re.Match) -> bool:
    return len(match[2]) >= 8


def _long_key(match: re.Match) -> bool:
    return len(match[0]) >= 16


def _crc_fits(match: re.Match) -> bool:
    """Whether the last six digits are the CRC-32 of the others, as a number in base 62."""
    number = 0
    for digit in match[2]:
        number = number * 62 + BASE62.index(digit)
    return number == zlib.crc32(match[1])


def _hash_fits(match: re.Match) -> bool:
    """Whether the last four bytes of a base-58 number are those of the others' double SHA-256."""
    number = 0
    for digit in match[0]:
        number = number * 58 + BASE58.index(digit)
    if number >> 8 * 82:
        return False
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


# Kind of secret: the words it starts with, in small letters; its pattern; what a match must fulfil.
_CRC_TOKEN = rb"([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"
KEYWORD_KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), _long_value),
    "access": (("akia",), re.compile(rb"AKIA[A-Z0-9]+"), _long_key),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_" + _CRC_TOKEN), _crc_fits),
    "npm": (("npm_",), re.compile(rb"npm_" + _CRC_TOKEN), _crc_fits),
    "wallet": (("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), _hash_fits),
}
PLAIN_KINDS = ["assign", "access", "hex"]
KINDS = [*PLAIN_KINDS, *(kind for kind in KEYWORD_KINDS if kind not in PLAIN_KINDS)]
_ONE_LETTER = bytes(ord("x") if chr(i) in "0123456789abcdef" else ord(" ") for i in range(256))


def keyword_automaton():
    """The automaton of all keywords; each carries its kind and length."""
    from ahocorasick import Automaton
    automaton = Automaton()
    for kind, (words, _, _) in KEYWORD_KINDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: bytes, automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in a UTF-8 text, in code points, by start, then kind.

    Matches of one kind are the leftmost ones that do not overlap; those that are too short or
    have a wrong checksum are dropped afterwards.
    """
    found = []
    free = dict.fromkeys(KEYWORD_KINDS, 0)
    for last, (kind, length) in automaton.iter(text.lower().decode("latin-1")):
        start = last - length + 1
        if start >= free[kind]:
            _, pattern, holds = KEYWORD_KINDS[kind]
            match = pattern.match(text, start)
            if match:
                free[kind] = match.end()
                if holds(match):
                    found.append((kind, start, match.end()))
    digits, end = text.translate(_ONE_LETTER), 0
    while (start := digits.find(b"x" * HEX_DIGITS, end)) >= 0:
        end = digits.find(b" ", start)
        end = len(text) if end < 0 else end
        found.append(("hex", start, end))
    if found and not text.isascii():
        before = np.zeros(len(text) + 1, np.int64)  # code points before each byte
        np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80, out=before[1:])
        found = [(kind, int(before[start]), int(before[end])) for kind, start, end in found]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Places are code points of the text; ``end`` is exclusive.  ``KINDS`` lists the kinds.  A null or
    empty text has no secrets.  Repeated rows and rows without a key are all kept; other columns
    are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        automaton = keyword_automaton()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(
                bytes(text_buffer(value)), automaton)] for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["key", "secrets"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(scan, f"key {source.schema['key'].dataType.simpleString()}, "
                                   "secrets array<struct<kind string, start long, end long>>"
                             ).withColumnRenamed("key", key)


def secret_report(docs: DataFrame) -> DataFrame:
    """Number and places of the secrets of every document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the plain kinds, ``base_sha256`` is a digest of their
    places, and ``spans`` lists the places of all kinds.
    """
    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS],
        F.sha2(places(of(*PLAIN_KINDS)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(spark.read.parquet(f"{base}/documents.parquet"))
