"""Verdicts on URLs: rules first, then two character language models of ruled URLs.

URLs that a rule allows or blocks train one smoothed variable-order Markov model each.  A URL
without a rule goes by the difference of the two log-likelihoods per character, turned into a
probability on training URLs that the models have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 5               # characters per n-gram
TRAINING_URLS = 50_000  # ruled URLs that the models are fitted on, about; all if there are fewer
HELD_OUT = 5            # every fifth of them is for calibration
RULES = (("net/", "block"), ("example.net/en/", "allow"),
         ("example.com/de/", "block"), ("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, STOP = "\x02", "\x03"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lowered; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null.

    A rule ``host/path`` fits its host and all subdomains where the path starts like its own.
    """
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                      ).otherwise(best)
    return best


class MarkovModel:
    """Character probabilities that back off from longer to shorter contexts (Witten-Bell)."""

    def __init__(self, counts: dict[str, int], alphabet: int):
        self.floor = -math.log(alphabet + 1)
        total: dict[str, int] = {}
        kinds: dict[str, int] = {}
        for gram, count in counts.items():
            total[gram[:-1]] = total.get(gram[:-1], 0) + count
            kinds[gram[:-1]] = kinds.get(gram[:-1], 0) + 1
        self.back = {c: math.log(kinds[c] / (total[c] + kinds[c])) for c in total}
        self.seen: dict[str, float] = {}
        for gram in sorted(counts, key=len):
            context = gram[:-1]
            lower = self.seen[gram[1:]] if context else self.floor
            share = (counts[gram] + kinds[context] * math.exp(lower)) / (
                total[context] + kinds[context])
            self.seen[gram] = math.log(share)

    def likelihood(self, text: str) -> float:
        """Natural log-likelihood per character."""
        text = START + text + STOP
        total = 0.0
        for end in range(2, len(text) + 1):
            gram = text[max(0, end - ORDER):end]
            while gram and gram not in self.seen:
                total += self.back.get(gram[:-1], 0.0)
                gram = gram[1:]
            total += self.seen[gram] if gram else self.floor
        return total / (len(text) - 1)


def _fit_logistic(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, both classes weighing the same."""
    weight = np.where(label, 0.5 / max(label.sum(), 1), 0.5 / max((~label).sum(), 1))
    rows = np.stack([score, np.ones_like(score)])
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ rows, -30, 30)))
        slope = rows @ (weight * (p - label)) + 1e-4 * theta
        curve = (rows * (weight * p * (1 - p))) @ rows.T + 1e-4 * np.eye(2)
        theta = theta - np.linalg.solve(curve, slope)
    return float(theta[0]), float(theta[1])


def fit_url_models(ruled: DataFrame, size: int = TRAINING_URLS):
    """Models and calibration from rows of ``url`` and ``verdict``; None without both verdicts.

    About ``size`` distinct URLs are taken by hash, all of them if there are fewer, so the n-gram
    table that reaches the driver is bounded.
    """
    distinct = ruled.distinct().withColumn("hash", F.xxhash64("url"))
    share = min(1.0, size / max(1, distinct.count()))
    sample = distinct.where(F.pmod("hash", F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    held = F.pmod(F.shiftright("hash", 20), F.lit(HELD_OUT)) == 0
    text = F.concat(F.lit(START), "url", F.lit(STOP))
    length = F.char_length("text")
    grams = (sample.where(~held).select("verdict", text.alias("text"), F.explode(
        F.sequence(F.lit(1), F.lit(ORDER))).alias("n")).where(length >= F.col("n"))
        .select("verdict", "n", "text", F.explode(F.sequence(F.lit(1), length - F.col("n") + 1))
                .alias("at"))
        .groupBy("verdict", F.substring("text", F.col("at"), F.col("n")).alias("gram")).count())
    counts: dict[str, dict[str, int]] = {"allow": {}, "block": {}}
    for verdict, gram, count in grams.collect():
        counts[verdict][gram] = count
    if not all(counts.values()):
        return None
    alphabet = len({g for c in counts.values() for g in c if len(g) == 1})
    models = {v: MarkovModel(c, alphabet) for v, c in counts.items()}
    rest = sample.where(held).select("url", "verdict").collect()
    score = np.array([models["allow"].likelihood(u) - models["block"].likelihood(u)
                      for u, _ in rest])
    label = np.array([v == "allow" for _, v in rest], bool)
    slope, offset = _fit_logistic(score, label) if 0 < label.sum() < label.size else (1.0, 0.0)
    return models["allow"], models["block"], slope, offset


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, *,
               url: str = "url", size: int = TRAINING_URLS) -> DataFrame:
    """All columns of ``pages`` and ``host``, ``path``, ``rule``, ``verdict`` and ``p_allow``.

    A null URL or one without ``://`` has neither host nor path and no rule.  ``p_allow`` is null
    where a rule decides.  If the rules do not yield both verdicts there is nothing to learn from,
    and URLs without a rule are allowed.  Repeated rows are kept.  Columns of the table that have
    the name of a result give way.
    """
    results = ("host", "path", "rule", "verdict", "p_allow")
    kept = [c for c in pages.columns if c not in results]
    parts = pages.select(F.struct(*kept).alias("kept"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                         url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), tuple(rules)))
    fitted = fit_url_models(parts.where("found is not null").select("url", "found.verdict"), size)
    models = pages.sparkSession.sparkContext.broadcast(fitted)

    def judge(batches):
        for batch in batches:
            chances = []
            for text, rule in zip(batch.column("url").to_pylist(), batch.column("found")):
                if rule.is_valid or models.value is None:
                    chances.append(None)
                    continue
                allow, block, slope, offset = models.value
                score = slope * (allow.likelihood(text) - block.likelihood(text)) + offset
                chances.append(1 / (1 + math.exp(-max(-700.0, min(700.0, score)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())],
                                             [*batch.schema.names, "p_allow"])

    kind = parts.schema["kept"].dataType.simpleString()
    judged = parts.mapInArrow(judge, f"kept {kind}, url string, host string, path string, "
                                     "found struct<rule:string,verdict:string>, p_allow double")
    own = F.when(F.coalesce("p_allow", F.lit(1.0)) >= 0.5, "allow").otherwise("block")
    return judged.select("kept.*", "host", "path", "found.rule",
                         F.coalesce("found.verdict", own).alias("verdict"), "p_allow")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")).drop("url")
