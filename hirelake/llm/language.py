"""Languages of whole texts, as a mixture.

Every learned language is a distribution over letter trigrams. A text may mix several, so its
trigrams are explained by proportions of the languages: expectation-maximisation finds the
proportions that make the text most likely. Every language brought in costs a penalty that
grows with the logarithm of the text's length; those not worth it are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Trigrams are hashed to so many bins.
BINS = 2**15
#: Letters looked at together; longer texts are counted piece by piece.
PIECE = 2**20
UNDETERMINED = "und"

_letters = re.compile(r"[^\W\d_]+")


def trigram_counts(text: str | None) -> np.ndarray | None:
    """How often each trigram bin occurs in a text's lower-case words; None without any letter."""
    counts, words = None, []
    size = 0
    for word in _letters.finditer(text or ""):
        own = word.group()
        if not own.isalpha():  # fractions, superscripts and Roman numerals match too, but are no letters
            own = " ".join("".join(c if c.isalpha() else " " for c in own).split())
            if not own:
                continue
        words.append(own)
        size += len(own) + 1
        if size >= PIECE:
            counts, words, size = _add(counts, words), [], 0
    return _add(counts, words) if words else counts


def _add(counts: np.ndarray | None, words: list[str]) -> np.ndarray:
    points = np.frombuffer(f" {' '.join(words)} ".lower().encode("utf-32-le", "replace"), np.uint32)
    grams = points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA6B) ^ points[2:] * np.uint32(0xC2B2AE35)
    found = np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(17), minlength=BINS)
    return found if counts is None else counts + found


@dataclass(frozen=True)
class Languages:
    """Learned languages: their names and, a row each, the probability of every trigram bin."""

    names: list[str]
    probabilities: np.ndarray

    def mixture(self, text: str | None, penalty: float = 1.0, rounds: int = 12) -> dict[str, float]:
        """Proportions of the languages that a text is written in; empty without any letter.

        A language stays if it raises the log-likelihood by more than ``penalty`` times the
        logarithm of the number of trigrams. Equal texts have equal mixtures.
        """
        counts = trigram_counts(text)
        if counts is None or not self.names:
            return {}
        bins = np.flatnonzero(counts)
        weights, likelihood = counts[bins].astype(float), self.probabilities[:, bins]
        n, chosen = weights.sum(), np.arange(len(self.names))

        def fit(rows: np.ndarray) -> tuple[np.ndarray, float]:
            own, shares = likelihood[rows], np.full(len(rows), 1 / len(rows))
            if len(rows) > 1:
                for _ in range(rounds):
                    shares = shares * (own @ (weights / (shares @ own))) / n
            return shares, float(weights @ np.log(shares @ own)) - penalty * len(rows) * np.log(n + 1)

        shares, score = fit(chosen)
        while len(chosen) > 1:
            fewer = np.delete(chosen, np.argmin(shares))
            fewer_shares, fewer_score = fit(fewer)
            if fewer_score < score:
                break
            chosen, shares, score = fewer, fewer_shares, fewer_score
        return {self.names[i]: float(s) for i, s in zip(chosen, shares)}


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 2000) -> Languages:
    """Learns trigram distributions from texts of known language.

    About ``per_language`` texts of each language are read, picked by a hash of the text, so
    the bound holds for any size of corpus; a language with fewer texts gives all of them. Only
    counts of bins reach the driver, at most BINS for a language. Rows whose text or language
    is null teach nothing; without any, no language is known.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Languages([], np.zeros((0, BINS)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts = trigram_counts(text)
                if counts is not None:
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bin": bins.astype(np.int32), "n": counts[bins]})

    found = picked.mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = found.toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), BINS), 0.1)
    counts[np.searchsorted(names, rows["lang"]), rows["bin"]] += rows["n"]
    return Languages(names, counts / counts.sum(axis=1, keepdims=True))


def languages(text: str | Column, model: Languages) -> Column:
    """Mixture of each text: an array of (lang, share), largest share first.

    It is empty where a text is null or has no letter. The model, BINS numbers for each
    language, travels with the function.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def mixture(t: str | None) -> list[tuple[str, float]]:
        return sorted(shared.value.mixture(t).items(), key=lambda x: (-x[1], x[0]))

    return F.udf(mixture, "array<struct<lang:string,share:double>>")(text)


def main_language(mixture: str | Column) -> Column:
    """Language with the largest share, ``und`` where the mixture is empty, and that share."""
    first = F.get(mixture if isinstance(mixture, Column) else F.col(mixture), F.lit(0))
    return F.struct(
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang"),
        F.coalesce(first["share"], F.lit(0.0)).alias("share"),
    )
