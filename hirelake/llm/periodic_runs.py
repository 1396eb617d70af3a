"""Runs: stretches of a text in which the same few words repeat over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are identical) that no
neighbouring word extends. Where a run starts, at word ``i``, the rest of the text from ``i`` and
that from ``i + q`` share all words up to the run's end. So the suffixes of a text are united into
classes by decreasing length of their longest common prefix (LCP), as Kruskal's algorithm takes
edges by weight, and each class keeps its positions in order. Two positions that become neighbours
in a class when their distance is within the LCP seed a run, and their distance is its smallest
period: with a smaller one, a position between them would have joined their class before.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run repeats its period so many times, and has so many words, at least.
REPEATS, WORDS = 4, 6


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the LCP of each with the one before (the first: 0).

    Suffixes are ranked by their first 1, 2, 4, ... words until all ranks differ; suffixes agree
    on a stretch of that length where their ranks do.
    """
    n, rank, ranks = len(words), words.astype(np.int64), []
    while len(order := np.unique(rank, return_index=True)[1]) < n:
        ranks.append(np.append(rank, -1).astype(np.int32))
        ahead = np.zeros(n, np.int64)
        ahead[: n - min(n, 1 << (len(ranks) - 1))] = rank[1 << (len(ranks) - 1) :] + 1
        rank = np.unique(rank * (n + 1) + ahead, return_inverse=True)[1]
    one, two, lcp = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in reversed(range(len(ranks))):
        same = (ranks[k][one] == ranks[k][two]).astype(np.int64) << k
        one, two, lcp[1:] = one + same, two + same, lcp[1:] + same
    return order, lcp


def find_runs(words: list[bytes], repeats: int = REPEATS, least: int = WORDS) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of at least ``repeats`` (two or more) periods and ``least`` words, in order."""
    numbers: dict[bytes, int] = {}
    own = [numbers.setdefault(w, len(numbers)) for w in words]
    order, lcp = common_prefixes(np.array(own, np.int64))
    # A run of period q has an LCP of its length less q: q * (repeats - 1) or more.
    shortest = max(repeats - 1, least - least // repeats)
    edges = np.flatnonzero(lcp >= shortest)
    edges = edges[np.argsort(-lcp[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    found = []
    for i, j, common in zip(order[edges - 1].tolist(), order[edges].tolist(), lcp[edges].tolist()):
        small, large = sorted((classes.get(i) or [i], classes.get(j) or [j]), key=len)
        for x in small:
            insort(large, x)
        joined = set(small)
        for x in small:
            at = bisect_left(large, x)
            for a, b in zip(large[max(at - 1, 0) : at + 1], large[max(at, 1) : at + 2]):
                period = b - a
                if (a in joined) != (b in joined) and common >= period * (repeats - 1) and common + period >= least:
                    if a == 0 or own[a - 1] != own[b - 1]:  # else the run starts further left
                        found.append((a, period + common, period))
        for x in (i, j, *small):
            classes[x] = large
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside all runs and the first period of each run, joined by spaces."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join([w for w, keep in zip(words, kept) if keep])


def _scan(text: str | Column, repeats: int, least: int) -> Column:
    def scan(t: str | None) -> tuple[list[tuple[int, int, int]], str]:
        words = (t or "").encode("utf-8", "surrogatepass").split()
        runs = find_runs(words, repeats, least) if len(words) >= least else []
        return runs, collapsed(words, runs).decode("utf-8", "surrogatepass")

    return F.udf(scan, "runs array<struct<start: long, length: long, period: long>>, collapsed string")(text)


def with_runs(docs: DataFrame, repeats: int = REPEATS, least: int = WORDS) -> DataFrame:
    """Finds the runs of every whole ``text`` and takes their repeats out.

    Returns for each row ``doc_id``, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``: the text without what runs repeat, its words joined by single
    spaces. Words are stretches without ASCII white space and keep their case. Null and empty
    texts have no runs and collapse to an empty text. Rows are independent: nothing is shuffled,
    null and repeated doc_ids stay as they are, and other columns are left out.
    """
    return docs.select("doc_id", _scan("text", repeats, least).alias("found")).select("doc_id", "found.*")
