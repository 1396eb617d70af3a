"""Runs against a plain comparison of all words a period apart, on small made-up texts."""

from __future__ import annotations

import random

from hirelake.llm.periodic_runs import find_runs, with_runs


def brute_force(words: list, repeats: int, least: int) -> list[tuple[int, int, int]]:
    """All maximal stretches of each period; only the smallest period of a stretch counts."""
    found, covered = [], set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period) and (start, end) not in covered:
                found.append((start, end - start, period))
                covered.add((start, end))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(pick: random.Random) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(pick.randint(0, 6)):
        part = pick.choices([b"a", b"b", b"c"], k=pick.randint(1, 9))
        words += part * pick.choice([1, 1, 3, 4, 7]) + part[: pick.randint(0, len(part))]
    return words


def test_runs_equal_those_of_a_plain_search():
    pick = random.Random(7)
    for _ in range(400):
        words = made_up_words(pick)
        for repeats, least in ((4, 6), (2, 2), (3, 8)):
            assert find_runs(words, repeats, least) == brute_force(words, repeats, least), words


def test_one_word_repeated_many_times():
    assert find_runs([b"again"] * 20_000) == [(0, 20_000, 1)]
    assert find_runs([b"%d" % (i % 100) for i in range(30_000)]) == [(0, 30_000, 100)]


def test_texts_are_collapsed_and_odd_rows_stay(spark):
    rows = [
        (1, "so he said no no no no no no no and left"),
        (2, "a\u00a0b a\u00a0b a\u00a0b a\u00a0b a\u00a0b\ta\u00a0b"),  # a no-break space is part of a word
        (3, "No no No no no no"),
        (3, "No no No no no no"),
        (4, ""),
        (None, None),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in with_runs(docs).collect()}
    assert got == {
        1: ([(3, 7, 1)], "so he said no and left"),
        2: ([(0, 6, 1)], "a\u00a0b"),
        3: ([], "No no No no no no"),
        4: ([], ""),
        None: ([], ""),
    }
    assert with_runs(docs).count() == len(rows)
    assert with_runs(docs.limit(0)).collect() == []
