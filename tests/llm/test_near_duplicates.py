"""Near duplicates against a comparison of all pairs of small, made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirelake.llm.near_duplicates import components, near_duplicates
from hirelake.session import Steps


def word_sets(text: str | None, words: int) -> set:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\v\f":
        lower = lower.replace(c, " ")
    found = [w for w in lower.split(" ") if w]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows: list[tuple], words: int, percent: int) -> dict[int, int]:
    sets = {i: word_sets(t, words) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = pick.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "a b c d", "A b\nC d", "a b c d e"]
    for group in range(12):
        base = pick.choices(vocabulary, k=pick.choice([30, 80, 300]))
        for _ in range(pick.choice([1, 2, 5, 25])):
            own = list(base)
            for _ in range(pick.randint(0, len(base) // 25)):
                own[pick.randrange(len(own))] = pick.choice(vocabulary)
            texts.append(" ".join(own))
    texts += [" ".join(passage + pick.choices(vocabulary, k=pick.randint(10, 30))) for _ in range(40)]
    texts += ["exactly the same text every time"] * 30
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark):
    for seed, words in ((1, 4), (2, 5)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set", F.lit("clash")).repartition(6)
        got = {r.doc_id: r for r in near_duplicates(docs, words).collect()}
        want = brute_force(rows, words, 80)
        assert {i: r.component_id for i, r in got.items()} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
        assert all(got[i].n_shingles == len(word_sets(t, words)) for i, t in rows)


def test_empty_table_null_ids_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "same words here"), (4, "same words here"), (4, "something else"), (5, "something else"), (6, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, 4, False), (4, 4, True), (4, 4, True), (5, 4, False), (6, 6, True),
    ]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "u long, v long")
    got = {r.u: r.v for r in components(edges, Steps(spark, "test-links"), "c").collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}
