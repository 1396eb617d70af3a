"""SimHash groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import simhash
from tests.llm.test_near_duplicates import made_up_texts


def plain_fingerprint(text: str | None, words: int) -> int:
    found = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in found]
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("chunk", [4096, 3])  # with chunks of three, most links run between chunks
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rows = made_up_texts(5)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(5)
    got = {r.doc_id: r for r in simhash.near_texts(docs, words=4).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    want = smallest_reachable(prints, 4)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(rows) - 60


def test_close_fingerprints_share_a_file():
    pick, masks = random.Random(3), simhash.block_masks(4, 7)
    assert len(masks) == 35 and min((m % 2**64).bit_count() for m in masks) >= 27
    for _ in range(2000):
        x = pick.getrandbits(64)
        y = x ^ sum(1 << b for b in pick.sample(range(64), 4))
        assert any((x ^ y) & m % 2**64 == 0 for m in masks)


def test_parts_of_a_path_and_links_between_chunks():
    path = [(1 << k) - 1 for k in range(0, 65, 4)]  # each differs from the next in four bits
    assert {p for p, _ in simhash.parts_of(np.array(path, np.uint64), 4)} == {0}
    one = simhash.parts_of(np.array(path[::2], np.uint64), 4)
    two = simhash.parts_of(np.array(path[1::2], np.uint64), 4)
    assert len({p for p, _ in one + two}) == len(path)
    assert len(simhash.links_between(one, two, 4)) == len(path) - 1


def test_empty_table_null_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "one text"), (7, None), (3, " \n"), (9, "One Text"), (9, "One Text")]
    got = simhash.near_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 9), (3, 3), (7, 3), (9, 9), (9, 9)]
