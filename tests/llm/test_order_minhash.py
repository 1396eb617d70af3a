"""Fingerprints of texts whose passages were moved or changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelake.llm.order_minhash import SLOTS, fingerprints, likeness


def test_moved_passages_show_in_short_texts(spark):
    rows = []
    for k in range(200):
        words = [f"w{k}x{i}" for i in range(22)]
        rows.append((k, " ".join(words), " ".join(words[11:] + words[:11])))
    texts = spark.createDataFrame(rows, "k long, text string, moved string")
    own, moved = fingerprints(texts, ["k"]), fingerprints(texts, ["k"], "moved").withColumnRenamed("fingerprint", "other")
    alike = own.join(moved, "k").agg(F.avg(likeness("fingerprint", "other"))).first()[0]
    # 18 of 22 k-mers are shared; both of a pair are in two thirds of the slots, and half of those pairs are turned.
    assert 0.2 < alike < 0.45


def test_equal_and_tiny_texts(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "a b c"), (4, "a b c"), (5, "a b c d")], "k long, text string")
    found = {r.k: r.fingerprint for r in fingerprints(texts, ["k"]).collect()}
    assert found[1] == found[2] != found[3] == found[4] != found[5] and {len(x) for x in found.values()} == {8 * SLOTS}
