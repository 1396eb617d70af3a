"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles. Each random permutation of all shingles gives two
values, the smallest and the largest that the document's set reaches, so half the hashing
yields a signature. Signatures are cut into bands; documents that agree on a band are
candidates, and a link counts only once the full sets confirm it.

Groups of copies can be large, so no group is paired up. Documents with equal sets are one class.
Within a band, every class is first compared with one member, the hub, and joined up with it if
they are linked; that connects nearly all copies. Where a band still falls into parts, the members
outside its largest part are compared with all others, in blocks of a bounded size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.session import Steps

#: Values of a band, and bands. Two sets that share 80 % of their shingles agree on no band once in 200,000.
ROWS, BANDS = 6, 40
#: Members of a band that are compared with as many others in one go.
BLOCK = 256
#: Shingles hashed under all permutations at once.
CHUNK = 4096

_random = np.random.default_rng(20240229)
_PERMUTATIONS = _random.integers(0, 2**63, ROWS * BANDS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of a text's distinct shingles, in ascending order.

    A-Z are lower-cased and words are runs without ASCII white space. A text of fewer words is one
    shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxh64_intdigest(w) for w in found], np.uint64)
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(found) - size + 1 + k]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def bands(own: np.ndarray) -> np.ndarray:
    """Band hashes of a set of shingles, from its minima and maxima under each permutation."""
    low = np.full(len(_PERMUTATIONS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(_PERMUTATIONS), np.uint64)
    for k in range(0, len(own), CHUNK):
        permuted = _PERMUTATIONS[:, None] * own[None, k : k + CHUNK]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, ROWS)
    values ^= values >> np.uint64(32)
    return (values * _MIX).sum(axis=1, dtype=np.uint64)


def _signature(text: str | Column, words: int) -> Column:
    def sign(t: str | None) -> tuple[int, bytes | None, list[int] | None]:
        own = shingles(t, words)
        if not len(own):
            return 0, None, None
        return len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), bands(own).view(np.int64).tolist()

    return F.udf(sign, "n long, set binary, bands array<long>")(text)


def _linked(percent: int, common: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return 100 * common >= percent * (one + two - common)


def _similar(a: str | Column, b: str | Column, percent: int) -> Column:
    def similar(x: bytes, y: bytes) -> bool:
        one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        return bool(_linked(percent, len(np.intersect1d(one, two, assume_unique=True)), len(one), len(two)))

    return F.udf(similar, "boolean")(a, b)


def _links_between_parts(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between the parts into which the members of a band still fall."""
    parts = rows.groupBy("band", "part").agg(F.count("*").alias("size")).groupBy("band")
    loose = parts.agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"),
        F.sum("size").alias("members"),
        (F.sum("size") - F.max("size")).alias("others"),
    ).where("others > 0")
    placed = rows.join(loose, "band").join(sets, "set")

    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK).cast("int")

    def own(size: str) -> Column:
        return F.pmod(F.xxhash64("set"), blocks(size)).cast("int")

    columns = ["band", "part", "shingles"]
    left = placed.where("part != largest").select(
        *columns, own("others").alias("i"), F.explode(F.sequence(F.lit(0), blocks("members") - 1)).alias("j")
    ).toDF(*columns, "i", "j")
    right = placed.select(
        *columns, own("members").alias("j"), F.explode(F.sequence(F.lit(0), blocks("others") - 1)).alias("i")
    ).toDF(*columns, "j", "i")  # both come from the same rows, so their columns need names of their own

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            sizes = np.array([len(x) // 8 for x in others["shingles"]])
            known, at = np.unique(np.frombuffer(b"".join(others["shingles"]), np.uint64), return_inverse=True)
            starts, their_parts = np.cumsum(sizes) - sizes, others["part"].to_numpy()
            for part, packed in zip(some["part"], some["shingles"]):
                own_set = np.frombuffer(packed, np.uint64)
                places = np.minimum(np.searchsorted(known, own_set), len(known) - 1)
                shared = np.zeros(len(known), np.int64)
                shared[places[known[places] == own_set]] = 1
                linked = _linked(percent, np.add.reduceat(shared[at], starts), len(own_set), sizes)
                found += [(part, other) for other in set(their_parts[linked]) if other != part]
        return pd.DataFrame(found, columns=["u", "v"])

    key = ["band", "i", "j"]
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(compare, "u binary, v binary")


def components(edges: DataFrame, steps: Steps, name: str) -> DataFrame:
    """Connected components of the links (u, v): ``u`` and the smallest node it reaches, ``v``.

    Each round ties all larger neighbours of a node to its smallest one, then all smaller ones,
    until nothing changes; the number of rounds grows with the logarithm of a path's length.
    Nodes that are the smallest of their component have no row.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    before, turn = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        pairs = F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))
        small = large.join(low, "u").select(F.explode(pairs).alias("p")).select("p.*").where("u != v").distinct()
        edges = steps.store(f"{name}-{turn}", small)
        if turn:
            steps.drop(f"{name}-{turn - 1}")
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == before:
            return edges
        before, turn = found, turn + 1


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose sets of shingles overlap by ``percent`` of their union or more.

    Takes ``doc_id`` and ``text``; returns for each row ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links, its own included) and ``kept``
    (whether it is that document). Null texts and texts without words have no shingles and no
    links. Copies are always linked. A null doc_id counts as larger than all others; rows that
    repeat a doc_id are all kept or all dropped if their texts are linked. Other columns are
    left out.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _signature("text", words).alias("s"))
    members = steps.store("members", signed.select("doc_id", "text_hash", "s.*"))
    # Equal sets have equal bands, so any member's will do.
    classes = steps.store(
        "classes",
        members.where("set is not null")
        .groupBy("set")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("at"),
            F.first("n").alias("n"),
            F.first("bands").alias("bands"),
        ),
    )

    banded = classes.select(F.posexplode("bands").alias("k", "hash"), "set", "n")
    banded = banded.select(F.xxhash64("k", "hash").alias("band"), "set", "n")
    hubs = banded.groupBy("band").agg(F.count("*").alias("size"), F.min(F.struct("set", "n")).alias("hub"))
    rows = steps.store("rows", banded.join(hubs.where("size > 1").select("band", "hub"), "band"))

    # The full sets of all candidates, from the text of one member of each class.
    wanted = classes.join(rows.select("set").distinct(), "set", "left_semi").select("at.*", "set")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    same = [F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")), F.col("d.text_hash") == F.col("w.text_hash")]
    texts = hashed.alias("d").join(wanted.alias("w"), same).select("w.set", "d.text").dropDuplicates(["set"])
    packed = F.udf(lambda t: shingles(t, words).tobytes(), "binary")("text")
    sets = steps.store("sets", texts.select("set", packed.alias("shingles")))

    near = (F.col("set") != F.col("hub.set")) & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n"))
    pairs = rows.where(near).select(F.col("set").alias("u"), F.col("hub.set").alias("v")).distinct()
    one, two = sets.toDF("u", "one"), sets.toDF("v", "two")
    linked = pairs.join(one, "u").join(two, "v").where(_similar("one", "two", percent)).select("u", "v")
    found = components(steps.store("links", linked), steps, "found")

    labels = found.toDF("set", "part")
    labelled = rows.select("band", "set").join(labels, "set", "left").withColumn("part", F.coalesce("part", "set"))
    more = steps.store("more-links", _links_between_parts(labelled, sets, percent))
    if not more.isEmpty():
        labels = components(found.union(more), steps, "joined").toDF("set", "part")
    steps.drop("rows", "sets")

    placed = classes.select("set", "doc_id").join(labels, "set", "left").withColumn("part", F.coalesce("part", "set"))
    smallest = placed.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(smallest, "part").select("set", "component_id")
    joined = members.select("doc_id", F.col("n").alias("n_shingles"), "set").join(placed, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
