"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

If two fingerprints of 64 bits, cut into seven blocks, differ in at most four bits, then at least
three blocks are equal (pigeonhole). So each fingerprint is filed under all choices of three
blocks, and only those filed together are compared.

Texts that are alike can fill one file drawer with millions of fingerprints. Copies share a
fingerprint and are merged first; a large drawer is then dealt into chunks of a bounded size.
Links are found within each chunk, and between each two chunks of a drawer, in tasks of their own.
No pair is written out if other links already join its ends.
"""

from __future__ import annotations

from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.llm.near_duplicates import components
from hirelake.session import Steps

SEED = 42
#: Fingerprints that are compared with one another in one go, about.
CHUNK = 4096
#: Shingles whose bits are counted at once.
COUNTED = 65_536

PARTS = "array<struct<part: long, print: long>>"


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of a text, as a signed number: each bit that is set in over half of the shingles' hashes.

    A-Z are lower-cased and words are stretches without ASCII white space. Repeated shingles count
    each time; a text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[k:] for k in range(size))))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[k : k + COUNTED].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def block_masks(distance: int, blocks: int) -> list[int]:
    """Bits to file a fingerprint under: those of each choice of ``blocks - distance`` blocks, as signed numbers."""
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    each = [(1 << stop) - (1 << start) for start, stop in zip(cuts, cuts[1:])]
    masks = [sum(some) for some in combinations(each, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def parts_of(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """(part, fingerprint) for unsigned fingerprints: those connected by ``distance`` bits or less are a part."""
    left, found = np.unique(prints), []
    while len(left):
        root, left = left[0], left[1:]
        own = waiting = [root]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting[-1]) <= distance
            waiting = waiting[:-1] + (linked := list(left[near]))
            own, left = own + linked, left[~near]
        found += [(root, x) for x in own]
    return np.array(found, np.uint64).view(np.int64).tolist()


def links_between(some: list[tuple[int, int]], others: list[tuple[int, int]], distance: int) -> list[tuple[int, int]]:
    """Links between the parts of two chunks, given as (part, fingerprint): one for each two parts that touch."""
    found = []
    all_parts, all_prints = np.array(others, np.int64).reshape(-1, 2).T.copy()
    for part, own in groupby(sorted(some), key=itemgetter(0)):
        parts, prints = all_parts, all_prints.view(np.uint64)
        for _, x in own:
            near = np.bitwise_count(prints ^ np.uint64(x % 2**64)) <= distance
            if near.any():
                linked = np.unique(parts[near])
                found += [(part, other) for other in linked.tolist()]
                rest = ~np.isin(parts, linked)
                parts, prints = parts[rest], prints[rest]
    return found


def near_texts(docs: DataFrame, words: int = 5, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Links documents whose fingerprints differ in ``distance`` bits or less.

    Takes ``doc_id`` and ``text``; returns for each row ``doc_id``, ``fingerprint`` (a long) and
    ``component_id`` (the smallest doc_id reachable over links, its own included). Null texts and
    texts without words have fingerprint 0 and are linked like all others. A null doc_id counts as
    larger than all others; repeated rows are linked to each other. Other columns are left out.

    More ``blocks`` mean more copies of each fingerprint, but fewer chance meetings: with seven,
    those filed together agree in 27 bits or more.
    """
    steps = Steps(docs.sparkSession, "simhash")
    sign = F.udf(lambda t: simhash(t, words), "long")
    signed = steps.store("signed", docs.select("doc_id", sign("text").alias("fingerprint")))
    prints = steps.store("prints", signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))

    places = [
        F.struct(F.lit(k).alias("file"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for k, mask in enumerate(block_masks(distance, blocks))
    ]
    filed = prints.select("fingerprint", F.explode(F.array(*places)).alias("at")).select("fingerprint", "at.*")
    drawer = ["file", "key"]
    sizes = steps.store("sizes", filed.groupBy(drawer).agg(F.count("*").alias("size")).where("size > 1"))
    n_chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    own_chunk = F.pmod(F.xxhash64("fingerprint"), n_chunks).cast("int")
    compare = F.udf(lambda p: parts_of(np.array(p, np.int64).view(np.uint64), distance), PARTS)
    chunks = filed.join(sizes, drawer).groupBy(*drawer, n_chunks.alias("n"), own_chunk.alias("i"))
    chunks = chunks.agg(F.collect_list("fingerprint").alias("prints"))
    chunks = steps.store("chunks", chunks.select(*drawer, "n", "i", compare("prints").alias("parts")))

    inside = chunks.select(F.explode("parts").alias("p")).select(F.col("p.part").alias("u"), F.col("p.print").alias("v"))
    one = chunks.where("i < n - 1").select(*drawer, "i", F.explode(F.expr("sequence(i + 1, n - 1)")).alias("j"), "parts")
    two = chunks.where("i > 0").select(*drawer, F.explode(F.expr("sequence(0, i - 1)")), "i", "parts")
    pairs = one.join(two.toDF(*drawer, "i", "j", "others"), [*drawer, "i", "j"])
    touch = F.udf(lambda a, b: links_between(a, b, distance), "array<struct<u: long, v: long>>")
    between = pairs.select(F.explode(touch("parts", "others")).alias("link")).select("link.*")
    links = steps.store("links", inside.where("u != v").union(between).distinct())
    steps.drop("sizes", "chunks")

    labels = components(links, steps, "found").toDF("fingerprint", "part")
    placed = prints.join(labels, "fingerprint", "left").withColumn("part", F.coalesce("part", "fingerprint"))
    smallest = placed.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    # Stored, so that copies of one text, which share this row, can be dealt to many tasks.
    placed = steps.store("placed", placed.join(smallest, "part").select("fingerprint", "component_id"))
    return signed.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")
