"""Fingerprints of whole documents whose likeness follows edit distance (order MinHash).

A document is its sequence of word k-mers, each numbered by how often it has occurred before, so
that repeats count. Each slot has a random order of its own, under which the two smallest numbered
k-mers are selected and then hashed in the order in which they stand in the text. Texts agree on a
slot if they share its k-mers and keep them in order, so moved passages tell as well as changed
ones, in short texts too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of a k-mer, and slots: a fingerprint has eight hex digits for each slot.
WORDS, SLOTS = 3, 32
#: Low bits of a hash that give way to the k-mer's position; no text that Spark can hold has more words.
POSITION_BITS = 30


def kmers(text: str | Column, words: int = WORDS) -> Column:
    """Hashes of a text's word k-mers in order; a text of fewer words is one k-mer."""
    split = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")

    def hashed(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(found) - words + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, words)))

    # Inside the array, the split text is bound to a name, not computed for every k-mer.
    return F.element_at(F.transform(F.array(split), hashed), 1)


def fingerprints(
    docs: DataFrame, key: Sequence[str], text_col: str = "text", spread: bool = True
) -> DataFrame:
    """The ``key`` of each document and its ``fingerprint``.

    ``key`` must tell rows apart; rows that repeat it are taken for one text. Null texts are
    empty, and equal texts have equal fingerprints. Texts are dealt to tasks by ``key`` and all
    further work stays there, so it is the texts that are shuffled, not their k-mers. Pass
    ``spread=False`` if rows are already partitioned by leading columns of the key.
    """
    rows = docs.select(*key, F.col(text_col).alias("own_text"))
    if spread:
        rows = rows.repartition(*key)
    each = rows.select(*key, F.posexplode(kmers("own_text")).alias("at", "kmer"))
    nth = F.row_number().over(Window.partitionBy(*key, "kmer").orderBy("at"))
    numbered = each.select(*key, "at", F.xxhash64("kmer", nth).alias("hash"))
    slots, position = range(SLOTS), F.lit(2**POSITION_BITS - 1)

    def placed(slot: int) -> Column:
        # The high bits give the random order; the position takes the place of the low ones.
        order = F.xxhash64(F.lit(slot), "hash")
        return F.shiftleft(F.shiftright(order, POSITION_BITS), POSITION_BITS).bitwiseOR(F.col("at").cast("long"))

    # The rows of a text stand together for the numbering, so its smallest k-mers need no further sort.
    whole = Window.partitionBy(*key)
    first = numbered.select(*key, "at", "hash", *[F.min(placed(i)).over(whole).alias(f"a{i}") for i in slots])
    picked = first.groupBy(*key).agg(
        *[F.min(f"a{i}").alias(f"a{i}") for i in slots],
        *[F.min(F.when(placed(i) > F.col(f"a{i}"), placed(i))).alias(f"b{i}") for i in slots],
    )
    pairs = F.array(*[F.struct(F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b")) for i in slots])

    def digits(pair: Column) -> Column:
        a, b = F.shiftright(pair["a"], POSITION_BITS), F.shiftright(pair["b"], POSITION_BITS)
        turned = pair["a"].bitwiseAND(position) > pair["b"].bitwiseAND(position)
        both = F.when(turned, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
        return F.lower(F.substr(F.lpad(F.hex(both), 16, "0"), F.lit(9)))

    return picked.select(*key, F.array_join(F.transform(pairs, digits), "").alias("fingerprint"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of the slots on which two fingerprints agree, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))

    def slot(fingerprint: Column, i: Column) -> Column:
        return F.substr(fingerprint, 8 * i + 1, F.lit(8))

    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    return F.size(F.filter(slots, lambda i: slot(a, i) == slot(b, i))) / SLOTS
