"""Which words set the sources of a language apart, and how far apart the sources are.

Every source of a language gives each of the language's terms a share, in billionths, from its
count there. Two shares ``p`` and ``q`` differ by ``(p - q)^2 / q``.

Words are long and there are many of them, so counting shuffles only fixed-width digests. The
words of the terms that are kept are looked at afterwards: if the smallest and the largest word
of a digest differ, several share it, and they are counted again, apart. Text is joined back only
to the terms that are reported. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.session import Steps

#: Terms that a task counts before it hands them on, once for each source that has them.
COUNTED = 1_000_000
#: Shares that are compared at once.
SHARES = 1_000_000

#: Everything in ASCII but letters parts two terms.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: stretches of letters and non-ASCII characters, only A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_LETTERS).split()


def count_terms(docs: DataFrame, digest_bits: int) -> DataFrame:
    """Counts of the terms of each ``lang``: ``docs`` that have it, and ``uses`` at each source (``at``, ``n``).

    Each task adds up what it has seen, so a term has a few rows for each of them, however
    often it occurs.
    """
    names = ["lang", "digest", "term", "docs", "at", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[str, dict[int, Counter]] = {}
        texts: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in texts.items():
                digests = np.array([xxh64_intdigest(t) for t in own], np.uint64) >> np.uint64(64 - digest_bits)
                number = dict(zip(own, range(len(own)))).__getitem__
                sources = uses[lang]
                term = np.concatenate([np.fromiter(map(number, c), np.int64, len(c)) for c in sources.values()])
                order, starts = np.argsort(term, kind="stable"), np.append(0, np.cumsum(np.bincount(term, minlength=len(own))))
                at = np.repeat(np.array(list(sources), np.int32), [len(c) for c in sources.values()])[order]
                n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in sources.values()])[order]
                starts = pa.array(starts.astype(np.int32))
                found = [t.decode("utf-8", "surrogatepass") for t in own]
                columns = [pa.array([lang] * len(own), pa.string()), pa.array(digests.view(np.int64)), pa.array(found, pa.string())]
                columns += [pa.array(own.values(), pa.int64())]
                columns += [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (at, n)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            uses.clear()
            texts.clear()

        for batch in batches:
            for lang, source, text in zip(*(x.to_pylist() for x in batch.columns)):
                own = terms(text)
                uses.setdefault(lang, {}).setdefault(source, Counter()).update(own)
                texts.setdefault(lang, Counter()).update(set(own))
            if sum(len(c) for own in uses.values() for c in own.values()) > COUNTED:
                yield from counted()
        yield from counted()

    return docs.select("lang", "at", "text").mapInArrow(
        run, "lang string, digest long, term string, docs long, at array<int>, n array<long>"
    )


def _by_term(counts: DataFrame, *names: str) -> DataFrame:
    """One row for each term of a language, with its count at each source; one shuffle for all steps."""
    term = ["lang", "digest", *names]
    dealt = counts.select(*term, "docs", "at", "n").repartition("lang", "digest")
    each = dealt.select(*term, "docs", F.posexplode(F.arrays_zip("at", "n")).alias("k", "use"))
    docs = F.sum(F.when(F.col("k") == 0, F.col("docs")).otherwise(0))
    by_source = each.groupBy(*term, "use.at").agg(F.sum("use.n").alias("n"), docs.alias("docs"))
    use = F.struct("at", "n")
    return by_source.groupBy(*term).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(use).alias("uses")
    )


def _share(count: str, total: str) -> Column:
    """1 + floor(10^9 * (count + 1) / total) by long division, which no count overflows."""
    found, rest = "0", f"({count} + 1)"
    for _ in range(3):
        found, rest = f"({found} * 1000 + {rest} * 1000 div {total})", f"({rest} * 1000 % {total})"
    return F.expr(f"1 + {found}")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays."""
    found, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + more
    return 1 + found


def _apart(kept: DataFrame) -> DataFrame:
    """Sums over all terms of a language of how far each two sources are apart.

    Takes ``lang``, ``totals`` (one for each source) and ``uses``. Returns ``lang``, ``other`` (a
    source's place) and ``apart``, an array with one number for each source.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = batch.filter(pa.array(langs == lang))
                totals = np.array(own.column(1)[0].as_py(), np.int64)
                step = max(1, SHARES // len(totals))
                for k in range(0, own.num_rows, step):
                    at, n = own.column(2).slice(k, step), own.column(3).slice(k, step)
                    counts = np.zeros((len(at), len(totals)), np.int64)
                    rows = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy())
                    counts[rows, at.flatten().to_numpy()] = n.flatten().to_numpy()
                    p = _shares(counts, totals)
                    sums = [((p - q) ** 2 // q).sum(axis=0) for q in p.T[:, :, None]]
                    places = pa.array(range(len(totals)), pa.int32())
                    columns = [pa.array([lang] * len(totals), pa.string()), places, pa.array(sums)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "other", "apart"])

    rows = kept.select("lang", "totals", "uses.at", "uses.n")
    return rows.mapInArrow(run, "lang string, other int, apart array<long>")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compares the sources of each language by the terms that ``least_docs`` of its documents have.

    Takes ``text``, ``lang`` and ``source``, null ones read as empty. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (by falling value, then by item):

    * part ``pair``: each other source of the language, and how far this one is from it, over all terms;
    * part ``term``: up to ``top`` terms that the source uses more than its language does, and by how much.

    Repeated rows count each time. A source without terms is compared like the others; if its
    language has no terms, sources are 0 apart. An empty table gives no rows. Other columns are
    ignored. The pairs take a number for each two sources of a language, as their result does.
    """
    steps = Steps(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = steps.store("sources", docs.select("lang", "source").distinct().withColumn("at", place))
    counts = steps.store("counts", count_terms(docs.join(sources, ["lang", "source"]), digest_bits))
    common = F.col("docs") >= least_docs
    kept = steps.store("kept", _by_term(counts).where(common).withColumn("term", F.lit(None).cast("string")))

    # Only for terms that may be kept: the words behind each digest.
    term = ["lang", "digest"]
    words = counts.select(*term, "term").join(kept.select(term), term, "left_semi").groupBy(term)
    words = steps.store("words", words.agg(F.min("term").alias("first"), F.max("term").alias("last")))
    shared = words.where("first != last").select(term)
    if not shared.isEmpty():
        split = _by_term(counts.join(shared, term, "left_semi"), "term").where(common)
        kept = steps.store("split", kept.join(shared, term, "left_anti").unionByName(split))
        steps.drop("kept")
    steps.drop("counts")

    # One row for each source, with its language's figures.
    totals = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.at").agg(F.sum("use.n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_total"))
    groups = sources.join(totals, ["lang", "at"], "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.select("lang", "source", "at", "v", *((F.col(c) + F.col("v")).alias(c) for c in ("total", "lang_total")))
    groups = steps.store("groups", groups)

    # Ties at the last rank are settled by text, so all of them get theirs.
    uses = kept.select("lang", "digest", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("use"))
    uses = uses.select("lang", "digest", "term", "lang_n", "use.*").join(groups, ["lang", "at"])
    ahead = uses.select("*", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")).where("p > q")
    ahead = ahead.select("lang", "source", "digest", "term", F.expr("(p - q) * (p - q) div q").alias("value"))
    group = Window.partitionBy("lang", "source")
    best = ahead.withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= top)
    named = best.join(words, term).withColumn("item", F.coalesce("term", "first"))
    order = group.orderBy(F.desc("value"), "item")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    in_order = F.sort_array(F.collect_list(F.struct("at", "total")))["total"]
    sums = _apart(kept.join(groups.groupBy("lang").agg(in_order.alias("totals")), "lang"))
    sums = sums.select("lang", "other", F.posexplode("apart").alias("at", "value"))
    sums = sums.groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("at").alias("other"))
    pairs = groups.select("lang", "source", "at").join(others, "lang").where("at != other")
    pairs = pairs.join(sums, ["lang", "at", "other"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", F.col("value").cast("long"), "rank")

    return part(pairs, "pair").union(part(ranked, "term"))
