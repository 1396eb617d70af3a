"""Sources compared with plain whole-number arithmetic over small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from hirelake.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value int"


def plain_comparison(docs: list[tuple], top: int) -> set[tuple]:
    uses, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in found]
        uses[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    rows = set()
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= 3]
        sources = {s: {t: c[t] for t in kept} for (other, s), c in uses.items() if other == lang}
        sources[None] = {t: sum(c[t] for c in sources.values()) for t in kept}
        share = {
            s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in sources.items()
        }
        for source in sources.keys() - {None}:
            own, whole = share[source], share[None]
            pairs = [
                (-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other.encode())
                for other, q in share.items()
                if other not in (None, source)
            ]
            ahead = [t for t in kept if sources[source][t] and own[t] > whole[t]]
            terms = [(-((own[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in ahead]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, source, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(found)}
    return rows


def made_up_documents() -> list[tuple]:
    pick = random.Random(11)
    vocabulary = [*"the a Über naïve ÉCOLE école don't x1y2 e-mail 日本 日本語".split(), *(f"w{chr(97 + i % 26)}{'z' * (i // 26)}" for i in range(70))]
    docs = [
        (i, " ".join(pick.choices(vocabulary, k=pick.randint(0, 60))).upper() if i % 3 else " ".join(pick.choices(vocabulary[:30], k=40)),
         pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "s3", "S1", None]), 0)
        for i in range(150)
    ]
    docs += [(1, None, "en", "only empty texts", 0), (None, "lonely words", "fr", "one", 0), (2, None, "fr", "two", 0)]
    return docs + docs[:9]  # rows may repeat


@pytest.mark.parametrize("digest_bits", [64, 4])  # with four bits, nearly all digests are shared
def test_comparison_equals_plain_arithmetic(spark, digest_bits):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    for top in (200, 7):
        got = source_divergence(table, top=top, digest_bits=digest_bits).collect()
        assert {tuple(r) for r in got} == plain_comparison(docs, top)
        assert len(got) == len(set(got))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
