"""Language, quality and secrets on small texts; credentials in them are made up for the test."""

from __future__ import annotations

import random
import string

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import language, quality, secret_scan
from hirelake.sources.tables import read_table


def test_language_of_held_out_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    held_out = F.pmod("doc_id", F.lit(3)) == 1
    model = language.learn(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.main_language(language.languages("text", model))["lang"].alias("p"))
    rows = found.collect()
    assert sum(r.lang == r.p for r in rows) >= 0.97 * len(rows)
    half = {k: docs.where(docs.lang == k).first().text[:1500] for k in ("en", "de")}
    assert set(model.mixture(" ".join(half.values()))) == {"en", "de"}
    assert model.mixture(None) == model.mixture("12 !") == model.mixture("½ ² Ⅷ") == {} and model.mixture("x" * 3_000_000)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([("text", None), (None, None)], "text string, lang string")
    model = language.learn(docs)
    rows = docs.select(language.main_language(language.languages("text", model)).alias("m")).collect()
    assert [r.m.lang for r in rows] == ["und", "und"]


def plain_counts(text: str) -> tuple[int, ...]:
    words = [w for w in "".join(" " if c in " \t\n\r\v\f" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = [i for i, x in enumerate(lines) if x.strip(" \t\r\v\f") and x in lines[:i]]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(copies), len(repeated)


def test_counts_equal_plain_ones():
    pick = random.Random(5)
    parts = ["a", "b", "ccc", "é", "#", "$", " ", "  ", "\n", "\t", "\xa0", "\x1c"]
    for text in ["", " ", "\n\n", "a a a", "a a a a", *("".join(pick.choices(parts, k=60)) for _ in range(500))]:
        assert quality.count_text(text)[:5] == plain_counts(text), repr(text)
    assert quality.count_text(None) == (0,) * len(quality.COUNTS)


def test_trees_separate_and_stay_monotonic():
    rows = np.random.default_rng(2).random((4000, 2))
    good = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) < 0.6).astype(float)
    trees = quality.fit_trees(rows[:3000], good[:3000], [-1, 0])
    assert ((trees.score(rows[3000:]) > 0.5) == good[3000:]).mean() > 0.93
    line = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(trees.score(np.stack([line, np.full(200, other)], axis=1))) <= 1e-12).all()


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 60 + "\n", "x"), (2, None, "y")], "doc_id long, text string, score string")
    trees = quality.learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = {r.doc_id: r for r in quality.with_quality(docs, trees).collect()}
    assert got[1].base_failed and got[2].n_words == 0 and not got[2].kept
    assert quality.only_kept(docs.limit(0), trees).count() == 0
    words = " ".join(f"word{i}" for i in range(60))
    own = spark.createDataFrame([(1, words, "mine", False)], "doc_id long, text string, score string, kept boolean")
    assert [tuple(r) for r in quality.only_kept(own, trees, at_least=0.0).collect()] == [(1, words, "mine", False)]


def test_secret_spans():
    key = "q7ZtR2mXw9LbV4sKd81HfYc3"
    text = f'é api_key = "{key}" passwd: short AKIA{"A1" * 8} {"0123456789abcdef" * 2}'
    assert [(k, text[a:b]) for k, a, b in secret_scan.scan(text)] == [
        ("assign", f'api_key = "{key}'), ("access", "AKIA" + "A1" * 8), ("hex", "0123456789abcdef" * 2),
    ]
    assert [(k, a) for k, a, _ in secret_scan.scan(f"Authorization Bearer {key}")] == [("novel", 21)]
    assert secret_scan.scan(f"the words {key} stand alone") == []
    assert secret_scan.scan("the bearer of AuthorizationHeaderProvider and client_credentials") == []
    assert secret_scan.scan(None) == [] and secret_scan.redact(None) is None and secret_scan.redact("") == ""
    assert secret_scan.redact(f"token={key}.") == "<assign secret>"


def made_up(n: int, letters: str = string.ascii_letters + string.digits, seed: int = 1) -> str:
    """Random letters that stand for a key; made up for the test."""
    return "".join(random.Random(seed).choices(letters, k=n))


def test_long_secret_is_found_to_its_end():
    assert secret_scan.redact(f"credential {made_up(9000)}.") == "credential <novel secret>."


def test_secrets_around_sensitive_words():
    key, letters = made_up(24), string.ascii_letters + string.digits + "+/"
    assert secret_scan.redact(f"our API key is {key}, keep it") == "our API key is <novel secret>, keep it"
    assert secret_scan.redact(f"{key} is the access key") == "<novel secret> is the access key"
    lines = [*(made_up(64, letters, i) for i in range(25)), "mZ4="]
    for end in ("\n", "\\n", "\r\n"):
        block = end.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
        left = secret_scan.redact(block)
        assert not any(x[1:] in left for x in lines) and left.endswith("-----END PRIVATE KEY-----")
    signed = [made_up(n, seed=n) for n in (36, 200, 43)]
    assert secret_scan.redact("Bearer " + ".".join(signed)) == "Bearer " + ".".join(["<novel secret>"] * 3)


def test_secrets_of_few_kinds_of_letters_or_partly_matched():
    joined = "-".join(made_up(n, "0123456789abcdef", n) for n in (32, 8, 8))
    assert secret_scan.redact(f"Bearer {joined}.") == "Bearer <hex secret>."
    for letters in (string.ascii_lowercase, string.ascii_uppercase):
        assert secret_scan.redact(f"secret {made_up(32, letters)}") == "secret <novel secret>"
    for word in ("internationalization", "responsibilities", "misunderstandings", "AUTHORIZATION_CODE"):
        assert secret_scan.scan(f"the token of {word}") == []


def test_planted_secrets_are_found_and_plain_text_is_left_alone(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").where("text is not null").select("text").limit(400)
    texts = [r.text for r in docs.collect()]
    forms = ["client_secret is {}", "Authorization: Bearer {}", "our private key {} expired", "credentials {}"]
    found = clean = 0
    for i, text in enumerate(texts):
        before, middle = secret_scan.scan(text), text.find(" ", len(text) // 2) + 1
        key = made_up(20 + i % 40, seed=i)
        planted = f"{text[:middle]} {forms[i % len(forms)].format(key)} {text[middle:]}"
        found += any(key in planted[a:b] for _, a, b in secret_scan.scan(planted))
        clean += not any(kind == "novel" for kind, _, _ in before)
    assert found >= 0.97 * len(texts) and clean >= 0.97 * len(texts), (found, clean, len(texts))
