"""Keyword normalisation: punctuation, case, accents, stop words, tokens and stems.

Everything that Spark expresses natively (regex deletes, case, trimming, stop-word
filtering) runs as JVM column expressions. Two steps need Python and run as
Arrow-batched pandas UDFs over whole texts: Unicode decomposition (Spark has no
NFKD) and Snowball stemming. Both cache per worker, since keywords repeat.

The helper modules are shipped to Python workers by value, so workers need no
installed copy of this package.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import snowball_pt

# Characters deleted by the light normalisation: ! / , . - and the double quote.
LIGHT_PUNCTUATION = r'[!/,.\-"]'

# White space as Python's ``str.split`` and ``str.strip`` see it.
_SPACE = r"(?U)[\s\x1c-\x1f]"

# Token pattern: runs of letters, digits and underscore, or any other single non-blank.
TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]", re.UNICODE)

# Latin letters that decomposition does not reduce to ASCII, with their transliteration.
LATIN_EXTRA = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O", "đ": "d", "Đ": "D",
    "ł": "l", "Ł": "L", "þ": "th", "Þ": "Th", "ð": "d", "Ð": "D", "ı": "i",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii(text: str) -> str:
    """NFKD decomposition with every non-ASCII character dropped."""
    return unicodedata.normalize("NFKD", text).encode("ascii", errors="ignore").decode("ascii")


def transliterate_latin(text: str) -> str:
    """Latin letters to ASCII: accents removed, special letters spelled out; other scripts kept."""
    out = []
    for ch in unicodedata.normalize("NFKD", text):
        if unicodedata.combining(ch):
            continue
        out.append(LATIN_EXTRA.get(ch, ch))
    return "".join(out)


def stem_tokens(text: str) -> str:
    """Splits text into tokens and replaces each by its Snowball Portuguese stem."""
    return " ".join(snowball_pt.stem(t) for t in TOKEN_PATTERN.findall(text))


def _map_strings(s: pd.Series, fn) -> pd.Series:
    """Applies ``fn`` to each distinct non-NULL text of a batch once."""
    seen: dict[str, str] = {}

    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        out = seen.get(v)
        if out is None:
            out = seen[v] = fn(v)
        return out

    return s.map(one)


@F.pandas_udf(T.StringType())
def fold_ascii_udf(s: pd.Series) -> pd.Series:
    return _map_strings(s, fold_ascii)


@F.pandas_udf(T.StringType())
def transliterate_udf(s: pd.Series) -> pd.Series:
    return _map_strings(s, transliterate_latin)


@F.pandas_udf(T.StringType())
def stem_udf(s: pd.Series) -> pd.Series:
    return _map_strings(s, stem_tokens)


cloudpickle.register_pickle_by_value(snowball_pt)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def default_stopwords() -> list[str]:
    """Spark ML's Portuguese stop-word list (accented, lower case)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("portuguese"))


def remove_words(text: Column, words: Sequence[str]) -> Column:
    """Splits on white space, drops listed words, joins with single blanks keeping order and repeats."""
    parts = F.split(F.regexp_replace(text, f"^{_SPACE}+|{_SPACE}+$", ""), f"{_SPACE}+", -1)
    stop = F.array(*[F.lit(w) for w in sorted(set(words))]) if words else F.array().cast("array<string>")
    kept = F.filter(parts, lambda w: (w != "") & ~F.array_contains(stop, w))
    return F.array_join(kept, " ")


def clean_text(text: Column | str) -> Column:
    """Deletes ! / , . - and the double quote, lower-cases, trims, then NFKD-folds to ASCII."""
    t = F.regexp_replace(_col(text), LIGHT_PUNCTUATION, "")
    t = F.lower(t)
    t = F.regexp_replace(t, f"^{_SPACE}+|{_SPACE}+$", "")
    return fold_ascii_udf(t)


def normalize_keywords(text: Column | str, stopwords: Sequence[str]) -> Column:
    """Light keyword normalisation: ``clean_text`` then stop words (as listed) removed."""
    return remove_words(clean_text(text), stopwords)


def stem_text(text: Column | str) -> Column:
    """Snowball Portuguese stem of every token, joined with single blanks; '' stays ''."""
    return stem_udf(_col(text))


def strict_normalize(text: Column | str, stopwords: Sequence[str], stemming: bool = False) -> Column:
    """Strict normalisation: transliterate, lower-case, delete punctuation, symbols and digits,
    drop ASCII-folded stop words as whole words, squish; optionally stem each word."""
    folded_stop = sorted({fold_ascii(w.lower()) for w in stopwords})
    t = F.lower(transliterate_udf(_col(text)))
    t = F.regexp_replace(t, r"[\p{P}\p{S}\p{Nd}]", "")
    t = remove_words(t, folded_stop)
    if stemming:
        t = stem_text(t)
    return t


def tokenize(text: Column | str) -> Column:
    """Token array of a text: runs of letters, digits and underscore, or any other single non-blank."""
    return F.regexp_extract_all(_col(text), F.lit(r"(?U)(\w+|[^\w\s])"), 1)
