"""Byte-pair encoding and decoding from the merge list of a ``tokenizers`` vocabulary file.

A word starts as a doubly linked list of symbols. A priority queue holds the adjacent pairs
that the merge list knows, lowest rank first and leftmost among equals. Taking a pair links the
merged symbol in and queues its new neighbours; entries whose symbols have changed since are
stale and skipped. Decoding looks up each id's string and concatenates them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.tokens import SPACES

#: Segments and words whose ids a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 300_000

_segments = re.compile(f"[^{SPACES}]+").findall


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


class WordBpe:
    """A vocabulary whose words end in a marked symbol; text is lower-cased and loses its white space.

    It reads the vocabulary, merges, special tokens and split pattern from the file, which must
    describe such a tokenizer (NFC, lower case, a split pattern and bytes as letters).
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if not model["end_of_word_suffix"] or len(splits) != 1 or not {"NFC", "Lowercase"} <= set(kinds):
            raise ValueError(f"{path} does not describe a lower-case vocabulary with word ends")
        self.end: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.letters = byte_letters()
        self.split = regex.compile(splits[0]).findall
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.remembered = remembered
        self.segments: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word by repeated merging."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        n, ranks = len(symbols), self.ranks
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapify(queue)
        while queue:
            _, i, left, right = heappop(queue)
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = left + right, ""
            k = after[i] = after[j]
            after[j] = -1
            if k >= 0:
                before[k] = i
                if (p := (symbols[i], symbols[k])) in ranks:
                    heappush(queue, (ranks[p], i, *p))
            if (h := before[i]) >= 0 and (p := (symbols[h], symbols[i])) in ranks:
                heappush(queue, (ranks[p], h, *p))
        return tuple([self.ids[s] for s in symbols if s])

    def _encode_segment(self, segment: str) -> tuple[int, ...]:
        found: list[int] = []
        for part in self.split_special(segment):
            if part in self.special:
                found.append(self.special[part])
                continue
            # Letter by letter, as the end of a word must not change a letter's lower case.
            folded = "".join([c.lower() for c in unicodedata.normalize("NFC", part)])
            for word in self.split(folded):
                if (ids := self.words.get(word)) is None:
                    ids = self.words[word] = self.encode_word(word)
                found += ids
        return tuple(found)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null is empty."""
        known = self.segments
        if len(known) > self.remembered or len(self.words) > self.remembered:
            known.clear()
            self.words.clear()
        found: list[int] = []
        for segment in _segments(text or ""):
            if (ids := known.get(segment)) is None:
                ids = known[segment] = self._encode_segment(segment)
            found += ids
        return found

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, a space between two; special tokens are kept."""
        return " ".join([self.strings[i] for i in ids])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordBpe:
    """The vocabulary of this Python process, kept from task to task."""
    return WordBpe(path)


def encode(text: str | Column, path: str) -> Column:
    """Token ids of a text column as an array; a null or empty text has none.

    Marked as nondeterministic, though it isn't: Spark would encode a text once more for each
    Python function that takes its ids, such as ``decode``.
    """
    return F.udf(lambda t: vocabulary(path).encode(t), "array<int>").asNondeterministic()(text)


def decode(ids: str | Column, path: str) -> Column:
    """Text of a column of token ids; null stays null. Ids outside the vocabulary are an error."""
    return F.udf(lambda x: None if x is None else vocabulary(path).decode(x), "string")(ids)
