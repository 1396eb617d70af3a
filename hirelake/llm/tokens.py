"""Token ids of whole texts with a ``tokenizers`` vocabulary file.

Plain byte-level vocabularies, and lower-case ones that mark the ends of words, number their tokens in the
order of the merges. tiktoken applies such a list of ranks several times faster than ``tokenizers`` does, with the same ids.

For other vocabularies, running text repeats its words, so a task keeps the ids of the space-delimited segments it
has met and asks the tokenizer only for new ones. Cutting a text where a space follows a
non-space is safe for tokenizers that split off leading white space (or drop it), which both
byte-level and word-end vocabularies do; the ids equal those of the uncut text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from string import ascii_letters
from unicodedata import category, normalize

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

#: Unicode white space; Python's own class also holds four control characters.
SPACES = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
#: So many new segments a Python worker remembers; then the older half makes room.
REMEMBERED = 150_000

_segments = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+").findall
#: A line break, a word and ASCII marks (no apostrophe): cuts between the three never split a token.
_plain = re.compile(r"(\n?)( ?[^\W\d_]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.segments: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        # What the tokenizer makes of a space and each ASCII letter, which it looks at one by one.
        piece = "".join(self._pieces(f" {ascii_letters}"))
        space, letters = piece[: -len(ascii_letters)], piece[-len(ascii_letters) :]
        self.piece_of = str.maketrans({" ": space, **dict(zip(ascii_letters, letters))})
        self.lower_case = letters == ascii_letters.lower()

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _model_ids(self, piece: str) -> bytes:
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(piece)])

    def _any_ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        return b"".join(map(self._model_ids, self._pieces(text)))

    def _learn(self, segments: set[str]) -> None:
        """Finds the ids of new segments from those of their words."""
        known, words, split, spaced = self.segments, self.words, [], {}
        for segment in segments:
            if segment in self.older:
                known[segment] = self.older[segment]
            elif (m := _plain(segment)) and (segment.isascii() or normalize("NFC", m[2].strip().lower()).isalpha()):
                split.append((segment, *m.groups()))
                word = m[2]
                if word in words:
                    pass
                elif word.isascii():
                    words[word] = self._model_ids(word.translate(self.piece_of))
                elif word[0] == " ":
                    spaced[word] = None  # handed over together below, as a call costs more than a word
                else:
                    words[word] = self._any_ids(word)
            else:
                known[segment] = self._any_ids(segment)
        pieces = self._pieces("".join(spaced)) if spaced else []
        find = self._model_ids if len(pieces) == len(spaced) else self._any_ids
        words.update(zip(spaced, map(find, pieces if find == self._model_ids else spaced)))
        for segment, line, word, marks in split:
            for part in (line, marks):
                if part not in words:
                    words[part] = self._any_ids(part)
            known[segment] = words[line] + words[word] + words[marks]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null is empty."""
        if len(self.segments) > self.remembered:
            self.older, self.segments, self.words = self.segments, {}, {}
        text = text or ""
        if self.lower_case and text.isascii() and not any(x in (low := text.lower()) for x in self.special):
            text = low  # fewer segments to know
        segments, known = _segments(text), self.segments
        if new := set(segments).difference(known):
            self._learn(new)
        return b"".join(map(known.__getitem__, segments))


#: How byte-level vocabularies split a text before they merge.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: How word-end vocabularies split a normalized text; white space is lost.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _ranks(vocabulary: dict, word_end: str = "") -> dict[bytes, int] | None:
    """Bytes and ids of the tokens of a BPE vocabulary, a space for ``word_end``; None if merges aren't in id order."""
    model = vocabulary["model"]
    if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")):
        return None
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if (model.get("end_of_word_suffix") or "") != word_end or ids != sorted(ids):
        return None
    # Printable characters stand for their own byte; the other bytes have characters from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in vocabulary["added_tokens"]}
    ranks = {}
    for token, i in model["vocab"].items():
        if token not in special:
            ends = bool(word_end) and token.endswith(word_end)
            ranks[bytes(map(byte_of.__getitem__, token.removesuffix(word_end))) + b" " * ends] = i
    # Each byte joins the end of its word before anything else is merged.
    if word_end and max(ranks.get(bytes([b, 32]), ids[0]) for b in range(256)) >= ids[0]:
        return None
    return ranks


def byte_ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """Bytes and ids of the tokens of a plain byte-level vocabulary, given as its parsed file; else None."""
    split = vocabulary["pre_tokenizer"] or {}
    if vocabulary["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        return None
    return _ranks(vocabulary)


def word_end_ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """The same for a lower-case vocabulary that marks the ends of words; there, a space is the mark."""
    steps = (vocabulary["normalizer"] or {}).get("normalizers", [])
    splits = (vocabulary["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return None
    blanks, (words, level) = steps[1], splits
    if (blanks["pattern"], blanks["content"]) != ({"Regex": r"\s+"}, " ") or level["add_prefix_space"] or level["use_regex"]:
        return None
    if words["pattern"] != {"Regex": WORD_END_PATTERN} or words["behavior"] != "Removed" or not words["invert"]:
        return None
    return _ranks(vocabulary, vocabulary["model"].get("end_of_word_suffix") or "</w>")


class ByteLevelEncoder:
    """``Encoder`` for plain byte-level vocabularies."""

    def __init__(self, path: str, ranks: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ranks = Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null is empty."""
        text = text or ""
        if not any(s in text for s in self.special):
            try:
                return self.ranks.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
            except ValueError:
                pass  # the pattern gives up on hundreds of thousands of blanks in a row
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


_blanks = re.compile(f"[{SPACES}]").sub
_MARKS = r"\0-\x08\x0e-\x1f!-/:-@\[-`{-\x7f"


def _between(start: str, numbers: str, marks: str) -> Callable[[str, str], str]:
    """Replaces what ends a word without a space: contractions, single digits and runs of marks.

    One set of characters starts all of them, which ``re`` finds several times faster than alternatives.
    """
    return re.compile(rf"[{start}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<![{numbers}])[{marks}]*|)").sub


class WordEndEncoder(Encoder):
    """``Encoder`` for lower-case vocabularies that mark the ends of words: each word gets a space behind it.

    Texts with special tokens or unknown characters are encoded by segments.
    """

    def __init__(self, path: str, ranks: dict[bytes, int]):
        super().__init__(path)
        self.ranks = Encoding("word-end", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        # Letters and numbers as ranges; none follow the last character looked at.
        kinds = "".join([category(chr(i))[0] for i in range(0x32400)])
        letters, numbers = (
            "".join([re.escape(chr(m.start())) + "-" + re.escape(chr(m.end() - 1)) for m in re.finditer(f"{kind}+", kinds)])
            for kind in "LN"
        )
        self.between = _between(f"^{SPACES}{letters}", numbers, f"^{SPACES}{letters}{numbers}")
        self.between_ascii = _between(f"0-9{_MARKS}", "0-9", _MARKS)
        unknown = "".join([chr(i) for i in range(0x10000) if category(chr(i)) == "Cn"])
        self.rare = re.compile(f"[{re.escape(unknown)}\U00010000-\U0010ffff]").findall

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null is empty."""
        text = text or ""
        # Characters that are newer than Python's tables may be letters to the tokenizer.
        if any(x in text for x in self.special) or (not text.isascii() and any(category(c) == "Cn" for c in self.rare(text))):
            return super().encode(text)
        if text.isascii():
            words = self.between_ascii(r" \g<0> ", text.lower())
        else:
            # A final sigma is the one letter whose lower case depends on its neighbours.
            words = self.between(r" \g<0> ", normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        return self.ranks.encode_to_numpy(_blanks(" ", words) + " ").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder | ByteLevelEncoder:
    """The encoder of this Python process, kept from task to task."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    for ranks, kind in ((byte_ranks(vocabulary), ByteLevelEncoder), (word_end_ranks(vocabulary), WordEndEncoder)):
        if ranks is not None:
            return kind(path, ranks)
    return Encoder(path)


def token_ids(text: str | Column, path: str, end_id: int | None = None) -> Column:
    """Token ids of a text column: binary, little-endian unsigned 32-bit integers.

    ``end_id`` is appended to each text; a null or empty text has no other ids. A plain UDF,
    so that a task holds a hundred texts at a time however long they are; the cost of a row
    vanishes against that of its text.
    """
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    return F.udf(lambda t: encoder(path).encode(t) + end, "binary")(text)
