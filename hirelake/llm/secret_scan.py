"""Secrets in texts and code: known patterns, and strings that surprise a primed compressor.

Identifiers, words and text that occurs nearby compress well once zstandard has seen them in its
dictionary; a random key does not. So a string in a sensitive context (near a word like
"secret" or "bearer") is reported if it adds nearly as many compressed bytes as random letters
would, with the surrounding text and common identifiers as the dictionary.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ["assign", "access", "hex", "novel"]

_assign = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
).finditer
_access = re.compile(r"AKIA[A-Z0-9]+").finditer
_hex = re.compile(r"[0-9a-f]{24,}").finditer

#: Words that make a string near them sensitive.
_context = re.compile(
    r"(?ai)passphrase|password|passwd|pwd|secret|token|api[\s_-]?key|access[\s_-]?key|private[\s_-]?key|credential|bearer|authorization"
).finditer
#: Strings that could be a key.
_candidate = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}").finditer
#: What stands between the parts of a dotted or wrapped key, also one quoted in code.
_between = re.compile(r"""(?:\\[nrt]|[\s.+>"'\\]|(?<=\.)[\w-]{1,15}(?=\.))*+""").fullmatch
#: The short last line of a wrapped key: padded, or followed by the line that ends the key.
_last_line = re.compile(
    r"""(?:\\[nrt]|[\s+>"'\\])++((?:[A-Za-z0-9+/]{4}){0,3}(?:[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)(?![\w=])"""
    r"""|(?:[A-Za-z0-9+/]{4}){1,3}(?=(?:\\[nrt]|[\s+>"'\\])+-----END))"""
).match

#: Characters before and after a sensitive word in which a string counts as its value.
REACH = 64
#: Characters on each side of a candidate that prime the compressor.
AROUND = 2000
#: Compressed bytes for each character from which a string is novel; random base64 needs 0.75, hex 0.5.
NOVEL = 0.45
#: Further bytes that a string of only small letters, capitals or digits needs: what one match with a known word costs.
MATCH = 6

#: Identifiers that are common in code and configuration and so never novel.
IDENTIFIERS = """
access_token refresh_token authorization_code client_secret client_credentials secret_access_key
private_key_path public_key_file password_hash password_reset_token environment_variable
aws_access_key_id aws_secret_access_key connection_string configuration_settings application_properties
get_secret_value set_password_hasher validate_access_token create_session_token csrf_token_middleware
AuthenticationException AuthorizationHeaderProvider CredentialsProviderChain PasswordAuthentication
SecretKeySpec TokenRequestValidator BearerTokenAuthentication example placeholder changeme undefined
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxx ****************
"""

#: Parts of long words in several languages, so that plain words near a sensitive one are not novel.
WORDS = """
internationalization communication administration authentication authorization configuration implementation organization
documentation responsibilities characteristics understanding misunderstandings representative recommendation
environmental infrastructure professional development requirements management opportunities approximately
straightforward notwithstanding disproportionate counterproductive transformation interoperability accountability
circumstances acknowledgement extraordinary unconstitutional telecommunications experimental application
interdisciplinary counterrevolutionary uncharacteristically electromagnetic instructions getting-started state-of-the-art
ization izations ational ability abilities fulness lessness iveness ously ically ment ments tion tions
informationen verantwortung geschwindigkeit wissenschaft gesellschaft entwicklung einstellungen benutzer
datenschutz bundesregierung sicherheit versicherung begrenzung verwaltung schaften ungen lichkeit igkeit keiten
responsabilidad administracion desarrollo comunicaciones establecimiento caracteristicas internacional aciones mente
developpement gouvernement etablissement fonctionnement caracteristiques responsabilite informations issement
src/main/java/com/ src/test/resources/ usr/local/share/ node_modules/ docs/reference/ www/ index/html
"""
_KNOWN = IDENTIFIERS + IDENTIFIERS.upper() + WORDS


@lru_cache(maxsize=1)
def _plain_size() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=False)


def novelty(candidate: str, surroundings: str) -> float:
    """Compressed bytes that a string adds for each of its characters, given what surrounds it."""
    known = (_KNOWN + surroundings).encode("utf-8", "replace")
    primer = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(
        level=19, dict_data=primer, write_checksum=False, write_content_size=False, write_dict_id=False
    )
    own = candidate.encode()
    return (len(packer.compress(own)) - len(packer.compress(b""))) / len(own)


def _joined(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """What the spans cover, without overlaps and in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(x[1:] for x in spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _sensitive_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Strings that could be keys, in runs that follow each other; one near a sensitive word brings its whole run."""
    words = [w.span() for w in _context(text)]
    if not words:
        return
    ends, run, near = [end for _, end in words], [], False
    for m in _candidate(text):
        start, end = m.span()
        if run and not _between(text, run[-1][1], start):
            if near:
                yield run
            run, near = [], False
        run.append((start, end))
        k = bisect_left(ends, start - REACH)
        near = near or (k < len(words) and words[k][0] <= end + REACH)
    if near:
        yield run


def _novel(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The string if it is novel, or else what is novel of it beside the sensitive words that it contains."""

    def novel(a: int, b: int) -> bool:
        plain = len({c.isdigit() + 2 * c.isupper() for c in text[a:b] if c.isalnum()}) < 2
        added = novelty(text[a:b], text[max(0, a - AROUND) : a] + " " + text[b : b + AROUND])
        return added >= NOVEL + plain * MATCH / (b - a)

    if novel(start, end):
        return [(start, end)]
    cuts = [start, *(x for w in _context(text, start, end) for x in w.span()), end]
    return [(a, b) for a, b in zip(cuts[::2], cuts[1::2]) if 16 <= b - a < end - start and novel(a, b)]


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of a whole text in code points, by start, then kind as in KINDS.

    The patterns are matched leftmost and without overlaps, each kind for itself; a null text has
    no spans. A novel string that the patterns have already found as a whole is not listed again.
    """
    text = text or ""
    spans = [("assign", *m.span()) for m in _assign(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in _access(text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span()) for m in _hex(text)]
    known = _joined(spans)
    for run in _sensitive_runs(text):
        secret = False
        for start, end in run:
            k = bisect_left(known, end, key=lambda x: x[1])
            listed = k < len(known) and known[k][0] <= start
            found = [] if listed else _novel(text, start, end)
            spans += [("novel", *x) for x in found]
            secret = listed or bool(found)
        if secret and (last := _last_line(text, run[-1][1])):
            spans.append(("novel", *last.span(1)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: str | Column) -> Column:
    """Spans of every whole text: an array of (kind, start, end), end exclusive."""
    return F.udf(scan, "array<struct<kind:string,start:long,end:long>>")(text)


def redact(text: str | None) -> str | None:
    """The text with each secret replaced by its kind; overlapping spans become one."""
    spans = scan(text)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind} secret>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with the secrets taken out of the text; null texts stay null."""
    return docs.withColumn(text_col, F.udf(redact, "string")(text_col))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
