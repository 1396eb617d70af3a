"""The Snowball stemming algorithm for Portuguese, for one word at a time.

Written from the published algorithm description (snowballstem.org). The word is
expected in lower case. Nasal vowels are handled as two characters (``ã`` as
``a~``, ``õ`` as ``o~``) while stemming, as the algorithm prescribes.
"""

from __future__ import annotations

VOWELS = frozenset("aeiouáéíóúâêô")

# Step 1 suffixes, grouped by the action taken when they are the longest match.
STEP1_DELETE_R2 = (
    "eza", "ezas", "ico", "ica", "icos", "icas", "ismo", "ismos", "ável", "ível", "ista", "istas", "oso", "osa",
    "osos", "osas", "amento", "amentos", "imento", "imentos", "adora", "ador", "aça~o", "adoras", "adores",
    "aço~es", "ante", "antes", "ância",
)
STEP1_LOGIA = ("logia", "logias")
STEP1_UCAO = ("uça~o", "uço~es")
STEP1_ENCIA = ("ência", "ências")
STEP1_AMENTE = ("amente",)
STEP1_MENTE = ("mente",)
STEP1_IDADE = ("idade", "idades")
STEP1_IVA = ("iva", "ivo", "ivas", "ivos")
STEP1_IRA = ("ira", "iras")

# Step 2 verb suffixes, deleted when the longest one lies in RV.
STEP2_VERB = (
    "ada", "ida", "ia", "aria", "eria", "iria", "ará", "ara", "erá", "era", "irá", "ava", "asse", "esse", "isse",
    "aste", "este", "iste", "ei", "arei", "erei", "irei", "am", "iam", "ariam", "eriam", "iriam", "aram", "eram",
    "iram", "avam", "em", "arem", "erem", "irem", "assem", "essem", "issem", "ado", "ido", "ando", "endo", "indo",
    "ara~o", "era~o", "ira~o", "ar", "er", "ir", "as", "adas", "idas", "ias", "arias", "erias", "irias", "arás",
    "aras", "erás", "eras", "irás", "avas", "es", "ardes", "erdes", "irdes", "ares", "eres", "ires", "asses",
    "esses", "isses", "astes", "estes", "istes", "is", "ais", "eis", "íeis", "aríeis", "eríeis", "iríeis", "áreis",
    "areis", "éreis", "ereis", "íreis", "ireis", "ásseis", "ésseis", "ísseis", "áveis", "ados", "idos", "ámos",
    "amos", "íamos", "aríamos", "eríamos", "iríamos", "áramos", "éramos", "íramos", "ávamos", "emos", "aremos",
    "eremos", "iremos", "ássemos", "êssemos", "íssemos", "imos", "armos", "ermos", "irmos", "eu", "iu", "ou",
    "ira", "iras",
)

# Step 4 residual suffixes, deleted when in RV.
STEP4_RESIDUAL = ("os", "a", "i", "o", "á", "í", "ó")

_STEP1_ALL = (
    STEP1_DELETE_R2 + STEP1_LOGIA + STEP1_UCAO + STEP1_ENCIA + STEP1_AMENTE + STEP1_MENTE + STEP1_IDADE
    + STEP1_IVA + STEP1_IRA
)


def _regions(w: str) -> tuple[int, int, int]:
    """Start positions of RV, R1 and R2 (``len(w)`` when a region is empty)."""
    n = len(w)

    def is_v(i: int) -> bool:
        return w[i] in VOWELS

    def after_next(pred, start: int) -> int | None:
        for i in range(start, n):
            if pred(i):
                return i + 1
        return None

    rv = n
    if n >= 2:
        if is_v(0):
            if not is_v(1):
                pos = after_next(is_v, 2)
            else:
                pos = after_next(lambda i: not is_v(i), 2)
        else:
            if not is_v(1):
                pos = after_next(is_v, 2)
            else:
                pos = 3 if n >= 3 else None
        if pos is not None:
            rv = pos

    def region_after(start: int) -> int:
        v = after_next(is_v, start)
        if v is None:
            return n
        c = after_next(lambda i: not is_v(i), v)
        return n if c is None else c

    r1 = region_after(0)
    r2 = region_after(r1) if r1 < n else n
    return rv, r1, r2


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _standard_suffix(w: str, rv: int, r1: int, r2: int) -> str | None:
    """Step 1; returns the new word, or None when nothing was removed."""
    s = _longest(w, _STEP1_ALL)
    if s is None:
        return None
    start = len(w) - len(s)
    in_r1 = start >= r1
    in_r2 = start >= r2
    if s in STEP1_DELETE_R2:
        return w[:start] if in_r2 else None
    if s in STEP1_LOGIA:
        return w[:start] + "log" if in_r2 else None
    if s in STEP1_UCAO:
        return w[:start] + "u" if in_r2 else None
    if s in STEP1_ENCIA:
        return w[:start] + "ente" if in_r2 else None
    if s in STEP1_AMENTE:
        if not in_r1:
            return None
        w = w[:start]
        if w.endswith("iv") and len(w) - 2 >= r2:
            w = w[:-2]
            if w.endswith("at") and len(w) - 2 >= r2:
                w = w[:-2]
        else:
            for pre in ("os", "ic", "ad"):
                if w.endswith(pre):
                    if len(w) - 2 >= r2:
                        w = w[:-2]
                    break
        return w
    if s in STEP1_MENTE:
        if not in_r2:
            return None
        w = w[:start]
        for pre in ("ante", "avel", "ível"):
            if w.endswith(pre):
                if len(w) - len(pre) >= r2:
                    w = w[: -len(pre)]
                break
        return w
    if s in STEP1_IDADE:
        if not in_r2:
            return None
        w = w[:start]
        for pre in ("abil", "ic", "iv"):
            if w.endswith(pre):
                if len(w) - len(pre) >= r2:
                    w = w[: -len(pre)]
                break
        return w
    if s in STEP1_IVA:
        if not in_r2:
            return None
        w = w[:start]
        if w.endswith("at") and len(w) - 2 >= r2:
            w = w[:-2]
        return w
    if s in STEP1_IRA:
        if start >= rv and w[:start].endswith("e"):
            return w[:start] + "ir"
        return None
    return None


def _verb_suffix(w: str, rv: int) -> str | None:
    """Step 2: the longest verb suffix inside RV is deleted."""
    region = w[rv:]
    s = _longest(region, STEP2_VERB)
    if s is None:
        return None
    return w[: len(w) - len(s)]


def _stem_marked(w: str) -> str:
    rv, r1, r2 = _regions(w)
    changed = _standard_suffix(w, rv, r1, r2)
    if changed is None:
        changed = _verb_suffix(w, rv)
    if changed is not None:
        w = changed
        # Step 3: a final i preceded by c, inside RV, is deleted.
        if w.endswith("ci") and len(w) - 1 >= rv:
            w = w[:-1]
    else:
        # Step 4: residual suffix inside RV.
        s = _longest(w, STEP4_RESIDUAL)
        if s is not None and len(w) - len(s) >= rv:
            w = w[: len(w) - len(s)]
    # Step 5: residual form.
    if w and w[-1] in "eéê":
        if len(w) - 1 >= rv:
            w = w[:-1]
            if (w.endswith("gu") or w.endswith("ci")) and len(w) - 1 >= rv:
                w = w[:-1]
    elif w.endswith("ç"):
        w = w[:-1] + "c"
    return w


# Stems already computed in this process; words repeat heavily across keyword texts.
_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 200_000


def stem(word: str) -> str:
    """Snowball Portuguese stem of one lower-case word."""
    out = _CACHE.get(word)
    if out is None:
        marked = word.replace("ã", "a~").replace("õ", "o~")
        out = _stem_marked(marked).replace("a~", "ã").replace("o~", "õ")
        if len(_CACHE) < _CACHE_LIMIT:
            _CACHE[word] = out
    return out
