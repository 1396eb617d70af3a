"""Ordered classification rules as Spark column expressions.

Every rule is a ``when`` chain evaluated JVM-side in whole-stage codegen; the first
matching branch wins. Rule lists are arguments so a caller can ship other tables.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake import defaults

# Subscription tiers.
TIER_NOT_LISTED = "Não Consta"
TIER_FREE = "Gratuito"
TIER_PRO_BASIC = "Pro Básico"
TIER_PRO_PLUS = "Pro+"
TIER_PRO = "Pro"
TIER_PAYING_LEGACY = "Pagantes (antigo)"
TIER_FREE_LEGACY = "Gratuito (antigo)"

# Tiers that count as paying and as free for the paid-user flag.
PAID_TIERS = [TIER_PRO, TIER_PRO_PLUS, TIER_PRO_BASIC, TIER_PAYING_LEGACY]
FREE_TIERS = [TIER_FREE, TIER_FREE_LEGACY]

# Qualification bands of the application match score.
BAND_HIGH = "Apply Altamente Qualificado"
BAND_MIDDLE = "Apply Minimamente Qualificado"
BAND_LOW = "Apply Não-Qualificado"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reusable(build):
    """Reuses the expression a rule builds for the same column names and parameters.

    Building a rule costs one JVM call per node; a rule applied to named columns always
    yields the same expression, so it is built once per process. Calls with Column
    arguments are built each time.
    """
    cache: dict = {}

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        key = (args, tuple(sorted(kwargs.items())))
        try:
            hash(key)
        except TypeError:
            return build(*args, **kwargs)
        if any(isinstance(a, Column) for a in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        if key not in cache:
            cache[key] = build(*args, **kwargs)
        return cache[key]

    return wrapper


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that comparisons follow SQL three-valued logic."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def first_match(branches: Sequence[tuple[Column, Column | str]], default: Column | str | None = None) -> Column:
    """Builds an ordered rule: the value of the first true condition, else ``default``."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


@reusable
def plan_tier(name: Column | str, price: Column | str) -> Column:
    """Subscription tier from plan name and price.

    Plain substring tests on the lower-cased name, first match wins: a NULL name or one
    containing ``none`` is not listed; ``limitad`` (so ``ilimitado`` too) is free; a
    positive price splits into basic, plus, upgrade and legacy paying plans; a zero
    price is legacy free; anything else (NULL, NaN or negative price) is not listed.
    """
    nm = F.lower(_col(name))
    p = nan_to_null(price)
    paid = p > 0
    return first_match(
        [
            (nm.isNull() | nm.contains("none"), TIER_NOT_LISTED),
            (nm.contains("limitad"), TIER_FREE),
            (paid & nm.contains("basic"), TIER_PRO_BASIC),
            (paid & nm.contains("pro+"), TIER_PRO_PLUS),
            (paid & nm.contains("upgrade"), TIER_PRO),
            (paid, TIER_PAYING_LEGACY),
            (p == 0, TIER_FREE_LEGACY),
        ],
        TIER_NOT_LISTED,
    )


@reusable
def paid_user_flag(tier: Column | str) -> Column:
    """1 for paying tiers, 0 for free tiers, NULL otherwise."""
    t = _col(tier)
    return F.when(t.isin(PAID_TIERS), F.lit(1)).when(t.isin(FREE_TIERS), F.lit(0)).cast("int")


@reusable
def score_band(score: Column | str, high: float = 0.75, middle: float = 0.65) -> Column:
    """Qualification band of a match score; NULL or NaN scores give NULL."""
    s = nan_to_null(score)
    return F.when(s >= high, F.lit(BAND_HIGH)).when(s >= middle, F.lit(BAND_MIDDLE)).when(s < middle, F.lit(BAND_LOW))


@reusable
def acquisition_channel(origin_code: Column | str, access_code: Column | str) -> Column:
    """First stage of the origin classification: a channel code from origin and access codes.

    Tests ignore case; anything unmatched keeps the origin code as stored.
    """
    raw = _col(origin_code)
    o = F.lower(raw)
    a = F.lower(_col(access_code))
    return first_match(
        [
            (o.contains("sugestao") & a.contains("email"), "sugestao-delivery"),
            (o.contains("aviso") & a.contains("email"), "aviso-delivery"),
            (o.contains("aviso") & a.isNotNull() & ~a.contains("email"), "avisos-e-buscas-salvas"),
            (o.contains("app-busca"), "busca-de-vagas"),
        ],
        raw,
    )


def _contains_any(c: Column, needles: Iterable[str]) -> Column:
    out = None
    for n in needles:
        t = c.contains(n)
        out = t if out is None else (out | t)
    return out


@reusable
def report_channel(channel: Column | str, send_channel: Column | str) -> Column:
    """Second stage of the origin classification: the report channel of a channel code."""
    c = F.lower(_col(channel))
    s = F.lower(_col(send_channel))
    return first_match(
        [
            (c == "", "Outros"),
            (c == "auto-apply", "Auto-Apply"),
            (s == "super-apply", "Super-Apply"),
            (_contains_any(c, ["busca-de-vagas", "caixa-de-busca-home-logada"]), "Busca de Vagas"),
            (
                _contains_any(
                    c, ["sugestao-de-vagas", "app-recomendacao-vagas", "app-sugestao-de-vagas", "recomendacao-de-vagas"]
                ),
                "Sugestão de Vagas",
            ),
            (c.contains("sugestao-delivery"), "Sugestão Delivery"),
            (_contains_any(c, ["avisos-e-buscas-salvas", "aviso-delivery"]), "Aviso de Vagas"),
            (c.contains("convite-candidato-compativel"), "Push Notification"),
            (c.contains("vagas-similares"), "Vagas Similares"),
        ],
        "Outros",
    )


@reusable
def delivery_uri_origin(uri: Column | str, lists: Sequence[str] = tuple(defaults.DELIVERY_LISTS)) -> Column:
    """Origin of a delivery request from its URI: ``registry_<list>`` or ``<list>``, else NULL."""
    u = _col(uri)
    branches = [(u.contains(f"/v2/delivery/registry/{x}"), f"registry_{x}") for x in lists]
    branches += [(u.contains(f"/v2/delivery/recs/{x}"), x) for x in lists]
    return first_match(branches)


@reusable
def service_channel(origin: Column | str, engine: Column | str) -> Column:
    """Product channel of a health-rule origin and its service; exact comparisons."""
    o = _col(origin)
    e = _col(engine)
    return first_match(
        [
            (o == "busca_de_vagas", "Busca de Vagas"),
            (o.isin("sugestao", "app_home_candidate", "sugestao_mobile"), "Sugestão de Vagas"),
            (o.isin("registry_sugestao_delivery_ativos", "sugestao_delivery_ativos"), "Sugestão Delivery"),
            ((o == "aviso_de_vagas") & (e == defaults.JOB_SEARCH_ENGINE), "Aviso de Vagas"),
            (o.isin("aviso_de_vagas", "registry_aviso_de_vagas") & (e == defaults.DELIVERY_ENGINE), "Aviso de Vagas"),
            (o == "similar_jobs", "Vagas Similares"),
            (o == "auto_apply", "Auto-Apply"),
            (o == "vagas_gratis", "Vagas Gratis"),
            (o == "triagem-auto", "Triagem"),
            (o == "rp-light", "RP Light"),
            (o == "talent_search", "Recrutamento Perfeito"),
        ],
        "Outros",
    )


@reusable
def status_class(status: Column | str) -> Column:
    """HTTP status class; text that is not an integer, or a code outside 100-599, gives NULL."""
    s = _col(status).try_cast("int")
    return first_match(
        [
            (s.between(100, 199), "Information"),
            (s.between(200, 299), "Success"),
            (s.between(300, 399), "Redirect"),
            (s.between(400, 499), "Client Error"),
            (s.between(500, 599), "Server Error"),
        ]
    )


@reusable
def day_type(date: Column | str, holidays: Sequence = tuple(defaults.HOLIDAYS)) -> Column:
    """Weekend first, then holiday, else working day."""
    d = _col(date)
    if holidays:
        items = ", ".join(f"DATE'{h.isoformat()}'" for h in sorted(set(holidays)))
        holiday_test = F.array_contains(F.expr(f"CAST(array({items}) AS array<date>)"), d)
    else:
        holiday_test = F.lit(False)
    return first_match(
        [
            (F.dayofweek(d).isin(1, 7), defaults.WEEKEND_LABEL),
            (holiday_test, defaults.HOLIDAY_LABEL),
        ],
        defaults.WORKING_DAY_LABEL,
    )


def value_filter(c: Column | str, values: Sequence) -> Column:
    """Keeps a column's values in a set; NULL matches only if ``None`` is listed."""
    c = _col(c)
    listed = [v for v in values if v is not None]
    cond = c.isin(listed) if listed else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return F.coalesce(cond, F.lit(False))
