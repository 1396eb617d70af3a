"""JSON and header columns of the request logs.

A body is parsed once with ``from_json`` against the fields a job reads; fields typed
as strings keep nested objects and arrays as compact JSON text.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text: Column | str, schema: str) -> Column:
    """Parses JSON text against a DDL schema; malformed text gives NULL fields."""
    return F.from_json(_col(text), schema, {"mode": "PERMISSIVE"})


def json_nonempty_flag(text: Column | str) -> Column:
    """1 when a JSON value has at least one member, else 0 (NULL, ``{}`` and ``[]`` give 0)."""
    t = _col(text)
    n = F.coalesce(F.size(F.json_object_keys(t)), F.json_array_length(t), F.lit(0))
    return F.when(n > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def pluck(array: Column | str, field: str) -> Column:
    """One field of every element of an array of structs, in order."""
    return F.transform(_col(array), lambda x: x[field])


def widen_keys(text: Column | str, keys: Sequence[str]) -> dict[str, Column]:
    """Top-level keys of a JSON object as string columns.

    Scalars become their text (``true``, numbers as written, strings unquoted), arrays
    and objects compact JSON; an absent key, JSON null or NULL text gives NULL.
    """
    m = F.from_json(_col(text), "map<string,string>")
    return {k: m.getItem(k) for k in keys}


def keys_in_use(text: Column | str) -> Column:
    """Top-level keys of a JSON object whose value is not null, each once; NULL for anything else."""
    members = F.map_filter(F.from_json(_col(text), "map<string,string>"), lambda _, value: value.isNotNull())
    return F.array_distinct(F.map_keys(members))


def header_flag(text: Column | str) -> Column:
    """``true``/``false`` header text as a boolean; anything else NULL."""
    t = _col(text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def classification_tags(text: Column | str) -> Column:
    """Label before each comma-separated piece's colon, joined by dashes.

    For each piece the first word (Unicode letters, digits, underscore) immediately
    followed by ``:`` is taken, or ``''`` when there is none.
    """
    pieces = F.split(_col(text), ",", -1)
    tags = F.transform(pieces, lambda p: F.regexp_extract(p, r"(?U)(\w+):", 1))
    return F.array_join(tags, "-")


def _scalar_text(value):
    """JSON scalar as text: numbers as written, strings unquoted, booleans lower case;
    arrays and objects as compact JSON; null as None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _path_value(obj, path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def array_field_texts(text: Column | str, array_key: str, fields: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """For a JSON object's array member, each element's fields as text exactly as written.

    Spark's JSON readers re-print numbers (``0.0008`` becomes ``8.0E-4``), so this
    parses with Python's ``json``, keeping number text verbatim. A plain UDF, so that a
    task holds the elements of a hundred texts at a time, not of a whole Arrow batch.
    Gives NULL when the text or the array is missing or malformed, ``[]`` for an empty
    array; each element becomes a struct of the named fields (paths of keys).
    """
    names = [n for n, _ in fields]
    paths = [tuple(p) for _, p in fields]
    schema = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in names]))

    def parse(text: str | None) -> list[tuple | None] | None:
        if text is None:
            return None
        try:
            doc = json.loads(text, parse_float=str, parse_int=str)
        except ValueError:
            return None
        arr = doc.get(array_key) if isinstance(doc, dict) else None
        if not isinstance(arr, list):
            return None
        return [tuple([_scalar_text(_path_value(el, p)) for p in paths]) if isinstance(el, dict) else None for el in arr]

    return F.udf(parse, schema)(_col(text))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
