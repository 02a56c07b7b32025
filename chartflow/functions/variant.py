"""Helpers over Spark's VARIANT type for stored provider JSON.

Response bodies are parsed once into VARIANT (``try_parse_json``: invalid JSON
becomes NULL instead of failing the job) and fields are read with
``try_variant_get``. A missing key reads as SQL NULL, while a JSON ``null``
reads as a VARIANT null; the two are told apart where a provider's rules do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartflow.functions.expressions import col

# to_json text of values Python treats as false.
_FALSY_TEXT = ["null", '""', "false", "[]", "{}"]


def parse(text: Column | str) -> Column:
    return F.try_parse_json(col(text))


def is_object_text(text: Column | str) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    t = col(text)
    return F.coalesce(t.rlike(r"^\s*\{") & F.try_parse_json(t).isNotNull(), F.lit(False))


def is_array_text(text: Column | str) -> Column:
    """True when the text is valid JSON whose top level is an array."""
    t = col(text)
    return F.coalesce(t.rlike(r"^\s*\[") & F.try_parse_json(t).isNotNull(), F.lit(False))


def get(v: Column, path: str, kind: str = "variant") -> Column:
    """Field at ``path`` cast to ``kind``; NULL when missing or not castable."""
    return F.try_variant_get(v, path, kind)


def present(v: Column) -> Column:
    """Neither missing nor JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def text(v: Column, path: str) -> Column:
    """A field as text: strings unquoted, numbers in decimal; NULL when missing or null."""
    return get(v, path, "string")


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: not missing, null, '', 0, false, [] or {}."""
    as_text = F.to_json(v)
    zero = F.coalesce(get(v, "$", "double") == 0, F.lit(False)) & ~as_text.startswith('"')
    return F.coalesce(present(v) & ~as_text.isin(_FALSY_TEXT) & ~zero, F.lit(False))


def array(v: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>; NULL when missing or not an array."""
    return get(v, path, "array<variant>")
