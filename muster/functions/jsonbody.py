"""Typed access to the JSON bodies of the request log.

A body is parsed once into a VARIANT (``try_parse_json``), which keeps the JSON
type of every value, so a job can tell the string ``"5"`` from the number ``5``
without leaving the JVM.  Keys are matched exactly: ``{"Event_Id": 1}`` has no
``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed(body: Column) -> Column:
    """VARIANT of the body, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def is_object(body: Column) -> Column:
    """True when the body text is one JSON object: not an array, scalar, cut-off text or text with a tail."""
    closed = F.rtrim(F.translate(body, "\n\r\t", "   ")).endswith("}")
    return F.coalesce(F.json_object_keys(body).isNotNull() & parsed(body).isNotNull() & closed, F.lit(False))


def object_keys(body: Column) -> Column:
    """Sorted top-level keys of a JSON object body, NULL otherwise."""
    return F.array_sort(F.json_object_keys(body))


def _path(key: str) -> str:
    return "$." + key


def jtype(v: Column, key: str) -> Column:
    """JSON type of ``v.key``: 'STRING', 'BIGINT', 'VOID' (JSON null) ..., NULL when absent."""
    return F.schema_of_variant(F.variant_get(v, _path(key), "variant"))


def jtext(v: Column, key: str) -> Column:
    """``v.key`` as text: strings unquoted, numbers and booleans in JSON form."""
    return F.try_variant_get(v, _path(key), "string")


def jstring(v: Column, key: str) -> Column:
    """``v.key`` when it is a JSON string, else NULL."""
    return F.when(jtype(v, key) == "STRING", jtext(v, key))


def jabsent(v: Column, key: str) -> Column:
    """True when the key is missing or holds JSON null."""
    t = jtype(v, key)
    return t.isNull() | (t == "VOID")


def jis_int(v: Column, key: str) -> Column:
    return jtype(v, key).isin(*INT_TYPES)


def jlong(v: Column, key: str) -> Column:
    """``v.key`` when it is a JSON integer, else NULL."""
    return F.when(jis_int(v, key), F.try_variant_get(v, _path(key), "bigint"))


def jint(v: Column, key: str) -> Column:
    """``v.key`` when it is a JSON integer of 32 bits, else NULL."""
    return F.when(jis_int(v, key), F.try_variant_get(v, _path(key), "int"))
