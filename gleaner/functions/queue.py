"""Decoding queued keyword requests.

A payload is a JSON object whose ``keyword_id`` is a JSON integer; other
fields are optional and typed strictly (a string ``"2"`` is not an index).
Decoding uses Spark's VARIANT type, so it is native and needs no schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def parse_whole_json(text: Column) -> Column:
    """The text as a VARIANT, null unless all of it is one JSON value.

    The parser stops after the first value.  Inside a list, with a marker
    behind it, anything that follows the value moves or breaks the marker.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of value"]')))
    marker = F.try_variant_get(listed, "$[1]", "string") == F.lit("end of value")
    alone = F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(marker & alone, F.try_variant_get(listed, "$[0]", "variant"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def decode_payload(payload: Column) -> Column:
    """struct<valid, reason, keyword_id, keyword, category, index> for one payload.

    ``reason`` is null for a valid payload, else 'not_json', 'not_object' or
    'no_keyword_id'.
    """
    v = parse_whole_json(payload)
    is_object = F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))
    kid = _field(v, "keyword_id")
    has_id = is_object & F.coalesce(_kind(kid) == F.lit("BIGINT"), F.lit(False))

    def typed(name: str, kind: str, spark_type: str) -> Column:
        f = _field(v, name)
        return F.when(is_object & (_kind(f) == F.lit(kind)), F.try_variant_get(f, "$", spark_type))

    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~is_object, F.lit("not_object"))
              .when(~has_id, F.lit("no_keyword_id")))
    return F.struct(
        has_id.alias("valid"), reason.alias("reason"),
        F.when(has_id, F.try_variant_get(kid, "$", "bigint")).alias("keyword_id"),
        typed("keyword", "STRING", "string").alias("keyword"),
        typed("category", "STRING", "string").alias("category"),
        typed("index", "BIGINT", "bigint").alias("index"))


def payload_fault(payload: Column) -> Column:
    """struct<reason, field> of the first thing wrong with a payload, null if nothing is.

    ``reason`` is 'not_json', 'not_object' or 'bad_field'; only the last names
    a field.  ``keyword_id`` must be an integer.  The others may be missing or
    null; else ``keyword`` and ``category`` are text and ``index`` an integer.
    """
    v = parse_whole_json(payload)
    kind = lambda name: F.coalesce(_kind(_field(v, name)), F.lit("VOID"))
    wrong = F.when(kind("keyword_id") != "BIGINT", F.lit("keyword_id"))
    for name, expected in (("keyword", "STRING"), ("category", "STRING"), ("index", "BIGINT")):
        wrong = wrong.when(~kind(name).isin(expected, "VOID"), F.lit(name))
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~_kind(v).startswith("OBJECT"), F.lit("not_object"))
              .when(wrong.isNotNull(), F.lit("bad_field")))
    return F.when(reason.isNotNull(), F.struct(reason.alias("reason"), F.when(reason == "bad_field", wrong).alias("field")))
