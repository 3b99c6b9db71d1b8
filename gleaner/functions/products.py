"""Expressions for product rows: list text and price amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.numbers import integer_value
from gleaner.functions.queue import parse_whole_json

PRICE_FIELDS = ("price", "lowest_price", "highest_price")

# An old-style list repr such as [u'a', None, u'b c']: quoted elements
# with the u prefix, taken literally, or None.
_REPR_ELEMENT = "(?:u'[^']*'|None)"
_REPR_LIST = f"^\\[\\s*(?:{_REPR_ELEMENT}(?:\\s*,\\s*{_REPR_ELEMENT})*)?\\s*\\]\\z"


def features_text(features: Column) -> Column:
    """A list of strings as JSON array text; null stays null."""
    return F.to_json(features)


def features_json_from_text(text: Column) -> Column:
    """Stored list text as JSON array text.

    JSON array text is kept as it is; an old list repr becomes the JSON
    array of its elements; anything else becomes null.
    """
    parsed = parse_whole_json(text)
    is_json_array = F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False))
    tokens = F.regexp_extract_all(text, F.lit(f"({_REPR_ELEMENT})"), 1)
    elements = F.transform(
        tokens,
        lambda t: F.when(t == F.lit("None"), F.lit(None).cast("string"))
        .otherwise(F.regexp_extract(t, "(?s)^u'(.*)'\\z", 1)))
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(is_json_array, text)
            .when(text.rlike(_REPR_LIST), F.to_json(elements))
            .otherwise(F.lit(None).cast("string")))


def amount_is_bad(price: Column) -> Column:
    """True when a present price struct has no amount that is a 64-bit integer."""
    return price.isNotNull() & integer_value(price.getField("amount")).isNull()


def amount_as_integer(price: Column) -> Column:
    """The price struct with its amount converted to bigint (null struct stays null)."""
    return F.when(price.isNotNull(),
                  price.withField("amount", integer_value(price.getField("amount"))))
