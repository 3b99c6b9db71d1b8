"""Integer-text parsing shared by price, label and id rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer text: optional surrounding white space (a trailing CR included),
# an optional sign, then ASCII digits only.  '12.99', '1.0' and 'N/A' are not.
INTEGER_TEXT = "^\\s*[+-]?[0-9]+\\s*\\z"


def is_integer_text(c: Column) -> Column:
    """Whether the text is an integer, of any size."""
    return F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))


def integer_value(c: Column, kind: str = "bigint") -> Column:
    """The value of an integer text, null when not one or out of range."""
    stripped = F.regexp_replace(c, "^\\s+|\\s+\\z", "")
    return F.when(is_integer_text(c), stripped.try_cast(kind))
