"""Text expressions: line splitting, tokenising, blank-line and case rules.

All of these are native Spark expressions (whole-stage code generation),
except the Unicode normal form, which Spark lacks and which therefore runs as
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of ASCII letters and the apostrophe; case is kept.
WORD_PATTERN = "[A-Za-z']+"

# Characters that Python's str.strip() removes: Unicode white space plus the
# four information separators U+001C..U+001F.  U+00A0 is included, U+200B is
# not.  A line made only of these (or nothing) is an empty line.
STRIP_CHARS = (
    "\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
BLANK_PATTERN = f"^[{STRIP_CHARS}]*$"


def split_lines(body: Column) -> Column:
    """array<string> of the lines of ``body``.

    Lines end at LF; one trailing CR is removed from each line; a final LF
    does not start another line; an empty or null body has no lines.  A lone
    CR inside a line is kept.
    """
    # Dropping one final LF before splitting keeps this linear: a lambda that
    # looked at the split array would re-split the body for every element.
    pieces = F.split(F.regexp_replace(body, "\n\\z", ""), "\n", -1)
    kept = F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(pieces)
    return F.transform(kept, lambda x: F.regexp_replace(x, "\r\\z", ""))


def words(line: Column) -> Column:
    """array<string> of the words of one line, in order."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def is_blank(line: Column) -> Column:
    """True when the line holds only white space in the sense of str.strip()."""
    return line.rlike(BLANK_PATTERN)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (tabs and CR included)."""
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def lower_trim(c: Column) -> Column:
    return F.lower(trim_space(c))


def upper_trim(c: Column) -> Column:
    return F.upper(trim_space(c))


# Unicode white space; Python also counts the separators U+001C to U+001F.
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]+")


def normalize_phrase(text: str | None) -> str | None:
    """NFKC form, full Unicode lower case, white-space runs folded to one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).lower()
    return _SPACE_RUN.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def normalize_phrase_udf(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_phrase, na_action="ignore")


_ALNUM_RUN = re.compile(r"[^\W_]+")


def title_words(text: str) -> list[str]:
    """The words in order: runs of Unicode letters or digits, NFKC, lower case."""
    return _ALNUM_RUN.findall(unicodedata.normalize("NFKC", text).lower())


@F.pandas_udf(T.ArrayType(T.StringType()))
def title_words_udf(texts: pd.Series) -> pd.Series:
    return texts.map(title_words, na_action="ignore")


def title_terms(text: str | None) -> list[str] | None:
    """The sorted distinct words of a title."""
    return None if text is None else sorted(set(title_words(text)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def title_terms_udf(texts: pd.Series) -> pd.Series:
    return texts.map(title_terms, na_action="ignore")


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
