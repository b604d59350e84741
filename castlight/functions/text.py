"""Column expressions for cleaning and tokenising text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer token: optional sign, then digits.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"

# One token of a quoted line: a run of characters that are neither white
# space nor quotes, or a whole double-quoted section, repeated; a lone quote
# without its partner runs to the end of the line.
QUOTED_TOKEN = r'(?:[^\s"]+|"[^"]*"|"[^"]*$)+'


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_title(c: Column) -> Column:
    """Delete every double quote, then trim outer white space."""
    return strip_outer_space(F.regexp_replace(c, '"', ""))


def whitespace_tokens(c: Column) -> Column:
    """Runs of non-white-space characters; a blank line gives an empty array."""
    return F.regexp_extract_all(c, F.lit(r"\S+"), 0)


def integer_token(t: Column) -> Column:
    """True when the text is a base-10 integer that fits in a bigint."""
    return t.rlike(INTEGER_TOKEN) & t.try_cast("bigint").isNotNull()


def all_integer_tokens(tokens: Column) -> Column:
    """True when the array is non-empty and every element parses as a bigint."""
    return (F.size(tokens) > 0) & F.forall(tokens, integer_token)


def quoted_tokens(c: Column) -> Column:
    """Split on white space outside double quotes, delete quotes, trim tokens."""
    return F.transform(
        F.regexp_extract_all(c, F.lit(QUOTED_TOKEN), 0),
        lambda t: strip_outer_space(F.regexp_replace(t, '"', "")),
    )


def utf8_text(c: Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


