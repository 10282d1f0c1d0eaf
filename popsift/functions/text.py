"""White space, blank tokens and code normalisation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from popsift.presets import BLANK_TOKENS

# A plain decimal number with an optional exponent (no 'nan', 'inf' or type suffixes), white space around it.
NUMBER_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware (tabs and no-break spaces too)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def blank_pattern(tokens: Sequence[str] = BLANK_TOKENS) -> str:
    """Anchored pattern for text that, stripped of white space, is one of ``tokens``."""
    words = "|".join(re.escape(t) for t in tokens if t)
    core = f"(?:{words})" if words else ""
    if "" in tokens and words:
        core += "?"
    return rf"(?U)^\s*{core}\s*$"


def is_blank(c: str | Column, tokens: Sequence[str] = BLANK_TOKENS) -> Column:
    """True when null or when the stripped text is one of the placeholder tokens; never null.

    One anchored match per value, without building the stripped string.
    """
    c = col_of(c)
    return c.isNull() | c.rlike(blank_pattern(tokens))


def is_empty(c: str | Column) -> Column:
    """True for null or '' (no trimming); never null."""
    c = col_of(c)
    return c.isNull() | (c == "")


def blank_to_null(c: str | Column, tokens: Sequence[str] = BLANK_TOKENS) -> Column:
    """Null when the value is a placeholder token; other values stay untrimmed."""
    c = col_of(c)
    return F.when(~is_blank(c, tokens), c)


def parse_integer(c: str | Column) -> Column:
    """Trimmed text parsed as a decimal number and truncated toward zero; null if not a number."""
    # Each step names its input once, so expressions that use the result several times stay small.
    return F.regexp_extract(col_of(c), NUMBER_PATTERN, 1).try_cast("double").try_cast("long")


def pad_integer(n: Column, width: int) -> Column:
    """Integer as text, zero-padded after the sign to ``width``; longer values stay whole."""
    text = n.cast("string")
    padded = F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")
    return F.when(n < 0, F.format_string(f"%0{width}d", n)).otherwise(padded)


def normalize_code(c: str | Column, width: int, on_invalid: str = "keep") -> Column:
    """Fixed-width code text.

    Trimmed numeric input is truncated toward zero and left-padded with zeros
    to ``width`` (longer values are not cut). Other input is kept unchanged
    (``on_invalid="keep"``) or becomes zero (``on_invalid="zero"``). With ``on_invalid="blank"``, null and blank
    input become ``''`` and anything else that is no number is kept; :func:`is_bad_code` finds those values.
    """
    c = col_of(c)
    padded = pad_integer(parse_integer(c), width)
    if on_invalid == "keep":
        return F.coalesce(padded, c)
    if on_invalid == "zero":
        return F.coalesce(padded, F.lit("0" * width))
    if on_invalid == "blank":
        return F.coalesce(padded, F.when(~has_text(c), F.lit("")), c)
    raise ValueError(f"unknown policy {on_invalid!r}")


def has_text(c: str | Column) -> Column:
    """True for text with a character other than white space; never null."""
    return F.coalesce(col_of(c).rlike(r"(?U)\S"), F.lit(False))


def is_bad_code(c: str | Column) -> Column:
    """True for text that is neither blank nor a number; never null."""
    return has_text(c) & parse_integer(c).isNull()


def last_digits(c: str | Column, digits: int = 2) -> Column:
    """Last ``digits`` decimal digits of a whole number, zero-padded; null stays null."""
    n = col_of(c).cast("long")
    return F.lpad(F.pmod(F.abs(n), F.lit(10 ** digits)).cast("string"), digits, "0")
