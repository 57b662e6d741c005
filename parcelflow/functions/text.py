"""Field splitting, edge stripping and strict integer parsing for dirty text.

All are built-in Spark expressions, so they stay in whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, stripped from both ends of a field (spaces,
# tabs, line breaks and other control characters).
EDGE_CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# A 32-bit integer as written in the files: optional sign, ASCII digits only.
SIGNED_ASCII_DIGITS = r"\A[+-]?[0-9]+\z"


def split_fields(text: Column, delimiter: str = ",") -> Column:
    """Split at every delimiter, keeping empty and trailing fields."""
    return F.split(text, delimiter, -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, null when the line is short."""
    return F.get(parts, index)


def strip_control(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (tabs included)."""
    return F.btrim(text, F.lit(EDGE_CONTROL_CHARS))


def strict_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit int, else null.

    Decimals, exponents, other digit scripts and overflow give null.
    """
    return F.when(text.rlike(SIGNED_ASCII_DIGITS), text.try_cast("int"))


def first_quoted(text: Column) -> Column:
    """Text after the first double quote up to the next one or the line end.

    Empty when the line has no double quote.  Nothing is trimmed.
    """
    return F.split_part(text, F.lit('"'), F.lit(2))


def bytes_as_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
