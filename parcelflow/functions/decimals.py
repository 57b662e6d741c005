"""Variable-scale decimals of change messages: ``{scale, value}``.

``value`` is standard padded base64 of a big-endian two's-complement
integer n; the number is n x 10^-scale.  Decoding is done with built-in
expressions: up to eight bytes fit an unsigned 64-bit integer directly, longer
values are folded four bytes at a time into as many parts as they need, and the
scale is applied before the result must fit its type.  The legacy "raw" encoding reads the UTF-8 bytes of the
value text itself instead of decoding base64.

The expressions are written as Spark SQL text over column names, so a whole
decoder is one expression to build, parsed inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,6)"

# Standard base64 alphabet with "=" padding to a multiple of four characters.
PADDED_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_padded_base64_sql(value: str) -> str:
    """SQL: true for non-empty, padded standard base64 text in column ``value``."""
    return f"(length({value}) > 0 AND {value} RLIKE {_sql_literal(PADDED_BASE64)})"


def is_padded_base64(value: Column) -> Column:
    return (F.length(value) > 0) & value.rlike(PADDED_BASE64)


def value_bytes_sql(value: str, encoding: str = "base64") -> str:
    """SQL: the integer's bytes, base64-decoded or the raw UTF-8 bytes of the text."""
    if encoding == "base64":
        return f"(CASE WHEN {is_padded_base64_sql(value)} THEN unbase64({value}) END)"
    if encoding == "raw":
        return f"(CASE WHEN length({value}) > 0 THEN encode({value}, 'UTF-8') END)"
    raise ValueError(f"unknown decimal encoding: {encoding!r}")


# 2^(8n) for n = 1..8 bytes, the offset of an n-byte negative two's-complement value.
BYTE_WIDTH_MODULI = ("256", "65536", "16777216", "4294967296", "1099511627776",
                     "281474976710656", "72057594037927936", "18446744073709551616")


def _short_digits_sql(data: str) -> str:
    """SQL: the integer of at most 8 bytes, as decimal digits with a sign.

    ``conv`` gives the unsigned value exactly, and 2^(8n) is taken off when the sign bit is set.
    """
    h = f"hex({data})"
    moduli = " ".join(f"WHEN {i + 1} THEN {m}BD" for i, m in enumerate(BYTE_WIDTH_MODULI))
    return (f"CAST(CAST(CAST(conv({h}, 16, 10) AS DECIMAL(38,0)) - CASE WHEN substr({h}, 1, 1) >= '8' "
            f"THEN CAST(CASE octet_length({data}) {moduli} END AS DECIMAL(38,0)) ELSE 0BD END AS DECIMAL(38,0)) AS STRING)")


def _long_digits_sql(data: str, scale: str) -> str:
    """SQL: the integer of any number of bytes, as decimal digits with a sign.

    Its size is folded four bytes at a time into parts of nine digits, the lowest first.
    The size of a negative one is that of its inverted bytes and one more.  Null when
    even the scale can't bring so many digits into a decimal's range, which spares the work.
    """
    size = "ltrim('0', if(h >= '8', translate(h, '0123456789ABCDEF', 'FEDCBA9876543210'), h))"
    chunks = ("transform(sequence(1, length(x), 8), i -> CAST(conv(substr(x, i, 8), 16, 10) AS BIGINT) "
              "+ if(h >= '8' AND i + 8 > length(x), 1, 0))")
    fold = ("aggregate(parts, named_struct('out', CAST(array() AS ARRAY<BIGINT>), 'carry', chunk), "
            "(s, part) -> named_struct('out', array_append(s.out, (part * 4294967296 + s.carry) % 1000000000), "
            "'carry', (part * 4294967296 + s.carry) div 1000000000), "
            "s -> concat(s.out, array(s.carry % 1000000000, s.carry div 1000000000)))")
    digits = (f"aggregate({chunks}, CAST(array() AS ARRAY<BIGINT>), (parts, chunk) -> {fold}, "
              "parts -> array_join(reverse(transform(parts, p -> lpad(CAST(p AS STRING), 9, '0'))), ''))")
    padded = f"if((length(x) - 1) * 1.2 - {scale} > 40, NULL, lpad(x, greatest(8, (length(x) + 7) div 8 * 8), '0'))"
    return (f"transform(array(hex({data})), h -> transform(transform(array({size}), x -> {padded}), "
            f"x -> concat(if(h >= '8', '-', ''), {digits}))[0])[0]")


def decode_variable_scale_sql(scale: str, value: str, encoding: str = "base64",
                              dtype: str = DECIMAL_TYPE) -> str:
    """SQL: n x 10^-scale rounded half away from zero; null when unusable or too large.

    Scales beyond -100 and ten times the value's length act as these do: nothing but zeros is left.
    """
    data = value_bytes_sql(value, encoding)
    n = (f"(CASE WHEN octet_length({data}) > 8 THEN {_long_digits_sql(data, scale)} "
         f"WHEN octet_length({data}) > 0 THEN {_short_digits_sql(data)} END)")
    places = f"greatest(-100, least(10 * char_length({value}) + 10, {scale}))"
    return f"try_cast(concat({n}, 'E', if({scale} IS NULL, NULL, CAST(-{places} AS STRING))) AS {dtype})"


def decode_variable_scale(scale: str, value: str, encoding: str = "base64",
                          dtype: str = DECIMAL_TYPE) -> Column:
    """Decode the ``{scale, value}`` pair held in the named columns."""
    return F.expr(decode_variable_scale_sql(scale, value, encoding, dtype))
