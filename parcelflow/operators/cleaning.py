"""Typed tables from dirty comma-separated lines.

A line is split at every comma (no quoting or escaping); each field is
stripped of characters U+0000 to U+0020 at both ends; integer fields must be
an optional sign and ASCII digits that fit 32 bits.  A line passes when it
has enough fields, its integers parse, its text fields are non-empty and its
integers are positive.  The first failing rule is kept as the line's reason,
so the same pass yields both the clean table and the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import field, split_fields, strict_int, strip_control
from parcelflow.operators.common import computed_once

REASONS = ("too_few_fields", "bad_integer", "empty_name", "not_positive")


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # "int" (positive 32-bit integer) or "text" (non-empty)


USER_FIELDS = (FieldSpec("id", "int"), FieldSpec("name", "text"), FieldSpec("age", "int"))
PRODUCT_FIELDS = (FieldSpec("id", "int"), FieldSpec("name", "text"), FieldSpec("quantity", "int"))
WISH_FIELDS = (FieldSpec("user_id", "int"), FieldSpec("product_id", "int"))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def validate_lines(lines: DataFrame, fields: tuple[FieldSpec, ...],
                   value_col: str = "value") -> DataFrame:
    """Add typed field columns and ``reason`` (null for a valid line).

    Fields after the last specified one are ignored.  Each field is
    stripped and parsed once per line: the result passes through
    ``computed_once`` so the later filter on ``reason`` does not re-run
    the parsing.
    """
    parts = split_fields(F.col(value_col))
    typed = {}
    for i, spec in enumerate(fields):
        raw = strip_control(field(parts, i))
        typed[spec.name] = strict_int(raw) if spec.kind == "int" else raw
    staged = lines.select(F.col(value_col), F.size(parts).alias("_n"),
                          *[c.alias(n) for n, c in typed.items()])
    ints = [F.col(s.name) for s in fields if s.kind == "int"]
    texts = [F.col(s.name) for s in fields if s.kind == "text"]
    reason = (
        F.when(F.col("_n") < len(fields), F.lit("too_few_fields"))
        .when(_any([c.isNull() for c in ints]), F.lit("bad_integer"))
        .when(_any([c == "" for c in texts]), F.lit("empty_name"))
        .when(_any([c <= 0 for c in ints]), F.lit("not_positive"))
    )
    return computed_once(staged.select(F.col(value_col), *[F.col(s.name) for s in fields],
                                       reason.alias("reason")))


def clean_lines(lines: DataFrame, fields: tuple[FieldSpec, ...]) -> DataFrame:
    """Keep valid lines as typed rows; repeated lines and ids all stay."""
    return (validate_lines(lines, fields)
            .where(F.col("reason").isNull())
            .select(*[s.name for s in fields]))


def clean_users(lines: DataFrame) -> DataFrame:
    """``id INT, name STRING, age INT`` from ``id,name,age`` lines."""
    return clean_lines(lines, USER_FIELDS)


def clean_products(lines: DataFrame) -> DataFrame:
    """``id INT, name STRING, quantity INT``; zero quantities are dropped."""
    return clean_lines(lines, PRODUCT_FIELDS)


def clean_wishlist(lines: DataFrame) -> DataFrame:
    """``user_id INT, product_id INT``; repeated wishes stay, one row each."""
    return clean_lines(lines, WISH_FIELDS)


def rejected_lines(lines: DataFrame, fields: tuple[FieldSpec, ...], source: str) -> DataFrame:
    """``source, value, reason`` for every rejected line, value as read."""
    return (validate_lines(lines, fields)
            .where(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), F.col("value"), F.col("reason")))


def quarantine_invalid_lines(users: DataFrame, products: DataFrame,
                             wishes: DataFrame) -> DataFrame:
    """Rejected lines of the three wishlist inputs with the first broken rule."""
    return (rejected_lines(users, USER_FIELDS, "users")
            .unionByName(rejected_lines(products, PRODUCT_FIELDS, "products"))
            .unionByName(rejected_lines(wishes, WISH_FIELDS, "wishlist")))
