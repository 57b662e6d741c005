"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s columns once per row before later filters run.

    Catalyst substitutes column definitions into filters pushed below a
    projection; with expensive definitions (regular expressions, decoding)
    that evaluates them again in the filter.  Passing the row through a
    one-element generator keeps filters on these columns above it, while
    the projection itself stays in the same generated code stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))

