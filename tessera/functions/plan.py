"""Plan-shape helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, computed exactly once per row.

    The optimizer pushes a later filter below projections by substituting
    each column with its defining expression; for columns built in layers
    from one expensive parse, that repeats the parse in every use.
    Passing the row through a one-element ``inline`` generator keeps the
    projections below it: a filter on the generated columns cannot move
    past the generator, and the columns stay computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
