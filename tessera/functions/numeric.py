"""Exact rounding and guarded ratios.

Ratios are taken on decimals, never on doubles, so that rounding half up to
two places is decided on the exact quotient: a double such as 2.675 sits
just below the tie and would round the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# decimal(20,0) / decimal(20,0) keeps 18 fractional digits in Spark, far more
# than the two we round to, so the rounding is exact for any long operands.
_WIDE = "decimal(20,0)"


def exact_ratio(num: Column, den: Column) -> Column:
    """num / den as a wide decimal; null when den is 0 or null."""
    return F.try_divide(num.cast(_WIDE), den.cast(_WIDE))


def round_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` (a decimal)."""
    return F.round(exact_ratio(num, den), places)


def ratio_decimal(num: Column, den: Column, type_: str = "decimal(10,2)") -> Column:
    """Rounded ratio in the stored decimal type; null if it does not fit."""
    return round_half_up(num, den).try_cast(type_)


def ratio_double(num: Column, den: Column, places: int = 2) -> Column:
    """Rounded ratio as a double, for messages and dashboards."""
    return round_half_up(num, den, places).cast("double")
