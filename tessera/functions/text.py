"""Text cleaning expressions for raw exports and edge lists.

Every function returns a ``Column`` built from Spark built-ins, so cleaning
stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly the ASCII white space set: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = r"\s+"

# Whole-field texts that spreadsheet and pandas exports use for a missing
# value; a field equal to one of them is read as null.
MISSING_VALUE_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Flag texts read as true (after trimming and lower-casing); all else is false.
TRUE_FLAG_TEXTS = ("true", "1", "yes", "t")

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same six characters as one trim set.
_ASCII_SPACE_CHARS = " \t\n\x0b\x0c\r"


def strip_ascii(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space (tabs and CR too)."""
    return F.trim(col_of(c), F.lit(_ASCII_SPACE_CHARS))


def null_if_missing(c: str | Column) -> Column:
    """Null when the whole text is a missing-value token, else the text."""
    c = col_of(c)
    return F.when(c.isin(*MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def digits_only(c: str | Column) -> Column:
    """Keep ASCII digits and read them as a long; null or no digit gives 0.

    ``'9,421'`` gives 9421 and ``'-7'`` gives 7.
    """
    digits = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("long"), F.lit(0).cast("long"))


def to_flag(c: str | Column) -> Column:
    """True for 'true', '1', 'yes' or 't' (any case, padded); otherwise false."""
    return F.coalesce(F.lower(strip_ascii(c)).isin(*TRUE_FLAG_TEXTS), F.lit(False))


def clean_text(c: str | Column, missing: str = "UNKNOWN") -> Column:
    """Null gives ``missing``; otherwise the text without edge white space."""
    return F.coalesce(strip_ascii(c), F.lit(missing))


def is_integer_text(c: str | Column) -> Column:
    return col_of(c).rlike(INTEGER_TEXT)


def is_decimal_text(c: str | Column) -> Column:
    return col_of(c).rlike(DECIMAL_TEXT)


def integer_part(c: str | Column) -> Column:
    """The integer part of decimal text, truncated toward zero, as a long.

    Taken from the digits before the point, so no rounding of the fraction
    can carry into it ('12.9999999' gives 12, '-0.5' gives 0).
    """
    head = F.regexp_extract(col_of(c), r"^([+-]?[0-9]*)", 1)
    return F.when(head.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(head.try_cast("long"))
