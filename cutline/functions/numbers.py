"""Parse numbers from manually entered cells.

Spark's casts accept values that are not valid numbers in these tables (``12d``, ``NaN``, padded
digits), so each cast is guarded by a regex. Text that does not match becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, pmod, substring_index, when

# Suffix on the top score of a score sheet, meaning "and above".
AND_ABOVE = "及以上"

_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a string of one to nine ASCII digits as an integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number such as ``812.5``, ``+70`` or ``5e4`` as a double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_score_label(label: Column) -> Column:
    """Extract the score from a label such as ``500`` or ``690及以上``."""
    return parse_integer(substring_index(label, AND_ABOVE, 1))


def count_or_zero(text: Column) -> Column:
    """Parse a candidate count. Score sheets use a blank cell for zero."""
    return when(text.isNull() | (text == ""), 0).otherwise(
        parse_integer(text, "bigint")
    )


def score_bucket(score: Column, width: int) -> Column:
    """Round the score down to a multiple of ``width``."""
    return score - pmod(score, lit(width))


def logistic(value: Column) -> Column:
    """Apply the logistic (sigmoid) function, which maps values into (0, 1) and 0 to 0.5."""
    return 1 / (1 + exp(-value))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
