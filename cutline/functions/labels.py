"""Display labels for tuition fees, cities and school levels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, when

# The only flag value treated as true ("yes"), and the suffix for provincial capitals.
YES = "是"
CAPITAL_MARK = "（省会）"


def tuition_label(tuition: Column, years: Column) -> Column:
    """Format annual tuition and years of study, e.g. ``5000（4年）``; null if either is null."""
    return concat(tuition.cast("string"), lit("（"), years.cast("string"), lit("年）"))


def capital_label(city: Column, is_capital: Column) -> Column:
    """Return the city name, with a suffix if it is flagged as a provincial capital."""
    return when(is_capital == YES, concat(city, lit(CAPITAL_MARK))).otherwise(city)


def level_tags(flags: Mapping[str, Column]) -> Column:
    """Return the tags whose flag is set, comma-separated in input order; empty if none is set."""
    return concat_ws(",", *[when(flag == YES, tag) for tag, flag in flags.items()])
