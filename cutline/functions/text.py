"""Column expressions for cleaning and escaping text."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substring,
)

from cutline.formats.html_table import WHITE_SPACE

# Matches from an opening bracket (any of four styles) to the nearest closing one on the same line.
_BRACKETED = r"[(\[（【][^)\]）】\n]*[)\]）】]"
_UNSAFE_IN_FILE_NAME = r"[/\\\x00-\x1f]"
_FILE_NAME_PART_LENGTH = 40


def strip_text(text: Column) -> Column:
    """Trim Unicode whitespace, including non-breaking and ideographic spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_brackets(name: Column) -> Column:
    """Remove bracketed tags such as ``（中外合作）`` from a school name, without trimming it."""
    return regexp_replace(name, _BRACKETED, "")


def escape_markup(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for use as HTML or XML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(template: str, *values: Column | str) -> Column:
    """Replace each ``{}`` placeholder with a column's value, or an empty string if it is null.

    ``format_string`` does the same, but re-parses the template for every row.
    """
    first, *rest = map(lit, template.split("{}"))
    return concat_ws("", first, *chain.from_iterable(zip(values, rest, strict=True)))


def sanitize_file_name_part(text: Column) -> Column:
    """Truncate and sanitize free text for use in a file name. Null becomes an empty string."""
    truncated = substring(coalesce(text, lit("")), 1, _FILE_NAME_PART_LENGTH)
    return regexp_replace(truncated, _UNSAFE_IN_FILE_NAME, "_")
