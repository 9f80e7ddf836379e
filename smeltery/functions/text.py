"""String cleansing rules. "Space" always means U+0020; tabs and no-break spaces are preserved."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    replace,
    rtrim,
    translate,
    trim,
    when,
)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII characters never map to ASCII ones."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def strip_carriage_return(text: Column) -> Column:
    """Trim spaces, then remove all CRs. Spaces before a trailing CR are therefore preserved."""
    return replace(trim(text), lit("\r"))


def strip_cr_and_padding(text: Column) -> Column:
    """Remove CRs and space padding from the last field of a CRLF-terminated line."""
    return rtrim(strip_carriage_return(text))


def has_outer_spaces(text: Column) -> Column:
    """Return whether the text has leading or trailing spaces."""
    return text != trim(text)


def classify_line_breaks(text: Column) -> Column:
    """Label text ``Has CR``, ``Has LF`` or ``Clean``, checked in that order. Null is ``Clean``."""
    return (
        when(text.contains("\r"), "Has CR")
        .when(text.contains("\n"), "Has LF")
        .otherwise("Clean")
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none match."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))
