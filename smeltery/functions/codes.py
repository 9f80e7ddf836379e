"""Map source system codes to human-readable labels."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, trim, try_element_at, when

from smeltery.functions.text import ascii_upper, strip_cr_and_padding

# Default label for unknown values, and code-to-label mappings for the CRM and ERP.
UNKNOWN = "N/A"
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}


def decode(
    code: Column, labels: Mapping[str, str], default: str | None = UNKNOWN
) -> Column:
    """Look up a code in ``labels``, ignoring ASCII case. The mapping keys must be uppercase."""
    label_map = create_map(*map(lit, chain.from_iterable(labels.items())))
    return coalesce(try_element_at(label_map, ascii_upper(code)), lit(default))


def decode_marital_status(code: Column) -> Column:
    """Map a one-letter CRM marital status code to its label."""
    return decode(trim(code), MARITAL_STATUSES)


def decode_gender(code: Column) -> Column:
    """Map a one-letter CRM gender code to its label. Full words are not valid CRM codes."""
    return decode(trim(code), CRM_GENDERS)


def decode_product_line(code: Column) -> Column:
    """Map a one-letter CRM product line code to its label."""
    return decode(trim(code), PRODUCT_LINES)


def standardize_gender(value: Column) -> Column:
    """Map an ERP gender value, abbreviated or spelled out, to its standard label."""
    return decode(strip_cr_and_padding(value), ERP_GENDERS)


def standardize_country(value: Column, keep_unmapped: bool = False) -> Column:
    """Map an ERP country code to its name. Blank and null values map to ``UNKNOWN``.

    Unmapped values, including full country names, become null unless ``keep_unmapped`` is set.
    """
    code = coalesce(strip_cr_and_padding(value), lit(""))
    country_name = decode(code, COUNTRIES, default=None)
    return coalesce(country_name, code) if keep_unmapped else country_name


def prefer_master_source(
    master: Column, fallback: Column, unknown: str = UNKNOWN
) -> Column:
    """Return ``master`` if known, otherwise ``fallback`` if not null, otherwise ``unknown``."""
    return when(master != unknown, master).otherwise(coalesce(fallback, lit(unknown)))
