"""Parse and normalize business keys so that CRM and ERP rows can be joined."""

from pyspark.sql import Column
from pyspark.sql.functions import left, lit, replace, rtrim, substr, trim, when

from smeltery.functions.text import ascii_upper

# Length of the category prefix in a composite product key (<category>-<product number>).
CATEGORY_LENGTH = 5


def extract_category_id(packed_key: Column) -> Column:
    """Extract the category id in ERP format: ``CP-TN-P4K-7Q2XA`` gives ``CP_TN``."""
    return replace(left(packed_key, lit(CATEGORY_LENGTH)), lit("-"), lit("_"))


def extract_product_number(packed_key: Column) -> Column:
    """Extract the product number used by sales lines: ``CP-TN-P4K-7Q2XA`` gives ``P4K-7Q2XA``."""
    return substr(packed_key, lit(CATEGORY_LENGTH + 2))


def strip_key_prefix(key: Column, marker: str = "NAS") -> Column:
    """Drop the first ``len(marker)`` characters if ``marker`` occurs anywhere, ignoring case."""
    has_marker = key.rlike(rf"(?i)\Q{marker}\E")
    return when(has_marker, substr(key, lit(len(marker) + 1))).otherwise(key)


def remove_key_separators(key: Column, separator: str = "-") -> Column:
    """Remove all separators: ``KD-0000400936`` gives ``KD0000400936``."""
    return replace(key, lit(separator))


def normalize_key(key: Column) -> Column:
    """Trim and uppercase a key so that comparisons ignore padding and ASCII case."""
    return ascii_upper(trim(key))


def collated_key(key: Column) -> Column:
    """Normalize a key to ignore ASCII case and trailing spaces, as many SQL collations do."""
    return ascii_upper(rtrim(key))
