"""String helpers for extracting codes, normalizing join keys and matching keywords."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_substr,
    upper,
)

from stallbook.defaults import FAMILY_PATTERN


def family_code(vendor_code: Column | str) -> Column:
    """Extract the first product-family code from a vendor code, or null if there is none."""
    return regexp_substr(vendor_code, lit(FAMILY_PATTERN))


def family_codes(vendor_code: Column | str) -> Column:
    """Extract all product-family codes from a vendor code."""
    return regexp_extract_all(vendor_code, lit(FAMILY_PATTERN), 0)


def normalize_account_key(account: Column | str = "account") -> Column:
    """Uppercase the account for use as a join key across tables with inconsistent casing."""
    return upper(account).alias("account")


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case. Null text returns false."""
    pattern = "(?iu)" + "|".join(re.escape(keyword) for keyword in keywords)
    return coalesce(regexp_like(text, lit(pattern)), lit(False))


def has_order_id() -> Column:
    """Check whether a row has an order line id. Source feeds send null or an empty string when it is missing."""
    return col("srid") != ""
