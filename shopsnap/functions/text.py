"""Column functions that clean and classify feed values.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email validity pattern applied to the cleaned email.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Price band upper bounds (exclusive) and labels; anything higher is "100+".
PRICE_BANDS = ((20, "0-20"), (50, "20-50"), (100, "50-100"))
PRICE_BAND_TOP = "100+"

# US region by the first character of the zipcode.
ZIP_REGIONS = (
    (("0", "1", "2"), "East"),
    (("3", "4", "5"), "South/Central"),
    (("6", "7"), "Central"),
    (("8", "9"), "West"),
)
ZIP_REGION_OTHER = "Unknown"

# A cart date is a text starting yyyy-MM-dd, alone or followed by 'T' or a space.
CART_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ][\s\S]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (other whitespace stays)."""
    return F.trim(_col(c))


def title_words(c: Column | str) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(trim_spaces(c))


def as_int(c: Column | str) -> Column:
    """Cast to INT; NULL when the value does not fit in 32 bits or is not a number."""
    return _col(c).try_cast("int")


def price_band(price: Column | str) -> Column:
    p = _col(price)
    expr = None
    for bound, label in PRICE_BANDS:
        expr = F.when(p < bound, label) if expr is None else expr.when(p < bound, label)
    return expr.otherwise(PRICE_BAND_TOP)


def plain_number(c: Column | str) -> Column:
    """The number that a text spells in digits; NULL for anything else, such as ``NaN``, ``1.5d`` or ``0x10``."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))


def zip_region(zipcode: Column | str) -> Column:
    first = F.substring(_col(zipcode), 1, 1)
    expr = None
    for chars, region in ZIP_REGIONS:
        cond = first.isin(*chars)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(ZIP_REGION_OTHER)


def email_is_valid(email: Column | str) -> Column:
    """True/false by the email pattern; NULL for a NULL email."""
    return _col(email).rlike(EMAIL_PATTERN)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Non-NULL name parts joined by one space; '' when both are NULL."""
    return F.concat_ws(" ", _col(first), _col(last))


def cart_date(text: Column | str) -> Column:
    """The calendar date a cart text starts with; NULL for any other text."""
    t = _col(text)
    day = F.regexp_extract(t, CART_DATE_PATTERN, 1)
    return F.when(t.rlike(CART_DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")
