"""Column expressions for the property data: text to number and date rules, ZIP code
cleaning, ordered roll-up aggregates, match flags and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8  # mean Earth radius in metres


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_zipcode(col) -> Column:
    """A requested ZIP code as a five-character region, or null.

    Surrounding blanks are trimmed; entries of one to five ASCII digits are left-padded
    with zeros (spreadsheets drop leading zeros); anything else is not a region.
    """
    z = F.trim(_c(col))
    return F.when(z.rlike(r"^[0-9]{1,5}\z"), F.lpad(z, 5, "0"))


def to_decimal(col, precision: int = 18, scale: int = 2) -> Column:
    """Text read as a decimal number, null when it is not one."""
    return _c(col).try_cast(f"decimal({precision},{scale})")


def price(col) -> Column:
    """A usable sale price: the amount as a decimal when it is above zero, else null."""
    amount = to_decimal(col)
    return F.when(amount > 0, amount)


def iso_date(col) -> Column:
    """``YYYY-MM-DD`` text as a date; any other text, or an impossible date, is null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def month_index(year: Column, month: Column) -> Column:
    """Months counted as ``year * 12 + month``."""
    return year * 12 + month


def decimal_degrees(col) -> Column:
    """A coordinate text read as a double, null when it is not a decimal number."""
    c = _c(col)
    return F.when(F.trim(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), F.trim(c).cast("double"))


def normalize_address(col) -> Column:
    """Street address for matching: trimmed, blank runs collapsed, upper case."""
    return F.upper(F.regexp_replace(F.trim(_c(col)), " +", " "))


def match_flag(a, b) -> Column:
    """1 when two texts are equal, else 0; a null on either side gives 0."""
    return F.when(_c(a) == _c(b), F.lit(1)).otherwise(F.lit(0))


def ordered_concat(col, order, sep: str = ",") -> Column:
    """Aggregate: non-null values joined by ``sep`` in ``order``, repeats kept, null if none."""
    return F.expr(f"listagg({_sql(col)}, '{sep}') WITHIN GROUP (ORDER BY {_sql(order)})")


def first_non_null(col, order) -> Column:
    """Aggregate: the value of the row with the smallest ``order`` among non-null values."""
    c = _c(col)
    return F.min_by(c, F.when(c.isNotNull(), _c(order)))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in decimal degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _sql(col) -> str:
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("pass a column name")
