"""Scalar column expressions used by the jobs.

Each function takes and returns :class:`pyspark.sql.Column`; none evaluates
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Value segments of customer lifetime revenue: inclusive lower bounds.
HIGH_VALUE_FROM = 500000
MEDIUM_VALUE_FROM = 100000

# Age bands: label and inclusive upper bound, checked in this order after "Under 18".
AGE_BANDS = (
    ("18-25", 25),
    ("26-35", 35),
    ("36-45", 45),
    ("46-55", 55),
    ("56-65", 65),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money value as ``decimal(18,2)``, rounded half up to cents."""
    return _col(c).cast(MONEY)


def _whole_cents(c: str | Column, most: float) -> tuple[Column, Column]:
    """A money value in cents, and whether these are certain: ``c`` is under ``most`` cents and less than a quarter cent off."""
    exact = _col(c).cast("double") * 100
    cents = F.rint(exact)
    return cents.cast("bigint"), (F.abs(exact - cents) < 0.25) & (F.abs(exact) < most)


def line_revenue(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount") -> Column:
    """Discounted line revenue ``price * (1 - discount)``, without tax, as an exact decimal(38,4).

    Turning a double into a decimal takes longer than all else here, so values
    that are plainly whole cents are multiplied as integers, with the same result.
    """
    (cents, whole), (off, whole_off) = _whole_cents(price, 1e11), _whole_cents(discount, 1e5)
    product = (cents * (F.lit(100) - off)).cast("decimal(18,0)") * F.lit("0.0001").cast("decimal(4,4)")
    return F.when(whole & whole_off, product).otherwise(money(price) * (F.lit(1) - money(discount)))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date (no time zone involved)."""
    return F.trunc(_col(c).cast("date"), "month")


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def strip_whitespace(c: str | Column) -> Column:
    """Remove all leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_hours(c: str | Column) -> Column:
    """Hours text such as ``7.5h``, ``6H`` or ``8`` as a double.

    One trailing ``h`` or ``H`` is removed. The text ``nan`` and NULL give NULL;
    other non-numeric text raises, as a strict parser should.
    """
    text = _col(c)
    number = F.regexp_replace(text, "[hH]$", "")
    return F.when(F.lower(F.trim(number)) == "nan", F.lit(None).cast("double")).otherwise(
        number.cast("double")
    )


def dose_in_grams(dose: str | Column, unit: str | Column) -> Column:
    """Dose converted to grams: divided by 1000 when the unit is ``mg``.

    The unit is compared after removing outer white space and lower-casing;
    any other unit, or none, leaves the dose as it is.
    """
    return F.when(F.lower(strip_whitespace(unit)) == "mg", _col(dose) / 1000).otherwise(_col(dose))


def text_to_bool(c: str | Column) -> Column:
    """``'True'`` is true, ``'False'`` is false, anything else (``'yes'`` too) is NULL."""
    v = _col(c).cast("string")
    return (
        F.when(v == "True", F.lit(True))
        .when(v == "False", F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_date(c: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Strict date parse; NULL stays NULL, malformed or impossible dates raise."""
    return F.to_date(_col(c), pattern)


def value_segment(revenue: str | Column) -> Column:
    """Customer value tier from lifetime revenue, lower bounds inclusive."""
    r = _col(revenue)
    return (
        F.when(r >= HIGH_VALUE_FROM, F.lit("High Value"))
        .when(r >= MEDIUM_VALUE_FROM, F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )


def age_group(age: str | Column) -> Column:
    """Age band: Unknown, Under 18, the inclusive bands of AGE_BANDS, else Over 65."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit("Unknown")).when(a < 18, F.lit("Under 18"))
    for label, upper in AGE_BANDS:
        expr = expr.when(a <= upper, F.lit(label))
    return expr.otherwise(F.lit("Over 65"))


def round_cents_half_even(x: str | Column) -> Column:
    """Round to 2 places the way a float library does: ``rint(x * 100) / 100``."""
    return F.rint(_col(x) * 100) / 100

