"""Column expressions for parsing listing and indicator text and for the money arithmetic.

All helpers return ``Column`` objects built from Spark's built-in functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# an optional exponent, and blanks around it.  Spark's own cast also accepts forms such as
# "1d", "inf" and "NaN", which listings must treat as unparseable.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The characters such a number may contain.  Spark's cast accepts a text made only of these
# exactly when it matches DECIMAL_PATTERN (every extra form it knows needs another letter), so
# checking the alphabet and casting is equivalent to the pattern and much cheaper per row.
DECIMAL_ALPHABET = "0123456789.+-eE \t\n\x0b\f\r"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_alphabet_only(t: Column) -> Column:
    return F.translate(t, DECIMAL_ALPHABET, "") == F.lit("")


def parse_decimal(text) -> Column:
    """Text to DOUBLE when it is a plain decimal number (blanks and exponent allowed), else NULL."""
    t = _col(text)
    return F.when(_decimal_alphabet_only(t), t.try_cast("double"))


def parse_indicator_value(text) -> Column:
    """Indicator value text to DOUBLE: a decimal number, or the text NaN giving NaN; else NULL."""
    t = _col(text)
    return F.when(_decimal_alphabet_only(t), t.try_cast("double")).when(
        F.trim(t) == F.lit("NaN"), F.lit(float("nan")))


def parse_bedrooms(text) -> Column:
    """Bedroom text to INT: parsed as a decimal, rounded half to even, NULL outside INT range."""
    rounded = F.bround(parse_decimal(text), 0)
    return F.when((rounded >= F.lit(INT_MIN)) & (rounded <= F.lit(INT_MAX)), rounded.cast("int"))


def parse_iso_date(text) -> Column:
    """Date text in the exact form yyyy-MM-dd naming a real day to DATE, else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def round_half_away(x, places: int) -> Column:
    """R_d(x): x scaled by 10^d, rounded half away from zero, scaled back, in double arithmetic.

    Scaling first rounds the binary double itself, so 1.005 gives 1.0 as a double engine does,
    rather than the 1.01 that decimal rounding of the printed value would give.
    """
    scale = float(10 ** places)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def monthly_payment(price, rate_percent, loan_share: float = 0.8, months: int = 360) -> Column:
    """Fixed-rate payment on ``loan_share`` of ``price`` at an annual percentage rate.

    With r the monthly rate and g = (1 + r)^months, the payment is loan * (r * g) / (g - 1),
    evaluated in this order.  NULL when the price or rate is NULL or g - 1 is zero.
    """
    r = _col(rate_percent) / F.lit(100.0) / F.lit(12.0)
    g = F.pow(F.lit(1.0) + r, F.lit(float(months)))
    return F.try_divide((_col(price) * F.lit(loan_share)) * (r * g), g - F.lit(1.0))


# Affordability tiers: a payment below each bound gets the label; anything else, NULL included,
# gets the top label.
TIER_BOUNDS = ((1000.0, "$"), (2000.0, "$$"), (3500.0, "$$$"))
TOP_TIER = "$$$$"


def affordability_tier(payment) -> Column:
    """Band a monthly payment into $, $$, $$$ or $$$$ (NULL payments fall in the top band)."""
    p = _col(payment)
    expr = None
    for bound, label in TIER_BOUNDS:
        expr = F.when(p < F.lit(bound), F.lit(label)) if expr is None else expr.when(
            p < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(TOP_TIER))


# Bedroom segments with their display order: NULL is Unknown (6), 0 is Studio (0), 1 to 4 are
# n-Bed (n), and everything else, negatives included, is 5+ Bed (5).
SEGMENT_UNKNOWN = ("Unknown", 6)
SEGMENT_STUDIO = ("Studio", 0)
SEGMENT_MANY = ("5+ Bed", 5)


def bedroom_segment(bedrooms) -> Column:
    b = _col(bedrooms)
    expr = F.when(b.isNull(), F.lit(SEGMENT_UNKNOWN[0])).when(b == 0, F.lit(SEGMENT_STUDIO[0]))
    for n in range(1, 5):
        expr = expr.when(b == n, F.lit(f"{n}-Bed"))
    return expr.otherwise(F.lit(SEGMENT_MANY[0]))


def segment_sort_order(bedrooms) -> Column:
    b = _col(bedrooms)
    return (F.when(b.isNull(), F.lit(SEGMENT_UNKNOWN[1]))
            .when((b >= 0) & (b <= 4), b)
            .otherwise(F.lit(SEGMENT_MANY[1]))).cast("int")


def price_per_sqft(price, sqft) -> Column:
    """Per-row price / sqft, NULL when either is NULL or sqft is 0."""
    return F.try_divide(_col(price), F.nullif(_col(sqft), F.lit(0.0)))
