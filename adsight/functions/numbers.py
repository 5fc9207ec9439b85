"""Number parsing that follows the JVM's ``Integer.parseInt`` / ``Double.parseDouble``.

Anything those would reject becomes 0 (int) or 0.0 (double); they never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsight.functions.sql import lit

# Optional sign and decimal digits, nothing else (no spaces, no decimal point).
_INT_TEXT = r"\A[+-]?[0-9]+\z"
# Decimal floating-point text as the JVM reads it: optional surrounding ASCII control/space
# characters, sign, digits with an optional point and exponent, an optional f/d type suffix;
# or the words NaN and Infinity in exactly that spelling.
_DOUBLE_TEXT = (
    r"\A[\x{00}-\x{20}]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"[\x{00}-\x{20}]*\z"
)
# Full-width digits, which the JVM's integer parser reads as their ASCII counterparts.
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


_TRIM_CONTROL = r"\A[\x{00}-\x{20}]+|[\x{00}-\x{20}]+\z"


def java_int_sql(c: str) -> str:
    """SQL text of ``java_int`` for the SQL expression ``c``."""
    t = f"translate({c}, {lit(_FULL_WIDTH_DIGITS)}, {lit(_ASCII_DIGITS)})"
    return f"coalesce(CASE WHEN {t} RLIKE {lit(_INT_TEXT)} THEN try_cast({t} AS INT) END, 0)"


def java_double_sql(c: str) -> str:
    """SQL text of ``java_double`` for the SQL expression ``c``."""
    core = f"regexp_replace({c}, {lit(_TRIM_CONTROL)}, '')"
    return (f"coalesce(CASE WHEN {c} RLIKE {lit(_DOUBLE_TEXT)} THEN try_cast({core} AS DOUBLE) END, "
            f"CAST(0.0 AS DOUBLE))")


def java_int(col: Column | str) -> Column:
    """Text to int: sign and digits only, inside the 32-bit range; otherwise 0."""
    t = F.translate(_c(col), _FULL_WIDTH_DIGITS, _ASCII_DIGITS)
    return F.coalesce(F.when(t.rlike(_INT_TEXT), t.try_cast("int")), F.lit(0))


def java_double(col: Column | str) -> Column:
    """Text to double with JVM rules (``1e3``, ``1.5d``, ``NaN``, ``Infinity``); otherwise 0.0."""
    c = _c(col)
    core = F.regexp_replace(c, r"\A[\x{00}-\x{20}]+|[\x{00}-\x{20}]+\z", "")
    return F.coalesce(F.when(c.rlike(_DOUBLE_TEXT), core.try_cast("double")), F.lit(0.0))


def amount_sums(col: Column | str) -> tuple[Column, Column]:
    """Aggregates ``(exact, odd)`` of an amount: the decimal sum of the ordinary values, and
    apart from it the double sum of NaN, infinities and values of 10**22 or more, which a
    decimal can't hold. Both are NULL without such values."""
    c = _c(col)
    exact = c.try_cast("decimal(28,6)")
    return F.sum(exact), F.sum(F.when(exact.isNull(), c))


def amount_total(exact: Column, odd: Column) -> Column:
    """The total of both sums, from thousandths to units; 0.0 if there is nothing."""
    zero = F.lit(0.0)
    return (F.coalesce(exact.cast("double"), zero) + F.coalesce(odd, zero)) / 1000.0


def money_total(col: Column | str) -> Column:
    """Aggregate: sum of an amount in thousandths, returned in units as a double.

    Ordinary amounts are summed as decimals, so their total does not depend on the order of
    rows, and one odd amount in a group leaves them as exact as they are without it.
    """
    return amount_total(*amount_sums(col))
