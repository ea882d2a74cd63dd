"""Numeric cleaning rules and exact rounding helpers.

Every cast is a ``try_cast`` behind a shape test, so a bad value becomes NULL (or the documented
default) instead of failing the whole job under ANSI mode. Money stays decimal end to end; ratios
that must round half away from zero are computed in integer arithmetic so no intermediate
rounding can push a value across a half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the rules below, anchored with \A and \z so a trailing newline never passes.
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
SIGNED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_age(c: Column | str) -> Column:
    """Unsigned integer or decimal text in 0..120 (tested before rounding), rounded half to even.

    The fraction is judged by its digits, so one of any length counts exactly.
    """
    c = _col(c)
    whole, fraction = F.split_part(c, F.lit("."), F.lit(1)).try_cast("int"), F.split_part(c, F.lit("."), F.lit(2))
    in_range = (whole < 120) | ((whole == 120) & ~fraction.rlike("[1-9]"))
    up = fraction.rlike("^([6-9]|50*[1-9])") | (fraction.rlike("^50*$") & (whole % 2 == 1))
    return F.when(c.rlike(UNSIGNED_DECIMAL) & in_range, whole + up.cast("int"))


def read_number(c: Column | str) -> Column:
    """Decimal-number text (sign, fraction, exponent, surrounding white space) as double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def clean_numeric_default(c: Column | str) -> Column:
    """Decimal-number text as double; NULL, blank or unreadable text gives 0.0. No range check."""
    return F.coalesce(read_number(c), F.lit(0.0))


def clean_coordinate(c: Column | str) -> Column:
    """Decimal-number text as double; anything else stays NULL. No range check."""
    return read_number(c)


def clean_customer_id(c: Column | str) -> Column:
    """Optionally padded and signed integer text that fits 32 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("int"))


def clean_payment_amount(amount_text: Column | str, is_json_number: Column | None = None) -> Column:
    """Unsigned plain decimal text to money, rounded half away from zero; anything else 0.00.

    ``is_json_number`` marks values that were JSON numbers: they count by value, so a
    non-negative number in exponent spelling is still accepted.
    """
    t = _col(amount_text)
    accepted = t.rlike(UNSIGNED_DECIMAL)
    if is_json_number is not None:
        accepted = accepted | (is_json_number & (t.try_cast("double") >= 0))
    money = F.when(accepted, t.try_cast(MONEY))
    return F.coalesce(money, F.lit(Decimal("0.00")).cast(MONEY))


def cents(c: Column | str) -> Column:
    """Money with two places as a whole number of cents (long)."""
    return (_col(c) * 100).cast("long")


def cents_to_money(c: Column, out_type: str = MONEY_SUM) -> Column:
    """A whole number of cents as money with two places."""
    return (c.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(out_type)


def _integer_quotient(m: Column, dd: Column) -> Column:
    """``m div dd`` for non-negative longs, exactly (the division is exact by construction)."""
    exact = (m - F.pmod(m, dd)).cast("decimal(38,0)") / dd.cast("decimal(38,0)")
    return exact.cast("long")


def rounded_ratio(numerator: Column, denominator: Column, scale: int, out_type: str) -> Column:
    """``numerator / denominator`` rounded to ``scale`` places, halves away from zero, exactly.

    Both inputs must be integral columns and the denominator positive; the result is NULL when
    the denominator is 0 or NULL. The quotient is ``(2|n|*10^s + d) div 2d`` in integer arithmetic.
    """
    factor = 10**scale
    n = numerator.cast("long")
    d = denominator.cast("long")
    q = _integer_quotient(F.abs(n) * (2 * factor) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(out_type)
    return F.when(d > 0, value)


def rounded_mean(total: Column, count: Column, scale: int, out_type: str, unit_scale: int = 0) -> Column:
    """Exact mean ``total / count`` rounded to ``scale`` places, halves away from zero.

    ``total`` is a sum of values with ``unit_scale`` decimal places (0 for integer ages, 2 for
    money); it is turned into an integer of that unit before the integer division.
    """
    integral = (total * (10**unit_scale)).cast("long") if unit_scale else total.cast("long")
    q = rounded_ratio(integral, count, scale - unit_scale, "decimal(38,%d)" % (scale - unit_scale))
    if unit_scale:
        q = q * F.lit(Decimal(1).scaleb(-unit_scale))
    return q.cast(out_type)
