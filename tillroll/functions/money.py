"""Money expressions: line amounts, exact sums, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly as whole units of 1/10,000: four decimals hold
# every price the shop system prints (two decimals) with room for fractions.
MONEY_SCALE = 4
MONEY_UNIT = 10**MONEY_SCALE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity × unit_price as double, unrounded; NULL when either is NULL.

    Cancellations and discounts keep their negative sign; zero prices give 0.
    """
    return _col(quantity).cast("double") * _col(unit_price).cast("double")


def exact_line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity × unit_price as a whole number of 1/10,000 units (bigint).

    The price is rounded half up to four decimals; :func:`amount_rest` has what
    that leaves out. Integer sums are exact and do not depend on row
    order or partitioning, and they stay in Spark's fast fixed-width
    aggregation buffers (a ``decimal(38,4)`` sum would use big-decimal
    objects). An amount or a sum beyond the bigint range fails the job under
    ANSI mode instead of wrapping.
    """
    price_units = F.round(_col(unit_price).cast("double") * F.lit(float(MONEY_UNIT)), 0).cast("long")
    return price_units * _col(quantity).cast("long")


def amount_rest(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """What :func:`exact_line_amount` leaves out of quantity × unit_price, as a double.

    Exactly 0 for prices of up to four decimals, so sums of such prices stay
    exact; finer prices add their rest.
    """
    price = _col(unit_price).cast("double")
    kept = F.round(price * F.lit(float(MONEY_UNIT)), 0).cast("long").cast("double") / F.lit(float(MONEY_UNIT))
    return (price - kept) * _col(quantity).cast("double")


def money_value(units: Column | str) -> Column:
    """A sum of 1/10,000 units as a double amount, 0 when NULL; rounded once, correctly."""
    return F.coalesce(_col(units), F.lit(0).cast("long")).cast("double") / F.lit(float(MONEY_UNIT))


def money_sum(amount: Column | str) -> Column:
    """Exact sum of :func:`exact_line_amount` units as a double amount, 0 when all are NULL."""
    return money_value(F.sum(_col(amount)))


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals the way NumPy does: scale, round half to even, unscale.

    ``round`` and ``bround`` on the decimal value differ from this on ties that
    are not exact in binary (``bround(1.015, 2)`` is 1.02, NumPy gives 1.01).
    """
    factor = float(10**places)
    return F.rint(_col(value) * F.lit(factor)) / F.lit(factor)


def currency_text(value: Column | str) -> Column:
    """``$`` then the value with thousands separators and exactly two decimals.

    The minus sign follows the dollar sign: ``$-12.50``, ``$1,234.56``.
    Rounding is on the exact decimal expansion of the double, half up, as
    Python's ``format`` does for values that are not binary ties.
    """
    v = _col(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("$"), F.format_number(v, 2))
    )
