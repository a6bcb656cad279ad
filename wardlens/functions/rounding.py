"""Exact rounding of ratios and means.

Report figures are rounded half away from zero as if the ratio were computed exactly. Dividing
doubles first and rounding afterwards misplaces halves (201 of 20,000 is 1.005 exactly, and 1.01
once rounded, but its double lies just below the half). These helpers keep the numerator and
denominator as integers in a wide decimal and do one integer division at the end, so the result
is the correctly rounded value, returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int_quotient(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative integral decimals a and positive b, computed exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def round_ratio(num: Column, den: Column, places: int, mult: int = 1) -> Column:
    """``round(mult * num / den, places)`` with halves away from zero, for integral num and den.

    Null when ``num`` is null or ``den`` is not positive.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scale = 10**places
    a = F.abs(n) * F.lit(2 * mult * scale).cast(_WIDE) + d
    q = _int_quotient(a.cast(_WIDE), (d * F.lit(2)).cast(_WIDE))
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / F.lit(scale)).cast("double") if places else signed.cast("double")
    return F.when(d > 0, value)


def rate_pct(positives: Column, rows: Column, places: int = 2) -> Column:
    """100 × positives ÷ rows, rounded to ``places`` as if exact."""
    return round_ratio(positives, rows, places, mult=100)


def unscaled(col: Column, scale: int) -> Column:
    """A decimal column of the given scale as an integral decimal of its smallest units."""
    return (col * F.lit(10**scale)).cast(_WIDE)


def round_mean(total_units: Column, count: Column, unit_scale: int, places: int) -> Column:
    """Mean of values whose sum is ``total_units`` in units of 10^-unit_scale, rounded exactly.

    For a mean bill, pass the sum of cents and ``unit_scale=2``; for integers, the plain sum
    and ``unit_scale=0``.
    """
    return round_ratio(total_units, count * F.lit(10**unit_scale), places)


def round_mean_of_ratios(terms: list[tuple[Column, Column]], places: int, mult: int = 1) -> Column:
    """Unweighted mean of up to len(terms) ratios num/den, rounded exactly; null terms skipped.

    A term is skipped when its numerator or denominator is null. Each ratio is kept to 18 decimal
    places, so counts may have up to 18 digits, and their mean is first rounded to 15 places: that
    brings back exact halves, which then round away from zero.
    """
    total, used = F.lit(0).cast("decimal(38,18)"), F.lit(0)
    for num, den in terms:
        ok = num.isNotNull() & den.isNotNull() & (den > 0)
        ratio = (num.cast("decimal(18,0)") * mult).cast("decimal(20,0)") / den.cast("decimal(18,0)")
        total = (total + F.when(ok, ratio).otherwise(F.lit(0))).cast("decimal(38,18)")
        used = used + ok.cast("int")
    mean = (total / used.cast("decimal(4,0)")).cast("decimal(38,15)")
    return F.when(used > 0, F.round(mean, places).cast("double"))
