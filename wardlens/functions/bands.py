"""Derived labels and flags of one encounter, as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model age bins: right-closed edges and their labels, (0,30] (30,50] (50,70] (70,120].
AGE_BIN_EDGES = [0, 30, 50, 70, 120]
AGE_BIN_LABELS = ["<30", "30-50", "51-70", "70+"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: str | Column = "age") -> Column:
    """Report age band: under 30, 30 to 50, 51 to 70, and everything else (a null age too) 70+."""
    a = _col(age)
    return (
        F.when(a < 30, "<30")
        .when(a.between(30, 50), "30-50")
        .when(a.between(51, 70), "51-70")
        .otherwise("70+")
    )


def bin_values(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] with the given labels; null outside or for null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of edges")
    v = _col(value)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_bins(age: str | Column = "age") -> Column:
    """Model age bin of ``age``: right-closed, null at 0 and outside (0, 120]."""
    return bin_values(age, AGE_BIN_EDGES, AGE_BIN_LABELS)


def month_label(date: str | Column = "admit_date") -> Column:
    """Year and month of a date as ``yyyy-MM`` text; null for null."""
    return F.date_format(_col(date), "yyyy-MM")


def flag_at_least(value: str | Column, n: int) -> Column:
    """1 when value >= n, else 0; a null value gives 0."""
    return F.when(_col(value) >= F.lit(n), 1).otherwise(0).cast("int")


def flag_above(value: str | Column, cut) -> Column:
    """1 when value is strictly above ``cut``, else 0; a null value or null cut gives 0.

    A ``Decimal`` cut is compared exactly with decimal columns.
    """
    if cut is None:
        return F.lit(0).cast("int")
    lit = F.lit(Decimal(str(cut))) if not isinstance(cut, Column) else cut
    return F.when(_col(value) > lit, 1).otherwise(0).cast("int")
