"""Fixed-coefficient readmission risk and risk tiers, as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.schema import RISK_TIERS

# The risk curve the encounter generator draws its labels from: intercept, per-unit slopes of
# age, comorbidity count and length of stay, and additive terms for exact category texts.
LOGIT_INTERCEPT = -4.2
LOGIT_SLOPES = {"age": 0.028, "comorbidity_count": 0.55, "length_of_stay_days": 0.10}
LOGIT_TERMS = [
    ("admission_type", ("Emergency",), 0.6),
    ("insurance_type", ("Self-Pay",), 0.4),
    ("department", ("Oncology", "Cardiology"), 0.3),
]
SCORE_FLOOR = 0.02
SCORE_CAP = 0.95


def _dec(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def logistic_score(
    intercept: float = LOGIT_INTERCEPT,
    slopes: dict[str, float] | None = None,
    terms: list[tuple[str, tuple[str, ...], float]] | None = None,
    lo: float = SCORE_FLOOR,
    hi: float = SCORE_CAP,
) -> Column:
    """Readmission probability 1 / (1 + e^-z), clamped to [lo, hi].

    z is the intercept plus slope × value for each numeric input and the term's weight when a
    text column equals one of its values exactly. A null numeric input gives a null score; a null
    or unknown text adds nothing. Values outside their usual range are used as they are.

    z is summed in exact decimals, so a z of exactly 0 gives a score of exactly 0.5.
    """
    slopes = LOGIT_SLOPES if slopes is None else slopes
    terms = LOGIT_TERMS if terms is None else terms
    z = _dec(intercept)
    for name, slope in slopes.items():
        # Whole-number inputs: ten digits hold any int, and keep the exact sum within the
        # precision Spark computes on longs.
        z = z + _dec(slope) * F.col(name).cast("decimal(10,0)")
    for name, values, weight in terms:
        hit = F.col(name).isin(*values)
        z = z + F.when(hit, _dec(weight)).otherwise(_dec(0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z.cast("double")))
    present = None
    for name in slopes:
        present = F.col(name).isNotNull() if present is None else present & F.col(name).isNotNull()
    clamped = F.least(F.greatest(p, F.lit(lo)), F.lit(hi))
    return clamped if present is None else F.when(present, clamped)


def risk_tier(score: str | Column) -> Column:
    """Low (0, 0.33], Medium (0.33, 0.66], High (0.66, 1]; null for null or outside (0, 1]."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    lower = 0.0
    for label, upper in RISK_TIERS:
        cond = (s > F.lit(lower)) & (s <= F.lit(upper))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return expr
