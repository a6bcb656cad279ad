"""Column expressions: bands, month labels, flags, exact rounding and risk scores."""

from wardlens.functions.bands import (
    age_band,
    age_bins,
    bin_values,
    flag_above,
    flag_at_least,
    month_label,
)
from wardlens.functions.rounding import (
    rate_pct,
    round_mean,
    round_mean_of_ratios,
    round_ratio,
    unscaled,
)
from wardlens.functions.scoring import logistic_score, risk_tier

__all__ = [
    "age_band",
    "age_bins",
    "bin_values",
    "flag_above",
    "flag_at_least",
    "logistic_score",
    "month_label",
    "rate_pct",
    "risk_tier",
    "round_mean",
    "round_mean_of_ratios",
    "round_ratio",
    "unscaled",
]
