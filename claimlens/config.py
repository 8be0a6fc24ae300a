"""Constants of the scoring method: marker lists, code lists, weights and thresholds."""

from __future__ import annotations

from dataclasses import dataclass

# Text values that mean "missing" in a delivered column. They follow the default
# NA tokens of a pandas CSV reader, matched exactly (no trimming, case-sensitive).
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Dialysis procedure codes, and the code prefix (any letter case) that also marks dialysis.
DIALYSIS_CODES = ("90935", "90937", "90945", "90947")
DIALYSIS_PREFIX = "dia"


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and thresholds of the rules and scores.

    The defaults define the standard scoring: upcoding fence q3 + 3 * IQR,
    liability band 2%-50%, provider risk weights 0.4/0.4/0.2 on scaled median
    payment, flag rate and procedure variety, claim score weights
    0.50/0.35/0.15 on payment residual, rule count and provider risk, a fixed
    priority threshold of 0.85 and a calibrated cutoff at the 99th percentile.
    """

    upcoding_iqr_multiple: int = 3
    liability_low: str = "0.02"
    liability_high: str = "0.50"
    risk_weight_median: float = 0.4
    risk_weight_flag_rate: float = 0.4
    risk_weight_variety: float = 0.2
    variety: str = "step"
    score_weight_residual: float = 0.50
    score_weight_rules: float = 0.35
    score_weight_provider: float = 0.15
    rule_count_cap: int = 5
    fixed_priority_threshold: float = 0.85
    priority_quantile: float = 0.99


DEFAULT_CONFIG = ScoringConfig()
