"""The remediation risk score, the priority level and their display orderings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnlake.functions.parsing import round_half_up

# Priority levels, most urgent first, and their lower score bounds.
PRIORITY_LEVELS = ["Critical", "High", "Medium", "Low"]


@dataclass(frozen=True)
class RiskWeights:
    """Weights of the risk score. The defaults give scores from 0 to 10.2."""

    cvss: float = 0.45
    epss_percentile: float = 0.25
    epss_scale: float = 10.0
    known_exploited: float = 2.0
    network: float = 0.5
    no_interaction: float = 0.4
    low_privilege: float = 0.3
    critical_from: float = 8.0
    high_from: float = 6.0
    medium_from: float = 4.0


DEFAULT_WEIGHTS = RiskWeights()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def network_flag(attack_vector: Column | str) -> Column:
    """1 when the attack vector is exactly NETWORK, else 0 (null included)."""
    return F.when(_col(attack_vector) == F.lit("NETWORK"), 1).otherwise(0)


def no_interaction_flag(user_interaction: Column | str) -> Column:
    """1 when no user interaction is needed, else 0."""
    return F.when(_col(user_interaction) == F.lit("NONE"), 1).otherwise(0)


def low_privilege_flag(privileges_required: Column | str) -> Column:
    """1 when the attack needs no or low privileges, else 0."""
    return F.when(_col(privileges_required).isin("NONE", "LOW"), 1).otherwise(0)


def risk_score(
    cvss_base_score: Column | str = "cvss_base_score",
    epss_percentile: Column | str = "epss_percentile",
    is_known_exploited: Column | str = "is_known_exploited",
    attack_vector: Column | str = "attack_vector",
    user_interaction: Column | str = "user_interaction",
    privileges_required: Column | str = "privileges_required",
    weights: RiskWeights = DEFAULT_WEIGHTS,
    include_epss: bool = True,
) -> Column:
    """Weighted remediation score, summed left to right in doubles and rounded to 2 places.

    Null inputs add nothing, so the score is never null.
    """
    w = weights
    total = F.coalesce(_col(cvss_base_score).cast("double"), F.lit(0.0)) * F.lit(w.cvss)
    if include_epss:
        total = total + F.coalesce(_col(epss_percentile).cast("double"), F.lit(0.0)) * F.lit(
            w.epss_scale
        ) * F.lit(w.epss_percentile)
    total = (
        total
        + F.coalesce(_col(is_known_exploited), F.lit(0)).cast("double") * F.lit(w.known_exploited)
        + network_flag(attack_vector).cast("double") * F.lit(w.network)
        + no_interaction_flag(user_interaction).cast("double") * F.lit(w.no_interaction)
        + low_privilege_flag(privileges_required).cast("double") * F.lit(w.low_privilege)
    )
    return round_half_up(total, 2)


def priority_level(score: Column | str, weights: RiskWeights = DEFAULT_WEIGHTS) -> Column:
    """Critical from 8, High from 6, Medium from 4, else Low, on the rounded score."""
    s = _col(score)
    return (
        F.when(s >= F.lit(weights.critical_from), F.lit("Critical"))
        .when(s >= F.lit(weights.high_from), F.lit("High"))
        .when(s >= F.lit(weights.medium_from), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def level_rank(level: Column | str) -> Column:
    """Sort key that puts Critical, High, Medium, Low first and other values after them."""
    lv = _col(level)
    expr = F.lit(len(PRIORITY_LEVELS))
    for i, name in reversed(list(enumerate(PRIORITY_LEVELS))):
        expr = F.when(lv == F.lit(name), F.lit(i)).otherwise(expr)
    return expr
