"""Banding rules: access tiers, transition labels, correlation reading,
risk levels, and the additive outage scorecard.

The labels and thresholds are parameters with English defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.scalar import col_

# Access tiers on the share of people with electricity, right-closed bands:
# (0, 30] critical, (30, 60] low, (60, 85] medium, (85, 100] good.
ACCESS_TIERS = [(0.0, 30.0, "critical"), (30.0, 60.0, "low"), (60.0, 85.0, "medium"), (85.0, 100.0, "good")]

# Renewable-transition labels on the renewable share, right-closed bands:
# (0, 10] fossil_dominant, (10, 30] early, (30, 60] advanced, (60, 100] leader.
TRANSITION_TIERS = [(0.0, 10.0, "fossil_dominant"), (10.0, 30.0, "early"),
                    (30.0, 60.0, "advanced"), (60.0, 100.0, "leader")]

# Risk levels on a 0-100 score, lower edges inclusive, with the action each calls for.
RISK_LEVELS = [
    (75.0, "critical", "intervene, start backup generators"),
    (50.0, "high", "alert maintenance, shed load"),
    (25.0, "moderate", "watch, plan maintenance"),
    (None, "low", "routine monitoring"),
]

# Installed and available generation capacity of the Nigerian grid (MW).
NIGERIA_INSTALLED_MW = 13000.0
NIGERIA_AVAILABLE_MW = 4500.0


def right_closed_band(value: str | Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the (low, high] band holding ``value``; null outside all bands."""
    v = col_(value)
    expr = None
    for low, high, label in bands:
        cond = (v > F.lit(low)) & (v <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def access_tier(value: str | Column) -> Column:
    return right_closed_band(value, ACCESS_TIERS)


def transition_label(value: str | Column) -> Column:
    return right_closed_band(value, TRANSITION_TIERS)


def correlation_reading(r: str | Column, strong: float = 0.5, weak: float = 0.2) -> Column:
    """Reading of a Pearson r: above ``strong`` strong_positive, below ``weak`` weak,
    otherwise moderate; null r gives null. A strongly negative r reads weak."""
    r = col_(r)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r > F.lit(strong), F.lit("strong_positive"))
            .when(r < F.lit(weak), F.lit("weak"))
            .otherwise(F.lit("moderate")))


def risk_level(score: str | Column) -> Column:
    s = col_(score)
    expr = None
    for low, label, _ in RISK_LEVELS:
        if low is None:
            expr = expr.when(s.isNotNull(), F.lit(label))
        else:
            cond = s >= F.lit(low)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def recommended_action(score: str | Column) -> Column:
    s = col_(score)
    expr = None
    for low, _, action in RISK_LEVELS:
        if low is None:
            expr = expr.when(s.isNotNull(), F.lit(action))
        else:
            cond = s >= F.lit(low)
            expr = F.when(cond, F.lit(action)) if expr is None else expr.when(cond, F.lit(action))
    return expr


def scorecard_points(generation_gap: str | Column, days_since_maintenance: str | Column,
                     voltage_variance: str | Column, generation_mw: str | Column,
                     is_wet_season: str | Column, temperature: str | Column) -> Column:
    """Additive outage scorecard in integer points, capped at 95.

    Base 15. Gap > 3000 MW +35, else > 2000 +20, else > 1000 +10. Maintenance
    more than 30 days ago +15. Voltage variance > 5 +20. Generation below
    2000 MW +25. Dry season +10. Temperature above 38 C +10. A null input
    adds nothing.
    """
    gap = col_(generation_gap)
    points = (
        F.lit(15)
        + F.when(gap > 3000, 35).when(gap > 2000, 20).when(gap > 1000, 10).otherwise(0)
        + F.when(col_(days_since_maintenance) > 30, 15).otherwise(0)
        + F.when(col_(voltage_variance) > 5, 20).otherwise(0)
        + F.when(col_(generation_mw) < 2000, 25).otherwise(0)
        + F.when(col_(is_wet_season) == 0, 10).otherwise(0)
        + F.when(col_(temperature) > 38, 10).otherwise(0)
    )
    return F.least(points, F.lit(95)).cast("int")
