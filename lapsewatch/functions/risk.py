"""Map a churn probability to a percentage, a risk tier and a retention decision."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    bround,
    coalesce,
    greatest,
    lit,
    rint,
    when,
)

from lapsewatch.functions.numbers import exact_percent


class RiskTier(NamedTuple):
    name: str
    from_percent: int
    recommendation: str


# Risk tiers and their recommended actions, ordered from highest to lowest.
RISK_TIERS = (
    RiskTier("HIGH", 70, "Immediate retention offer"),
    RiskTier("MEDIUM", 40, "Send re-engagement email"),
    RiskTier("LOW", 0, "No action needed"),
)

# A probability above the threshold predicts churn; the two statuses label that decision.
DECISION_THRESHOLD = 0.5
CHURN_STATUS = "High Risk - Trigger Retention Offer"
ACTIVE_STATUS = "Low Risk"


def percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half-even to two decimals."""
    # Round before scaling: floating-point error in the product could push it across a tie.
    return rint(bround(probability, 4) * 10_000) / 100


def recency_percent(recency: Column, greatest_recency: Column) -> Column:
    """Return a heuristic risk score: recency as a percentage of the maximum recency."""
    return exact_percent(recency, greatest(greatest_recency, lit(1)), 2)


def risk_tier(pct: Column) -> Column:
    """Return the risk tier for a rounded percentage."""
    return coalesce(*(when(pct >= tier.from_percent, tier.name) for tier in RISK_TIERS))


def tier_rank(tier_name: Column) -> Column:
    """Return the ordinal rank of a tier, where a higher rank means higher risk."""
    return array_position(lit([tier.name for tier in reversed(RISK_TIERS)]), tier_name)


def recommendation(pct: Column) -> Column:
    """Return the recommended action for a rounded percentage."""
    return coalesce(
        *(when(pct >= tier.from_percent, tier.recommendation) for tier in RISK_TIERS)
    )


def predict_label(probability: Column) -> Column:
    """Return 1 if the unrounded probability exceeds the decision threshold, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def status(probability: Column) -> Column:
    """Return the status label for the retention decision."""
    predicts_churn = probability > DECISION_THRESHOLD
    return when(predicts_churn, CHURN_STATUS).when(~predicts_churn, ACTIVE_STATUS)


def tiered_output_columns(probability: Column) -> list[Column]:
    """Return the three output columns of the warehouse model."""
    pct = percent(probability)
    return [
        pct.alias("customer_churn_probability"),
        risk_tier(pct).alias("churn_risk_level"),
        recommendation(pct).alias("recommendation"),
    ]


def decision_output_columns(probability: Column) -> list[Column]:
    """Return the three output columns of the member model."""
    return [
        predict_label(probability).alias("churn_prediction"),
        percent(probability).alias("churn_probability_percentage"),
        status(probability).alias("risk_status"),
    ]
