"""Estimate freight cost from weight, mode and destination, as a benchmark for new invoices."""

import datetime

from pyspark.sql import DataFrame

from ladinglab.models import linear

NAME = "freight_cost"
DESIGN = linear.Design(
    "country", ("mode",), ("log_weight", linear.INTERCEPT), ridge=2.0
)

_QUANTILES = {"expected_freight_usd": 0.5}


def _billed_lines(facts: DataFrame) -> DataFrame:
    return facts.filter("weight_kilograms > 0 AND freight_cost_usd > 0").selectExpr(
        "id",
        "po_sent_to_vendor_date",
        "weight_kilograms",
        "freight_cost_usd",
        "country",
        "lower(shipment_mode) AS mode",
        "ln(weight_kilograms) AS log_weight",
    )


def _training_lines(facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    return _billed_lines(facts).filter(f"po_sent_to_vendor_date < DATE '{cutoff}'")


def fit(facts: DataFrame, cutoff: datetime.date) -> linear.FitResult:
    """Fit the model on lines ordered before `cutoff` with a positive weight and freight cost."""
    # Bin log weight to the nearest 0.1 (about 10% in weight) to group similar lines for training.
    lines = _training_lines(facts, cutoff).selectExpr(
        "country",
        "mode",
        "rint(log_weight * 10) / 10 AS log_weight",
        "freight_cost_usd AS target",
    )
    return linear.fit_log_quantiles(lines, DESIGN, _QUANTILES)


def score(effects: DataFrame, facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Predict the median freight cost for each billed line ordered on or after `cutoff`."""
    lines = _billed_lines(facts).filter(f"po_sent_to_vendor_date >= DATE '{cutoff}'")
    return linear.predict_log_quantiles(effects, lines, DESIGN, _QUANTILES).select(
        "id", "weight_kilograms", "freight_cost_usd", "expected_freight_usd"
    )


def evaluate(scores: DataFrame, facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Compute the median absolute log error of the model and of a flat per-kilogram baseline."""
    flat_rate = _training_lines(facts, cutoff).selectExpr(
        "approx_percentile(double(freight_cost_usd) / double(weight_kilograms), 0.5)"
    )

    def median_log_error(estimate: str) -> str:
        return f"approx_percentile(abs(ln({estimate} / freight_cost_usd)), 0.5)"

    return scores.withColumn("flat_rate", flat_rate.scalar()).selectExpr(
        f"{median_log_error('expected_freight_usd')} AS median_log_error",
        f"{median_log_error('flat_rate * weight_kilograms')} AS baseline_log_error",
    )
