"""Predict median and 90th-percentile lead times for setting the scheduled date of a new order."""

import datetime

from pyspark.sql import DataFrame

from ladinglab.models import linear

NAME = "lead_time"
DESIGN = linear.Design(
    "vendor", ("country", "mode", "fulfill_via"), (linear.INTERCEPT,), ridge=2.0
)

_MODE = "lower(shipment_mode) AS mode"
_QUANTILES = {"typical": 0.5, "cautious": 0.9}


def _training_lines(facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    return facts.filter(
        f"delivered_to_client_date < DATE '{cutoff}' AND actual_lead_time_days >= 0"
    )


def fit(facts: DataFrame, cutoff: datetime.date) -> linear.FitResult:
    """Fit the model on lines delivered before `cutoff`. The scheduled date is not used."""
    # Add one day so that same-day deliveries have a positive target for the log transform.
    lines = _training_lines(facts, cutoff).selectExpr(
        "*", _MODE, "actual_lead_time_days + 1 AS target"
    )
    return linear.fit_log_quantiles(lines, DESIGN, _QUANTILES)


def score(effects: DataFrame, facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Predict median and p90 lead times for lines ordered on or after `cutoff` (0 if no history)."""
    lines = facts.filter(f"po_sent_to_vendor_date >= DATE '{cutoff}'").selectExpr(
        "id", "actual_lead_time_days", "vendor", "country", "fulfill_via", _MODE
    )
    return linear.predict_log_quantiles(effects, lines, DESIGN, _QUANTILES).selectExpr(
        "id",
        "actual_lead_time_days",
        "greatest(typical - 1, 0) AS predicted_days",
        "greatest(cautious - 1, 0) AS p90_days",
    )


def evaluate(scores: DataFrame, facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Compute the MAE in days of the model and of a training-median baseline, and p90 coverage."""
    training_median = _training_lines(facts, cutoff).selectExpr(
        "approx_percentile(actual_lead_time_days, 0.5)"
    )
    return (
        scores.filter("actual_lead_time_days >= 0")
        .withColumn("baseline_days", training_median.scalar())
        .selectExpr(
            "avg(abs(predicted_days - actual_lead_time_days)) AS mean_error_days",
            "avg(abs(baseline_days - actual_lead_time_days)) AS baseline_error_days",
            "100 * avg(int(actual_lead_time_days <= p90_days)) AS within_p90_pct",
        )
    )
