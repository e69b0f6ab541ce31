"""Predict the probability that an order line arrives late, using features known at order time."""

import datetime

from pyspark.sql import DataFrame

from ladinglab.functions import measures as m
from ladinglab.functions.expressions import named_columns
from ladinglab.models import linear

NAME = "late_risk"
DESIGN = linear.Design(
    group="vendor",
    categories=("country", "mode", "season"),
    numbers=("time_allowed", linear.INTERCEPT),
    ridge=8.0,
    logistic=True,
)

_DERIVED = {
    "mode": "lower(shipment_mode)",
    "season": "string(month(scheduled_delivery_date))",
    # Log planned lead time, centered on the typical 100 days. Missing or invalid values become 0.
    "time_allowed": "coalesce(round(ln(planned_lead_time_days / 100), 1), 0)",
}


def fit(facts: DataFrame, cutoff: datetime.date) -> linear.FitResult:
    """Fit the model on labelled lines delivered before `cutoff`, excluding any `score` covers."""
    is_scored = f"coalesce(po_sent_to_vendor_date >= DATE '{cutoff}', false)"
    training_facts = facts.filter(
        f"{m.HAS_DELIVERY_DATES} AND delivered_to_client_date < DATE '{cutoff}' AND NOT {is_scored}"
    )
    lines = training_facts.select(
        "*", *named_columns(**_DERIVED, label=f"double({m.IS_LATE})")
    )
    return linear.fit(lines, DESIGN)


def score(effects: DataFrame, facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return `late_probability` and the outcome, if known, for lines ordered on or after `cutoff`."""
    lines = facts.filter(f"po_sent_to_vendor_date >= DATE '{cutoff}'").select(
        "id", "vendor", "country", *named_columns(**_DERIVED, was_late=m.IS_LATE)
    )
    return linear.predict(effects, lines, DESIGN).selectExpr(
        "id", "was_late", "1 / (1 + exp(-prediction)) AS late_probability"
    )


def evaluate(scores: DataFrame, facts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Compute the ROC AUC, the mean predicted probability and the observed late rate."""
    # Treat probabilities equal to five decimal places as ties, to bound the unpartitioned window.
    score_bins = (
        scores.filter("was_late IS NOT NULL")
        .groupBy(*named_columns(step="round(late_probability, 5)"))
        .agg(
            *named_columns(
                late="double(count_if(was_late))",
                on_time="double(count_if(NOT was_late))",
            )
        )
        .selectExpr(
            "*", "sum(on_time) OVER (ORDER BY step) - on_time / 2 AS on_time_below"
        )
    )
    return score_bins.selectExpr(
        "try_divide(sum(late * on_time_below), sum(late) * sum(on_time)) AS area_under_roc",
        "sum(step * (late + on_time)) / sum(late + on_time) AS mean_probability",
        "sum(late) / sum(late + on_time) AS late_share",
    )
