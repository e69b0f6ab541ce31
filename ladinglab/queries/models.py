"""Queries that train and apply models on the fact table."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ladinglab.models import (
    effects,
    forecast,
    freight_cost,
    late_risk,
    lead_time,
    segments,
)
from ladinglab.operators import kpis
from ladinglab.plans.modelling import backtest
from ladinglab.queries.inputs import open_warehouse, read_facts

# Models train on data available before this date and score orders placed on or after it.
CUTOFF = datetime.date(2023, 1, 1)
FORECAST_YEAR = 2024


def delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate country, mode and vendor effects on delay days, each adjusted for the other two."""
    return effects.delay_effects(read_facts(spark, data_dir))


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save the late delivery risk model, then score the holdout orders."""
    warehouse = open_warehouse(spark, output_dir)
    return backtest(late_risk, read_facts(spark, data_dir), cutoff, warehouse).scores


def lead_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save the lead time model; return typical and conservative holdout estimates."""
    warehouse = open_warehouse(spark, output_dir)
    return backtest(lead_time, read_facts(spark, data_dir), cutoff, warehouse).scores


def freight_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Train and save the freight cost model, then compare predicted and actual holdout costs."""
    warehouse = open_warehouse(spark, output_dir)
    scores_df = backtest(
        freight_cost, read_facts(spark, data_dir), cutoff, warehouse
    ).scores
    return scores_df.drop("weight_kilograms")


def spend_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast monthly volume and spend per product group for `year`, alongside actuals."""
    return forecast.spend_forecast(read_facts(spark, data_dir), year)


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established vendors into four segments by price and reliability."""
    return segments.vendor_segments(kpis.vendor_scorecard(read_facts(spark, data_dir)))
