"""Train a predictive model, save it, and evaluate it on holdout data."""

import datetime
import logging
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from ladinglab.models.linear import FitResult
from ladinglab.sources.scratch import releasing_steps
from ladinglab.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Predictor(Protocol):
    """Interface of the `late_risk`, `lead_time` and `freight_cost` modules in `models`."""

    NAME: str

    def fit(self, facts: DataFrame, cutoff: datetime.date) -> FitResult: ...

    def score(
        self, effects: DataFrame, facts: DataFrame, cutoff: datetime.date
    ) -> DataFrame: ...

    def evaluate(
        self, scores: DataFrame, facts: DataFrame, cutoff: datetime.date
    ) -> DataFrame: ...


class BacktestResult(NamedTuple):
    """The saved scores for the holdout lines and their evaluation metrics."""

    scores: DataFrame
    metrics: dict[str, float | None]


@releasing_steps()
def backtest(
    predictor: Predictor, facts: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> BacktestResult:
    """Fit on data available before `cutoff`, then score later orders with the saved model.

    Writes `<name>_model`, `<name>_scores` and `<name>_metrics`. The metrics include the number of
    training `iterations`.
    """
    name = predictor.NAME
    effects, iterations = predictor.fit(facts, cutoff)
    model = warehouse.replace(f"{name}_model", effects)
    scores = warehouse.replace(f"{name}_scores", predictor.score(model, facts, cutoff))
    metrics_df = predictor.evaluate(scores, facts, cutoff)
    metrics_df = metrics_df.selectExpr("*", f"{iterations} AS iterations")
    metrics = warehouse.replace(f"{name}_metrics", metrics_df).first().asDict()
    log.info("Model %s on orders from %s: %s", name, cutoff, metrics)
    return BacktestResult(scores, metrics)
