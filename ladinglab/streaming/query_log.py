"""Screen model-generated SQL from the query log stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladinglab.functions.dates import utc_day
from ladinglab.functions.expressions import named_columns
from ladinglab.operators.screening import screen_queries
from ladinglab.sources.warehouse import Warehouse

REVIEW_QUEUE = "statements_for_review"
DAILY_VERDICTS = "daily_verdicts"


def _merge_daily_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("day", "reason").agg(
        *named_columns(
            queries="sum(queries)",
            first_asked_at="min(first_asked_at)",
            last_asked_at="max(last_asked_at)",
        )
    )
