"""Tests that streaming results are independent of batching, arrival order, failures and restarts."""

import contextlib
import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ladinglab.queries.assistant import SCREENED_QUERIES_SQL
from ladinglab.queries.loading import LOADED_ROWS_SQL
from ladinglab.sources.tables import stream_table
from ladinglab.streaming import deliveries
from tests.builders import make_arrow_table, day, make_delivery_row, facts
from tests.compare import collect_rows


def write_feed_batch(data_dir: Path, feed: str, table) -> None:
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    # Write, then rename atomically so a running query never reads a partial file.
    pq.write_table(table, data_dir / "arriving")
    (data_dir / "arriving").rename(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    )


def split_into_shuffled_batches(data_dir: str, feed: str, num_batches: int) -> list:
    table = pq.read_table(Path(data_dir, f"{feed}.parquet"))
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[i::num_batches]) for i in range(num_batches)]


@contextlib.contextmanager
def running(spark, data_dir: Path, feed: str, start):
    """Run a streaming query and yield a function that writes a batch and waits for processing."""
    (data_dir / f"{feed}.parquet").mkdir(exist_ok=True)
    query = start(stream_table(spark, str(data_dir), feed), every="100 milliseconds")

    def process_batch(*rows: dict) -> None:
        write_feed_batch(data_dir, feed, make_arrow_table(feed, rows))
        query.processAllAvailable()

    try:
        yield process_batch
    finally:
        query.stop()


def test_stored_alerts_are_opened_cleared_and_retracted_incrementally(
    spark, tmp_path, warehouse
):
    def make_record(line_id: int, recorded_at: str) -> dict:
        return {
            "id": line_id,
            "delivered_to_client_date": "2025-03-01",
            "recorded_at": recorded_at,
        }

    def read_alerts() -> list[tuple]:
        return sorted(collect_rows(warehouse.read(deliveries.ALERTS), "id", "status"))

    def run_alert_stream(cutoff_date: str):
        settings = {
            "facts": undelivered_df,
            "warehouse": warehouse,
            "closing_day": day(cutoff_date),
        }
        start = partial(deliveries.track_alerts, **settings)
        return running(spark, tmp_path, "delivery_records", start)

    due_dates = ("2025-03-01", "2025-01-01", "2025-03-02")
    undelivered_df = facts(spark, [make_delivery_row(None, due) for due in due_dates])
    with run_alert_stream("2025-03-02") as process_batch:
        assert read_alerts() == [(1, "open"), (2, "open")]
        process_batch(
            make_record(1, "2025-03-02 00:00:00"), make_record(3, "2025-03-09")
        )
        assert read_alerts() == [(1, "cleared"), (2, "open")]
        process_batch(make_record(1, "2025-03-01 23:59:59"))
        assert read_alerts() == [(2, "open")]
        assert dict(warehouse.parts(deliveries.ALERTS))[202501].number == 1
    with run_alert_stream("2025-04-01"):
        assert read_alerts() == [(2, "open"), (3, "cleared")]
