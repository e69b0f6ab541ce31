"""Tests for line item history, schedule slippage and backlog, using hand-computed values."""

from ladinglab.operators import history
from tests.builders import day, make_delivery_row, facts, make_df, parse_utc_timestamp
from tests.compare import collect_rows


def make_revisions_df(spark, *revisions: tuple):
    rows = (
        {"revision_id": n, "id": line_id, "exported_at": exported_at, **columns}
        for n, (line_id, exported_at, columns) in enumerate(revisions)
    )
    return make_df(spark, "shipment_revisions", rows)


def test_creates_new_version_only_when_values_change(spark):
    revisions_df = make_revisions_df(
        spark,
        (1, "2025-01-01", {"country": " a "}),
        (1, "2025-01-02 08:00", {"country": "overruled"}),
        (1, "2025-01-02 08:00", {"country": "b"}),
        (1, "2025-01-02 09:00", {"country": "B"}),
        (1, "2025-01-09", {"country": "a"}),
        (3, "2025-01-05", {}),
        (None, "2025-01-05", {}),
    )
    history_df = history.line_history(
        facts(spark, [{"country": "A"}, {"country": "Z"}]), revisions_df
    )
    actual = history_df.select(
        "id", "version", "country", "valid_from", "valid_to"
    ).toArrow()
    v2_start = parse_utc_timestamp("2025-01-02 08:00")
    v3_start = parse_utc_timestamp("2025-01-09")
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == [
        (1, 1, "A", None, v2_start),
        (1, 2, "B", v2_start, v3_start),
        (1, 3, "A", v3_start, None),
        (2, 1, "Z", None, None),
        (3, 1, None, parse_utc_timestamp("2025-01-05"), None),
    ]
    snapshot_df = history.lines_as_of(history_df, v2_start)
    assert sorted(collect_rows(snapshot_df, "id", "country")) == [(1, "B"), (2, "Z")]


def test_postponed_line_is_on_time_only_against_current_schedule(spark):
    rows = [
        make_delivery_row(None, vendor="Old"),
        make_delivery_row(1, vendor="V"),
        {},
        make_delivery_row(0, vendor="V"),
    ]
    postponed = {
        "scheduled_delivery_date": "6/11/21",
        "delivered_to_client_date": "6/5/21",
    }
    revisions_df = make_revisions_df(
        spark,
        (1, "2025-01-01", postponed | {"vendor": "v"}),
        (3, "2025-01-01", {"scheduled_delivery_date": "7/1/21"}),
        (3, "2025-01-02", {"scheduled_delivery_date": "7/6/21", "vendor": "v"}),
        (4, "2025-01-01", {"vendor": "v"}),
    )
    slippage_df = history.schedule_slippage(facts(spark, rows), revisions_df)
    assert collect_rows(slippage_df) == [("V", 3, 2, 7.5, 2, 0, 50)]


def test_line_stays_in_month_end_backlog_until_delivered(spark):
    def make_row(
        order_date: str | None, due_date: str, days_late: int | None, value: int | None
    ) -> dict:
        return make_delivery_row(
            days_late,
            due_date,
            po_sent_to_vendor_date=order_date,
            line_item_value=value,
        )

    rows = [
        make_row("2021-01-31", "2021-02-28", 61, 10),
        make_row("2021-03-01", "2021-03-30", None, None),
        make_row("2021-02-01", "2021-01-01", 0, 500),
        make_row(None, "2021-01-01", None, 500),
    ]
    backlog_df = history.open_order_backlog(facts(spark, rows), day("2021-05-30")).drop(
        "country"
    )
    assert sorted(collect_rows(backlog_df)) == [
        (day("2021-01-31"), 1, 0, 10, 0),
        (day("2021-02-28"), 1, 0, 10, 0),
        (day("2021-03-31"), 2, 2, 10, 10),
        (day("2021-04-30"), 1, 1, 0, 0),
    ]
