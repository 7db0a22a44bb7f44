"""Streams produce the same tables regardless of micro-batch boundaries and recover from mid-batch failures."""

import os
import uuid
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bellwether.operators.listings import select_active_stocks
from bellwether.plans import loads
from bellwether.sources.tables import (
    BAR_RECORDS,
    QUOTE_PAGES,
)
from bellwether.streaming import boards, monitors, quotes, update
from tests.support import (
    make_arrow_table,
    failing_writes_to,
    make_page,
    make_record,
    rows_of,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a Parquet file to a table's landing directory and returns that directory."""

    def write_input_file(table, *rows):
        landing_dir = tmp_path / "arrivals" / table.name
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), landing_dir / f"{uuid.uuid4().hex}.parquet"
        )
        return str(landing_dir)

    return write_input_file


def rerun_after_failure(table, run):
    with failing_writes_to(table):
        run()
    return run()


def test_latest_prices(spark, tmp_path, deliver):
    records_dir = deliver(
        BAR_RECORDS,
        make_record("A", "2024-06-05", "3.665", record_id=5),
        make_record("A", "2024-06-03", 9),
        make_record("B", "2024-06-03", 4),
    )
    run = partial(boards.stream_latest_prices, spark, records_dir, str(tmp_path))
    assert rows_of(run(), "marketsymbol", "prior_close_price") == [
        ("A", 9),
        ("B", None),
    ]
    deliver(
        BAR_RECORDS,
        make_record("A", "2024-06-05", 8, record_id=9, received_at="2024-06-06"),
        make_record("A", "2024-06-04", 2, record_id=6),
        make_record("A", "2024-06-04", 1, record_id=7),
        make_record("A", "2024-06-06", "N/A", record_id=8),
    )
    assert rows_of(rerun_after_failure(boards.LATEST_PRICES, run)) == [
        ("A", date(2024, 6, 5), Decimal("3.665"), 1, Decimal("2.66")),
        ("B", date(2024, 6, 3), 4, None, None),
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, deliver):
    records_dir = Path(deliver(BAR_RECORDS, make_record("A", "2024-06-05", 1)))
    run = partial(boards.stream_latest_prices, spark, str(records_dir), str(tmp_path))
    run()
    processed_files = set(records_dir.iterdir())
    deliver(BAR_RECORDS, make_record("B", "2024-06-05", 2, record_id=2))
    (late_file,) = set(records_dir.iterdir()) - processed_files
    os.utime(late_file, (10**9, 10**9))
    assert rows_of(run(), "marketsymbol") == [("A",), ("B",)]


def test_share_counts(spark, tmp_path, deliver):
    pages_dir = deliver(QUOTE_PAGES, make_page("A", 10), make_page("B", "--"))
    run = partial(boards.stream_share_counts, spark, pages_dir, str(tmp_path))
    columns = ("symbol", "shares_outstanding", "page_id", "page_count", "failing")
    assert rows_of(run(), *columns) == [
        ("A", 10, 1, 1, False),
        ("B", None, None, 1, True),
    ]
    old_page = make_page("A", 7, page_id=4, fetched_at="2024-01-02")
    deliver(
        QUOTE_PAGES,
        make_page("A", "--", page_id=3),
        old_page,
        make_page("B", 5, page_id=5),
    )
    share_counts = rerun_after_failure(boards.LATEST_SHARE_COUNTS, run)
    assert rows_of(share_counts, *columns) == [
        ("A", 10, 1, 3, True),
        ("B", 5, 5, 2, False),
    ]


def test_live_market_caps(spark, tmp_path, deliver):
    data_dir = write_tables(
        tmp_path, stocks=[{"symbol": "A-B", "marketsymbol": "M:A-B"}]
    )
    records_dir = deliver(BAR_RECORDS, make_record("M:A-B", "2024-06-26", "1.13"))
    pages_dir = deliver(QUOTE_PAGES, make_page("A.B", 10, fetched_at="2024-06-28"))
    run = partial(
        quotes.stream_live_market_caps,
        spark,
        data_dir,
        records_dir,
        pages_dir,
        data_dir,
    )
    assert rows_of(run()) == []
    deliver(
        QUOTE_PAGES, make_page("A.B", 10**8, page_id=3), make_page("A.B", 1, page_id=2)
    )
    assert rows_of(
        rerun_after_failure(quotes.LIVE_MARKET_CAPS, run), "page_id", "market_cap"
    ) == [(3, 113_000_000)]
    deliver(
        BAR_RECORDS,
        make_record("M:A-B", "2024-06-26", 2, record_id=2),
        make_record("M:A-B", "2024-06-27", 3, record_id=3),
    )
    assert rows_of(run(), "record_id", "page_id", "market_cap") == [
        (2, 3, 200_000_000),
        (3, 1, 30),
    ]


def test_breakout_alerts(spark, tmp_path, deliver):
    stocks = [
        {"marketsymbol": "A", "high_price_52_weeks": 5, "low_price_52_weeks": low}
        for low in (2, None)
    ]
    data_dir = write_tables(tmp_path, stocks=stocks)
    wide_range_bar = make_record("A", "2023-01-03", 3, high_price=6, low_price=1)
    records_dir = deliver(
        BAR_RECORDS, wide_range_bar, make_record("A", "2024-06-03", 5)
    )
    run = partial(
        monitors.stream_breakout_alerts, spark, data_dir, records_dir, data_dir
    )
    run()
    deliver(
        BAR_RECORDS,
        wide_range_bar,
        *[make_record("A", "2024-06-04", 1, record_id=3)] * 2,
    )
    alerts = rows_of(
        rerun_after_failure(monitors.BREAKOUT_ALERTS, run),
        "record_id",
        "stock_id",
        "side",
    )
    assert alerts == [(1, 1, "high"), (1, 1, "low"), (1, 2, "high"), (3, 1, "low")]


def test_feed_health(spark, tmp_path, deliver):
    # This timestamp falls in the daylight saving gap of the session time zone.
    timestamp = "2024-03-10 02:59:59"
    late_record = make_record("M:A", "2024-03-08", 1, received_at=timestamp)
    run = partial(
        monitors.stream_feed_health,
        spark,
        deliver(BAR_RECORDS, late_record),
        str(tmp_path),
    )
    run()
    invalid_record = make_record(
        "M:B", "2024-03-01", None, received_at=timestamp, record_id=3
    )
    deliver(
        BAR_RECORDS,
        late_record,
        make_record("M:A", "2024-03-09", 1, received_at=timestamp),
        invalid_record,
        invalid_record,
    )
    with failing_writes_to(monitors.COUNTED_RECORDS):
        run()
    assert rows_of(rerun_after_failure(monitors.FEED_HEALTH, run)) == [
        (datetime(2024, 3, 10, 2), "M", 5, 3, 1, 1)
    ]


def get_close_values(index_bars):
    return [
        close for _, close in rows_of(index_bars, "observation_date", "close_value")
    ]
