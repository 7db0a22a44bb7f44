"""Date calculations for daily runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run executes during the day after the bar date and looks back 52 weeks from that time,
# so the oldest bar in the window is 362 days before the bar date.
LOOKBACK_DAYS = 362


def bar_date(run_date: date, days_ago: int = 1) -> date:
    """Return the bar date processed by a run on ``run_date``."""
    return run_date - timedelta(days=days_ago)


def days_before(day: date, days: int) -> date:
    """Subtract ``days`` from ``day``, clamping to ``date.min`` because the feed can contain any year."""
    return date.fromordinal(max(day.toordinal() - days, 1))


def trailing_year(end_date: date) -> tuple[date, date]:
    """Return the first and last dates of the 52-week window ending on ``end_date``."""
    return days_before(end_date, LOOKBACK_DAYS), end_date


def page_bar_date() -> Column:
    """Return the bar date of a fetched page, which is the day before ``fetched_at``."""
    return F.expr("date_sub(CAST(fetched_at AS DATE), 1)")


def page_bar_date_between(start_date: date, end_date: date) -> Column:
    """Check whether a page's bar date is in an inclusive range, using ``fetched_at`` to allow predicate pushdown."""
    fetch_start = start_date + timedelta(days=1)
    fetch_end = end_date + timedelta(days=2)
    return F.expr(
        f"fetched_at >= TIMESTAMP_NTZ '{fetch_start}' AND fetched_at < TIMESTAMP_NTZ '{fetch_end}'"
    )


def start_of_hour(timestamp: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour without the session time zone conversion of ``date_trunc``."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"
    )
