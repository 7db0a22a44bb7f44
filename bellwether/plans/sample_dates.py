"""Default dates matching the sample tables. The CLI has no defaults and requires every date explicitly."""

from datetime import date

RUN_DATE = date(2024, 6, 27)
LAST_FINISHED_DAY = date(2024, 6, 25)
FIRST_PENDING_DAY = date(2024, 6, 26)
LAST_PENDING_DAY = date(2024, 6, 29)
EXPORT_RUN_DATE = date(2024, 6, 28)
PAST_DAY = date(2024, 3, 27)
LAST_YEAR_END = date(2023, 12, 29)
HOLDOUT_START = date(2024, 4, 1)
