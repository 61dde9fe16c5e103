"""The six-month reporting period of the predefined queries. The underlying jobs take dates as arguments."""

from datetime import date

FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 6, 30)
REPORT_DATE = date(2026, 7, 1)
LAST_QUARTER_START = date(2026, 4, 1)
LAST_MONTH_START = date(2026, 6, 1)

# Clickstream models train on events before this date, leaving a two-month holdout for testing.
TRAINING_CUTOFF = date(2026, 5, 1)

# The demand forecast covers the last four weeks of the period.
FORECAST_START = date(2026, 6, 3)
