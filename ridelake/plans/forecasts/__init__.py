"""Models trained on historical data and evaluated on a later holdout period."""

from datetime import date

# Default train/test cutoff: models train on earlier dates and are evaluated from this date onward.
FIRST_HELD_OUT_DAY = date(2026, 1, 25)
