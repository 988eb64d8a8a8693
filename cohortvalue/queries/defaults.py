"""Default run dates for queries, fixed so that results are reproducible."""

from datetime import date

# The warehouse extract date and the inference date for single-day queries.
EXTRACT_DAY = date(2025, 3, 20)
SCORING_DAY = date(2025, 1, 1)

# Early enough to monitor model drift for months, even at the day-100 horizon.
EARLY_TRAINING_DAY = date(2024, 8, 1)

BACKFILL_FIRST = date(2024, 1, 1)
BACKFILL_LAST = date(2025, 1, 31)
BACKFILL_DATES = (date(2024, 12, 1), date(2024, 12, 2), date(2025, 1, 1))
MONTHLY_DATES = tuple(date(2024, month, 1) for month in range(1, 6))
HOLDOUT_DATES = tuple(date(2025, 2, day) for day in (1, 4, 9, 21, 24))
