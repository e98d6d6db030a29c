"""Default reference dates and cutoffs for the jobs, which callers can override.

No job reads the system clock, so every run is reproducible.
"""

from datetime import date, datetime

# Snapshot time of the full ticket extract; ticket ages and dashboard periods are relative to it.
AS_OF = datetime(2024, 2, 1)

# End of the period covered by the daily change extracts.
CHANGES_UNTIL = datetime(2024, 4, 1)

# Training cutoff: models train on incidents before this time and score the rest.
TRAIN_UNTIL = datetime(2023, 12, 1)

# First day of the volume forecast.
FORECAST_FROM = date(2024, 1, 1)
