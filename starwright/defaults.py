"""Default parameters shared across jobs. Values are fixed for reproducibility."""

from datetime import date, datetime

# Reference date ("today") for a run: the latest valid birth date and the baseline for recency.
RUN_DATE = date(2025, 4, 1)

# Incremental jobs treat rows that arrived before this cutoff as loaded, and the rest as new.
DEFAULT_CUTOFF = datetime(2024, 7, 1)

# Jobs that incrementally update the full star schema start another load at this cutoff.
DEFAULT_SECOND_CUTOFF = datetime(2025, 1, 1)

# Valid range for order, ship and due dates, and the minimum birth date. Bounds are inclusive.
MIN_SALES_DATE = date(1900, 1, 1)
MAX_SALES_DATE = date(2050, 1, 1)
MIN_BIRTH_DATE = date(1924, 1, 1)
