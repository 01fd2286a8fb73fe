"""Default dates and other job parameters.

Jobs never read the wall clock, so runs are reproducible. The CLI passes the current date or time
to scheduled jobs.
"""

from datetime import UTC, date, datetime

RUN_DAY = date(2022, 4, 21)
NOW = datetime(2022, 4, 21, 18, 50, tzinfo=UTC)
POLLS = (datetime(2022, 4, 20, 21, 20, tzinfo=UTC), NOW)
RECIPIENT = "analytics"
SEED = 0

# A/A test week (no treatment), used to validate group assignment.
AA_TEST_START = date(2022, 3, 28)
AA_TEST_END = date(2022, 4, 3)

# A/B test week for the new feed rankings.
TEST_START = date(2022, 4, 4)
TEST_END = date(2022, 4, 10)

# Holdout cutoffs: models are trained on rows before these dates and evaluated on the rest.
HELD_OUT_WEEK = date(2022, 4, 18)
HELD_OUT_DAY = date(2022, 4, 24)
