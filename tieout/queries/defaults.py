"""Default parameters for the built-in jobs, based on the March 2025 close."""

from datetime import date, datetime
from decimal import Decimal

FROM_DATE = "2025-03-04"
TO_DATE = "2025-03-29"
CLOSING_DAY = date(2025, 3, 31)
WEEK_START = datetime(2025, 3, 23)
WEEK_END = datetime(2025, 3, 30)

# Maximum bank posting lag in days, and relative tolerance on the posted amount.
POSTING_DAYS = 3
AMOUNT_TOLERANCE = Decimal("0.02")
# Absolute rounding tolerance around the amount predicted by a bank's fee schedule.
FEE_SLACK = Decimal("0.05")

# Each model trains on data before its cutoff and predicts the period that follows.
RISK_CUTOFF = date(2025, 3, 3)
REVIEW_CUTOFF = datetime(2025, 3, 10)
FORECAST_CUTOFF = date(2025, 3, 17)

SEED = 2025
