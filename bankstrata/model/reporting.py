"""Default as-of timestamp for checks and reports. The system clock is never used."""

from datetime import datetime

REPORT_TIME = datetime(2025, 6, 30, 22)
REPORT_DATE = REPORT_TIME.date()
