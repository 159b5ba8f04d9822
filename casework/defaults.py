"""Default values for job parameters."""

from datetime import UTC, datetime

YEAR = 2025
AGENCY = "License & Inspections"

# Audit timestamp for written rows and the report. Fixed so that job output is reproducible; the
# CLI passes the current time instead.
RUN_TIME = datetime(2026, 4, 1, tzinfo=UTC)

LOOKUP_URL = "https://lookup.example/search/"
PAGE_SIZE = 10_000
