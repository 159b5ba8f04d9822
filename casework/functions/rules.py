"""Business rules shared across jobs."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from casework.functions.times import instant
from casework.schemas import ACCOUNT

# Only these exact status values count as open or closed.
OPEN_STATUSES = ("Open", "open")
CLOSED_STATUSES = ("Closed", "closed")


def is_open(status_col: str = "status") -> Column:
    """Return whether the status exactly matches one of ``OPEN_STATUSES``. Never null."""
    return col(status_col).isNotNull() & col(status_col).isin(*OPEN_STATUSES)


def is_closed(status_col: str = "status") -> Column:
    """Return whether the status exactly matches one of ``CLOSED_STATUSES``. Never null."""
    return col(status_col).isNotNull() & col(status_col).isin(*CLOSED_STATUSES)


def has_account(account: Column | str = ACCOUNT) -> Column:
    """Return whether the account is populated; failed lookups leave null or ``''``. Never null."""
    value = col(account) if isinstance(account, str) else account
    return value.isNotNull() & (value != "")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator) * 100, lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def audit_columns(run_time: datetime) -> dict[str, Column]:
    """Return the ``created_at`` and ``updated_at`` columns. Replacing a row resets both."""
    return dict.fromkeys(("created_at", "updated_at"), instant(run_time))
