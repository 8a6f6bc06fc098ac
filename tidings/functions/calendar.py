"""Business-day arithmetic.

A business day ``yyyyMMdd`` runs from 16:20:00 of the previous calendar day,
included, to 16:20:00 of that day, excluded.  Times are wall-clock
``timestamp_ntz`` values, so nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily extract cutoff, wall-clock.
CUTOFF = "16:20:00"


def _shift_minutes(cutoff: str) -> int:
    h, m, s = (int(x) for x in cutoff.split(":"))
    if s:
        raise ValueError("cutoff must fall on a whole minute")
    return 24 * 60 - (h * 60 + m)


def business_day(col: Column | str, cutoff: str = CUTOFF) -> Column:
    """``yyyyMMdd`` text of the business day a wall-clock time belongs to.

    Adds 24:00 minus the cutoff (7 h 40 min for 16:20) and takes the calendar
    date; NULL stays NULL.  The date is rendered from ``CAST(date AS STRING)``,
    which is independent of the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    shifted = c.cast("timestamp_ntz") + F.expr(f"INTERVAL {_shift_minutes(cutoff)} MINUTES")
    return F.replace(shifted.cast("date").cast("string"), F.lit("-"), F.lit(""))


def _as_date(run_date: str | _dt.date) -> _dt.date:
    if isinstance(run_date, _dt.date):
        return run_date
    text = str(run_date)
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return _dt.datetime.strptime(text, fmt).date()


def window_text(run_date: str | _dt.date, cutoff: str = CUTOFF) -> tuple[str, str]:
    """Wall-clock bounds of the business day ``run_date`` as
    ``yyyy-MM-dd HH:mm:ss`` text: ``[run_date - 1 day cutoff, run_date cutoff)``."""
    day = _as_date(run_date)
    return f"{(day - _dt.timedelta(days=1)).isoformat()} {cutoff}", f"{day.isoformat()} {cutoff}"


def cutoff_bounds(run_date: str | _dt.date, cutoff: str = CUTOFF) -> tuple[Column, Column]:
    """``timestamp_ntz`` literals bounding the business day ``run_date``."""
    lo, hi = window_text(run_date, cutoff)
    return F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")


def window_filter(col: Column | str, run_date: str | _dt.date, cutoff: str = CUTOFF) -> Column:
    """Half-open window predicate; NULL times never qualify.  Written as two
    comparisons with literals so Parquet scans receive it as pushed filters."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = cutoff_bounds(run_date, cutoff)
    return (c >= lo) & (c < hi)


def day_key(run_date: str | _dt.date) -> str:
    """``yyyyMMdd`` text for a run date given as a date, ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    return _as_date(run_date).strftime("%Y%m%d")


def day_minus(day: str, days: int) -> str:
    """``yyyyMMdd`` text ``days`` calendar days before ``day``."""
    return (_as_date(day) - _dt.timedelta(days=days)).strftime("%Y%m%d")
