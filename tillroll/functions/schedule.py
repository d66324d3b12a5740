"""The daily load schedule and the run a timestamp belongs to.

The warehouse job runs once a day at noon, active from 2015-03-12 without
an end date.  Run ``D`` picks up everything stamped in
``[D-1 12:00:00, D 12:00:00)``, so a row stamped exactly at noon waits for
the next day's run and rows older than the first run fall into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schedule of the daily job: every day at 12:00:00, from 2015-03-12 on, no end.
RUN_AT = "12:00:00"
FIRST_RUN = dt.date(2015, 3, 12)
LAST_RUN = None


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def run_at_seconds(run_at: str = RUN_AT) -> int:
    hours, minutes, seconds = (int(part) for part in run_at.split(":"))
    return hours * 3600 + minutes * 60 + seconds


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal (keeps comparisons pushable to Parquet)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_lit(value: dt.date | str) -> Column:
    return F.expr(f"DATE '{_as_date(value).isoformat()}'")


def cutoff(run_date: dt.date | str, run_at: str = RUN_AT) -> dt.datetime:
    """The moment run ``run_date`` starts: rows stamped before it are seen."""
    day = _as_date(run_date)
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=run_at_seconds(run_at))


def raw_run_date(ts: Column | str, run_at: str = RUN_AT) -> Column:
    """Date of the first run at or after ``ts``, ignoring the active period."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    shift = 86400 - run_at_seconds(run_at)
    return F.to_date(ts + F.expr(f"INTERVAL '{shift}' SECOND"))


def load_date(ts: Column | str, run_at: str = RUN_AT,
              first_run: dt.date | str | None = FIRST_RUN,
              last_run: dt.date | str | None = LAST_RUN) -> Column:
    """Date of the noon run that picks up a row stamped ``ts``.

    Rows before ``first_run`` go to it; rows after ``last_run`` and rows
    with a null stamp get null.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = raw_run_date(ts, run_at)
    if first_run is not None:
        day = F.when(ts.isNotNull(), F.greatest(day, date_lit(first_run)))
    if last_run is not None:
        day = F.when(day <= date_lit(last_run), day)
    return day


def batch_filter(ts: Column | str, run_date: dt.date | str, run_at: str = RUN_AT,
                 first_run: dt.date | str | None = FIRST_RUN) -> Column:
    """Rows of run ``run_date`` as a plain range on ``ts`` (pushable to the scan)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = _as_date(run_date)
    upper = ts < ntz(cutoff(day, run_at))
    first = _as_date(first_run)
    if first is not None and day < first:
        return F.lit(False)
    if first is not None and day == first:
        return upper
    return (ts >= ntz(cutoff(day - dt.timedelta(days=1), run_at))) & upper


def yyyymm(day: Column | str) -> Column:
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 100 + F.month(day)).cast("int")


def months_between_yyyymm(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both ``yyyyMM`` ints)."""
    return ((F.floor(later / 100) * 12 + later % 100) - (F.floor(earlier / 100) * 12 + earlier % 100)).cast("int")
