"""Delivery arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed days from ``start`` to ``end``, truncated toward zero.

    23 hours across midnight is 0 days and minus 30.5 days is -30: this counts
    elapsed time, unlike ``datediff``, which counts calendar midnights.
    NULL when either side is NULL.  Subtracting two TIMESTAMP_NTZ values
    gives a day-time interval without any time zone, so the result does not
    depend on the session's zone or its daylight-saving rules.
    """
    return F.extract(F.lit("DAY"), end - start).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (fractions kept), independent of the session zone."""
    return (end - start).cast("decimal(24,6)").cast("double")


def as_of_column(as_of: str | dt.date | None) -> Column:
    """The reference date at midnight, as TIMESTAMP_NTZ (default: today)."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return day.cast("timestamp_ntz")


def delay_flag(delivered: Column, estimated: Column, as_of: str | dt.date | None) -> Column:
    """1 when delivered strictly after the estimate, or still undelivered past it.

    An order without a delivery time counts as late when its estimate lies
    before ``as_of`` at midnight.  Everything else is 0, also a NULL estimate.
    The flag compares full timestamps: nine hours late is late even though the
    whole-day deviation is 0.
    """
    return (
        F.when(delivered > estimated, F.lit(1))
        .when(delivered.isNull() & (estimated < as_of_column(as_of)), F.lit(1))
        .otherwise(F.lit(0))
    )


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as DATE."""
    return F.trunc(ts.cast("date"), "month")


_EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a TIMESTAMP_NTZ, whatever the session's zone."""
    return ((ts - F.lit(_EPOCH).cast("timestamp_ntz")).cast("decimal(24,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """The TIMESTAMP_NTZ of :func:`epoch_micros`."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def event_clock(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as TIMESTAMP, which watermarks need, read as UTC."""
    return F.timestamp_micros(epoch_micros(ts))
