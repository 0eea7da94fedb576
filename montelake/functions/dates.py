"""Dates and durations that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_minute(ts) -> Column:
    """The start of the whole UTC minute holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def _date_literal(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def stamp_date(df: DataFrame, name: str = "processing_date", as_of=None) -> DataFrame:
    """Give every row the processing date.

    ``as_of`` pins the date; without it the current date in the session time
    zone is used, folded to one literal per query. A column of the same name,
    in any letter case, is replaced at its position.
    """
    value = _date_literal(as_of)
    existing = [c for c in df.columns if c.lower() == name.lower()]
    if existing:
        return df.select([value.alias(name) if c in existing else F.col(f"`{c}`")
                          for c in df.columns if not (c in existing and c != existing[0])])
    return df.withColumn(name, value)
