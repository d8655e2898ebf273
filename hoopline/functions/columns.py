"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time handling never depends on the session time zone: dates
and texts of timestamps are computed from epoch microseconds in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Upper-cased fragments of a fetch error that mean "rate limited, try again".
RATE_LIMIT_MARKERS = ["TOO MANY REQUESTS", "429", "RATE LIMIT"]

# Text that stands in for NULL inside a surrogate key, so that NULL and ''
# give different keys.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Labels of actual against predicted points.
PLUS, MINUS, MEETS = "PLUS", "MINUS", "MEETS"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_time(at: dt.datetime | str | None = None) -> Column:
    """A run's time as a timestamp literal.

    ``None`` means the statement's current time. A naive datetime or a text
    ``yyyy-MM-dd HH:mm:ss[.ffffff]`` is read as UTC.
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (at - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` text of a timestamp in UTC."""
    micros = F.unix_micros(col_of(ts))
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        utc_date(ts).cast("string"),
        (of_day / 3_600_000_000).cast("int"),
        ((of_day / 60_000_000) % 60).cast("int"),
        ((of_day / 1_000_000) % 60).cast("int"),
        (of_day % 1_000_000).cast("int"),
    )


def parse_utc_timestamp(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as a UTC time; NULL if malformed."""
    t = col_of(text)
    well_formed = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z")
    return F.when(well_formed, F.concat(t, F.lit("Z")).try_cast("timestamp"))


def round_to_long(c: str | Column) -> Column:
    """Round half away from zero, then make a 64-bit integer."""
    return F.round(col_of(c), 0).try_cast("long")


def surrogate_key(*cols: str | Column) -> Column:
    """Hex MD5 of the columns as text, joined with '-'; NULLs get a marker."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def clean_name(c: str | Column) -> Column:
    """A name without white space at its ends and with single spaces inside;
    any Unicode white space counts."""
    return F.trim(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def performance_label(actual: str | Column, predicted: str | Column) -> Column:
    """PLUS above the prediction, MINUS below, otherwise MEETS (NULLs too)."""
    a, p = col_of(actual), col_of(predicted)
    return F.when(a > p, F.lit(PLUS)).when(a < p, F.lit(MINUS)).otherwise(F.lit(MEETS))


def fetch_outcome(error: str | Column) -> Column:
    """'ok' without error, 'retry' for a rate limit, otherwise 'skip'."""
    e = col_of(error)
    upper = F.upper(e)
    limited = None
    for marker in RATE_LIMIT_MARKERS:
        hit = upper.contains(marker)
        limited = hit if limited is None else (limited | hit)
    return (
        F.when(e.isNull(), F.lit("ok"))
        .when(limited, F.lit("retry"))
        .otherwise(F.lit("skip"))
    )


def page_url(template: str, team: str | Column, year: str | Column) -> Column:
    """Format a page address or landing name from team and season."""
    return F.format_string(template, col_of(team), col_of(year))
