"""Time expressions.

Instants are carried as ``timestamp_ntz`` holding UTC wall-clock time, so no
result depends on the session or machine time zone.  Zones are always explicit
arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unix epoch as a UTC wall-clock text; literals are built as
# timestamp_ntz from text so no session or machine zone is involved.
EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_ntz() -> Column:
    """The Unix epoch as a ``timestamp_ntz`` literal."""
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")

_TRAILING_ZERO_OFFSET = r"\+00(:?00)?$"
# A date-time that still carries an explicit non-zero UTC offset.
_ZONED = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?[+-]\d{2}(:?\d{2})?\z"
_WALL_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
_WALL_CLOCK_WHOLE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_utc(ts: Column) -> Column:
    """An instant (``timestamp``) as UTC wall-clock ``timestamp_ntz``, without
    going through the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def parse_utc_timestamp(c: Column | str) -> Column:
    """Text such as ``2022-06-01 12:26:54.5+00`` to a UTC ``timestamp_ntz``.

    A trailing zero offset (``+00`` or ``+00:00``) is removed and the rest read
    as UTC wall-clock time.  Text with another explicit offset (``-05``,
    ``+05:30``) is read as that instant and converted to UTC, rather than
    having its offset silently dropped.  Text that is not a date-time gives
    NULL instead of failing the job.
    """
    stripped = F.regexp_replace(_col(c), _TRAILING_ZERO_OFFSET, "")
    zoned = instant_to_utc(stripped.try_cast("timestamp"))
    return F.when(stripped.rlike(_ZONED), zoned).otherwise(stripped.try_cast("timestamp_ntz"))


def parse_wall_clock(c: Column | str, fraction: bool = True) -> Column:
    """Strict ``YYYY-MM-DD HH:MM:SS[.f]`` text to ``timestamp_ntz``.

    Anything else (empty text, ``0000-00-00 00:00:00``, month 13, a day that
    does not exist, other layouts) gives NULL.
    """
    pattern = _WALL_CLOCK if fraction else _WALL_CLOCK_WHOLE_SECONDS
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of a UTC instant in a named zone (DST-aware)."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts)))


def local_midnight_utc(day: Column, zone: str) -> Column:
    """The UTC instant at which a calendar date starts in ``zone``."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))


def local_date_bounds(start: str | _dt.date, end: str | _dt.date, zone: str) -> tuple[Column, Column]:
    """Half-open UTC bounds ``[lo, hi)`` of the local dates ``start..end``.

    A filter on these bounds selects exactly the instants whose local date is in
    the inclusive range, and compares a bare column with constants, so it can be
    pushed into a scan of typed data.
    """
    start_d = _dt.date.fromisoformat(str(start))
    end_d = _dt.date.fromisoformat(str(end)) + _dt.timedelta(days=1)
    return (local_midnight_utc(F.lit(start_d), zone), local_midnight_utc(F.lit(end_d), zone))


def lookback_start(as_of: Column | str | _dt.date, days: int, zone: str) -> Column:
    """Local midnight of ``as_of - days`` in ``zone``, as a UTC instant."""
    if isinstance(as_of, (str, _dt.date)):
        as_of = F.lit(_dt.date.fromisoformat(str(as_of)))
    return local_midnight_utc(F.date_sub(as_of, days), zone)


def format_utc(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format a UTC ``timestamp_ntz`` (24-hour clock, milliseconds truncated)."""
    return F.date_format(_col(ts), pattern)


def epoch_seconds_to_date(c: Column | str, zone: str = "UTC") -> Column:
    """Epoch seconds to the calendar date in ``zone``."""
    ts = F.timestamp_add("SECOND", _col(c).cast("bigint"), epoch_ntz())
    return local_date(ts, zone)


def epoch_columns_to_date(df: DataFrame, cols: list[str], zone: str = "UTC") -> DataFrame:
    """Convert many epoch-second columns to dates in place, in one projection.

    Columns that are already dates pass through unchanged.
    """
    types = dict(df.dtypes)
    changes = {c: epoch_seconds_to_date(c, zone) for c in cols if types.get(c) != "date"}
    return df.withColumns(changes) if changes else df


def timestamp_to_epoch_decimal(c: Column | str) -> Column:
    """Wall-clock UTC text to epoch seconds as ``decimal(10,0)``, rounded half-up.

    Text that is not ``YYYY-MM-DD HH:MM:SS`` with an optional fraction gives NULL, and so does an instant beyond ten digits.
    """
    ts = parse_wall_clock(c)
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)
    return (micros.cast("decimal(20,0)") / F.lit(1_000_000)).try_cast("decimal(10,0)")
