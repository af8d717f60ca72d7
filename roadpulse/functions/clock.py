"""Local days and hours, independent of the Spark session's time zone.

Stored times are instants. Days and hours are those of a named zone (the road
network's), so every helper takes the zone explicitly and never relies on
``spark.sql.session.timeZone``:

* Day filters compare the bare time column with constant instants computed here,
  so Parquet sees a plain range predicate and can skip row groups.
* Grouping keys are derived from the local wall clock as integer microseconds,
  which keeps the arithmetic exact and inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import ZONE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_date(day: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def local_midnight(day: dt.date | str, tz: str = ZONE) -> dt.datetime:
    """The UTC instant at which ``day`` starts in zone ``tz``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)


def day_bounds(day: dt.date | str, tz: str = ZONE) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[start, end)`` UTC instants of a local day."""
    d = as_date(day)
    return local_midnight(d, tz), local_midnight(d + dt.timedelta(days=1), tz)


def in_local_day(ts: Column | str, day: dt.date | str, tz: str = ZONE) -> Column:
    """``ts`` lies in the local day: a constant range, so it reaches the scan."""
    lo, hi = day_bounds(day, tz)
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def since_local_midnight(ts: Column | str, day: dt.date | str, tz: str = ZONE) -> Column:
    """``ts`` at or after local midnight of ``day``, with no upper bound."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c >= F.lit(local_midnight(day, tz))


def rows_of_day(df: DataFrame, ts: str, day: dt.date | str, tz: str = ZONE, open_ended: bool = False) -> DataFrame:
    """Rows whose ``ts`` lies in the local day (or from its midnight on, when open-ended).

    When the input is the day-partitioned log (a ``day`` partition column
    holding a local date), a predicate on ``day`` is added as well so that
    whole partitions are skipped; it keeps one day either side, which is
    correct for any zone the partitions were cut in.
    """
    d = as_date(day)
    cond = since_local_midnight(ts, d, tz) if open_ended else in_local_day(ts, d, tz)
    if "day" in df.columns:
        lo = F.lit(d - dt.timedelta(days=1))
        part = F.col("day") >= lo if open_ended else F.col("day").between(lo, F.lit(d + dt.timedelta(days=1)))
        cond = cond & part
    return df.where(cond)


def wall_micros(ts: Column | str, tz: str = ZONE) -> Column:
    """Local wall-clock time of an instant, as microseconds since the local epoch.

    ``from_utc_timestamp`` shifts by the zone's offset at that instant; reading the
    result back with ``unix_micros`` gives a plain number that no longer depends on
    the session zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(F.from_utc_timestamp(c, tz))


def local_day(ts: Column | str, tz: str = ZONE) -> Column:
    """Local calendar date of an instant (``DateType``)."""
    w = wall_micros(ts, tz)
    days = ((w - F.pmod(w, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column | str, tz: str = ZONE) -> Column:
    """Local hour of day, 0 to 23 (``int``)."""
    w = wall_micros(ts, tz)
    return (F.pmod(w, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("long").cast("int")


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole microseconds (``long``)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(a) - F.unix_micros(b)


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def format_instant(ts: Column | str, tz: str = ZONE, sep: str = " ", fraction: str = "auto") -> Column:
    """Render an instant as local ``yyyy-MM-dd HH:mm:ss[.ffffff]+HH:MM``.

    ``fraction="auto"`` leaves the microseconds out when they are zero, as the
    daily reports do; ``"always"`` writes all six digits, as the wire format does.
    The text is built from integer fields, so it is the same under any session zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    w = wall_micros(c, tz)
    tod = F.pmod(w, F.lit(MICROS_PER_DAY))
    date_text = local_day(c, tz).cast("string")
    hh = (tod / F.lit(MICROS_PER_HOUR)).cast("long")
    mm = F.pmod((tod / F.lit(MICROS_PER_MINUTE)).cast("long"), F.lit(60))
    ss = F.pmod((tod / F.lit(MICROS_PER_SECOND)).cast("long"), F.lit(60))
    us = F.pmod(tod, F.lit(MICROS_PER_SECOND))
    frac_text = F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))
    if fraction == "auto":
        frac_text = F.when(us == 0, F.lit("")).otherwise(frac_text)
    offset_min = ((w - F.unix_micros(c)) / F.lit(MICROS_PER_MINUTE)).cast("long")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    off_abs = F.abs(offset_min)
    offset_text = F.concat(sign, _two((off_abs / F.lit(60)).cast("long")), F.lit(":"), _two(F.pmod(off_abs, F.lit(60))))
    return F.when(
        c.isNotNull(),
        F.concat(date_text, F.lit(sep), _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss), frac_text, offset_text),
    )


def format_iso_utc(ts: Column | str) -> Column:
    """ISO-8601 in UTC with offset ``+00:00`` and all six fraction digits."""
    return format_instant(ts, tz="UTC", sep="T", fraction="always")
