"""Date-text parsing and zone-free timestamp arithmetic.

Incident dates are exported as US 12-hour wall-clock text, ``MM/dd/yyyy hh:mm:ss AM``, with no
zone.  They are read into ``TIMESTAMP_NTZ`` so that no session time zone can shift them.  A text
that is not exactly of that form -- one-digit fields, padding, 13 PM, 30 February, seconds 60 --
gives null rather than an error, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second AM|PM, each number with exactly the digits shown.
DATE_TEXT_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """``TIMESTAMP_NTZ`` of a ``MM/dd/yyyy hh:mm:ss AM`` text, or null when it is not valid.

    One full-match check guards the text; its parts then stand at fixed places.
    """
    t = _col(text)

    def part(start: int, length: int = 2) -> Column:
        return F.substring(t, start, length).try_cast("int")

    h12, minute, second = part(12), part(15), part(18)
    pm = F.upper(F.substring(t, 21, 2)) == F.lit("PM")
    hour24 = (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    valid_clock = h12.between(1, 12) & minute.between(0, 59) & second.between(0, 59)
    return F.when(
        t.rlike(DATE_TEXT_PATTERN) & valid_clock,
        F.try_make_timestamp_ntz(part(7, 4), part(1), part(4), hour24, minute, second),
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (wall-clock ``TIMESTAMP_NTZ``); null when either is null."""
    micros = F.unix_micros(ntz_to_instant(end)) - F.unix_micros(ntz_to_instant(start))
    return micros.cast("double") / F.lit(3.6e9)


def ntz_to_instant(ts: str | Column) -> Column:
    """Read a wall-clock ``TIMESTAMP_NTZ`` as the same wall clock in UTC (a ``TIMESTAMP``).

    Watermarks and time windows need ``TIMESTAMP``.  The instant is built from the wall-clock
    fields with an explicit UTC zone, so no session time zone (and no daylight-saving gap in
    it) can move it.
    """
    t = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), seconds, F.lit("UTC")
    )


def instant_to_ntz(ts: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`: the UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())
