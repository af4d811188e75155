"""Date expressions.

Delivered date texts are parsed strictly: after trimming surrounding white
space, the text must be a four-digit year, a month and a day of one or two
digits joined by hyphens, and name a real calendar date.  Anything else gives
null, never an error, so a malformed row survives cleaning with a null date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_SURROUNDING_SPACE = r"^\s+|\s+$"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def parse_date_text(text: Column | str) -> Column:
    """Strictly parse ``YYYY-M-D`` text (one- or two-digit month and day) to a date."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, _SURROUNDING_SPACE, "")
    return F.when(trimmed.rlike(_DATE_SHAPE), F.try_to_date(trimmed, "yyyy-M-d"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_date(ts: Column | str, minutes_west: Column | int) -> Column:
    """Calendar date of a timestamp at a fixed offset given in minutes west of UTC.

    A trend request's ``tz_offset_min`` of 360 means UTC-6, the convention of
    browser time-zone offsets.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    off = minutes_west if isinstance(minutes_west, Column) else F.lit(minutes_west)
    micros = F.unix_micros(c) - off.cast("long") * F.lit(_MICROS_PER_MINUTE)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
