"""UTC text for instants, independent of the session time zone.

``date_format`` renders a TIMESTAMP in the session time zone; these build the
text from epoch microseconds instead, so output is UTC wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _parts(ts: Column) -> tuple[Column, Column]:
    us = F.unix_micros(ts.cast("timestamp"))
    return F.floor(us / F.lit(_DAY_US)).cast("int"), F.pmod(us, F.lit(_DAY_US))


def utc_clock(ts: Column) -> Column:
    """HH:mm:ss of the instant in UTC."""
    _, of_day = _parts(ts)
    secs = F.floor(of_day / F.lit(1_000_000)).cast("bigint")
    return F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                           F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)).cast("int"))


def utc_iso(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSSSSSZ of the instant in UTC."""
    day, of_day = _parts(ts)
    date_text = F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")
    micros = F.pmod(of_day, F.lit(1_000_000)).cast("int")
    return F.concat(date_text, F.lit("T"), utc_clock(ts), F.lit("."), F.lpad(micros.cast("string"), 6, "0"),
                    F.lit("Z"))
