"""Calendar days that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    micros = F.unix_micros(timestamp)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))
