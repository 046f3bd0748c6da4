"""Column expressions: transliteration, phone numbers, hex pictures, money."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: _dt.datetime | _dt.date) -> Column:
    """A wall-clock timestamp literal that does not depend on any time zone setting."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
