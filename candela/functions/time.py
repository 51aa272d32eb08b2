"""Event-time expressions on ``TIMESTAMP_NTZ`` columns.

All timestamps are UTC wall-clock values without a zone, so every expression
here is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.functions.numeric import is_finite

def epoch() -> Column:
    """The Unix epoch as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# A timestamp counts microseconds in 64 bits; epoch seconds outside this range
# don't fit and are treated like non-finite values.
_MIN_EPOCH_S = -9223372036854.0
_MAX_EPOCH_S = 9223372036854.0


def epoch_to_ts(epoch_s: Column) -> Column:
    """Epoch seconds (double) to a UTC ``TIMESTAMP_NTZ``, truncating toward zero.

    NULL, NaN, infinite or out-of-range values give NULL.
    """
    usable = is_finite(epoch_s) & (epoch_s >= _MIN_EPOCH_S) & (epoch_s <= _MAX_EPOCH_S)
    seconds = F.when(usable, epoch_s.try_cast("long"))
    return F.timestamp_add("SECOND", seconds, epoch())


def ts_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a ``TIMESTAMP_NTZ`` (read as UTC).

    ``unix_timestamp`` reads a ``TIMESTAMP_NTZ`` as UTC; ``timestamp_diff``
    would route it through the session time zone.
    """
    return F.unix_timestamp(ts)


def epoch_to_ts_micros(epoch_s: Column) -> Column:
    """Epoch seconds to a UTC ``TIMESTAMP_NTZ`` keeping microseconds (NULL if not finite)."""
    usable = is_finite(epoch_s) & (epoch_s >= _MIN_EPOCH_S) & (epoch_s <= _MAX_EPOCH_S)
    micros = F.when(usable, (epoch_s * F.lit(1e6)).try_cast("long"))
    return F.timestamp_add("MICROSECOND", micros, epoch())


def truncate_ts(ts: Column, unit_seconds: int) -> Column:
    """Start of the ``unit_seconds``-long slot holding ``ts`` (minute = 60, hour = 3600)."""
    secs = ts_seconds(ts)
    return F.timestamp_add("SECOND", secs - F.pmod(secs, F.lit(unit_seconds)), epoch())


def calendar_parts(ts: Column) -> dict[str, Column]:
    """UTC year, month, day of month, hour and weekday (1 = Sunday ... 7 = Saturday)."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
    }


def ntz_literal(value) -> Column:
    """A Python ``datetime`` as a ``TIMESTAMP_NTZ`` literal.

    ``F.lit(datetime)`` would make a zoned ``TIMESTAMP`` through the Python
    process's time zone; this keeps the wall-clock value as it is.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
