"""Vote-time parsing and time arithmetic.

Vote times are wall-clock text without a zone: ``YYYY-MM-DD HH:MM:SS`` with an optional
fraction. The fraction may have lost its trailing zeros, down to a bare ``.`` when all of its
digits were zero; that shape reads as a whole second. Digits past the sixth are cut, not
rounded. Anything else (a bare date, a ``T`` separator, surrounding spaces, 30 February) is
malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a vote time, checked before casting (a bare cast accepts far more).
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{0,9})?\z"
# Shape of a whole-second time without any fraction part.
WHOLE_SECOND_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _cast_shaped(c: Column) -> Column:
    # Keep at most six fraction digits (19 + "." + 6 = 26 characters), drop a bare final dot,
    # then cast; try_cast yields null for impossible calendar values such as 30 February.
    trimmed = F.regexp_replace(F.substring(c, 1, 26), r"\.\z", "")
    return F.when(c.rlike(TIME_SHAPE), trimmed.try_cast("timestamp_ntz"))


def lenient_time(c: Column) -> Column:
    """Parse a vote time; null or malformed text gives null."""
    return _cast_shaped(c)


def strict_time(c: Column) -> Column:
    """Parse a vote time; null stays null and malformed text fails the job."""
    parsed = _cast_shaped(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("malformed vote time: '"), c, F.lit("'"))).cast("timestamp_ntz"))
    )


def whole_second_text(c: Column) -> Column:
    """True where the text is a whole-second time with no fraction part."""
    return c.rlike(WHOLE_SECOND_SHAPE)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, independent of any time zone.

    The wall-clock fields are read as written and placed in UTC, so the session time zone and
    its daylight-saving gaps never move a vote time.
    """
    return F.unix_micros(
        F.make_timestamp_ltz(
            F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
            F.extract(F.lit("SECOND"), ts), F.lit("UTC"),
        )
    )


def micros_between(start: Column, end: Column) -> Column:
    """Exact wall-clock microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def floor_days(micros: Column) -> Column:
    """Whole days in a microsecond span, rounded down also when negative (-12 h gives -1)."""
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def minus_one_year(ts: Column) -> Column:
    """One calendar year earlier, keeping the time of day; 29 February maps to 28 February."""
    return ts - F.expr("INTERVAL 1 YEAR")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a wall-clock time, computed without any time zone.

    ``date_trunc`` and ``date_format`` pass through the session time zone and move wall-clock
    times that fall into a daylight-saving gap; the time's own text keeps it as written.
    """
    return F.to_timestamp_ntz(F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")))


def month_text(ts: Column) -> Column:
    """Calendar month of a wall-clock time as ``YYYY-MM``, without any time zone."""
    return F.substring(ts.cast("string"), 1, 7)
