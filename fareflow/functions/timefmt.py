"""Time conversions as column expressions.

Wall-clock values are TIMESTAMP_NTZ and instants are TIMESTAMP.  Conversions
between them go through epoch microseconds with explicit UTC arithmetic, so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Text layout of green trip times and of the typed tables.
WALLCLOCK_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Three-letter English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]
# Three-letter English weekday abbreviations, Monday to Sunday.
WEEKDAY_ABBREVIATIONS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_instant(ms) -> Column:
    """Epoch milliseconds -> instant (TIMESTAMP), exact to the millisecond."""
    return F.timestamp_millis(_col(ms))


def micros_to_utc_wallclock(us) -> Column:
    """Epoch microseconds -> UTC wall-clock TIMESTAMP_NTZ."""
    return F.expr(EPOCH_NTZ) + _col(us) * F.expr("INTERVAL '0.000001' SECOND")


def millis_to_utc_wallclock(ms) -> Column:
    """Epoch milliseconds -> UTC wall-clock TIMESTAMP_NTZ."""
    return micros_to_utc_wallclock(_col(ms) * F.lit(1000))


def wallclock_to_micros(ts) -> Column:
    """TIMESTAMP_NTZ read as UTC -> epoch microseconds."""
    since = _col(ts) - F.expr(EPOCH_NTZ)
    seconds = _whole_seconds(since)
    rest = since - seconds * F.expr("INTERVAL '1' SECOND")
    return seconds * 1_000_000 + _whole_seconds(rest * 1_000_000)


def _whole_seconds(interval: Column) -> Column:
    return interval.cast("interval second").cast("bigint")


def wallclock_to_millis(ts) -> Column:
    """TIMESTAMP_NTZ read as UTC -> whole epoch milliseconds, rounded down."""
    us = wallclock_to_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("bigint")


def instant_to_utc_wallclock(ts) -> Column:
    """Instant (TIMESTAMP) -> its UTC wall-clock time as TIMESTAMP_NTZ."""
    return micros_to_utc_wallclock(F.unix_micros(_col(ts)))


def utc_wallclock_to_instant(ts) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ -> the instant it names."""
    return F.timestamp_micros(wallclock_to_micros(ts))


def truncate_to_second(ts) -> Column:
    """Drop fractions of a second of a TIMESTAMP_NTZ (not rounded, also before 1970)."""
    return epoch_aligned_start(ts, 1)


def epoch_aligned_start(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long window, aligned to the epoch, holding ``ts`` (NTZ)."""
    width = seconds * 1_000_000
    us = wallclock_to_micros(ts)
    return micros_to_utc_wallclock(us - F.pmod(us, F.lit(width)))


def parse_wallclock(text) -> Column:
    """Text exactly ``yyyy-MM-dd HH:mm:ss`` -> TIMESTAMP_NTZ.

    NULL when the layout differs in any way (fractions, a ``T``, padding) or the
    date or time does not exist.
    """
    t = _col(text)
    return F.when(t.rlike(WALLCLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def format_wallclock(ts) -> Column:
    """TIMESTAMP_NTZ -> ``yyyy-MM-dd HH:mm:ss``, fractions dropped."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def parse_ctime(text) -> Column:
    """``Sun Mar  1 00:09:48 2026`` -> TIMESTAMP_NTZ.

    Weekday and month are three-letter English names in any case; the day may
    be space-padded, zero-padded or bare; runs of white space count as one.
    The weekday is not checked against the date.  NULL when the text does not
    match or the date does not exist.
    """
    t = F.regexp_replace(_col(text), r"\s+", " ")
    pattern = r"^([A-Za-z]{3}) ([A-Za-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) (\d{4})$"
    weekday = F.lower(F.regexp_extract(t, pattern, 1))
    month_name = F.lower(F.regexp_extract(t, pattern, 2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name)
    weekday_ok = F.array_contains(F.array(*[F.lit(d) for d in WEEKDAY_ABBREVIATIONS]), weekday)
    iso = F.format_string(
        "%s-%02d-%02d %s:%s:%s",
        F.regexp_extract(t, pattern, 7),
        month.cast("int"),
        F.regexp_extract(t, pattern, 3).cast("int"),
        F.regexp_extract(t, pattern, 4),
        F.regexp_extract(t, pattern, 5),
        F.regexp_extract(t, pattern, 6),
    )
    return F.when(t.rlike(pattern) & weekday_ok & (month > 0), parse_wallclock(iso))


def format_ctime(ts) -> Column:
    """TIMESTAMP_NTZ -> ctime text: ``Sun Mar  1 00:09:48 2026`` (day space-padded)."""
    c = _col(ts)
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAY_ABBREVIATIONS)), F.weekday(c) + 1)
    month = F.element_at(F.array(*map(F.lit, MONTH_ABBREVIATIONS)), F.month(c))
    return F.concat_ws(" ", F.initcap(weekday), F.initcap(month),
                       F.lpad(F.dayofmonth(c).cast("string"), 2, " "),
                       F.substring(c.cast("string"), 12, 8), F.year(c).cast("string"))
