"""Column expressions for provider time texts and local-time rendering.

Provider and export times are ISO local times: a date, a space or 'T', a
time with optional seconds, then an offset, 'Z', or nothing. Without an
offset the text is the wall time of the area's zone; a repeated autumn wall
time takes the earlier offset and a skipped spring one moves forward, which
is how ``make_timestamp`` resolves zoned local times. Parsing never depends
on the session time zone. Rendering helpers assume the session runs in UTC,
which :func:`ensure_utc_session` sets.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ISO_LOCAL_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
                     r"(?::([0-9]{2}))?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ensure_utc_session(spark: SparkSession) -> None:
    """Render and bucket times in UTC, whatever the caller's session used."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def parse_local_time(text, zone) -> Column:
    """Instant of an ISO local time text; null when unreadable or impossible.

    One regular-expression test validates the layout; the fields then sit at
    fixed positions and are cut out with ``substring``.
    """
    t = F.trim(_col(text))
    matches = t.rlike(ISO_LOCAL_PATTERN)
    has_secs = F.substring(t, 17, 1) == ":"
    secs = F.when(has_secs, F.substring(t, 18, 2).cast("int")).otherwise(F.lit(0))
    offset = F.when(has_secs, F.substring(t, 20, 6)).otherwise(F.substring(t, 17, 6))
    offset_ok = (offset == "") | (offset == "Z") | (
        (F.substring(offset, 2, 2).cast("int") <= 18) & (F.substring(offset, 5, 2).cast("int") <= 59))
    tz = (F.when(offset == "Z", F.lit("UTC"))
          .when(offset != "", offset)
          .otherwise(_col(zone)))
    ts = F.try_make_timestamp(F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"),
                              F.substring(t, 9, 2).cast("int"), F.substring(t, 12, 2).cast("int"),
                              F.substring(t, 15, 2).cast("int"), secs.cast("decimal(8,6)"), tz)
    return F.when(matches & offset_ok & (secs <= 59) & tz.isNotNull(), ts)


def local_wall(ts, zone) -> Column:
    """The instant shifted so that UTC rendering shows the zone's wall time."""
    return F.from_utc_timestamp(_col(ts), _col(zone))


def offset_text(ts, zone) -> Column:
    """The zone's UTC offset at the instant, as +HH:MM."""
    secs = (F.unix_micros(local_wall(ts, zone)) - F.unix_micros(_col(ts))) / F.lit(1_000_000)
    secs = secs.cast("long")
    sign = F.when(secs < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(secs)
    return F.concat(sign, F.lpad((a / 3600).cast("long").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(((a % 3600) / 60).cast("long").cast("string"), 2, "0"))


def offset_suffix(ts, zone) -> Column:
    """The offset as exports write it: +HH:MM, or Z when it is zero."""
    return F.regexp_replace(offset_text(ts, zone), r"^\+00:00$", "Z")


def format_local(ts, zone, pattern: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """Wall time of the instant in the zone, without offset."""
    return F.date_format(local_wall(ts, zone), pattern)


def format_local_with_offset(ts, zone, sep: str = " ") -> Column:
    """'yyyy-MM-dd HH:mm:ss+HH:MM' in the zone (the raw export time layout)."""
    return F.concat(format_local(ts, zone, f"yyyy-MM-dd'{sep}'HH:mm:ss"), offset_text(ts, zone))


def hours_between(later, earlier) -> Column:
    """(later - earlier) in fractional hours."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def days_between(later, earlier) -> Column:
    """(later - earlier) in fractional days."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(86_400_000_000.0)


def hour_floor(ts) -> Column:
    """Start of the UTC hour holding the instant (session-independent)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_day(ts) -> Column:
    """UTC calendar date of the instant (session-independent)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def add_seconds(ts, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(round(seconds * 1_000_000))))
