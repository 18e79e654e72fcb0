"""Instants: strict ISO-8601 parsing, UTC anchors and bucket arithmetic.

All arithmetic works on microseconds since the epoch, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A full instant: date, 'T', time with optional fraction, and a zone (Z or +hh:mm).
ISO_INSTANT_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})$"
)
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_iso_instant(text: Column) -> Column:
    """The instant a text names, or null when it is not a full ISO-8601 instant.

    The shape is checked first, so bare dates and zone-less times are refused;
    the parse then refuses impossible dates such as 2026-02-30.  Fractions
    beyond microseconds are cut.
    """
    return F.when(text.rlike(ISO_INSTANT_REGEX), F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT)))


def to_utc_datetime(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: str | datetime) -> int:
    dt = to_utc_datetime(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant_literal(value: str | datetime, shift: timedelta = timedelta(0)) -> Column:
    """A constant timestamp column for an instant, folded by the optimizer."""
    micros = epoch_micros(value) + int(shift / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the fixed-size bucket holding ts, aligned to the epoch (UTC)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def ceil_to(ts: Column, micros: int) -> Column:
    """Smallest bucket boundary at or after ts, aligned to the epoch (UTC)."""
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(micros))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + F.lit(micros)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_text(ts: Column, spark: SparkSession, pattern: str) -> Column:
    """Render an instant as UTC wall-clock text, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone") or "UTC"
    if zone in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        return F.date_format(ts, pattern)
    wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def iso_utc_text(ts: Column, spark: SparkSession) -> Column:
    """ISO-8601 UTC text ending in 'Z', with a fraction only when it is not zero."""
    frac = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    base = utc_text(ts, spark, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(frac == 0, F.concat(base, F.lit("Z"))).otherwise(
        F.concat(base, F.lit("."), fraction, F.lit("Z"))
    )
