"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_HOUR_US = 3_600_000_000
_DAY_S = 86_400


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def floor_to(ts: Column, micros: int) -> Column:
    """``ts`` truncated to a whole multiple of ``micros`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_S * 1_000_000)).cast("int"))


ISO_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z\z"


def parse_iso_utc(text: Column) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]Z`` as an instant; NULL otherwise.

    The text must match exactly (no trimming) and name a real calendar time.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_UTC, i).try_cast("int")

    seconds = F.concat(F.regexp_extract(text, ISO_UTC, 6), F.regexp_extract(text, ISO_UTC, 7)).try_cast("decimal(8,6)")
    matched = text.rlike(ISO_UTC)
    stamp = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), seconds, F.lit("UTC"))
    return F.when(matched & (part(6) < 60), stamp)
