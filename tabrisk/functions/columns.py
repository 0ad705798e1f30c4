"""Small column helpers: NaN handling, seeded hashes, UTC dates and timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turns NaN into null so that comparisons, counts and moments skip it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def as_double(c: Column | str) -> Column:
    """Cast to double with NaN as null."""
    return nan_to_null(col_of(c).cast("double"))


def seeded_digest(seed: int | str, key: Column | str) -> Column:
    """Lower-case hex md5 of the text '<seed>:<key>' (key in decimal): a reproducible sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def digest_prefix_number(digest: Column) -> Column:
    """The first 15 hex digits of a digest as a number; ascending with the digest's text order."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, with `default` when the denominator is zero or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if default is None else F.coalesce(value, F.lit(default))
