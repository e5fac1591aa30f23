"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

DEFAULT_AS_OF = datetime(2026, 4, 25, 12, 0, 0, tzinfo=timezone.utc)


def instant(value: datetime) -> datetime:
    """Read a naive datetime as UTC."""
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def utc_day_number(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant; NULL stays NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_today(as_of: datetime) -> date:
    return instant(as_of).astimezone(timezone.utc).date()


def minutes_before(as_of: datetime, minutes: Column) -> Column:
    """``as_of`` minus a whole number of minutes, as an instant."""
    base = int(instant(as_of).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(base) - minutes.cast("bigint") * F.lit(MICROS_PER_MINUTE))


def utc_text(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC, e.g. 2026-04-15T08:00:00.000000Z."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        utc_date(ts).cast("string"),
        (of_day / 3_600_000_000).cast("int"),
        F.pmod(of_day / 60_000_000, F.lit(60)).cast("int"),
        F.pmod(of_day / 1_000_000, F.lit(60)).cast("int"),
        F.pmod(of_day, F.lit(1_000_000)).cast("int"),
    )
