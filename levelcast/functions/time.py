"""Time bins and calendar fields in UTC. A bin index is the number of whole steps since the Unix epoch."""

from datetime import UTC, datetime, timedelta

from levelcast.functions.sql import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware - EPOCH) // timedelta(microseconds=1)


def instant(moment: datetime | None) -> str:
    """Build a timestamp literal."""
    return (
        "timestamp(NULL)"
        if moment is None
        else f"timestamp_micros({epoch_micros(moment)}L)"
    )


def plus_minutes(timestamp: str, minutes: int) -> str:
    return (
        f"timestamp_micros(unix_micros({timestamp}) + {minutes * MICROS_PER_MINUTE}L)"
    )


def bin_index(timestamp: str, step_minutes: int) -> str:
    """Return the index of the bin that contains ``timestamp``. The bin start is inclusive."""
    return floor_div(f"unix_micros({timestamp})", step_minutes * MICROS_PER_MINUTE)


def bin_start(bin_idx: str, step_minutes: int) -> str:
    return f"timestamp_micros(({bin_idx}) * {step_minutes * MICROS_PER_MINUTE}L)"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int({bin_index(timestamp, MINUTES_PER_DAY)}))"


def utc_hour(timestamp: str) -> str:
    return f"int(pmod({bin_index(timestamp, MINUTES_PER_HOUR)}, 24))"


def utc_weekday(timestamp: str) -> str:
    """Return the UTC day of the week, where Monday is 0 and Sunday is 6."""
    return f"int(pmod({bin_index(timestamp, MINUTES_PER_DAY)} + {EPOCH.weekday()}, 7))"
