"""Date and time expressions for fleet timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    minute,
    trunc,
    unix_date,
    window,
)

from rotorwear.functions import ColumnOrName, as_column

SLOT_MINUTES = 10
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR
DAYS_PER_YEAR = 365.25


def to_day(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_day(ts), "month")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def slot_start(ts: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Return the start of the tumbling window containing ``ts``. Spark drops rows where ``ts`` is null."""
    return window(ts, f"{minutes} minutes")["start"]


def first_slot_of_day(day: ColumnOrName) -> Column:
    """Return the index of a date's first ten-minute slot, counted from the Unix epoch."""
    return unix_date(day).cast("long") * SLOTS_PER_DAY


def slot_number(ts: ColumnOrName) -> Column:
    """Return the index of the ten-minute slot containing ``ts``, counted from the Unix epoch."""
    return (
        first_slot_of_day(to_day(ts))
        + hour(ts) * SLOTS_PER_HOUR
        + floor(minute(ts) / SLOT_MINUTES)
    )


def turbine_age(day: ColumnOrName, cod_date: ColumnOrName = "cod_date") -> Column:
    """Return the number of days since commissioning, negative for earlier dates."""
    return datediff(day, cod_date)


def life_year(day: ColumnOrName, cod_date: ColumnOrName = "cod_date") -> Column:
    """Return a date's 1-based operating year (365 days each), or 0 or less before commissioning."""
    return (1 + floor(turbine_age(day, cod_date) / 365)).cast("int")
