"""Column expressions for handling missing values and sensor error codes, and for normalizing text."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, nanvl, split, trim, when

from rotorwear.functions import ColumnOrName, as_column

# Sentinel value that sensors report when a measurement fails.
SENSOR_ERROR = 999.0


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass a ``>`` filter."""
    return nanvl(value, lit(None))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))


def sensor_value(value: ColumnOrName, error_value: float = SENSOR_ERROR) -> Column:
    """Return the sensor reading, or null if it is NaN or equals ``error_value``."""
    reading = nan_to_null(value)
    return when(reading != error_value, reading)


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace values smaller in magnitude than ``tolerance`` with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def all_not_null(*values: ColumnOrName) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(and_, (as_column(value).isNotNull() for value in values))


def constant_array(numbers: Iterable[float]) -> Column:
    """Build a constant array of doubles, avoiding the per-element JVM call that ``lit`` would make."""
    return split(lit(",".join(repr(float(number)) for number in numbers)), ",").cast(
        "array<double>"
    )


def normalize_text(value: ColumnOrName) -> Column:
    """Trim and lowercase text, such as manually entered labels."""
    return lower(trim(value))
