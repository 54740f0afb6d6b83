"""Log transforms, deterministic pseudorandom values, and aggregates that handle constant input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expm1,
    lit,
    log1p,
    regr_slope,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from rotorwear.functions import ColumnOrName
from rotorwear.functions.values import nan_to_null

DEFAULT_SEED = 42


def log1p_total(total: ColumnOrName) -> Column:
    """Apply ``ln(1 + total)`` to compress long-tailed wear totals. NaN and values of -1 or less become null."""
    return log1p(nan_to_null(total))


def inverse_log1p(value: ColumnOrName) -> Column:
    """Invert :func:`log1p_total`."""
    return expm1(value)


def deterministic_uniform(
    *keys: ColumnOrName, purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the keys, purpose and seed to a uniform pseudorandom value in [0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    Different ``purpose`` values produce independent draws.
    """
    top_bits = shiftrightunsigned(xxhash64(lit(f"{purpose}:{seed}"), *keys), 11)
    return top_bits / float(2**53)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group contains more than one distinct value.

    Variance is unreliable for this check: merging partial aggregates can leave it slightly above 0 for a constant.
    """
    return F.min(value) < F.max(value)


def population_std(value: ColumnOrName) -> Column:
    """Return a group's population standard deviation: exactly 0 if constant, null if it has no values."""
    return when(~has_multiple_values(value), 0.0).otherwise(stddev_pop(value))


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return a group's least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(has_multiple_values(x), regr_slope(y, x))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant. Assumes no missing values."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
