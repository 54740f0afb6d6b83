"""Weather features derived from met mast measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, log, radians, sin, try_divide, when

from rotorwear.functions import ColumnOrName
from rotorwear.functions.values import nan_to_null, zero_if_negligible

# Icing is assumed below this temperature (Celsius) when the anemometers differ by more than this speed (m/s).
ICING_TEMPERATURE = 3.0
ICING_SPEED_GAP = 1.0


def icing_flag(
    temperature: ColumnOrName, heated_speed: ColumnOrName, plain_speed: ColumnOrName
) -> Column:
    """Return 1 if the heated and unheated anemometers disagree below the icing temperature.

    Return 0 otherwise, including when any input is missing.
    """
    is_cold = nan_to_null(temperature) < ICING_TEMPERATURE
    speeds_differ = (
        F.abs(nan_to_null(heated_speed) - nan_to_null(plain_speed)) > ICING_SPEED_GAP
    )
    return when(is_cold & speeds_differ, 1).otherwise(0)


def wind_shear(
    upper_speed: ColumnOrName, lower_speed: ColumnOrName, upper_m: float, lower_m: float
) -> Column:
    """Return the power-law wind shear exponent, or null unless both speeds are positive."""
    upper = nan_to_null(upper_speed)
    lower = nan_to_null(lower_speed)
    return when(
        (upper > 0) & (lower > 0),
        log(try_divide(upper, lower)) / math.log(upper_m / lower_m),
    )


def direction_components(degrees: ColumnOrName) -> tuple[Column, Column]:
    """Cyclically encode a compass direction as sine and cosine, so that 359 degrees is close to 1 degree."""
    angle = radians(degrees)
    return zero_if_negligible(sin(angle), 1e-9), zero_if_negligible(cos(angle), 1e-9)
