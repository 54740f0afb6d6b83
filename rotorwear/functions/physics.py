"""Physical quantities derived from turbine readings.

Functions without a suffix follow the fleet conventions used by all stored snapshots and trained
models. These differ from the standard formulas in three ways: the barometric exponent applies only
to the height term, adjusted wind speed is not normalized to standard density, and tip speed is
30 times its value in metres per second. The ``_si`` functions implement the standard formulas.

Division by zero and fractional powers of negative numbers return null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, signum, try_divide, when

from rotorwear.functions import ColumnOrName, as_column
from rotorwear.functions.values import nan_to_null

# Standard atmosphere and dry air constants.
ZERO_CELSIUS_K = 273.15
SEA_LEVEL_PRESSURE_PA = 101325.0
PRESSURE_LAPSE_PER_M = 0.0000225577
BAROMETRIC_EXPONENT = 5.25588
DRY_AIR_GAS_CONSTANT = 287.05
STANDARD_AIR_DENSITY = 1.225


def _safe_pow(base: Column, exponent: float) -> Column:
    return when(base >= 0, F.pow(base, exponent))


def kelvin(celsius: ColumnOrName) -> Column:
    """Convert degrees Celsius to kelvin."""
    return as_column(celsius) + ZERO_CELSIUS_K


def air_pressure(elevation_m: ColumnOrName) -> Column:
    """Compute pressure in pascals using the fleet convention, in which elevation has almost no effect."""
    height_term = PRESSURE_LAPSE_PER_M * as_column(elevation_m).cast("double")
    return SEA_LEVEL_PRESSURE_PA * (1 - _safe_pow(height_term, BAROMETRIC_EXPONENT))


def air_pressure_si(elevation_m: ColumnOrName) -> Column:
    """Compute pressure in pascals using the barometric formula. Also valid below sea level."""
    height_term = PRESSURE_LAPSE_PER_M * as_column(elevation_m)
    return SEA_LEVEL_PRESSURE_PA * _safe_pow(1 - height_term, BAROMETRIC_EXPONENT)


def air_density(pressure_pa: ColumnOrName, temperature_k: ColumnOrName) -> Column:
    """Compute dry air density in kg/m^3 using the ideal gas law."""
    return try_divide(
        pressure_pa, DRY_AIR_GAS_CONSTANT * as_column(temperature_k).cast("double")
    )


def adjusted_wind_speed(wind_speed: ColumnOrName, density: ColumnOrName) -> Column:
    """Scale wind speed by the cube root of density, so that equal values correspond to equal power."""
    return as_column(wind_speed) * _safe_pow(as_column(density).cast("double"), 1 / 3)


def adjusted_wind_speed_si(wind_speed: ColumnOrName, density: ColumnOrName) -> Column:
    """Compute the power-equivalent wind speed at standard air density."""
    return adjusted_wind_speed(wind_speed, as_column(density) / STANDARD_AIR_DENSITY)


def wind_speed_tenths(wind_speed: ColumnOrName) -> Column:
    """Convert wind speed to integer tenths, rounding half away from zero. NaN becomes null."""
    speed = nan_to_null(wind_speed)
    return signum(speed).cast("long") * floor(F.abs(speed) * 10 + 0.5)


def wind_speed_bin(wind_speed: ColumnOrName) -> Column:
    """Round wind speed to one decimal place, avoiding the slow decimal arithmetic in ``round``."""
    return wind_speed_tenths(wind_speed) / 10


def turbulence(speed_std: ColumnOrName, mean_speed: ColumnOrName) -> Column:
    """Compute turbulence intensity as the standard deviation of wind speed divided by its mean."""
    return try_divide(speed_std, mean_speed)


def gen_rotor_ratio(gen_spd: ColumnOrName, rotor_spd: ColumnOrName) -> Column:
    """Compute the ratio of generator speed to rotor speed."""
    return try_divide(gen_spd, rotor_spd)


def tip_speed(rotor_spd: ColumnOrName, rotor_diameter_m: ColumnOrName) -> Column:
    """Compute blade tip speed in fleet units, for comparing rotors of different sizes."""
    return as_column(rotor_spd) * math.pi * as_column(rotor_diameter_m) / 2


def tip_speed_si(rotor_rpm: ColumnOrName, rotor_diameter_m: ColumnOrName) -> Column:
    """Compute blade tip speed in metres per second."""
    return as_column(rotor_rpm) * math.pi * as_column(rotor_diameter_m) / 60


def rain_wind(rainfall: ColumnOrName, speed: ColumnOrName) -> Column:
    """Compute rain impact as ``(rainfall + 1) * speed``. The offset accounts for blade wear in dry conditions."""
    return (as_column(rainfall) + 1) * as_column(speed)
