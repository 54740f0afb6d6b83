"""DuckDB reference queries for the power reports."""

from rotorwear.plans.common_sql import number, clean_sensor_value
from rotorwear.plans.telemetry_sql import TELEMETRY_FEATURES

PRODUCING_READINGS = """
SELECT r.*, wtg_model_id, cod_date, floor(2 * wind_speed)::INT AS wind_bin,
       (1 + floor((reading_ts::DATE - cod_date) / 365))::INT AS life_year
FROM telemetry r JOIN turbines USING (wtg_id)
WHERE reading_ts IS NOT NULL AND fault_code = 0 AND wind_speed BETWEEN 3 AND 25 AND NOT isnan(power_kw)
"""

RATED_TIP_SPEED = f"""
SELECT wtg_model_id, count(*) AS n_readings, count(DISTINCT wtg_id) AS n_turbines,
       median(rotor_spd * pi() * rotor_diameter_m / 2) AS rated_tip_speed,
       max(rotor_spd * pi() * rotor_diameter_m / 2) AS max_tip_speed
FROM telemetry JOIN turbines USING (wtg_id) JOIN turbine_models USING (wtg_model_id)
WHERE reading_ts IS NOT NULL AND wind_speed BETWEEN 12 AND 25
  AND {clean_sensor_value("rotor_spd")} > 0 AND {number("rotor_diameter_m")} > 0
GROUP BY wtg_model_id
"""

POWER_CURVE = f"""
SELECT wtg_model_id, round(10 * wind_speed_bin)::INT AS wind_bin_tenths, count(*) AS n_readings,
       avg(power_kw) AS mean_kw, median(power_kw) AS median_kw, stddev_samp(power_kw) AS std_kw
FROM ({PRODUCING_READINGS})
JOIN (SELECT DISTINCT reading_id, wind_speed_bin FROM ({TELEMETRY_FEATURES})) USING (reading_id)
WHERE wtg_model_id IS NOT NULL AND wind_speed_bin IS NOT NULL AND {clean_sensor_value("tem_out")} IS NOT NULL
GROUP BY wtg_model_id, wind_bin_tenths
"""

POWER_CURVE_TRIMMED = f"""
WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, wtg_model_id, wind_bin, power_kw FROM ({PRODUCING_READINGS}) WHERE wtg_model_id IS NOT NULL
    UNION ALL
    SELECT pass + 1, wtg_model_id, wind_bin, power_kw
    FROM remaining
    WHERE pass < 10
    WINDOW class AS (PARTITION BY wtg_model_id, wind_bin)
    QUALIFY abs(power_kw - avg(power_kw) OVER class) <= 3 * stddev_pop(power_kw) OVER class + 0.001
), passes AS (
    SELECT wtg_model_id, wind_bin, pass, count(*) AS n, avg(power_kw) AS mean, stddev_pop(power_kw) AS deviation
    FROM remaining
    GROUP BY wtg_model_id, wind_bin, pass
)
SELECT wtg_model_id, wind_bin, max(n) AS n_readings, min(n) AS n_kept, (count(DISTINCT n) - 1)::INT AS n_rounds,
       arg_max(mean, pass) AS mean_kw, arg_max(deviation, pass) AS std_kw
FROM passes
GROUP BY wtg_model_id, wind_bin
"""

POWER_LOSS_FIRST_YEAR = f"""
WITH readings AS ({PRODUCING_READINGS}),
baseline AS (
    SELECT wtg_id, wind_bin, avg(power_kw) AS baseline_kw FROM readings WHERE life_year = 1 GROUP BY wtg_id, wind_bin
)
SELECT wtg_id, life_year, count(*) AS n_readings, sum(power_kw) / 6 AS actual_kwh, sum(baseline_kw) / 6 AS expected_kwh,
       CASE WHEN expected_kwh > 0.001 THEN actual_kwh / expected_kwh END AS performance_ratio
FROM readings JOIN baseline USING (wtg_id, wind_bin)
WHERE life_year >= 2
GROUP BY wtg_id, life_year
"""

OUTPUT_BY_LIFE_YEAR = f"""
SELECT wtg_id, life_year, count(*) AS n_readings, avg(power_kw) AS mean_power_kw
FROM ({PRODUCING_READINGS})
WHERE life_year >= 1
GROUP BY wtg_id, life_year
"""

LATER_POWER_VARIANCE = f"SELECT var_pop(power_kw) AS variance FROM ({PRODUCING_READINGS}) WHERE life_year > 1"
