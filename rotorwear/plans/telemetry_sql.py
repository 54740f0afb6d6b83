"""DuckDB reference queries for the telemetry reports."""

from rotorwear.plans.common_sql import (
    LATEST_READINGS,
    READING_WEAR,
    VISITS,
    number,
    clean_sensor_value,
    zero_if_missing,
)

_MEASURES = "tem_out elevation_m wind_speed wind_speed_std rotor_spd gen_spd rotor_diameter_m rainfall".split()

_ENRICHED = f"""
SELECT reading_id, r.site, reading_ts, r.wpp_id, wtg_id, {", ".join(f"{zero_if_missing(name)} AS {name}" for name in _MEASURES)}
FROM telemetry r
LEFT JOIN turbines USING (wtg_id)
LEFT JOIN turbine_models USING (wtg_model_id)
LEFT JOIN farms f ON f.wpp_id = r.wpp_id
WHERE reading_ts IS NOT NULL
"""

TELEMETRY_FEATURES = f"""
SELECT *,
       (tem_out + 273.15)::FLOAT AS tem_out_k,
       (CASE WHEN elevation_m >= 0 THEN 101325 * (1 - pow(2.25577e-5 * elevation_m::FLOAT::DOUBLE, 5.25588)) END
           / nullif(287.05 * tem_out_k::DOUBLE, 0))::FLOAT AS air_density,
       CASE WHEN air_density >= 0 THEN wind_speed * pow(air_density::DOUBLE, 1 / 3) END AS wind_speed_adj,
       round(wind_speed_adj, 1) AS wind_speed_bin,
       wind_speed_std / nullif(wind_speed, 0) AS turbulence_turbine,
       gen_spd / nullif(rotor_spd, 0) AS gen_rotor_ratio,
       rotor_spd * pi() * rotor_diameter_m / 2 AS tip_speed,
       (rainfall + 1) * tip_speed AS rain_wind
FROM ({_ENRICHED})
"""

TELEMETRY_FEATURES_SI = f"""
SELECT reading_id, wtg_id, reading_ts,
       CASE WHEN 2.25577e-5 * elevation_m <= 1
            THEN 101325 * pow(1 - 2.25577e-5 * elevation_m, 5.25588) END AS air_pressure,
       air_pressure / nullif(287.05 * (tem_out + 273.15), 0) AS air_density,
       CASE WHEN air_density >= 0 THEN wind_speed * pow(air_density / 1.225, 1 / 3) END AS wind_speed_adj,
       rotor_spd * pi() * rotor_diameter_m / 60 AS tip_speed,
       (rainfall + 1) * tip_speed AS rain_wind
FROM ({_ENRICHED})
"""

CONDITION_FEATURES = f"""
SELECT reading_id, wtg_id, reading_ts,
       abs({clean_sensor_value("blade1_position")} - {clean_sensor_value("blade_angle_ref")}) AS blade_error1,
       abs({clean_sensor_value("blade2_position")} - {clean_sensor_value("blade_angle_ref")}) AS blade_error2,
       abs({clean_sensor_value("blade3_position")} - {clean_sensor_value("blade_angle_ref")}) AS blade_error3,
       abs({clean_sensor_value("tem_gea_oil")} - {clean_sensor_value("tem_out")}) AS gear_oil_temp_diff,
       CASE WHEN abs(sin(angle)) < 1e-9 THEN 0 ELSE sin(angle) END AS wind_dir_sin,
       CASE WHEN abs(cos(angle)) < 1e-9 THEN 0 ELSE cos(angle) END AS wind_dir_cos
FROM (SELECT *, radians({clean_sensor_value("wind_dir")}) AS angle FROM telemetry WHERE reading_ts IS NOT NULL)
"""

TIP_SPEED_SERIES = f"""
SELECT wtg_id, row_number() OVER (PARTITION BY wtg_id ORDER BY reading_ts, reading_id) AS seq_no,
       reading_id, reading_ts, {zero_if_missing("wind_speed")} AS wind_speed, tip_speed
FROM ({READING_WEAR})
WHERE wtg_id IS NOT NULL
"""

FATIGUE_TOTALS = f"""
SELECT wpp_id, wtg_id, count(*) AS n_readings, sum(turbulence) AS turbulence_turbine, sum(rain_wind) AS rain_wind,
       sum({zero_if_missing("gen_spd")} / nullif({zero_if_missing("rotor_spd")}, 0)) AS gen_rotor_ratio
FROM ({READING_WEAR})
GROUP BY wpp_id, wtg_id
"""

CUMULATIVE_FATIGUE = f"""
WITH days AS (
    SELECT wtg_id, reading_ts::DATE AS reading_day, count(*) AS n_readings,
           sum(turbulence) AS day_turbulence, sum(rain_wind) AS day_rain_wind
    FROM ({READING_WEAR})
    WHERE wtg_id IS NOT NULL
    GROUP BY wtg_id, reading_day
)
SELECT *, sum(day_turbulence) OVER so_far AS total_turbulence, sum(day_rain_wind) OVER so_far AS total_rain_wind
FROM days
WINDOW so_far AS (PARTITION BY wtg_id ORDER BY reading_day)
"""

_TIME_SLOTS = f"""
SELECT wtg_id, time_bucket(INTERVAL 10 MINUTE, reading_ts) AS slot, count(*) AS n_rows, avg(rain_wind) AS wear
FROM ({READING_WEAR})
WHERE wtg_id IS NOT NULL
GROUP BY wtg_id, slot
"""

TELEMETRY_COMPLETENESS = f"""
WITH slots AS (
    SELECT *, date_trunc('month', slot)::DATE AS month_start FROM ({_TIME_SLOTS})
), months AS (
    SELECT wtg_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM slots
    GROUP BY wtg_id
)
SELECT wtg_id, month_start, coalesce(sum(slots.n_rows), 0)::BIGINT AS n_rows, count(slot) AS n_slots,
       144 * day(last_day(month_start)) AS expected_slots, n_slots / expected_slots AS completeness
FROM months LEFT JOIN slots USING (wtg_id, month_start)
GROUP BY wtg_id, month_start
"""

SENSOR_HEALTH = f"""
SELECT wtg_id, count(*) AS n_readings,
       count(*) - count({number("rotor_spd")}) AS n_without_rotor,
       count(*) - count({number("rainfall")}) AS n_without_rain,
       count(*) FILTER (turbulence IS NULL AND {clean_sensor_value("rotor_spd")} > 0) AS n_dead_anemometer,
       count(*) FILTER (is_error) AS n_error_values,
       coalesce(sum(wear) FILTER (is_error), 0) / nullif(sum(wear), 0) AS error_wear_share
FROM (SELECT *, {zero_if_missing("rotor_spd")} >= 999 OR {zero_if_missing("rainfall")} >= 999 AS is_error,
             ({zero_if_missing("rainfall")} + 1) * {zero_if_missing("rotor_spd")} AS wear
      FROM ({READING_WEAR}))
WHERE wtg_id IS NOT NULL
GROUP BY wtg_id
"""

GAP_CORRECTED_TOTALS = f"""
WITH slots AS ({_TIME_SLOTS}),
every_slot AS (
    SELECT wtg_id, unnest(generate_series(min(slot), max(slot), INTERVAL 10 MINUTE)) AS slot FROM slots GROUP BY wtg_id
), seasons AS (
    SELECT wtg_id, count(wear) AS seen, count(*) - count(wear) AS missed, sum(wear) AS total, avg(wear) AS season_mean
    FROM every_slot LEFT JOIN slots USING (wtg_id, slot)
    GROUP BY wtg_id, month(slot)
)
SELECT wtg_id, sum(seen)::BIGINT AS n_observed, sum(missed)::BIGINT AS n_missing, sum(total) AS observed_rain_wind,
       sum(missed * coalesce(season_mean, overall_mean)) AS imputed_rain_wind,
       observed_rain_wind + imputed_rain_wind AS corrected_rain_wind
FROM seasons JOIN (SELECT wtg_id, avg(wear) AS overall_mean FROM slots GROUP BY wtg_id) USING (wtg_id)
GROUP BY wtg_id
"""

STRESS_EXPOSURE_SNAPSHOT = f"""
WITH readings AS (
    SELECT wtg_id, reading_ts, {clean_sensor_value("wind_speed")} AS wind, {clean_sensor_value("wind_speed_std")} AS gusts,
           {clean_sensor_value("rainfall")} AS rain
    FROM ({LATEST_READINGS})
)
SELECT v.wtg_id, inspect_date, 10 * count(reading_ts) AS observed_minutes,
       10 * count(*) FILTER (wind >= 12) AS high_wind_minutes,
       10 * count(*) FILTER (wind >= 3 AND gusts / nullif(wind, 0) > 0.2) AS turbulent_minutes,
       coalesce(sum(rain) FILTER (wind >= 12), 0) AS high_wind_rain
FROM ({VISITS}) v LEFT JOIN readings r ON r.wtg_id = v.wtg_id AND reading_ts < inspect_date
GROUP BY v.wtg_id, inspect_date
"""

FAULT_COUNT_SNAPSHOT = f"""
WITH down AS (
    SELECT wtg_id, reading_ts, fault_code,
           NOT coalesce(lag(fault_code) OVER in_order = fault_code
                        AND lag(reading_ts) OVER in_order >= reading_ts - INTERVAL 10 MINUTE, false) AS starts
    FROM ({LATEST_READINGS})
    WINDOW in_order AS (PARTITION BY wtg_id ORDER BY reading_ts)
    QUALIFY fault_code > 0
), by_code AS (
    SELECT v.wtg_id, inspect_date, fault_code, count(*) FILTER (starts) AS n_starts, count(reading_ts) AS n_down
    FROM ({VISITS}) v LEFT JOIN down d ON d.wtg_id = v.wtg_id AND reading_ts < inspect_date
    GROUP BY v.wtg_id, inspect_date, fault_code
)
SELECT wtg_id, inspect_date, sum(n_starts)::BIGINT AS n_faults, (10 * sum(n_down))::BIGINT AS down_minutes,
       first(fault_code ORDER BY n_starts DESC, fault_code) AS top_fault_code
FROM by_code
GROUP BY wtg_id, inspect_date
"""
