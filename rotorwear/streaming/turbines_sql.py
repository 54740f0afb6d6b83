"""DuckDB reference queries for the wear totals expected from the telemetry streams."""

from rotorwear.plans.common_sql import READING_WEAR

DAILY_WEAR = f"""
SELECT site, wtg_id, reading_ts::DATE AS reading_day, count(*) AS n_readings,
       sum(turbulence) AS turbulence_turbine, sum(rain_wind) AS rain_wind
FROM ({READING_WEAR})
WHERE wtg_id IS NOT NULL
GROUP BY site, wtg_id, reading_day
"""

LIFETIME_WEAR = f"""
SELECT wtg_id, max(reading_ts) AS last_ts, sum(turbulence) AS turbulence_turbine, sum(rain_wind) AS rain_wind,
       (max(reading_ts)::DATE - cod_date)::INT AS turbine_age
FROM ({READING_WEAR}) LEFT JOIN turbines USING (wtg_id)
WHERE wtg_id IS NOT NULL
GROUP BY wtg_id, cod_date
"""
