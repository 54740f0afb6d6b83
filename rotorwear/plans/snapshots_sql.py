"""DuckDB reference queries for the snapshot jobs. Each uses the naive range join that the jobs avoid."""

from rotorwear.plans.common_sql import READING_WEAR, IS_WEAR_DEFECT
from rotorwear.plans.inspections_sql import EROSION_DEFECTS, INSPECTION_SEVERITY

FLEET_SNAPSHOT = f"""
SELECT l.site, r.wpp_id, l.wtg_id, sum(r.turbulence) AS turbulence_turbine, sum(r.rain_wind) AS rain_wind,
       l.severity, l.inspect_date, t.oem_id, t.wtg_model_id, t.cod_date,
       (l.inspect_date - t.cod_date)::INT AS turbine_age
FROM ({INSPECTION_SEVERITY}) l
JOIN ({READING_WEAR}) r ON r.site = l.site AND r.wtg_id = l.wtg_id AND r.reading_ts < l.inspect_date
LEFT JOIN turbines t ON t.wtg_id = l.wtg_id
GROUP BY l.site, l.inspect_date, l.wpp_id, l.wtg_id, l.severity, r.wpp_id, t.oem_id, t.wtg_model_id, t.cod_date
"""

SITE_SNAPSHOT = f"SELECT * FROM ({FLEET_SNAPSHOT}) WHERE site = 'AVO'"

SITE_OUTCOMES = f"""
WITH counted AS (
    SELECT site,
           (SELECT count(*) FROM ({INSPECTION_SEVERITY}) l WHERE l.site = s.site) AS n_labels,
           (SELECT count(*) FROM ({FLEET_SNAPSHOT}) f WHERE f.site = s.site) AS n_rows
    FROM (SELECT DISTINCT site FROM inspections WHERE site IS NOT NULL) s
)
SELECT site,
       CASE WHEN site NOT IN (SELECT site FROM telemetry) THEN 'no_telemetry'
            WHEN n_rows = 0 THEN 'no_rows' ELSE 'written' END AS outcome,
       n_labels, n_rows
FROM counted
"""

LIFETIME_SNAPSHOT = f"""
WITH labels AS (
    SELECT site, wtg_id, inspect_date, avg(severity) AS severity
    FROM ({EROSION_DEFECTS})
    GROUP BY site, wtg_id, inspect_date
)
SELECT l.site, l.wtg_id, l.inspect_date, l.severity, count(*) AS n_readings,
       sum(r.turbulence) AS turbulence_turbine, sum(r.rain_wind) AS rain_wind,
       (l.inspect_date - t.cod_date)::INT AS turbine_age
FROM labels l
JOIN turbines t ON t.wtg_id = l.wtg_id
JOIN ({READING_WEAR}) r ON r.site = l.site AND r.wtg_id = l.wtg_id AND r.reading_ts < l.inspect_date
WHERE t.cod_date IS NULL OR r.reading_ts >= t.cod_date
GROUP BY l.site, l.wtg_id, l.inspect_date, l.severity, t.cod_date
"""

WEAR_BETWEEN_INSPECTIONS = f"""
WITH steps AS (
    SELECT wtg_id, lag(inspect_date) OVER in_order AS previous_date, inspect_date, avg(i.severity) AS severity,
           avg(i.severity) - lag(avg(i.severity)) OVER in_order AS severity_change
    FROM inspections i
    WHERE {IS_WEAR_DEFECT} AND wtg_id IS NOT NULL AND inspect_date IS NOT NULL
    GROUP BY wtg_id, inspect_date
    WINDOW in_order AS (PARTITION BY wtg_id ORDER BY inspect_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT s.wtg_id, previous_date, inspect_date, severity, severity_change, count(reading_id) AS n_readings,
       coalesce(sum(turbulence), 0) AS turbulence_turbine, coalesce(sum(r.rain_wind), 0) AS rain_wind
FROM steps s
LEFT JOIN ({READING_WEAR}) r ON r.wtg_id = s.wtg_id AND reading_ts >= previous_date AND reading_ts < inspect_date
GROUP BY s.wtg_id, previous_date, inspect_date, severity, severity_change
"""
