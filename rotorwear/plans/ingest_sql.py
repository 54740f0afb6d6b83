"""DuckDB reference queries for the ingest jobs."""

from rotorwear.operators.readings import CHANNELS
from rotorwear.plans.common_sql import (
    LATEST_READINGS,
    LATEST_REPORTS,
    number,
    zero_if_missing,
)

SITE_DATASET_INVENTORY = f"""
SELECT site, count(*) AS n_readings, count(*) - count(reading_ts) AS n_undated, count(DISTINCT wtg_id) AS n_turbines,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts, count(rainfall) > 0 AS has_rainfall,
       sum({zero_if_missing("rainfall")}) AS rainfall_sum
FROM telemetry
GROUP BY site
"""

TELEMETRY_DEDUPLICATE = f"""
SELECT wtg_id, reading_ts, reading_id, site, wpp_id, {", ".join(f"{number(name)} AS {name}" for name in CHANNELS)},
       received_ts, n_versions, n_rows
FROM ({LATEST_READINGS})
JOIN (SELECT wtg_id, reading_ts, count(DISTINCT reading_id) AS n_versions, count(*) AS n_rows
      FROM telemetry GROUP BY wtg_id, reading_ts) USING (wtg_id, reading_ts)
"""

INSPECTIONS_VALIDATE = f"""
SELECT defect_id, i.site, inspect_date, i.wtg_id, severity,
       concat_ws(',',
           CASE WHEN i.site IS NULL OR inspect_date IS NULL OR i.wtg_id IS NULL THEN 'missing_key' END,
           CASE WHEN severity IS NULL OR severity NOT BETWEEN 1 AND 5 THEN 'bad_severity' END,
           CASE WHEN {number("defect_distance")} IS NULL OR defect_distance < 0 THEN 'bad_distance'
                WHEN defect_distance > {number("rotor_diameter_m")} / 2 THEN 'beyond_tip' END,
           CASE WHEN i.wtg_id IS NOT NULL AND t.wtg_id IS NULL THEN 'unknown_turbine' END,
           CASE WHEN i.site IS NOT NULL AND f.site IS NULL THEN 'unknown_site' END) AS reasons
FROM inspections i
LEFT JOIN turbines t ON t.wtg_id = i.wtg_id
LEFT JOIN turbine_models USING (wtg_model_id)
LEFT JOIN (SELECT DISTINCT site FROM farms) f ON f.site = i.site
WHERE reasons <> ''
"""

INSPECTIONS_MERGE = f"""
WITH winners AS ({LATEST_REPORTS})
SELECT defect_id, d.site, d.inspect_date, d.wpp_id, d.wtg_id, coalesce(w.severity, d.severity) AS severity,
       {number("d.defect_distance")} AS defect_distance,
       CASE WHEN coalesce(w.severity, d.severity) IS DISTINCT FROM d.severity THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM (SELECT DISTINCT ON (defect_id) * FROM inspections) d LEFT JOIN winners w USING (defect_id)
UNION ALL
SELECT defect_id, site, inspect_date, wpp_id, wtg_id, severity, {number("defect_distance")}, 'inserted'
FROM winners LEFT JOIN turbines USING (wtg_id) LEFT JOIN farms USING (wpp_id)
WHERE defect_id NOT IN (SELECT defect_id FROM inspections)
"""

_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 6) + "$"

REGISTER_CSV_LOAD = f"""
WITH data_lines AS (
    SELECT * FROM register_lines QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
), split AS (
    SELECT line_id, file_name, regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AS well_formed,
           regexp_extract(line_text, '{_CSV_LINE_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f']) AS raw
    FROM data_lines
    WHERE trim(line_text, ' ') <> ''
), unquoted AS (
    SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN [raw.a, raw.b, raw.c, raw.d, raw.e, raw.f]] AS fields
    FROM split
), bare AS (
    SELECT *, [trim(f, ' ') FOR f IN fields[1:5]] AS texts FROM unquoted
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[0-9]+') THEN try_cast(t AS BIGINT) END FOR t IN texts[1:4]] AS ids,
           CASE WHEN regexp_full_match(texts[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND texts[5] >= '0001'
                THEN try_cast(texts[5] AS DATE) END AS cod_date
    FROM bare
)
SELECT line_id, file_name, ids[1] AS wtg_id, ids[2] AS wpp_id, ids[3] AS oem_id, ids[4] AS wtg_model_id, cod_date,
       nullif(fields[6], '') AS remark,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN ids[1] IS NULL THEN 'no_key'
            WHEN list_count(ids) + (cod_date IS NOT NULL)::INT < len([t FOR t IN texts IF t <> '']) THEN 'bad_value'
            ELSE 'ok' END AS line_status
FROM typed
"""

REGISTER_UPSERT = f"""
WITH statements AS (
    SELECT line_id, wtg_id, wpp_id, oem_id, wtg_model_id, cod_date
    FROM ({REGISTER_CSV_LOAD})
    WHERE line_status IN ('ok', 'bad_value')
    UNION ALL
    SELECT NULL, wtg_id, wpp_id, oem_id, wtg_model_id, cod_date FROM turbines
), merged AS (
    SELECT wtg_id, any_value(COLUMNS(* EXCLUDE (line_id, wtg_id)) ORDER BY line_id DESC NULLS LAST)
    FROM statements
    GROUP BY wtg_id
)
SELECT m.*,
       CASE WHEN t.wtg_id IS NULL THEN 'inserted'
            WHEN (m.wpp_id, m.oem_id, m.wtg_model_id, m.cod_date)
                 IS DISTINCT FROM (t.wpp_id, t.oem_id, t.wtg_model_id, t.cod_date) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM merged m LEFT JOIN turbines t ON t.wtg_id = m.wtg_id
"""
