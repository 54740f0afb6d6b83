"""DuckDB reference queries for the profiling reports, including exact values for the approximate reports."""

from rotorwear.operators.readings import CHANNELS
from rotorwear.plans.common_sql import (
    ARCHIVE,
    CLEAN_ARCHIVE,
    COMPLETE_ARCHIVE,
    IMPUTED_AGE,
    IS_WEAR_DEFECT,
    number,
    clean_sensor_value,
)
from rotorwear.schemas import TABLES

STAGE_COUNTS = f"""
WITH labels AS (SELECT DISTINCT site, inspect_date, wpp_id, wtg_id FROM inspections WHERE {IS_WEAR_DEFECT})
SELECT 'defects' AS stage, count(*) AS n_rows FROM inspections
UNION ALL SELECT 'filtered_defects', count(*) FROM inspections WHERE {IS_WEAR_DEFECT}
UNION ALL SELECT 'labels', count(*) FROM labels
UNION ALL SELECT 'labels_with_history', count(*) FROM labels l WHERE EXISTS (
    SELECT 1 FROM telemetry r WHERE r.site = l.site AND r.wtg_id = l.wtg_id AND reading_ts < inspect_date)
UNION ALL SELECT 'archive_rows', count(*) FROM wear_archive
UNION ALL SELECT 'complete_rows', count(*) FROM ({COMPLETE_ARCHIVE})
UNION ALL SELECT 'training_rows', count(*) FROM ({CLEAN_ARCHIVE})
"""

NULL_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count({number(name) if dtype == "double" else name}) AS n_missing FROM {table}"""
    for table in ("wear_archive", "telemetry", "inspections")
    for name, dtype in TABLES[table].items()
)

DESCRIBE_NUMERIC = f"""
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (site, inspect_date, cod_date))::DOUBLE
    FROM (SELECT * REPLACE ({IMPUTED_AGE} AS turbine_age) FROM ({ARCHIVE}))
    UNION ALL BY NAME
    SELECT NULL AS archive_id -- keeps the columns listed when the table is empty
)
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
       min(cell) AS min_value, quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50,
       quantile_cont(cell, 0.75) AS q75, max(cell) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

SNAPSHOT_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY rain_wind DESC NULLS LAST, archive_id))::INT AS row_no,
       archive_id, site, wtg_id, inspect_date, turbulence_turbine, rain_wind, severity
FROM ({ARCHIVE})
QUALIFY row_no <= 5
"""

_LOG_VALUES = f"""
SELECT feature, v FROM ({CLEAN_ARCHIVE}) UNPIVOT (v FOR feature IN (turbulence_turbine_log, rain_wind_log))
"""

LOG_CENTER_STATS = f"""
SELECT feature, count(v) AS n_rows, avg(v) AS mean_log, median(v) AS median_log,
       exp(mean_log) - 1 AS mean_restored, exp(median_log) - 1 AS median_restored
FROM (VALUES ('turbulence_turbine_log'), ('rain_wind_log')) AS features (feature)
LEFT JOIN ({_LOG_VALUES}) USING (feature)
GROUP BY feature
"""

LOG_HISTOGRAM = f"""
WITH logs AS ({_LOG_VALUES}),
axes AS (
    SELECT feature, count(*) AS n, min(v) AS low, max(v) AS high,
           2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / cbrt(n) AS h,
           least(CASE WHEN h = 0 THEN floor(sqrt(n)) ELSE ceil((high - low) / h) END, 50)::INT AS n_bins,
           (high - low) / n_bins AS width
    FROM logs
    GROUP BY feature
    HAVING low < high
), placed AS (
    SELECT feature, v, least(floor((v - low) / width) + 1, n_bins)::INT AS bin_no FROM logs JOIN axes USING (feature)
)
SELECT feature, bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
       count(v) AS n_rows, count(v) / (n * width) AS density
FROM (SELECT *, unnest(generate_series(1, n_bins))::INT AS bin_no FROM axes) LEFT JOIN placed USING (feature, bin_no)
GROUP BY feature, bin_no, low, width, n
"""

LOG_DENSITY_CURVE = f"""
WITH logs AS ({_LOG_VALUES}),
axes AS (
    SELECT feature, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high
    FROM logs
    GROUP BY feature
    HAVING min(v) < max(v)
), points AS (
    SELECT feature, h, point_no, low + (point_no - 1) * (high - low) / 99 AS x
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS point_no FROM axes)
), curve AS (
    SELECT feature, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN logs USING (feature)
    GROUP BY feature, point_no, x
)
SELECT feature, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM curve
"""

CHANNEL_VALUES = f"""
SELECT site, channel, coalesce(list(v ORDER BY v) FILTER ({clean_sensor_value("v")} IS NOT NULL), []) AS sorted_values
FROM telemetry UNPIVOT INCLUDE NULLS (v FOR channel IN ({", ".join(CHANNELS)}))
GROUP BY site, channel
"""

EXACT_COVERAGE = """
SELECT site, year(reading_ts) AS reading_year, count(*) AS n_rows, count(DISTINCT wtg_id) AS n_turbines,
       count(DISTINCT (wtg_id, reading_ts)) AS n_readings
FROM telemetry
WHERE wtg_id IS NOT NULL AND reading_ts IS NOT NULL
GROUP BY ROLLUP (site, year(reading_ts))
"""
