"""DuckDB SQL reference queries for the baseline diagnostics."""

from rotorwear.plans.common_sql import CLEAN_ARCHIVE, IS_TRAIN

_SCORED = f"""
SELECT *,
       regr_intercept(severity, rain_wind_log) FILTER {IS_TRAIN} OVER ()
           + regr_slope(severity, rain_wind_log) FILTER {IS_TRAIN} OVER () * rain_wind_log AS prediction,
       prediction - severity AS residual
FROM ({CLEAN_ARCHIVE})
QUALIFY min(rain_wind_log) FILTER {IS_TRAIN} OVER () < max(rain_wind_log) FILTER {IS_TRAIN} OVER ()
"""

PREDICTION_RESIDUALS = f"""
SELECT archive_id, site, wtg_id, severity, prediction, residual, abs(residual) AS abs_error FROM ({_SCORED})
"""

REGRESSION_METRICS = f"""
SELECT row_set, count(*) AS n_rows, sum(residual * residual) AS sse, sse / n_rows AS mse, sqrt(mse) AS rmse,
       CASE WHEN min(severity) < max(severity) THEN 1 - mse / var_pop(severity) END AS r_squared
FROM (SELECT *, unnest(['all', CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END]) AS row_set FROM ({_SCORED}))
GROUP BY row_set
"""

ACTUAL_VS_PREDICTED = f"""
SELECT site, wtg_id, count(*) AS n_rows, avg(severity) AS mean_severity, avg(prediction) AS mean_prediction,
       max(inspect_date) AS last_date
FROM ({_SCORED})
GROUP BY site, wtg_id
"""

RESIDUAL_DISTRIBUTION = f"""
WITH placed AS (
    SELECT residual, residual - avg(residual) OVER () AS centred, min(residual) OVER () AS low,
           (max(residual) OVER () - low) / 30 AS width,
           least(floor((residual - low) / nullif(width, 0)) + 1, 30)::INT AS bin_no
    FROM ({_SCORED})
), shape AS (
    SELECT low, width, avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual,
           avg(pow(centred, 3)) / pow(avg(pow(centred, 2)), 1.5) AS skew_residual,
           unnest(generate_series(1, 30))::INT AS bin_no
    FROM placed
    WHERE width > 0
    GROUP BY low, width
)
SELECT bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
       (SELECT count(*) FROM placed WHERE placed.bin_no = shape.bin_no) AS n_rows,
       mean_residual, std_residual, skew_residual
FROM shape
"""

RESIDUAL_BY_FEATURE = f"""
WITH scored AS ({_SCORED})
SELECT floor(2 * rain_wind_log)::INT AS bin_no, count(*) AS n_rows, avg(residual) AS mean_residual,
       stddev_samp(residual) AS std_residual,
       (SELECT nullif(corr(residual, rain_wind_log), 'NaN'::DOUBLE) FROM scored) AS overall_corr
FROM scored
GROUP BY bin_no
"""

RESIDUAL_BY_SEVERITY = f"""
SELECT CASE WHEN severity < 2.8 THEN 'low' WHEN severity > 3.3 THEN 'high' ELSE 'middle' END AS band,
       count(*) AS n_rows, avg(residual) AS mean_residual, avg((residual < 0)::INT) AS under_share,
       CASE WHEN min(severity) < max(severity) THEN regr_slope(residual, severity) END AS residual_slope
FROM ({_SCORED})
GROUP BY band
"""

RESIDUAL_BY_SITE = f"""
SELECT site, count(*) AS n_rows, avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual,
       min(residual) AS min_residual, quantile_cont(residual, 0.25) AS q25, quantile_cont(residual, 0.5) AS q50,
       quantile_cont(residual, 0.75) AS q75, max(residual) AS max_residual
FROM ({_SCORED})
GROUP BY site
"""
