"""DuckDB reference queries for the repair reports."""

from rotorwear.plans.common_sql import (
    READING_WEAR,
    IS_WEAR_DEFECT,
    number,
    normalize_text,
)
from rotorwear.plans.power_sql import PRODUCING_READINGS

RENEWALS = f"""
SELECT * FROM blade_repairs
WHERE {normalize_text("repair_kind")} IN ('erosion', 'replacement') AND wtg_id IS NOT NULL AND repair_date IS NOT NULL
"""

BLADE_SERVICE_PERIODS = f"""
WITH blades AS (SELECT wtg_id, unnest(['A', 'B', 'C']) AS blade FROM turbines),
starts AS (
    SELECT wtg_id, blade, NULL::DATE AS start_date FROM blades
    UNION
    SELECT b.wtg_id, b.blade, repair_date
    FROM blades b JOIN ({RENEWALS}) r ON r.wtg_id = b.wtg_id AND {normalize_text("r.blade")} = lower(b.blade)
), periods AS (
    SELECT wtg_id, blade, (row_number() OVER in_order)::INT AS period_no, start_date,
           lead(start_date) OVER in_order AS end_date
    FROM starts
    WINDOW in_order AS (PARTITION BY wtg_id, blade ORDER BY start_date NULLS FIRST)
)
SELECT p.wtg_id, p.blade, period_no, start_date, end_date, count(reading_ts) AS n_readings,
       sum(turbulence) AS turbulence_turbine, sum(r.rain_wind) AS rain_wind,
       (SELECT max(severity) FROM inspections i
        WHERE i.wtg_id = p.wtg_id AND {normalize_text("i.blade")} = lower(p.blade) AND severity BETWEEN 1 AND 5
          AND inspect_date > coalesce(start_date, '-infinity') AND inspect_date <= coalesce(end_date, 'infinity')
       ) AS max_severity
FROM periods p
LEFT JOIN ({READING_WEAR}) r ON r.wtg_id = p.wtg_id
    AND reading_ts::DATE > coalesce(start_date, '-infinity') AND reading_ts::DATE <= coalesce(end_date, 'infinity')
GROUP BY p.wtg_id, p.blade, period_no, start_date, end_date
"""

REPAIR_OUTCOMES = f"""
WITH readings AS ({PRODUCING_READINGS}),
baseline AS (
    SELECT wtg_id, wind_bin, avg(power_kw) AS baseline_kw FROM readings WHERE life_year = 1 GROUP BY wtg_id, wind_bin
), priced AS (
    SELECT wtg_id, reading_ts::DATE AS day, power_kw, baseline_kw,
           (SELECT price_per_mwh FROM power_prices p
            WHERE p.site = r.site AND valid_from <= reading_ts AND NOT isnan(price_per_mwh)
            ORDER BY valid_from DESC, price_id DESC LIMIT 1) AS price
    FROM readings r JOIN baseline USING (wtg_id, wind_bin)
    WHERE life_year >= 2
), visits AS (
    SELECT wtg_id, repair_date, sum({number("cost")}) AS cost FROM ({RENEWALS}) GROUP BY wtg_id, repair_date
), sides AS (
    SELECT v.wtg_id, repair_date, day > repair_date AS is_after, count(*) AS n,
           CASE WHEN sum(baseline_kw) > 0.001 THEN sum(power_kw) / sum(baseline_kw) END AS ratio,
           avg(baseline_kw * price / 1000) AS hourly
    FROM visits v JOIN priced r ON r.wtg_id = v.wtg_id AND abs(day - repair_date) BETWEEN 1 AND 365
    GROUP BY ALL
), points AS (
    SELECT wtg_id, inspect_date, avg(severity) AS severity FROM inspections WHERE {IS_WEAR_DEFECT} GROUP BY ALL
), compared AS (
    SELECT v.*, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after, b.ratio AS ratio_before,
           a.ratio AS ratio_after, (a.ratio - b.ratio) * a.hourly * 8000 AS gain
    FROM visits v
    LEFT JOIN (FROM sides WHERE NOT is_after) b USING (wtg_id, repair_date)
    LEFT JOIN (FROM sides WHERE is_after) a USING (wtg_id, repair_date)
)
SELECT * EXCLUDE (gain), CASE WHEN abs(gain) < 0.01 THEN 0 ELSE gain END AS annual_gain,
       CASE WHEN cost > 0 AND gain >= 0.01 THEN cost / gain END AS payback_years,
       (SELECT arg_max(severity, inspect_date) FROM points p WHERE p.wtg_id = c.wtg_id AND inspect_date <= repair_date
       ) AS severity_before,
       (SELECT arg_min(severity, inspect_date) FROM points p WHERE p.wtg_id = c.wtg_id AND inspect_date > repair_date
       ) AS severity_after
FROM compared c
"""
