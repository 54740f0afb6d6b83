"""DuckDB reference queries for the inspection reports."""

from rotorwear.plans.common_sql import IS_WEAR_DEFECT, number, normalize_text

_DEDUPLICATED_DEFECTS = "(SELECT DISTINCT ON (defect_id) * FROM inspections)"

INSPECTION_SEVERITY = f"""
SELECT site, inspect_date, wpp_id, wtg_id, avg(severity) AS severity, count(*) AS n_defects
FROM inspections
WHERE {IS_WEAR_DEFECT} AND site IS NOT NULL
GROUP BY site, inspect_date, wpp_id, wtg_id
"""

EROSION_DEFECTS = f"""
SELECT defect_id, site, inspect_date, i.wpp_id, wtg_id, severity, defect_distance,
       {number("defect_distance")} / (rotor_diameter_m / 2) AS span_share
FROM inspections i JOIN turbines USING (wtg_id) JOIN turbine_models USING (wtg_model_id)
WHERE {normalize_text("blade_edge")} = 'leading'
  AND coalesce({normalize_text("defect_type")}, '') NOT IN ('cosmetic', 'lightning')
  AND severity > 1 AND {number("rotor_diameter_m")} > 0 AND span_share >= 0.5
"""

LABEL_SEVERITY = """
SELECT defect_id, wtg_id, severity, severity_name, performance_impact, needs_review
FROM inspections
LEFT JOIN (VALUES (1, 'Cosmetic Damage', false, false),
                  (2, 'Some Spotting', false, false),
                  (3, 'Gel Coat Damage', true, false),
                  (4, 'Fiberglass Damage', true, true),
                  (5, 'Structural Damage', true, true))
    AS scale (severity, severity_name, performance_impact, needs_review) USING (severity)
"""

HARMONIZE_SCORES = f"""
SELECT report_id, defect_id, {normalize_text("r.contractor")} AS contractor, {normalize_text("r.raw_score")} AS raw_score, severity,
       CASE WHEN map_id IS NOT NULL THEN 'mapped'
            WHEN {normalize_text("r.contractor")} IN (SELECT contractor FROM score_map) THEN 'unknown_score'
            ELSE 'unknown_contractor' END AS map_status
FROM contractor_reports r
LEFT JOIN score_map m ON m.contractor = {normalize_text("r.contractor")} AND m.raw_score = {normalize_text("r.raw_score")}
"""

CONTRACTOR_AGREEMENT = f"""
SELECT m.contractor, count(*) AS n_rescored, avg((m.severity = d.severity)::INT) AS same_share,
       avg((abs(m.severity - d.severity) <= 1)::INT) AS within_one_share, avg(m.severity - d.severity) AS mean_shift
FROM contractor_reports r
JOIN score_map m ON m.contractor = {normalize_text("r.contractor")} AND m.raw_score = {normalize_text("r.raw_score")}
JOIN {_DEDUPLICATED_DEFECTS} d USING (defect_id)
WHERE d.severity BETWEEN 1 AND 5
GROUP BY m.contractor
"""

UNINSPECTED_TURBINES = """
SELECT wtg_id, wpp_id, site, wtg_model_id, cod_date
FROM turbines t LEFT JOIN farms USING (wpp_id)
WHERE NOT EXISTS (SELECT 1 FROM inspections i WHERE i.wtg_id = t.wtg_id)
"""

SEVERITY_DISTRIBUTION = f"""
SELECT severity, count(*) AS n_defects, count(*) / sum(count(*)) OVER () AS defect_share
FROM {_DEDUPLICATED_DEFECTS}
GROUP BY severity
"""

FLEET_COVERAGE = """
SELECT CASE grouping(site) WHEN 0 THEN 'site' ELSE 'fleet' END AS area, site,
       count(DISTINCT defect_id) AS n_defects, count(DISTINCT wtg_id) AS n_turbines, count(DISTINCT wpp_id) AS n_farms,
       count(DISTINCT (wtg_id, inspect_date)) FILTER (wtg_id IS NOT NULL AND inspect_date IS NOT NULL) AS n_inspections,
       min(inspect_date) AS first_date, max(inspect_date) AS last_date
FROM inspections
GROUP BY ROLLUP (site)
"""

DEFECT_POSITIONS = f"""
WITH placed AS (
    SELECT {normalize_text("defect_type")} AS defect_type, (2 * floor(defect_distance / 2))::BIGINT AS bin_start_m
    FROM {_DEDUPLICATED_DEFECTS}
    WHERE NOT isnan(defect_distance)
)
SELECT defect_type, bin_start_m, count(*) AS n_defects,
       count(*) / sum(count(*)) OVER (PARTITION BY defect_type) AS type_share
FROM placed
GROUP BY defect_type, bin_start_m
"""

TURBINE_SEVERITY_MIX = f"""
SELECT wtg_id,
       count(*) FILTER (severity = 1) AS n_severity_1,
       count(*) FILTER (severity = 2) AS n_severity_2,
       count(*) FILTER (severity = 3) AS n_severity_3,
       count(*) FILTER (severity = 4) AS n_severity_4,
       count(*) FILTER (severity = 5) AS n_severity_5,
       count(*) FILTER (severity IS NULL OR severity NOT BETWEEN 1 AND 5) AS n_unscored,
       count(*) AS n_defects
FROM {_DEDUPLICATED_DEFECTS}
WHERE wtg_id IS NOT NULL
GROUP BY wtg_id
"""

REPAIR_PRIORITY = f"""
WITH latest AS (
    SELECT * FROM {_DEDUPLICATED_DEFECTS}
    WHERE site IS NOT NULL AND wtg_id IS NOT NULL AND severity BETWEEN 1 AND 5
    QUALIFY inspect_date = max(inspect_date) OVER (PARTITION BY site, wtg_id)
), damaged AS (
    SELECT site, wtg_id, inspect_date, max(severity) AS max_severity, count(*) FILTER (severity >= 3) AS n_impacting
    FROM latest
    GROUP BY site, wtg_id, inspect_date
    HAVING n_impacting > 0
)
SELECT site, (row_number() OVER worst_first)::INT AS priority, wtg_id, inspect_date, max_severity, n_impacting
FROM damaged
WINDOW worst_first AS (PARTITION BY site ORDER BY max_severity DESC, n_impacting DESC, wtg_id)
QUALIFY priority <= 10
"""

WEAR_RATE = f"""
WITH points AS (
    SELECT wtg_id, inspect_date, avg(severity) AS score
    FROM inspections
    WHERE {IS_WEAR_DEFECT} AND wtg_id IS NOT NULL AND inspect_date IS NOT NULL
    GROUP BY wtg_id, inspect_date
), lines AS (
    SELECT wtg_id, count(*) AS n_inspections, max(inspect_date) AS last_date,
           arg_max(score, inspect_date) AS last_severity,
           regr_slope(score, (inspect_date - DATE '2020-01-01') / 365.25) AS slope
    FROM points
    GROUP BY wtg_id
    HAVING count(*) >= 2
)
SELECT wtg_id, n_inspections, last_date, last_severity,
       CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS severity_per_year,
       CASE WHEN last_severity >= 5 THEN 0
            WHEN severity_per_year > 0 THEN (5 - last_severity) / severity_per_year END AS years_to_structural
FROM lines
"""
