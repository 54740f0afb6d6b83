"""DuckDB SQL fragments shared by the reference queries."""


def number(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column."""
    return f"nullif({column}, 'NaN'::DOUBLE)"


def zero_if_missing(column: str) -> str:
    """Return SQL that replaces null and NaN with 0 in a double column."""
    return f"coalesce({number(column)}, 0)"


def clean_sensor_value(column: str) -> str:
    """Return SQL that replaces NaN and the sensor error sentinel (999) with null."""
    return f"nullif({number(column)}, 999)"


def normalize_text(column: str) -> str:
    """Return SQL that lowercases a string column and trims leading and trailing spaces."""
    return f"lower(trim({column}, ' '))"


IS_WEAR_DEFECT = f"(severity > 1 AND {number('defect_distance')} > 20)"

ICING = f"""coalesce(
    {number("air_tc_3m_avg")} < 3 AND abs({number("ws_icefree_avg")} - {number("ws_80m_avg")}) > 1, false)"""

VISITS = "SELECT DISTINCT wtg_id, inspect_date FROM inspections WHERE wtg_id IS NOT NULL AND inspect_date IS NOT NULL"

READING_WEAR = f"""
SELECT r.*,
       {zero_if_missing("wind_speed_std")} / nullif({zero_if_missing("wind_speed")}, 0) AS turbulence,
       {zero_if_missing("rotor_spd")} * pi() * {zero_if_missing("rotor_diameter_m")} / 2 AS tip_speed,
       ({zero_if_missing("rainfall")} + 1) * tip_speed AS rain_wind
FROM telemetry r LEFT JOIN turbines USING (wtg_id) LEFT JOIN turbine_models USING (wtg_model_id)
WHERE reading_ts IS NOT NULL
"""

LATEST_READINGS = """
SELECT * FROM telemetry
WHERE wtg_id IS NOT NULL AND reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wtg_id, reading_ts ORDER BY received_ts DESC, reading_id DESC) = 1
"""

LATEST_REPORTS = f"""
SELECT r.*, m.severity, count(*) OVER (PARTITION BY defect_id) AS n_reports
FROM contractor_reports r
JOIN score_map m ON m.contractor = {normalize_text("r.contractor")} AND m.raw_score = {normalize_text("r.raw_score")}
WHERE defect_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY delivered_ts DESC, report_id DESC) = 1
"""

ARCHIVE = f"""
SELECT * REPLACE ({number("turbulence_turbine")} AS turbulence_turbine,
                  {number("rain_wind")} AS rain_wind,
                  {number("severity")} AS severity)
FROM wear_archive
"""

ARCHIVE_WITH_LOG_FEATURES = f"""
SELECT *,
       ln(CASE WHEN turbulence_turbine > -1 THEN 1 + turbulence_turbine END) AS turbulence_turbine_log,
       ln(CASE WHEN rain_wind > -1 THEN 1 + rain_wind END) AS rain_wind_log
FROM ({ARCHIVE})
"""

COMPLETE_ARCHIVE = f"SELECT * FROM ({ARCHIVE_WITH_LOG_FEATURES}) WHERE COLUMNS(* EXCLUDE (turbine_age)) IS NOT NULL"

CLEAN_ARCHIVE = f"SELECT * FROM ({COMPLETE_ARCHIVE}) WHERE rain_wind_log < 20"

IMPUTED_AGE = (
    "coalesce(turbine_age, (SELECT median(turbine_age::DOUBLE) FROM wear_archive))"
)

IS_TRAIN = "(inspect_date < DATE '2016-01-01')"
