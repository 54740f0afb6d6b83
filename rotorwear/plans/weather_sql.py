"""DuckDB SQL reference queries for the weather reports."""

from rotorwear.plans.common_sql import (
    ICING,
    READING_WEAR,
    VISITS,
    number,
    normalize_text,
)

_DERIVED_COLUMNS = f"""
{ICING}::INT AS icing,
{number("ws_80m_std")} / nullif({number("ws_80m_avg")}, 0) AS turbulence_met,
ln(CASE WHEN {number("ws_80m_avg")} > 0 AND {number("ws_40m_avg")} > 0 THEN ws_80m_avg / ws_40m_avg END)
    / ln(2) AS wind_shear
"""

MET_FEATURES = (
    f"SELECT met_id, tower_id, wpp_id, reading_ts, {_DERIVED_COLUMNS} FROM met_readings"
)


def _latest_weather(condition: str) -> str:
    return f"""
    SELECT r.wpp_id, r.reading_ts, met_id, m.reading_ts AS met_ts, {number("air_tc_3m_avg")} AS air_tc_3m_avg,
           {number("ws_80m_avg")} AS ws_80m_avg, {number("precip")} AS precip
    FROM (SELECT DISTINCT wpp_id, reading_ts FROM telemetry) r
    JOIN met_readings m
      ON m.wpp_id = r.wpp_id AND m.reading_ts BETWEEN r.reading_ts - INTERVAL 30 MINUTE AND r.reading_ts
    WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY r.wpp_id, r.reading_ts ORDER BY m.reading_ts DESC, met_id DESC) = 1
    """


ATTACH_WEATHER = f"""
SELECT reading_id, wpp_id, wtg_id, reading_ts, met_id, met_ts, air_tc_3m_avg, ws_80m_avg, precip
FROM telemetry LEFT JOIN ({_latest_weather("true")}) USING (wpp_id, reading_ts)
WHERE reading_ts IS NOT NULL
"""

RAINFALL_BACKFILL_TOTALS = f"""
SELECT wtg_id, count(*) AS n_readings,
       count(*) FILTER ({number("rainfall")} IS NULL) AS n_missing,
       count(precip) FILTER ({number("rainfall")} IS NULL) AS n_filled,
       sum(rain_wind) AS rain_wind,
       sum((coalesce({number("rainfall")}, precip, 0) + 1) * tip_speed) AS rain_wind_filled
FROM ({READING_WEAR}) LEFT JOIN ({_latest_weather("NOT isnan(m.precip)")}) USING (wpp_id, reading_ts)
WHERE wtg_id IS NOT NULL
GROUP BY wtg_id
"""

WEATHER_EXPOSURE_SNAPSHOT = f"""
SELECT wtg_id, inspect_date, count(met_id) AS n_readings, count(*) FILTER (icing = 1) AS n_icing,
       avg(turbulence_met) AS mean_turbulence, avg(wind_shear) AS mean_shear, avg({number("precip")}) AS mean_precip
FROM ({VISITS})
LEFT JOIN turbines t USING (wtg_id)
LEFT JOIN (SELECT DISTINCT ON (met_id) *, {_DERIVED_COLUMNS} FROM met_readings) m
  ON m.wpp_id = t.wpp_id AND reading_ts < inspect_date AND reading_ts >= coalesce(cod_date, DATE '-infinity')
GROUP BY wtg_id, inspect_date
"""

STORM_EXPOSURE = f"""
SELECT wtg_id, r.hazard, count(*) AS n_readings, count(DISTINCT reading_ts::DATE) AS n_days,
       sum(tip_speed) AS tip_speed_sum, max(reading_ts) AS last_ts
FROM (SELECT *, unnest(['hail', 'dust']) AS hazard FROM ({READING_WEAR})) r
WHERE wtg_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM storm_reports s
    WHERE s.wpp_id = r.wpp_id AND {normalize_text("s.hazard")} = r.hazard AND start_ts <= reading_ts AND reading_ts < end_ts)
GROUP BY wtg_id, r.hazard
"""
