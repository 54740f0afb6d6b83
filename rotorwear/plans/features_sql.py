"""DuckDB reference queries for the feature reports."""

from collections.abc import Iterable

from rotorwear.operators.readings import CHANNELS
from rotorwear.plans.common_sql import (
    CLEAN_ARCHIVE,
    IS_TRAIN,
    ARCHIVE_WITH_LOG_FEATURES,
    clean_sensor_value,
)

_NUMERIC_FEATURES = ("rain_wind_log", "turbine_age", "turbulence_turbine_log")
_CLEAN_READINGS = f"SELECT reading_id, wtg_id, {', '.join(f'{clean_sensor_value(name)} AS {name}' for name in CHANNELS)} FROM telemetry"

_TRAINING_MEDIAN = f"median({{0}}::DOUBLE) FILTER {IS_TRAIN} OVER ()"
_Z_SCORE = f"""({{0}} - avg({{0}}) FILTER {IS_TRAIN} OVER ())
    / coalesce(nullif(stddev_pop({{0}}) FILTER {IS_TRAIN} OVER (), 0), 1)"""


def _format_columns(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(template.format(name) for name in columns)


def _with_categories(table: str) -> str:
    return f"""
    SELECT *, (SELECT coalesce(list(DISTINCT wtg_model_id ORDER BY wtg_model_id), []) FROM {table}
               WHERE {IS_TRAIN} AND wtg_model_id IS NOT NULL) AS categories
    FROM {table}
    """


IMPUTE_MEDIAN = f"""
WITH with_medians AS (SELECT *, {_format_columns(_TRAINING_MEDIAN + " AS median_{0}", _NUMERIC_FEATURES)} FROM ({ARCHIVE_WITH_LOG_FEATURES}))
SELECT archive_id, {IS_TRAIN} AS is_train, {_format_columns("coalesce(r.{0}, median_{0}) AS {0}", _NUMERIC_FEATURES)},
       {_format_columns("(r.{0} IS NULL AND median_{0} IS NOT NULL)::INT", _NUMERIC_FEATURES, " + ")} AS n_imputed
FROM with_medians r
"""

STANDARDIZE = f"""
SELECT archive_id, {IS_TRAIN} AS is_train, {_format_columns(_Z_SCORE + " AS {0}_z", _NUMERIC_FEATURES)} FROM ({ARCHIVE_WITH_LOG_FEATURES})
"""

ONE_HOT_MODEL = f"""
SELECT archive_id, {IS_TRAIN} AS is_train, wtg_model_id,
       [(category IS NOT DISTINCT FROM wtg_model_id)::INT FOR category IN categories] AS slots
FROM ({_with_categories("wear_archive")})
"""

FEATURE_MATRIX = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(turbine_age, {_TRAINING_MEDIAN.format("turbine_age")}) AS turbine_age)
    FROM ({CLEAN_ARCHIVE})
)
SELECT archive_id, {IS_TRAIN} AS is_train,
       [{_format_columns(_Z_SCORE, _NUMERIC_FEATURES)}] || [(category = wtg_model_id)::DOUBLE FOR category IN categories] AS features,
       severity
FROM ({_with_categories("filled")})
WHERE EXISTS (SELECT 1 FROM filled WHERE {IS_TRAIN} AND turbine_age IS NOT NULL)
"""

MISSING_INDICATORS = f"SELECT * EXCLUDE (wtg_id), {_format_columns('{0} IS NULL AS {0}_missing', CHANNELS)} FROM ({_CLEAN_READINGS})"

IMPUTE_MEAN = f"""
WITH with_means AS (SELECT *, {_format_columns("avg({0}) OVER () AS mean_{0}", CHANNELS)} FROM ({_CLEAN_READINGS}))
SELECT reading_id, wtg_id, {_format_columns("coalesce(r.{0}, mean_{0}) AS {0}", CHANNELS)},
       {_format_columns("(r.{0} IS NULL AND mean_{0} IS NOT NULL)::INT", CHANNELS, " + ")} AS n_imputed
FROM with_means r
"""

CATEGORY_CODES = """
SELECT defect_id,
       (dense_rank() OVER (ORDER BY site NULLS LAST) - 1)::INT AS site_code,
       (dense_rank() OVER (ORDER BY defect_type NULLS LAST) - 1)::INT AS defect_type_code,
       (dense_rank() OVER (ORDER BY blade_edge NULLS LAST) - 1)::INT AS blade_edge_code,
       (dense_rank() OVER (ORDER BY contractor NULLS LAST) - 1)::INT AS contractor_code
FROM inspections
"""

ORDINAL_ENCODE = """
SELECT archive_id,
       CASE WHEN wtg_model_id IS NOT NULL THEN dense_rank() OVER (ORDER BY wtg_model_id) - 1 END AS model_ordinal,
       CASE WHEN wpp_id IS NOT NULL THEN dense_rank() OVER (ORDER BY wpp_id) - 1 END AS farm_ordinal,
       CASE WHEN wtg_id IS NOT NULL THEN dense_rank() OVER (ORDER BY wtg_id) - 1 END AS turbine_ordinal
FROM wear_archive
"""
