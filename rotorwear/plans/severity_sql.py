"""DuckDB reference queries for the severity model's training and scoring data."""

from rotorwear.plans.common_sql import CLEAN_ARCHIVE, IMPUTED_AGE, READING_WEAR
from rotorwear.plans.snapshots_sql import FLEET_SNAPSHOT

TRAINING_TABLE = f"""
SELECT * REPLACE ({IMPUTED_AGE} AS turbine_age) FROM ({CLEAN_ARCHIVE}) WHERE {IMPUTED_AGE} IS NOT NULL
"""

SEVERITY_VARIANCE = (
    f"SELECT count(*) AS n_rows, var_pop(severity) AS variance FROM ({CLEAN_ARCHIVE})"
)

LATER_INSPECTIONS = (
    f"SELECT * FROM ({CLEAN_ARCHIVE}) WHERE inspect_date >= DATE '2017-01-01'"
)

CLEAN_FLEET_SNAPSHOT = f"""
SELECT * FROM ({FLEET_SNAPSHOT})
WHERE COLUMNS(*) IS NOT NULL AND least(turbulence_turbine, rain_wind) > -1 AND 1 + rain_wind < exp(20)
"""

UNINSPECTED_WEAR = f"""
SELECT wtg_id, (DATE '2023-01-01' - cod_date)::INT AS turbine_age,
       sum(turbulence) AS turbulence_turbine, sum(rain_wind) AS rain_wind
FROM ({READING_WEAR}) JOIN turbines USING (wtg_id) ANTI JOIN inspections USING (wtg_id)
WHERE reading_ts < DATE '2023-01-01'
GROUP BY wtg_id, cod_date
"""
