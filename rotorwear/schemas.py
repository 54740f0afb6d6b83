"""Schema definitions and input validation for the fleet tables."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, raise_error, when

log = logging.getLogger(__name__)

Columns = Mapping[str, str]

TELEMETRY = {
    "reading_id": "bigint",
    "site": "string",
    "reading_ts": "timestamp_ntz",
    "wpp_id": "bigint",
    "wtg_id": "bigint",
    "tem_out": "double",
    "wind_speed": "double",
    "wind_speed_std": "double",
    "rotor_spd": "double",
    "gen_spd": "double",
    "rainfall": "double",
    "power_kw": "double",
    "wind_dir": "double",
    "blade_angle_ref": "double",
    "blade1_position": "double",
    "blade2_position": "double",
    "blade3_position": "double",
    "tem_gea_oil": "double",
    "fault_code": "int",
    "received_ts": "timestamp_ntz",
}
MINUTE_SAMPLES = {
    "sample_id": "bigint",
    "wtg_id": "bigint",
    "sample_ts": "timestamp_ntz",
    "tem_out": "double",
    "wind_speed": "double",
    "rotor_spd": "double",
    "gen_spd": "double",
    "received_ts": "timestamp_ntz",
}
MET_READINGS = {
    "met_id": "bigint",
    "tower_id": "bigint",
    "wpp_id": "bigint",
    "reading_ts": "timestamp_ntz",
    "air_tc_3m_avg": "double",
    "ws_icefree_avg": "double",
    "ws_80m_avg": "double",
    "ws_80m_std": "double",
    "ws_40m_avg": "double",
    "precip": "double",
}
INSPECTIONS = {
    "defect_id": "bigint",
    "site": "string",
    "inspect_date": "date",
    "wpp_id": "bigint",
    "wtg_id": "bigint",
    "severity": "int",
    "defect_distance": "double",
    "blade": "string",
    "blade_edge": "string",
    "defect_type": "string",
    "contractor": "string",
    "review_note": "string",
}
CONTRACTOR_REPORTS = {
    "report_id": "bigint",
    "defect_id": "bigint",
    "contractor": "string",
    "wtg_id": "bigint",
    "inspect_date": "date",
    "raw_score": "string",
    "defect_distance": "double",
    "delivered_ts": "timestamp_ntz",
}
SNAPSHOT = {
    "site": "string",
    "wpp_id": "bigint",
    "wtg_id": "bigint",
    "turbulence_turbine": "double",
    "rain_wind": "double",
    "severity": "double",
    "inspect_date": "date",
    "oem_id": "bigint",
    "wtg_model_id": "bigint",
    "cod_date": "date",
    "turbine_age": "int",
}
WEAR_ARCHIVE = {"archive_id": "bigint", **SNAPSHOT}
STORM_REPORTS = {
    "storm_report_id": "bigint",
    "wpp_id": "bigint",
    "hazard": "string",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "narrative": "string",
}
TURBINES = {
    "wtg_id": "bigint",
    "wpp_id": "bigint",
    "oem_id": "bigint",
    "wtg_model_id": "bigint",
    "cod_date": "date",
}
FARMS = {
    "wpp_id": "bigint",
    "site": "string",
    "farm_name": "string",
    "elevation_m": "double",
}
TURBINE_MODELS = {
    "wtg_model_id": "bigint",
    "model_name": "string",
    "rotor_diameter_m": "double",
    "rated_kw": "double",
}
REGISTER_LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
SCORE_MAP = {
    "map_id": "bigint",
    "contractor": "string",
    "raw_score": "string",
    "severity": "int",
}
BLADE_REPAIRS = {
    "repair_id": "bigint",
    "wtg_id": "bigint",
    "blade": "string",
    "repair_date": "date",
    "repair_kind": "string",
    "cost": "double",
}
POWER_PRICES = {
    "price_id": "bigint",
    "site": "string",
    "valid_from": "date",
    "price_per_mwh": "double",
}

TABLES = {
    "telemetry": TELEMETRY,
    "minute_samples": MINUTE_SAMPLES,
    "met_readings": MET_READINGS,
    "inspections": INSPECTIONS,
    "contractor_reports": CONTRACTOR_REPORTS,
    "wear_archive": WEAR_ARCHIVE,
    "storm_reports": STORM_REPORTS,
    "turbines": TURBINES,
    "farms": FARMS,
    "turbine_models": TURBINE_MODELS,
    "register_lines": REGISTER_LINES,
    "score_map": SCORE_MAP,
    "blade_repairs": BLADE_REPAIRS,
    "power_prices": POWER_PRICES,
}

# These IDs are not cast if the source stores them as strings.
ASSET_IDS = ("wtg_id", "wpp_id")

# SCADA, met mast and inspection export headers that differ from our column names beyond case and underscores.
EXPORT_HEADER_ALIASES = {
    "TimeStamp": "reading_ts",
    "Date": "inspect_date",
    "WS_Thies_80m_Avg": "ws_80m_avg",
    "WS_Thies_80m_Std": "ws_80m_std",
}

# Maps each declared type to the source types that are cast to it on read.
_CASTABLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint", "float", "double", "decimal"},
    "bigint": {"tinyint", "smallint", "int", "float", "double", "decimal"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp", "date"},
}


class SchemaError(ValueError):
    """Raised when a column is missing or has an incompatible type."""


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def resolve_column_name(header: str, columns: Columns) -> str:
    """Map a header such as ``WindSpeed_STD`` to its declared column name; return unknown headers unchanged."""

    def normalize(name: str) -> str:
        return name.strip().replace("_", "").lower()

    lookup = {
        normalize(alias): name
        for alias, name in EXPORT_HEADER_ALIASES.items()
        if name in columns
    }
    lookup.update({normalize(name): name for name in columns})
    return lookup.get(normalize(header), header)


def conform_to_schema(df: DataFrame, columns: Columns, table_name: str) -> DataFrame:
    """Rename and cast the columns of ``df`` to match the declared schema; undeclared columns pass through.

    Floating-point columns are accepted as integers only if their values are whole numbers.
    """
    resolved_names = [resolve_column_name(header, columns) for header in df.columns]
    if resolved_names != df.columns:
        df = df.toDF(*resolved_names)
    casts = {}
    for name, dtype in df.dtypes:
        target_type = columns.get(name, dtype)
        if dtype == target_type or (dtype == "string" and name in ASSET_IDS):
            continue
        if dtype.split("(")[0] not in _CASTABLE_TYPES.get(target_type, ()):
            raise SchemaError(
                f"Column {name} of {table_name} is {dtype}, but must be {target_type}"
            )
        if target_type == "date":
            log.warning(
                "Only the day of %s in %s is used here; export_snapshot honours times of day",
                name,
                table_name,
            )
        may_have_fraction = target_type in ("int", "bigint") and not dtype.endswith(
            "int"
        )
        casts[name] = (
            _require_whole_number(name, table_name) if may_have_fraction else col(name)
        ).cast(target_type)
    return df.withColumns(casts) if casts else df


def _require_whole_number(name: str, table_name: str) -> Column:
    value = col(name)
    error = raise_error(lit(f"Column {name} of {table_name} must hold whole numbers"))
    return when(~isnan(value), when(value % 1 != 0, error).otherwise(value))


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or fail fast with a :class:`SchemaError` listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df
