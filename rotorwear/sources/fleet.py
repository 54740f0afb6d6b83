"""Readers for the fleet input tables, located by name in a data directory or by explicit path."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rotorwear.operators.frames import filter_sites
from rotorwear.schemas import (
    ASSET_IDS,
    TABLES,
    WEAR_ARCHIVE,
    Columns,
    conform_to_schema,
    resolve_column_name,
    require_columns,
)
from rotorwear.session import create_local_relation
from rotorwear.sources import files
from rotorwear.sources.registers import scan_metadata_csv, scan_register_lines
from rotorwear.sources.site_datasets import list_site_datasets, scan_telemetry
from rotorwear.sources.snapshot_csv import list_csv_files, scan_any_snapshot_csv
from rotorwear.sources.stores import Store, Warehouse, open_store


@dataclass(frozen=True)
class Inputs:
    """A default ``folder`` with per-table overrides in ``paths``, accepted wherever a job takes a data directory."""

    folder: str = ""
    paths: Mapping[str, str] = field(default_factory=dict)


def scan_saved_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet snapshot, which may have any subset of the warehouse table's columns."""
    if list_csv_files(spark, path):
        return scan_any_snapshot_csv(spark, path, WEAR_ARCHIVE)
    return conform_to_schema(spark.read.parquet(path), WEAR_ARCHIVE, path)


def read_stored_snapshot(
    spark: SparkSession, location: str | Inputs | Store, table_name: str
) -> DataFrame:
    """Read the snapshot ``table_name`` from a data directory or a warehouse."""
    if isinstance(location, Inputs):
        return FleetData(spark, location).snapshot(table_name)
    store = open_store(spark, location)
    if isinstance(store, Warehouse):
        return conform_to_schema(store.read(table_name), WEAR_ARCHIVE, table_name)
    return FleetData(spark, store.folder).snapshot(table_name)


class FleetData:
    """Lazy scans of the tables in ``data_dir``, conformed to their declared schemas.

    Each table is read from ``NAME.parquet``, falling back to ``NAME.csv`` with a header. Telemetry may
    also be a ``telemetry/`` directory with one dataset per site, and register lines a
    ``register_files/`` directory of raw CSV files. Use :class:`Inputs` to override table paths.
    """

    def __init__(self, spark: SparkSession, data_dir: str | Inputs):
        self.spark = spark
        self.inputs = (
            data_dir if isinstance(data_dir, Inputs) else Inputs(str(data_dir))
        )

    def path(self, name: str, *aliases: str) -> str:
        """Resolve a table's path, trying ``aliases`` as fallback names in the data directory."""
        if name in self.inputs.paths:
            return str(self.inputs.paths[name])
        candidates = [
            f"{self.inputs.folder}/{entry}"
            for entry in (f"{name}.parquet", name, f"{name}.csv", *aliases)
        ]
        return next(
            (
                candidate
                for candidate in candidates
                if files.exists(self.spark, candidate)
            ),
            candidates[0],
        )

    def table(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Scan a declared table, optionally overriding its schema with ``columns``."""
        path = self.path(name)
        columns = columns or TABLES[name]
        if self._is_csv(path):
            return scan_metadata_csv(self.spark, path, {**columns, **self._text_ids})
        return conform_to_schema(self.spark.read.parquet(path), columns, name)

    def snapshot(self, name: str = "wear_archive") -> DataFrame:
        """Read a training snapshot. ``wear_archive`` falls back to the saved ``fleet`` snapshot."""
        return scan_saved_snapshot(
            self.spark, self.path(name, *(["fleet"] if name == "wear_archive" else []))
        )

    def telemetry_of(self, sites: Collection[str] | None) -> DataFrame:
        """Read telemetry for ``sites``, or for all sites if None. The filter is pushed down to the scan."""
        if self._site_datasets is not None:
            return scan_telemetry(
                self.spark, self.path("telemetry"), sites, absent_rainfall=None
            ).drop("has_rainfall")
        readings = self.table("telemetry")
        return (
            readings
            if sites is None
            else filter_sites(require_columns(readings, ["site"], "telemetry"), sites)
        )

    def telemetry_covering(self, sites_df: DataFrame) -> DataFrame:
        """Read telemetry for at least every ``site`` in ``sites_df``, skipping other sites' datasets."""
        if self._site_datasets is None:
            return self.telemetry
        available_sites = create_local_relation(
            self.spark, [(site,) for site in self._site_datasets], "site string"
        )
        return self.telemetry_of(
            {
                row.site
                for row in available_sites.join(sites_df, "site", "left_semi").collect()
            }
        )

    def _is_csv(self, path: str) -> bool:
        return not path.endswith(".parquet") and bool(list_csv_files(self.spark, path))

    @cached_property
    def _site_datasets(self) -> dict[str, str] | None:
        """Per-site telemetry dataset paths, or None for other layouts. An empty directory counts as per-site."""
        path = self.path("telemetry")
        if path.endswith((".parquet", ".csv")):
            return None
        datasets = list_site_datasets(self.spark, path)
        return datasets if datasets or files.is_empty_folder(self.spark, path) else None

    @cached_property
    def _text_ids(self) -> Columns:
        """ID columns stored as strings in the inspections table. CSV inputs are untyped and must be read to match."""
        path = self.path("inspections")
        if not files.exists(self.spark, path) or self._is_csv(path):
            return {}
        string_headers = [
            header
            for header, dtype in self.spark.read.parquet(path).dtypes
            if dtype == "string"
        ]
        string_columns = {
            resolve_column_name(header, TABLES["inspections"])
            for header in string_headers
        }
        return dict.fromkeys(string_columns.intersection(ASSET_IDS), "string")

    @cached_property
    def telemetry(self) -> DataFrame:
        """Ten-minute turbine readings."""
        return self.telemetry_of(None)

    @cached_property
    def inspections(self) -> DataFrame:
        """Blade inspection findings, one row per defect."""
        return self.table("inspections")

    @cached_property
    def met_readings(self) -> DataFrame:
        """Weather readings from the farms' met masts."""
        return self.table("met_readings")

    @cached_property
    def storm_reports(self) -> DataFrame:
        """Observers' reports of severe weather."""
        return self.table("storm_reports")

    @cached_property
    def contractor_reports(self) -> DataFrame:
        """Raw defect scores submitted by contractors."""
        return self.table("contractor_reports")

    @cached_property
    def score_map(self) -> DataFrame:
        """Mapping from each contractor's raw scores to the common severity scale."""
        return self.table("score_map")

    @cached_property
    def wear_archive(self) -> DataFrame:
        """The warehouse snapshot used for model training."""
        return self.snapshot()

    @cached_property
    def blade_repairs(self) -> DataFrame:
        """Blade repairs, one row per blade and booking."""
        return self.table("blade_repairs")

    @cached_property
    def power_prices(self) -> DataFrame:
        """Electricity sale prices by site and effective date."""
        return self.table("power_prices")

    @cached_property
    def turbines(self) -> DataFrame:
        """The turbine register, one row per ``wtg_id``."""
        return self.table("turbines")

    @cached_property
    def turbine_models(self) -> DataFrame:
        """The turbine models, one row per ``wtg_model_id``."""
        return self.table("turbine_models")

    @cached_property
    def farms(self) -> DataFrame:
        """The farm register, one row per ``wpp_id``."""
        return self.table("farms")

    @cached_property
    def register_lines(self) -> DataFrame:
        """Raw CSV lines from the turbine register correction files."""
        folder = f"{self.inputs.folder}/register_files"
        if files.exists(self.spark, folder):
            return scan_register_lines(self.spark, folder)
        return self.table("register_lines")
