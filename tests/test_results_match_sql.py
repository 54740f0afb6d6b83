"""Tests that every report and job with an exact result matches its reference SQL."""

from functools import partial

import pytest

from rotorwear.cli import plans
from rotorwear.plans import (
    baseline_sql,
    exports_sql,
    features_sql,
    ingest_sql,
    inspections_sql,
    power_sql,
    profiles_sql,
    repairs_sql,
    severity_sql,
    snapshots_sql,
    telemetry_sql,
    weather_sql,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_matches_sql,
    get_sample_data_dir,
    started_together,
    write_tables,
)

SQL_MODULES = (
    snapshots_sql,
    ingest_sql,
    inspections_sql,
    telemetry_sql,
    weather_sql,
    power_sql,
    profiles_sql,
    repairs_sql,
    features_sql,
    severity_sql,
    baseline_sql,
)
REFERENCE_SQL = {
    **{
        name.lower(): sql
        for module in SQL_MODULES
        for name, sql in vars(module).items()
        if name.lower() in plans()
    },
    "snapshot_csv_round_trip": exports_sql.EXPORTED_SNAPSHOT,
    "warehouse_round_trip": exports_sql.EXPORTED_SNAPSHOT,
}
# This plan reads per-site datasets, so its SQL comparison is part of the tests for those datasets.
del REFERENCE_SQL["site_dataset_inventory"]


@pytest.fixture(
    scope="module",
    params=["awkward rows", "sample fleet with shuffled joins", "empty tables"],
)
def comparisons(request, spark, odd_fleet, tmp_path_factory):
    """Run all comparisons for one dataset concurrently in a separate session and yield their futures by name."""
    data_dir, conf = {
        "awkward rows": (odd_fleet, {}),
        "sample fleet with shuffled joins": (
            get_sample_data_dir("sf0.001"),
            FORCE_SHUFFLE_CONF,
        ),
        "empty tables": (write_tables(tmp_path_factory.mktemp("empty")), {}),
    }[request.param]
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)

    def compare(name):
        result = plans()[name](session, data_dir)
        assert_matches_sql(
            result,
            REFERENCE_SQL[name],
            data_dir,
            may_be_empty=request.param == "empty tables",
        )

    with started_together(
        {name: partial(compare, name) for name in REFERENCE_SQL}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_result_matches_reference_sql(comparisons, name):
    comparisons[name].result()
