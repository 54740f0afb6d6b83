"""Tests for the modelling jobs on the library's own saved CSV snapshot, which has no row ID."""

import pytest

from rotorwear.plans import snapshots, studies
from rotorwear.plans.severity_sql import CLEAN_FLEET_SNAPSHOT
from tests.support import run_sql


@pytest.fixture(scope="module")
def saved(spark, sample_fleet, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("saved_snapshot"))
    snapshots.fleet_snapshot(spark, sample_fleet, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def n_clean(sample_fleet) -> int:
    return len(run_sql(CLEAN_FLEET_SNAPSHOT, sample_fleet)[1])


def test_model_report_covers_every_clean_row(spark, saved, n_clean):
    assert (
        sum(
            site.n_rows
            for site in studies.model_report(spark, saved, n_folds=2).collect()
        )
        == n_clean
    )
