"""Tests for the command-line interface."""

import pytest

from rotorwear.cli import build_parser, main, plans
from rotorwear.streaming.review_queue import ReviewQueue
from tests.odd_fleet import generate_edge_case_tables
from tests.support import write_rows


def test_help_lists_every_plan():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in plans())


def test_list_option_accepts_multiple_values():
    assert build_parser().parse_args(
        ["tune_snapshot", "fleet.csv", "--depths", "2", "6"]
    ).depths == [2, 6]


def test_input_option_overrides_table_path(spark, odd_fleet, tmp_path):
    input_override = f"wear_archive={odd_fleet}/wear_archive.parquet"
    main(
        [
            "snapshot_preview",
            str(tmp_path),
            "--input",
            input_override,
            "--save-to",
            f"{tmp_path}/preview",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 5


def test_report_is_printed_or_saved(spark, odd_fleet, tmp_path, capsys):
    main(["snapshot_preview", odd_fleet])
    assert "rain_wind" in capsys.readouterr().out
    main(
        ["snapshot_preview", odd_fleet, "--n", "3", "--save-to", f"{tmp_path}/preview"]
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 3


def test_stream_processes_available_input_files(spark, odd_fleet, tmp_path):
    write_rows(
        tmp_path / "inbox" / "a.parquet",
        "contractor_reports",
        generate_edge_case_tables()["contractor_reports"],
    )
    command = ["stream", "review_queue", f"{tmp_path}/inbox", f"{tmp_path}/queue"]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--data-dir", odd_fleet])
    assert not ReviewQueue.table_in(spark, f"{tmp_path}/queue").read().isEmpty()
