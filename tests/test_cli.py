"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from dbvitals.cli import all_jobs, build_parser, main
from tests.rows import NOW, append_input_file, values


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    append_input_file(
        tmp_path, "shop_orders", [{"customer_id": 100}, {"customer_id": 7}]
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "orders_by_customer",
            str(tmp_path),
            "--customer-id",
            "7",
            "--save",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "order_id") == [2]


def test_missing_source_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["unused_indexes", str(tmp_path)])
    assert (
        exc_info.value.code == 1
        and "source index_stats is missing" in capsys.readouterr().err
    )


def test_parses_timestamps_and_requires_out_dir_for_write_jobs():
    command = ["full_diagnostic_run", "in", "--as-of", "2025-07-01T02:00+02:00"]
    assert build_parser().parse_args([*command, "--out-dir", "out"]).as_of == NOW
    with pytest.raises(SystemExit):
        build_parser().parse_args(command)


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
