"""Tests for settings and the command-line interface."""

import json
from datetime import date, datetime

import pytest

from tests.builders import create_data_dir, sale, store
from tests.comparing import column
from tillbook.catalog import JOBS
from tillbook.chain import Chain
from tillbook.cli import main
from tillbook.errors import SettingsError
from tillbook.settings import Settings
from tillbook.sources.csv_files import read_csv


@pytest.fixture
def folder(spark, tmp_path):
    sales = [sale("T1"), sale("T2", "2024-04-05", store_id="S2")]
    return create_data_dir(
        tmp_path, stores=[store(), store("S2")], pos_transactions=sales
    )


@pytest.mark.parametrize(
    "values",
    [
        {"top_n": 0},
        {"top_n": True},
        {"min_units_for_margin_pct": -1},
        {"price_tolerance": 0},
        {"price_tolerance": float("nan")},
        {"stores": "S1"},
        {"as_of": None},
        {"as_of": datetime(2024, 1, 1)},
        {"date_to": "20240101"},
        {"date_to": "2025-02-29"},
        {"date_from": "2024-03-02", "date_to": "2024-03-01"},
        {"topn": 5},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        Settings.from_mapping(values)


def test_as_of_defaults_to_today():
    assert Settings().as_of == date.today()


def test_flags_override_settings_file(folder, tmp_path, capsys):
    config_path = tmp_path / "settings.yaml"
    config_path.write_text(
        f"data_dir: {folder}\nstores: [S1]\ntop_n: 3\ndate_from: 2024-01-01\nas_of:\n"
    )
    output_dir = tmp_path / "out"

    assert (
        main(
            [
                "run",
                "--config",
                str(config_path),
                "--output-dir",
                str(output_dir),
                "--store",
                "S2",
            ]
        )
        == 0
    )

    output_dir /= "attempt-000001"
    settings = json.loads((output_dir / "run_manifest.json").read_text())["settings"]
    assert (settings["stores"], settings["top_n"], settings["date_from"]) == (
        ["S2"],
        3,
        "2024-01-01",
    )
    assert (output_dir / "report.html").is_file() and (
        output_dir / "kpis/summary.csv"
    ).is_dir()
    assert str(output_dir) in capsys.readouterr().out


@pytest.mark.parametrize(
    ("flags", "message"),
    [
        (["--store", "S9"], "Unknown store 'S9'. Valid stores: S1, S2"),
        (["--from", "2024-03-02", "--to", "2024-03-01"], "before it starts"),
        (["--data-dir", "nowhere"], "Input file not found"),
        (["--config", "nowhere.yaml"], "Cannot read the settings file"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    folder, tmp_path, capsys, flags, message
):
    assert (
        main(["run", "--data-dir", folder, "--output-dir", f"{tmp_path}/out", *flags])
        == 1
    )
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_unknown_store_error_writes_long_store_list_to_csv(spark, tmp_path):
    store_ids = [f"S{number:03d}" for number in range(600)]
    with pytest.raises(SettingsError, match="all 600 are listed in") as exc_info:
        Chain(
            spark,
            create_data_dir(tmp_path, stores=map(store, store_ids)),
            Settings(stores=["typo"]),
        )
    assert (
        column(read_csv(spark, str(exc_info.value).split()[-1].rstrip(")")), "store_id")
        == store_ids
    )


def test_job_command_runs_job_by_name(spark, folder, tmp_path):
    assert (
        main(
            [
                "job",
                "sales_summary",
                "--data-dir",
                folder,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/results/*").first().revenue == 200


def test_backfill_command_respects_max_months(folder, tmp_path, capsys):
    flags = ["--data-dir", folder, "--output-dir", str(tmp_path), "--max-months", "1"]
    assert main(["backfill", *flags]) == 0
    assert capsys.readouterr().out.strip().endswith(": 2024-03")


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
