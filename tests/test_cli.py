from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import write_data_folder
from tidemark.cli import available_jobs, main


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in available_jobs() if f"`{name}`" not in guide] == []


def test_query_exports_json(spark, awkward, tmp_path):
    query_args = "--metrics frozen_last_price_usd --group-by metric_time__year --order-by=-metric_time --limit 1".split()
    main(
        [
            "query",
            "--data",
            awkward,
            *query_args,
            "--export",
            str(tmp_path / "answer"),
            "--format",
            "json",
        ]
    )
    rows = [
        json.loads(line)
        for part in (tmp_path / "answer").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert rows == [
        {"metric_time__year": "2024-01-01", "frozen_last_price_usd": pytest.approx(0.1)}
    ]


def test_invalid_query_exits_with_error_message(spark, awkward):
    with pytest.raises(SystemExit, match="Unknown metric"):
        main(["query", "--data", awkward, "--metrics", "nonsense"])


def test_run_writes_to_output_directory(spark, awkward, tmp_path, capsys):
    main(["run", "long_panel_build", "--data", awkward, "--out", str(tmp_path)])
    assert "token" in capsys.readouterr().out
    assert (tmp_path / "long_panel.parquet").is_dir()


def test_refresh_accepts_coin_ids(spark, empty, tmp_path):
    main(
        [
            "refresh",
            "--data",
            empty,
            "--out",
            str(tmp_path),
            "--as-of",
            "2024-03-13",
            "--coins",
            "a-b, ",
        ]
    )
    columns = spark.read.parquet(str(tmp_path / "wide_panel.parquet")).columns
    assert columns == ["date", "a_b_current_price_usd", "a_b_market_cap_usd"]


def test_run_defaults_to_today_and_watchlist(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", watchlist=[("a", 1)], coin_universe=[("a", 1)]
    )

    def run_job(export_name, *args):
        main(
            ["run", *args, "--data", data_dir, "--export", str(tmp_path / export_name)]
        )
        return spark.read.parquet(str(tmp_path / export_name)).toArrow()

    assert run_job("wide", "wide_panel_build").column_names == [
        "date",
        "a_current_price_usd",
        "a_market_cap_usd",
    ]
    for as_of, args in [
        (date.today(), []),
        (date(2020, 5, 5), ["--as-of", "2020-05-05"]),
    ]:
        months = run_job(str(as_of), "spine_filled_prices", *args)[
            "metric_time__month"
        ].to_pylist()
        assert max(months) == (as_of + timedelta(days=30)).replace(day=1)
    with pytest.raises(SystemExit, match="does not take --as-of"):
        run_job("refused", "max_drawdown", "--as-of", "2020-05-05")
