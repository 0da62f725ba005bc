"""The command-line runner lists every job that takes a session and an input folder."""

from __future__ import annotations

from lakeflat.__main__ import available_jobs, main
from lakeflat.session import scratch_path


def test_jobs_are_listed(capsys):
    jobs = available_jobs()
    assert {"forecast_coldest", "top_directors", "land_daily_forecasts", "color_totals"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "forecast_coldest" in capsys.readouterr().out


def test_a_job_writes_its_result(spark, odd):
    out = scratch_path(spark, "cli_languages")
    assert main(["top_languages", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_numbers_reach_a_job_as_numbers(spark, odd):
    out = scratch_path(spark, "cli_similar")
    assert main(["similar_films", odd, "--set", "n=2", "--out", out]) == 0
    assert spark.read.parquet(out).agg({"similar_rank": "max"}).first()[0] == 2
