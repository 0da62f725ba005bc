"""Result order, plan shape and laws that hold whatever the data."""

from __future__ import annotations

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from lakeflat.functions import parse_json_array
from lakeflat.jobs import films, weather
from lakeflat.schemas import COUNTRY_ENTRIES
from lakeflat.tables import read_table


def _null_last_desc(v):
    return (v is None, -v if v is not None else 0)


def _null_first_asc(v):
    return (v is not None, v if v is not None else 0)


ORDERS = {
    "films_by_budget": lambda r: (_null_last_desc(r.budget), r.id),
    "films_by_budget_until": lambda r: (_null_last_desc(r.budget), r.id),
    "popular_since": lambda r: (_null_last_desc(r.popularity), r.id),
    "popular_per_year": lambda r: (-r.year, r.popularity_rank),
    "yearly_roi": lambda r: (r.year is None, -(r.year or 0)),
    "monthly_release_average": lambda r: _null_first_asc(r.month_of_year),
    "top_genres_per_month": lambda r: (_null_first_asc(r.month_of_year), r.genre_rank),
    "top_keywords": lambda r: (-r.nb_occurences, r.keyword is not None, r.keyword or ""),
    "prolific_actors": lambda r: (-r.nb_movies, r.actor is not None, r.actor or ""),
    "budget_by_country": lambda r: (-r.total_budget, r.country is not None, r.country or ""),
    "color_totals": lambda r: (_null_last_desc(r.total), r.state, r.color),
    "production_companies": lambda r: (r.production_company is not None, r.production_company or ""),
    "top_languages": lambda r: (-r.tot_revenue, r.original_language is None, r.original_language or ""),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_results_come_in_their_order(spark, odd, name):
    job = getattr(films, name)
    rows = job(spark, odd).collect()
    assert rows, name
    keys = [ORDERS[name](r) for r in rows]
    assert keys == sorted(keys)


def test_coldest_first_order(spark, odd):
    rows = weather.forecast_coldest_first(spark, odd).collect()
    keys = [(r.response_id, _null_first_asc(r.celsius), r.dt_txt is not None, r.dt_txt or "", r.pos) for r in rows]
    assert keys == sorted(keys)


def test_series_do_not_depend_on_partitioning(spark, odd):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return sorted(weather.forecast_celsius(spark, odd).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(13)


def test_one_row_per_forecast_entry(spark, odd):
    celsius = weather.forecast_celsius(spark, odd)
    entries = weather.forecast_times(spark, odd)
    assert celsius.count() == entries.count()
    assert celsius.select("response_id", "pos").distinct().count() == celsius.count()


def test_country_budgets_add_up_to_the_split_budgets(spark, odd):
    movies = read_table(spark, odd, "movies")
    total = films.budget_by_country(spark, odd).agg(F.sum("total_budget")).first()[0]
    parsed = movies.where(F.col("budget").isNotNull()).select(
        "budget", F.array_size(parse_json_array("production_countries", COUNTRY_ENTRIES)).alias("n")
    )
    expected = parsed.where(F.col("n") >= 1).agg(F.sum("budget")).first()[0]
    # Shares are kept to six decimals, so each entry may be off by half a millionth.
    assert total == pytest.approx(expected, abs=0.01)


def test_top_n_plans_a_group_limit(spark, odd):
    plan = films.popular_per_year(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_the_needed_columns(spark, odd):
    plan = films.top_languages(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "overview" not in scan and "genres" not in scan
    assert "PushedFilters: [IsNotNull(revenue), GreaterThan(revenue,100000000)]" in plan


def test_each_body_is_parsed_once(spark, odd):
    for job in (weather.forecast_celsius, weather.forecast_coldest, weather.current_daily_summary):
        plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1, job.__name__


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    jobs = (weather.location_observation_gaps, weather.response_quality_daily, weather.curate_current_observations)

    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return [rows_of(job(spark, odd)) for job in jobs]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("Asia/Kolkata") == run("UTC")
