"""Film analyses on small hand-made catalogues with hand-computed answers.

Every film, person and company below is made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from lakeflat.plans import catalog_audit, films
from lakeflat.schemas import CREDITS, MOVIES


def movie(id, **kw) -> tuple:
    base = {c.name: None for c in MOVIES.fields}
    base.update(id=id, original_title=f"T{id}")
    base.update(kw)
    return tuple(base[c.name] for c in MOVIES.fields)


def movies_df(spark, rows):
    return spark.createDataFrame(rows, MOVIES)


def credits_df(spark, rows):
    return spark.createDataFrame(rows, CREDITS)


def names(*ns) -> str:
    return json.dumps([{"name": n} for n in ns])


def test_budget_above_32_bits_sorts_first(spark):
    m = movies_df(spark, [movie(1, budget=5), movie(2, budget=3_000_000_000), movie(3, budget=None)])
    assert [r.id for r in films.films_by_budget(m).collect()] == [2, 1, 3]


def test_cutoff_is_inclusive_and_drops_bad_dates(spark):
    rows = [movie(1, release_date="2012-12-31"), movie(2, release_date="2013-01-01"), movie(3, release_date=None)]
    rows += [movie(4, release_date="2011-02-30"), movie(5, release_date="07/04/2011"), movie(6, release_date="2011-7-4")]
    out = films.films_by_budget_until(movies_df(spark, rows)).collect()
    assert [r.id for r in out] == [1]


def test_revenue_threshold_is_strict(spark):
    m = movies_df(spark, [movie(1, revenue=100_000_000, original_language="en"), movie(2, revenue=100_000_001, original_language="fr")])
    assert [r.original_language for r in films.top_languages(m).collect()] == ["fr"]


def test_budget_split_among_country_entries(spark):
    countries = json.dumps([{"iso_3166_1": c, "name": c} for c in ["A", "B", "B"]])
    m = movies_df(spark, [movie(1, budget=90, production_countries=countries), movie(2, budget=50, production_countries="[]")])
    out = {r.country: r.total_budget for r in films.budget_by_country(m).collect()}
    assert out == {"A": 30.0, "B": 60.0}


def test_roi_is_a_ratio_of_sums(spark):
    rows = [
        movie(1, revenue=10, budget=1, release_date="2010-05-01"),
        movie(2, revenue=10, budget=9, release_date="2010-06-01"),
        movie(3, revenue=10, budget=0, release_date="2011-05-01"),
    ]
    out = {r.year: r.roi for r in films.yearly_roi(movies_df(spark, rows)).collect()}
    assert out == {2010: 2.0, 2011: None}


def test_monthly_average_skips_years_without_releases(spark):
    dates = ["2010-01-05", "2010-01-06", "2010-01-07", "2012-01-09"]
    m = movies_df(spark, [movie(i, release_date=d) for i, d in enumerate(dates)])
    out = {r.month_of_year: r.avg_nb_movies for r in films.monthly_release_average(m).collect()}
    assert out == {1: 2.0}


def test_ties_in_a_year_keep_the_lowest_ids(spark):
    m = movies_df(spark, [movie(i, popularity=1.0, release_date="2014-03-03") for i in [9, 3, 7, 1, 5, 2]])
    out = films.popular_per_year(m).collect()
    assert [r.id for r in out] == [1, 2, 3, 5, 7]
    assert [r.popularity_rank for r in out] == [1, 2, 3, 4, 5]


def test_one_company_name_under_two_ids_is_one_row(spark):
    cells = [json.dumps([{"name": "Acme", "id": 1}]), json.dumps([{"name": "Acme", "id": 2}, {"id": 3}])]
    m = movies_df(spark, [movie(i, production_companies=c) for i, c in enumerate(cells)])
    assert [r.production_company for r in films.production_companies(m).collect()] == [None, "Acme"]


def test_actor_match_is_a_substring_of_the_cast_text(spark):
    m = movies_df(spark, [movie(1, popularity=4.0, vote_average=8.0), movie(2, popularity=2.0, vote_average=6.0)])
    c = credits_df(spark, [(1, "x", names("Ann Leeds"), "[]"), (2, "y", names("Bob"), "[]")])
    hit = films.actor_averages(m, c, "Ann Lee").collect()
    assert [(r.avg_popularity, r.avg_vote) for r in hit] == [(4.0, 8.0)]
    miss = films.actor_averages(m, c, "Nobody Here").collect()
    assert [(r.avg_popularity, r.avg_vote) for r in miss] == [(None, None)]


def test_two_roles_in_one_film_count_twice(spark):
    m = movies_df(spark, [movie(1)])
    c = credits_df(spark, [(1, "x", names("Ann", "Ann", "Bob"), "[]")])
    out = {r.actor: r.nb_movies for r in films.prolific_actors(m, c).collect()}
    assert out == {"Ann": 2, "Bob": 1}


def test_directors_tied_on_revenue_share_rank_one(spark):
    m = movies_df(spark, [movie(i, revenue=100, popularity=float(i)) for i in range(1, 8)])
    crew = [(i, "x", "[]", json.dumps([{"name": f"D{i}", "job": "Director"}])) for i in range(1, 7)]
    crew.append((7, "x", "[]", json.dumps([{"name": "C7", "job": "Co-Director"}])))
    out = films.top_directors(m, credits_df(spark, crew), n=5).collect()
    assert sorted(r.director for r in out) == [f"D{i}" for i in range(1, 7)]
    assert all(r.revenue_rank == 1 for r in out)
    assert sorted(r.popularity_rank for r in out) == [1, 2, 3, 4, 5, 6]


def test_same_title_and_keyword_count_once(spark):
    kw = names("space")
    m = movies_df(spark, [movie(1, original_title="Same", keywords=kw), movie(2, original_title="Same", keywords=kw)])
    assert [(r.keyword, r.nb_occurences) for r in films.top_keywords(m).collect()] == [("space", 1)]


def test_malformed_cells_give_no_entries(spark):
    cells = ['[{"name": "x", "z": 1}]', "[]", None, "", "bad", '[{"name": "x"},', "[null]"]
    m = movies_df(spark, [movie(i, genres=c, original_title="t") for i, c in enumerate(cells)])
    out = {r.genre: r.nb_movies for r in films.top_genres_per_month(m, n=5).collect()}
    assert out == {"x": 1, None: 1}


def test_json_cell_audit_counts(spark):
    cells = ['[{"name": "x"}, {"name": "y"}]', " [ ] ", None, "", '[{"name": "x"},']
    m = movies_df(spark, [movie(i, genres=c) for i, c in enumerate(cells)])
    c = credits_df(spark, [(1, "x", "[]", None)])
    audit = {(r.table_name, r.column_name): r for r in catalog_audit.json_cell_audit(m, c).collect()}
    g = audit[("movies", "genres")]
    assert (g.n_rows, g.n_null, g.n_malformed, g.n_empty, g.n_elements) == (5, 1, 2, 1, 2)
    crew = audit[("credits", "crew")]
    assert (crew.n_rows, crew.n_null, crew.n_malformed) == (1, 1, 0)


def test_id_conflicts_distinguish_copies_from_versions(spark):
    m = movies_df(spark, [movie(1), movie(1), movie(2, popularity=1.0), movie(2, popularity=2.0), movie(3)])
    out = {r.id: (r.n_rows, r.n_versions) for r in catalog_audit.movie_id_conflicts(m).collect()}
    assert out == {1: (2, 1), 2: (2, 2)}


def test_credits_coverage_law(spark):
    m = movies_df(spark, [movie(1), movie(2), movie(2), movie(3)])
    c = credits_df(spark, [(1, "a", "[]", "[]"), (1, "a", "[]", "[]"), (9, "z", "[]", "[]")])
    (r,) = catalog_audit.credits_coverage(m, c).collect()
    assert (r.n_film_ids, r.n_with_credits, r.n_without_credits, r.n_orphan_ids, r.n_repeated_credit_rows) == (
        3, 1, 2, 1, 1,
    )


@pytest.mark.parametrize("min_shared", [1, 2])
def test_director_actor_pairs_count_distinct_films(spark, min_shared):
    crew = json.dumps([{"name": "D", "job": "Director"}])
    m = movies_df(spark, [movie(1, revenue=10), movie(1, revenue=30), movie(2, revenue=50)])
    c = credits_df(spark, [(1, "x", names("A", "A"), crew), (2, "y", names("A", "D"), crew)])
    out = {(r.director, r.actor): (r.n_films, r.avg_revenue) for r in films.director_actor_pairs(m, c, min_shared).collect()}
    expected = {("D", "A"): (2, 40.0)}
    if min_shared == 1:
        expected[("D", "D")] = (1, 50.0)
    assert out == expected
