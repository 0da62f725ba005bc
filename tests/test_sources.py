"""Readers and writers: CSV exports, whole-file JSON documents, bulk index files, curation.

Texts, films and weather bodies below are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from lakeflat.plans import curation, observations
from lakeflat.schemas import CREDITS, MOVIES, RESPONSES
from lakeflat.session import scratch_path
from lakeflat.sources import files, lake, search, upsert


def _movie(id, **kw):
    base = {c.name: None for c in MOVIES.fields}
    base.update(id=id)
    base.update(kw)
    return tuple(base[c.name] for c in MOVIES.fields)


def test_csv_round_trip_keeps_quotes_commas_line_breaks_and_spaces(spark):
    tricky = 'He said "hi", then\nleft; ok'
    rows = [
        _movie(1, title=" Padded ", overview=tricky, genres='[{"id": 1, "name": "Drama"}]', release_date="2011-02-30"),
        _movie(2, title="Plain", overview=None, budget=3_000_000_000, release_date="2011-07-04", runtime=95.5),
    ]
    folder = scratch_path(spark, "test_csv")
    files.write_csv(spark.createDataFrame(rows, MOVIES), f"{folder}/movies", header=True)
    credits = spark.createDataFrame([(1, "x", '[{"name": "Ann \\"Q\\" Lee"}]', "[]")], CREDITS)
    files.write_csv(credits, f"{folder}/credits", header=True)
    files.load_film_catalogue(spark, f"{folder}/movies", f"{folder}/credits", f"{folder}/out")
    loaded = {r.id: r for r in spark.read.parquet(f"{folder}/out/movies").collect()}
    assert len(loaded) == 2
    assert loaded[1].overview == tricky and loaded[1].title == " Padded "
    assert loaded[1].genres == '[{"id": 1, "name": "Drama"}]'
    assert loaded[1].release_date is None and loaded[2].release_date == date(2011, 7, 4)
    assert loaded[2].budget == 3_000_000_000 and loaded[2].runtime == 95.5
    (c,) = spark.read.parquet(f"{folder}/out/credits").collect()
    assert c.cast == '[{"name": "Ann \\"Q\\" Lee"}]'


def test_json_documents_drop_invalid_files_only(spark):
    folder = scratch_path(spark, "test_docs")
    os.makedirs(folder, exist_ok=True)
    good = {"city": {"country": "FR"}, "list": [{"main": {"temp_min": "281.3"}}, {"main": {"temp_min": None}}]}
    with open(f"{folder}/a.json", "w") as fh:
        fh.write(json.dumps(good, indent=2))
    with open(f"{folder}/b.json", "w") as fh:
        fh.write(json.dumps(good, indent=2)[:40])
    docs = files.forecast_document_summary(files.read_json_documents(spark, folder)).collect()
    assert [(r.country, r.entries, os.path.basename(r.source_file)) for r in docs] == [("FR", 2, "a.json")]


def test_document_summaries_cover_every_folder(spark):
    folder = scratch_path(spark, "test_many_docs")
    folders = [f"{folder}/{i}" for i in range(5)]
    for i, name in enumerate(folders):
        os.makedirs(name)
        for j in range(3):
            with open(f"{name}/{i}{j}.json", "w") as fh:
                fh.write(json.dumps({"city": {"country": "FR"}, "list": [{}] * i}, indent=2) if j else "{cut")
    before = spark.conf.get(files.OPEN_COST)
    found = files.store_document_summaries(spark, folders, f"{folder}/out", at_once=2).collect()
    assert sorted((os.path.basename(r.source_file), r.country, r.entries) for r in found) == [(f"{i}{j}.json", "FR", i) for i in range(5) for j in (1, 2)]
    assert spark.conf.get(files.OPEN_COST) == before
    assert files.store_document_summaries(spark, [], f"{folder}/none").count() == 0


def test_bulk_files_keep_action_and_document_together(spark):
    series = spark.createDataFrame(
        [(7, date(2026, 3, 1), 0, "2026-03-01 00:00:00", -1.5), (7, date(2026, 3, 1), 1, None, None)],
        "location_id long, run_date date, pos int, dt_txt string, celsius double",
    )
    docs = search.with_doc_id(series, ["location_id", "run_date", "pos"]).select(*search.DOCUMENT_COLUMNS)
    path = scratch_path(spark, "test_bulk")
    search.write_bulk_files(docs, "meteo", path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 4
    pairs = {json.loads(a)["index"]["_id"]: json.loads(d) for a, d in zip(lines[::2], lines[1::2])}
    assert set(pairs) == {"7|2026-03-01|0", "7|2026-03-01|1"}
    assert all(json.loads(a)["index"]["_index"] == "meteo" for a in lines[::2])
    assert pairs["7|2026-03-01|1"]["celsius"] is None and "celsius" in pairs["7|2026-03-01|1"]
    back = search.read_bulk_documents(spark, path, search.DOCUMENT_SCHEMA)
    assert sorted(r.doc_id for r in back.collect()) == sorted(pairs)


def test_connector_options_name_index_and_stable_ids():
    conf = search.connector_options("meteo", "doc_id", **{"es.nodes": "search.internal.example"})
    assert conf["es.resource"] == "meteo"
    assert conf["es.mapping.id"] == "doc_id"
    assert conf["es.nodes"] == "search.internal.example"
    assert conf["es.nodes.wan.only"] == "true" and conf["es.index.auto.create"] == "true"
    assert "es.mapping.id" not in search.connector_options("meteo", None)


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


def _forecast_row(rid, loc, fetched, temps):
    body = json.dumps({"list": [{"dt_txt": f"2026-03-0{i + 1} 00:00:00", "main": {"temp_min": t}} for i, t in enumerate(temps)]})
    return (rid, loc, "forecast", fetched, fetched, 200, body)


def test_curation_replaces_only_its_day_and_backfill_resumes(spark):
    rows = [
        _forecast_row(1, 1, datetime(2026, 3, 1, 6), [280.0, 279.0]),
        _forecast_row(2, 1, datetime(2026, 3, 2, 6), [281.0]),
        _forecast_row(3, 2, datetime(2026, 3, 3, 6), ["x"]),
    ]
    raw, out = scratch_path(spark, "test_raw"), scratch_path(spark, "test_curated")
    lake.land_daily_forecasts(_responses(spark, rows), raw)
    curation.curate_forecasts(spark, raw, out, "2026-03-02")
    curation.curate_forecasts(spark, raw, out, "2026-03-02")
    assert curation.read_series(spark, out).count() == 1
    coldest = spark.read.parquet(f"{out}/coldest_first").count()
    csv = search.read_curated_csv(spark, f"{out}/series_csv/day=2026-03-02").collect()
    assert coldest == 1 and [(r.location_id, r.pos, r.celsius) for r in csv] == [(1, 0, 281.0 - 273.15)]

    # Interrupted after the first batch of one day, then resumed.
    done = curation.backfill_curated_forecasts(spark, raw, out, batch_days=1, max_batches=1)
    assert done == ["2026-03-01"]
    rest = curation.backfill_curated_forecasts(spark, raw, out, batch_days=1)
    assert rest == ["2026-03-02", "2026-03-03"]
    assert curation.backfill_curated_forecasts(spark, raw, out, batch_days=1) == []
    series = curation.read_series(spark, out)
    assert series.count() == 4
    assert series.where(F.col("celsius").isNull()).count() == 1


def test_latest_conditions_do_not_depend_on_batch_order(spark):
    def obs(rid, loc, fetched, temp, received):
        body = json.dumps({"main": {"temp": temp}, "weather": [{"main": "Rain", "description": "light rain"}]})
        return (rid, loc, "current", fetched, received, 200, body)

    rows = [
        obs(1, 1, datetime(2026, 3, 1, 6), 280.0, datetime(2026, 4, 2)),
        obs(2, 1, datetime(2026, 3, 1, 5), 270.0, datetime(2026, 5, 2)),
        obs(3, 2, datetime(2026, 3, 1, 5), "bad", datetime(2026, 3, 2)),
    ]
    table = scratch_path(spark, "test_latest")
    df = _responses(spark, rows)
    state = upsert.upsert_in_arrival_order(spark, df, table)
    again = upsert.upsert_in_arrival_order(spark, df, table)
    one_batch = observations.latest_conditions(df)
    for result in (state, again, one_batch):
        got = sorted((r.location_id, r.response_id, r.description) for r in result.collect())
        assert got == [(1, 1, "light rain"), (2, 3, "light rain")]


def test_later_rows_of_a_merged_month_still_count(spark):
    def obs(rid, loc, day):
        return (rid, loc, "current", datetime(2026, 3, day), datetime(2026, 3, day), 200, json.dumps({"main": {"temp": 280}, "weather": []}))

    table = scratch_path(spark, "test_latest_month")
    upsert.upsert_in_arrival_order(spark, _responses(spark, [obs(1, 1, 2)]), table)
    later = _responses(spark, [obs(2, 1, 20), obs(3, 2, 21)])
    for _ in range(2):  # merging again changes nothing
        state = upsert.upsert_in_arrival_order(spark, later, table)
        assert sorted((r.location_id, r.response_id, r.description) for r in state.collect()) == [(1, 2, None), (2, 3, None)]


def test_a_day_that_loses_its_entries_is_emptied_and_text_survives_the_csv(spark):
    def forecast(rid, hour, times):
        body = json.dumps({"list": [{"dt_txt": t, "main": {"temp_min": 280 - i}} for i, t in enumerate(times)]})
        return (rid, 1, "forecast", datetime(2026, 3, 1, hour), datetime(2026, 3, 1, hour), 200, body)

    raw, out = scratch_path(spark, "test_raw"), scratch_path(spark, "test_out")
    curation.curate_forecasts(spark, raw, out, "2026-03-01")
    assert curation.read_series(spark, out, ["2026-03-01"]).count() == 0
    lake.land_daily_forecasts(_responses(spark, [forecast(1, 5, [" a ", "", "b"])]), raw)
    curation.curate_forecasts(spark, raw, out, "2026-03-01")
    assert sorted(r.dt_txt for r in curation.read_series(spark, out).collect()) == ["", " a ", "b"]
    csv = files.read_csv_headerless(spark, f"{out}/series_csv")
    assert sorted(str(r["_c3"]) for r in csv.collect()) == ["", " a ", "b"]
    coldest = [r.celsius for r in spark.read.parquet(f"{out}/coldest_first").collect()]
    assert coldest == sorted(coldest)
    lake.land_daily_forecasts(_responses(spark, [forecast(2, 9, [])]), raw)
    curation.curate_forecasts(spark, raw, out, "2026-03-01")
    assert curation.read_series(spark, out).count() == 0
    assert spark.read.schema("a string").csv(f"{out}/series_csv").count() == 0
    assert spark.read.schema("pos int").parquet(f"{out}/coldest_first").count() == 0


def test_the_daily_job_takes_its_parameters_and_rejections_are_published(spark, sf001):
    from lakeflat.jobs import weather

    raw, out, report = (scratch_path(spark, f"test_daily_{n}") for n in ("raw", "out", "report"))
    series = weather.curate_forecasts(spark, sf001, "2026-04-21", raw, out)
    assert {str(r[0]) for r in series.select("run_date").distinct().collect()} == {"2026-04-21"}
    assert curation.landed_days(spark, raw) == ["2026-04-21"]
    gated = weather.gate_responses(spark, sf001, report)
    assert spark.read.parquet(report).agg(F.sum("n_rejected")).first()[0] == gated.where(~F.col("accepted")).count()


def test_a_csv_read_as_text_keeps_every_character(spark, tmp_path):
    text = 'id,title,release_date,budget\n007," a ""b"",\r\nc ",2011-02-30,\n1e3,,07/04/2011,0.50\n'
    (tmp_path / "films.csv").write_bytes(text.encode())
    rows = files.read_csv_text(spark, str(tmp_path / "films.csv"))
    assert {t for _, t in rows.dtypes} == {"string"}
    assert [tuple(r) for r in rows.collect()] == [("007", ' a "b",\r\nc ', "2011-02-30", None), ("1e3", None, "07/04/2011", "0.50")]
