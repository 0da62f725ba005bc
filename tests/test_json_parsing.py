"""JSON parsing on odd texts. All bodies and cells here are made up for the tests."""

from __future__ import annotations

import pytest

from lakeflat.functions import is_json_object, json_array_size, json_objects, numeric_text, parse_json_array
from lakeflat.plans.forecasts import forecast_schema
from lakeflat.schemas import NAMED_ENTRIES

ENTRY = '{"dt_txt": "t", "main": {"temp_min": 281}}'


def documents(spark, text):
    df = spark.createDataFrame([(text,)], "body string")
    return [r.doc for r in json_objects(df, "body", forecast_schema(city=True), []).collect()]


@pytest.mark.parametrize("main", ["[]", '"x"', "null", "{}"])
def test_a_bad_value_leaves_its_entry_and_document(spark, main):
    (doc,) = documents(spark, f'{{"list": [{{"dt_txt": "a", "main": {main}}}, {ENTRY}]}}')
    assert [e.dt_txt for e in doc.list] == ["a", "t"]
    assert doc.list[0].main is None or doc.list[0].main.temp_min is None
    assert doc.list[1].main.temp_min == "281"


def test_a_bad_city_leaves_the_list(spark):
    (doc,) = documents(spark, f'{{"city": "Paris", "list": [{ENTRY}]}}')
    assert doc.city is None and len(doc.list) == 1


@pytest.mark.parametrize("text", ["{} <html>", "{},{}", "[{}]", "[]", '{"a":', "", " ", "null", "x", None, '{"a": 1}]'])
def test_only_a_single_whole_object_counts(spark, text):
    assert documents(spark, text) == []
    assert not spark.createDataFrame([(text,)], "body string").select(is_json_object("body")).first()[0]


def test_white_space_around_an_object_is_fine(spark):
    assert len(documents(spark, "\n\t{} \r\n")) == 1
    assert spark.createDataFrame([("\n\t{} \r\n",)], "body string").select(is_json_object("body")).first()[0]


@pytest.mark.parametrize(
    "cell, names",
    [('\n[{"name": "a"}]', ["a"]), ("\t[]", []), ('[{"name": "a"}] x', None), ('[{"name": "a"}', None), ('{"name": "a"}', None), (None, None)],
)
def test_array_cells(spark, cell, names):
    df = spark.createDataFrame([(cell,)], "c string")
    parsed, size = df.select(parse_json_array("c", NAMED_ENTRIES), json_array_size("c")).first()
    assert (None if parsed is None else [e.name for e in parsed]) == names
    assert size == (None if names is None else len(names))


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["280", "280.5", "-1e2", " 7 ", "NaN", "Infinity", "280d", "0x1p8", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(numeric_text("t")).collect()] == [280.0, 280.5, -100.0, 7.0, *[None] * 6]


@pytest.mark.parametrize("odd", ["5", '"x"', "[1]", "null", '"{\\"dt_txt\\": \\"no\\"}"'])
def test_an_odd_element_keeps_its_place_and_the_others_stay(spark, odd):
    (doc,) = documents(spark, f'{{"list": [{ENTRY}, {odd}, {{"dt_txt": "z", "main": {{"temp_min": "280.5"}}}}]}}')
    assert [e and e.dt_txt for e in doc.list] == ["t", None, "z"]
    assert [e and e.main and float(e.main.temp_min) for e in doc.list] == [281.0, None, 280.5]


@pytest.mark.parametrize("value", ["5", "{}", "null", '"x"'])
def test_a_list_of_another_type_has_no_entries(spark, value):
    (doc,) = documents(spark, f'{{"list": {value}}}')
    assert not doc.list
