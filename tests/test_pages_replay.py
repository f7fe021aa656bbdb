"""Numerals kept as written, page forms, and the replay of landed requests, on bodies made up for the test."""

import json
from datetime import datetime, timedelta

import pytest
from conftest import rows

from panelkit.functions.json_text import canonical_json, parse_as_text
from panelkit.operators.normalize import canonicalize_dimensions
from panelkit.schemas import LANDED_PAGES
from panelkit.streaming.landed_observations import parse_pages


def texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")


@pytest.mark.parametrize("text, expected", [
    ('{"b": 1.0, "a": [-55.50, 1e5, 10]}', '{"a":[-55.50,1e5,10],"b":1.0}'),
    ('{"x": "1.0, 2", "q\\"3": "é 中 5"}', '{"q\\"3":"é 中 5","x":"1.0, 2"}'),
    ('{"z": {"k": 007}}', None), ('{"a": 1.2.3}', None), ("{", None), ('{"a": null, "b": true, "": 0}', '{"":0,"a":null,"b":true}'),
    ('{"long": "' + "x\\\\" * 20_000 + '"}', '{"long":"' + "x\\\\" * 20_000 + '"}'),
])
def test_canonical_json(spark, text, expected):
    df = texts(spark, [text])
    assert df.select(canonical_json(df.t).alias("c")).first().c == expected


def test_numbers_as_text(spark):
    df = texts(spark, ['{"n": -55.50, "s": "7"}'])
    assert json.loads(df.select(parse_as_text(df.t).cast("string").alias("c")).first().c) == {"n": "-55.50", "s": "7"}


def test_invalid_slices_keep_their_row(spark):
    df = texts(spark, ['{"Sex": 1.0}', "[1]", "nonsense", "", None, " null ", '{"b":1,"a":2}']).select("i", "t")
    found = {r.i: r.dimension_signature for r in canonicalize_dimensions(df, "t").collect()}
    assert found == {0: '{"Sex":1.0}', 1: None, 2: None, 3: "{}", 4: "{}", 5: "{}", 6: '{"a":2,"b":1}'}


def page(request, number, body, dataset="observation", source=2, minute=0, run="r1"):
    return (request, dataset, source, number, body if isinstance(body, str) else json.dumps(body), run, datetime(2025, 1, 1) + timedelta(minutes=minute))


def flat(number, pages, *values):
    records = [{"indicator": {"id": "gdp", "value": "n"}, "countryiso3code": "qaa", "date": "2001", "value": v} for v in values]
    return [{"page": number, "pages": pages, "per_page": "50", "total": 9}, records or None]


def cube(number, pages, source, value):
    variable = [{"concept": "Country", "id": "QAA", "value": "A"}, {"concept": "Series", "id": "D.1", "value": "D"},
                {"concept": "Time", "id": "YR2015", "value": "2015"}, {"concept": "Sex", "id": "F", "value": "Female"}]
    return {"page": number, "pages": pages, "per_page": 50, "total": 1, "source": [{"id": source, "data": [{"variable": variable, "value": value}]}]}


def test_object_page_does_not_hide_a_good_copy(spark):
    landed = spark.createDataFrame([page("a", 1, {"page": 1, "records": []}), page("a", 1, flat(1, 1, 5), minute=1), page("b", 1, [{"page": 1}, "text"])], LANDED_PAGES)
    assert rows(parse_pages(landed).select("request_id", "reason")) == [("a", "unexpected_form"), ("a", None), ("b", "unexpected_form")]
