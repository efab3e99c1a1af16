"""Test strict JSON parsing against Python's parser, using randomly corrupted documents."""

import json
import random
from collections import Counter

import pytest

from fareweather import datasets, plans, quality, streaming
from fareweather.functions.json_values import parse_object
from fareweather.operators import json_fields
from fareweather.plans.weather_loads import BackfillReport, backfill_dimension
from fareweather.sources.inputs import read_weather_files
from fareweather.sources.schemas import WEATHER_DOCUMENT, WEATHER_ESSENTIALS
from tests.builders import document, make_weather_files
from tests.comparing import collect_sorted_column, reference_parse_json, collect_rows

MISTYPED_VALUES = [
    None,
    True,
    7,
    -0.5,
    2**40,
    "",
    "12",
    "NaN",
    "true",
    "[x",
    'a": 5,',
    [],
    [{}],
    {},
]


def inject_mistyped_values(value, rng):
    if rng.random() < 0.05:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(value, dict):
        return {
            key: inject_mistyped_values(member, rng) for key, member in value.items()
        }
    if isinstance(value, list):
        return [inject_mistyped_values(element, rng) for element in value]
    return value


@pytest.fixture(scope="module")
def bodies():
    rng, texts = random.Random(8), []
    valid_doc = document(
        name="Île 3", rain={"1h": 0.25}, sys={"country": "ZZ", "id": 10}
    )
    for _ in range(3000):
        text = json.dumps(
            inject_mistyped_values(valid_doc, rng), indent=rng.choice([None, None, 1])
        )
        if rng.random() < 0.5:
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[],:\"'\\0e.- \n"])
            text = (
                text[:position]
                + inserted
                + text[position + rng.choice([0, 1, 1, 500]) :]
            )
        texts.append(text)
    return texts


@pytest.mark.parametrize(
    "shape", [WEATHER_ESSENTIALS, WEATHER_DOCUMENT], ids=["narrow", "full"]
)
def test_parse_object_matches_python_parser(spark, inputs, bodies, shape):
    files = read_weather_files(spark, inputs(files=make_weather_files(*bodies)))
    parsed = collect_rows(
        files.select("body", parse_object("body", shape).alias("value"))
    )
    assert len(parsed) == len(bodies)
    for row in parsed:
        assert row["value"] == reference_parse_json(row["body"], shape), row["body"]


def iter_json_fields(value, path=None):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    if path is not None:
        yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_json_fields(
                member, key if path is None else f"{path}.{key}"
            )
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_fields(element, f"{path}[]")


def test_schema_survey_matches_recursive_traversal(spark, inputs, bodies):
    objects = [
        json.loads(text)
        for text in bodies
        if reference_parse_json(text, WEATHER_ESSENTIALS)
    ]
    expected = Counter(
        field for value in objects for field in set(iter_json_fields(value))
    )
    field_stats = quality.weather_schema_survey(
        spark, inputs(files=make_weather_files(*bodies))
    ).collect()
    assert {
        (row.field_path, row.json_type): row.num_files for row in field_stats
    } == expected
    assert all(row.file_share == row.num_files / len(objects) for row in field_stats)


def test_document_with_dt_in_microseconds_is_accepted(spark, inputs, warehouse, output):
    microsecond_docs = [document(dt=1641196800000000 + offset) for offset in (0, 0, 1)]
    data_dir = inputs(files=make_weather_files(document(), *microsecond_docs))
    assert quality.weather_bad_files(spark, data_dir).isEmpty()
    assert quality.weather_category_comparison(spark, data_dir).first()[-2:] == (4, 3)
    assert quality.weather_arrival_report(spark, data_dir).first()[3:] == (
        4,
        0,
        0,
        3600,
        3,
    )
    report = backfill_dimension(
        warehouse, datasets.read_landing_documents(spark, data_dir)
    )
    assert report == BackfillReport(
        documents=4, observation_times=3, without_timestamp=2
    )
    months = collect_sorted_column(
        plans.weather_archive_compaction(spark, data_dir), "observed_month"
    )
    assert months == [None, None, None, "2022-01"]
    assert streaming.stream_weather_dedupe(spark, data_dir, output=output).count() == 3


def test_duplicate_key_uses_last_value(spark, inputs):
    body = '{"dt":1,"dt":1641196800,"x":1,"x":"2","main":{"temp":"5","humidity":60}}'
    data_dir = inputs(files=make_weather_files(body))
    assert collect_sorted_column(
        quality.weather_bad_files(spark, data_dir), "problem"
    ) == ["wrong_type"]
    assert plans.weather_batch_load(spark, data_dir).select(
        "humidity", "hour_of_day"
    ).first() == (60, 8)
    field_stats = quality.weather_schema_survey(spark, data_dir).filter(
        "field_path = 'x'"
    )
    assert collect_sorted_column(field_stats, "json_type") == ["string"]


def test_deeply_nested_json_needs_few_checkpoints(spark, inputs, monkeypatch):
    calls = []
    original_cut_lineage = json_fields.cut_lineage
    monkeypatch.setattr(
        json_fields,
        "cut_lineage",
        lambda df: calls.append(df) or original_cut_lineage(df),
    )
    data_dir = inputs(files=make_weather_files('{"a":' * 60 + "1" + "}" * 60))
    assert quality.weather_schema_survey(spark, data_dir).count() == 60
    assert len(calls) <= 3
