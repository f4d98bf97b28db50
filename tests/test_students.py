import datetime as dt

import pytest

from kestrel.plans.students import student_json_schema
from kestrel.sources.students import json_quarantine, json_records, typed_students

T0 = dt.datetime(2026, 1, 1)

# Made-up student batches, including truncated and null payloads.
BATCHES = [
    (1, T0, '[{"id": "7", "firstName": "Ana", "lastName": "Roe", "age": 20}, {"id": 8, "age": "31"}]'),
    (2, T0 + dt.timedelta(hours=1), '{"id": " 7", "age": 21, "nickname": "A"}'),
    (3, T0 + dt.timedelta(hours=2), "[]"),
    (4, T0 + dt.timedelta(hours=3), '[{"id": "9", "age": "-1"'),
    (5, T0 + dt.timedelta(hours=4), None),
    (6, T0 + dt.timedelta(hours=5), '[{"id": "x1", "age": 5}, {"id": "8", "lastName": null, "firstName": "Bo"}]'),
]


@pytest.fixture(scope="module")
def batches(spark):
    return spark.createDataFrame(BATCHES, "batch_id long, received_at timestamp, payload string")


def test_records(batches):
    rows = sorted(
        (r["batch_id"], r["pos"], r["id"], r["firstName"], r["lastName"], r["age"])
        for r in json_records(batches).collect()
    )
    assert rows == [
        (1, 0, "7", "Ana", "Roe", 20),
        (1, 1, "8", None, None, 31),
        (2, 0, " 7", None, None, 21),
        (6, 0, "x1", None, None, 5),
        (6, 1, "8", "Bo", None, None),
    ]


def test_quarantine(batches):
    got = {r["batch_id"]: r["reason"] for r in json_quarantine(batches).collect()}
    assert got == {4: "invalid_json", 5: "null_payload"}


def test_typed_students_keep_values(spark):
    rows = [(1, " Ana ", None, 0), (2, "BO", "x", None)]
    df = spark.createDataFrame(rows, "id long, firstName string, lastName string, age long")
    assert [tuple(r) for r in typed_students(df).orderBy("id").collect()] == [(1, 0, " Ana ", None), (2, None, "BO", "x")]


def test_text_after_a_json_value_makes_it_invalid(spark):
    good = '[{"id":"1"}]'
    # made-up broken payloads
    broken = [f"{good} trailing", f"{good}]", f"{good}}}", f"{good}, 2", f'{good},"x":1', f'{good},"end":true}} x', f'{good},"end"] x', good[:-1]]
    batches = spark.createDataFrame([(i, None, p) for i, p in enumerate([good, f" \n{good}\n", *broken])], "batch_id long, received_at timestamp, payload string")
    assert {r["batch_id"] for r in json_records(batches).collect()} == {0, 1}
    assert {r["batch_id"] for r in json_quarantine(batches).collect()} == set(range(2, 2 + len(broken)))


def test_schema_follows_the_numbers_as_written(spark, tmp_path):
    # Made-up batches; the second has an age with a fraction part and a line break.
    rows = [(1, '[{"id": "1", "age": 23}]'), (2, '[{"id": "2",\n "age": 23.0}]'), (3, '[{"id": 3}] trailing')]
    batches = spark.createDataFrame(rows, "batch_id long, payload string").selectExpr("batch_id", "timestamp'2026-01-01' AS received_at", "payload")
    batches.write.parquet(f"{tmp_path}/student_json.parquet")
    found = {r["field"]: r["type"] for r in student_json_schema(spark, str(tmp_path), f"{tmp_path}/lines").collect()}
    assert found == {"age": "double", "id": "string"}


def test_last_of_repeated_keys_counts(spark):
    # made-up payloads
    rows = [(1, '[{"id": "1", "age": 5, "age": 6}, {"id": "2"}]'), (2, '{"id": "3", "id": "4", "x": {"y": 1, "y": 2}}')]
    batches = spark.createDataFrame(rows, "batch_id long, payload string").selectExpr("batch_id", "timestamp'2026-01-01' AS received_at", "payload")
    found = {(r["batch_id"], r["id"], r["age"]) for r in json_records(batches).collect()}
    assert found == {(1, "1", 6), (1, "2", None), (2, "4", None)}
    assert json_quarantine(batches).count() == 0
