"""The stored student table and its history against a record-by-record replay."""

import datetime as dt
import json
import random

import pytest

from kestrel.operators.student_store import FIELDS, StudentStore, record_history
from kestrel.plans import students as jobs

STUDENTS = "id long, firstName string, lastName string, age long"
RECORDS = f"{STUDENTS}, received_at timestamp, batch_id long, pos int"


def made_up(seed, n=400):
    """Made-up students and records with few values, so that changes are often undone."""
    rng = random.Random(seed)
    value = lambda: rng.choice([None, "A", "a ", "B"])
    students = [(i, value(), value(), rng.choice([None, 20, 21])) for i in range(15)]
    times = [dt.datetime(2026, 1, 1, h) for h in range(12)]
    places = {(rng.choice(times), rng.randrange(8), rng.randrange(5)) for _ in range(n)}
    return students, [(rng.randrange(20), value(), value(), rng.choice([None, 20, 21]), *place) for place in places]


def replay(students, records):
    """Versions of every student, one record after the other."""
    now = {i: list(values) for i, *values in students}
    versions = [(i, *values, None) for i, *values in students]
    records = sorted(records, key=lambda r: r[4:])
    for time in sorted({r[4] for r in records}):
        before = {i: list(v) for i, v in now.items()}
        for i, *values in (r[:4] for r in records if r[4] == time):
            old = now.setdefault(i, [None] * 3)
            now[i] = [b if a is None else a for a, b in zip(values, old)]
        versions += [(i, *v, time) for i, v in now.items() if i not in before or before[i] != v]
    latest = {}
    rows = set()
    for version in reversed(versions):
        rows.add((*version, latest.get(version[0])))
        latest[version[0]] = version[-1]
    return rows, {(i, *v) for i, v in now.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_replay(spark, seed):
    students, records = made_up(seed)
    got = record_history(spark.createDataFrame(students, STUDENTS), spark.createDataFrame(records + records[:9], RECORDS)).collect()
    versions, now = replay(students, records)
    assert len(got) == len(versions)
    assert set(map(tuple, got)) == versions
    assert {tuple(r[:4]) for r in got if r["valid_to"] is None} == now


def test_merges_in_any_order_and_again(spark, tmp_path):
    students, records = made_up(3)
    _, now = replay(students, records)
    store = StudentStore(spark, str(tmp_path / "store"))
    assert not store.exists()
    store.create(spark.createDataFrame(students, STUDENTS))
    late, early = ([r for r in records if (r[4].hour >= 6) == after] for after in (True, False))
    for part in (late, early, early[:50], late[:20]):
        store.merge(spark.createDataFrame(part, RECORDS))
    got = store.students()
    assert got.columns == ["id", *FIELDS]
    assert set(map(tuple, got.collect())) == now


def test_second_run_on_the_same_table(spark, tmp_path):
    tables, table = str(tmp_path / "tables"), str(tmp_path / "table")
    time = "timestamp'2026-01-0{}'"
    spark.createDataFrame([(1, "A", None, 20)], STUDENTS).write.parquet(f"{tables}/students.parquet")

    def land(day, payloads):
        rows = spark.createDataFrame(list(enumerate(payloads)), "batch_id long, payload string")
        rows.selectExpr(f"batch_id + {10 * day} AS batch_id", f"{time.format(day)} AS received_at", "payload").write.mode("append").parquet(f"{tables}/student_json.parquet")

    land(1, [json.dumps([{"id": "1", "age": 21}, {"id": 2, "firstName": "B"}]), "[broken", None])
    first = set(map(tuple, jobs.student_upsert_from_json(spark, tables, table).collect()))
    assert first == {(1, "A", None, 21), (2, "B", None, None)}
    assert set(map(tuple, jobs.student_upsert_from_json(spark, tables, table).collect())) == first
    land(2, [json.dumps({"id": "1", "lastName": "Z"}), "{"])
    assert set(map(tuple, jobs.student_upsert_from_json(spark, tables, table).collect())) == {(1, "A", "Z", 21), (2, "B", None, None)}
    assert sorted(r["batch_id"] for r in spark.read.parquet(f"{table}/quarantine").collect()) == [11, 12, 21]
