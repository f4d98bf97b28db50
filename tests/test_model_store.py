from kestrel.operators.model_store import CountModelStore
from kestrel.session import scratch_path

# Made-up labelled messages, with a copy and an unlabelled row.
ROWS = [
    (1, "red red fox", 0),
    (2, "red hen", 0),
    (3, "blue hen", 1),
    (3, "blue hen", 1),
    (4, "blue sky", None),
    (5, "", 1),
]


def _rows(store):
    return sorted(tuple(r) for r in store.model_rows().collect())


def test_merge_equals_full_count_and_repeats_add_nothing(spark):
    df = spark.createDataFrame(ROWS, "msg_id long, text string, label long")
    full = CountModelStore(spark, scratch_path(spark, "test_store_full"))
    full.merge(df)
    parts = CountModelStore(spark, scratch_path(spark, "test_store_parts"))
    parts.merge(df.where("msg_id <= 2"))
    parts.merge(df.where("msg_id > 2"))
    assert _rows(parts) == _rows(full)
    parts.merge(df.where("msg_id > 2"))
    assert _rows(parts) == _rows(full)
    parts.merge(df)
    assert _rows(parts) == _rows(full)
    classes = sorted(tuple(r) for r in full.classes().collect())
    assert classes == [(0, 2, 5), (1, 2, 2)]


def test_compaction_keeps_model_and_memory(spark):
    df = spark.createDataFrame(ROWS, "msg_id long, text string, label long")
    store = CountModelStore(spark, scratch_path(spark, "test_store_compact"))
    store.merge(df.where("msg_id <= 2"))
    store.merge(df.where("msg_id > 2"))
    before = _rows(store)
    store.compact()
    assert _rows(store) == before
    assert sorted(r["msg_id"] for r in store.ids().collect()) == [1, 2, 3, 5]
    store.merge(df)
    assert _rows(store) == before
