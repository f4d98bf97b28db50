import datetime as dt
import os
import tempfile

import pytest

from kestrel.operators import bayes
from kestrel.operators.text_counts import with_tokens
from kestrel.sources.messages import labelled_messages
from kestrel.streaming import inbox

# Made-up training messages and inbox arrivals for the test.
TRAIN = [(1, "win cash now", 1), (2, "cash prize win", 1), (3, "lunch at noon", 0), (4, "see you at lunch", 0)]
T = dt.datetime(2026, 3, 1)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, "msg_id long, sender string, received_at timestamp, text string").coalesce(
        1
    ).write.parquet(folder)


def test_watermark_drops_messages_later_than_the_allowance(spark):
    model = bayes.train(with_tokens(labelled_messages(
        spark.createDataFrame(TRAIN, "msg_id long, text string, label long")
    )))
    root = tempfile.mkdtemp(prefix="kestrel-wm-", dir="/tmp")
    _land(spark, f"{root}/in/0", [(10, "a", T + dt.timedelta(hours=10, minutes=5), "win cash"),
                                 (11, "b", T + dt.timedelta(hours=10, minutes=40), "lunch at noon")])
    _land(spark, f"{root}/in/1", [(12, "a", T + dt.timedelta(hours=15), "cash now")])
    _land(spark, f"{root}/in/2", [(10, "a", T + dt.timedelta(hours=10, minutes=5), "win cash"),
                                 (14, "d", T + dt.timedelta(hours=20), "see you")])
    # After the 15:00 batch the watermark is 13:00, so hour 10 is final; a 10:50
    # message arriving after that is later than the allowance and is dropped.
    _land(spark, f"{root}/in/3", [(13, "c", T + dt.timedelta(hours=10, minutes=50), "win win")])
    out = inbox.spam_rate_watermarked_stream(
        spark, f"{root}/in/*", model, f"{root}/out", f"{root}/ckpt", lateness="2 hours"
    )
    rows = {r["hour"]: (r["n_messages"], r["n_spam"]) for r in out.collect()}
    # Hour 10 is final with its two timely messages; hour 15 is final once 20:00
    # arrives; hour 20 is not final yet.
    assert rows == {T + dt.timedelta(hours=10): (2, 1), T + dt.timedelta(hours=15): (1, 1)}


def test_classify_stream_restart_neither_loses_nor_repeats(spark):
    model = bayes.train(with_tokens(labelled_messages(
        spark.createDataFrame(TRAIN, "msg_id long, text string, label long")
    )))
    root = tempfile.mkdtemp(prefix="kestrel-cls-", dir="/tmp")
    _land(spark, f"{root}/in/0", [(1, "a", T, "win cash"), (2, "b", T, "lunch")])
    first = inbox.classify_stream(spark, f"{root}/in/*", model, f"{root}/out", f"{root}/ckpt")
    assert sorted(r["msg_id"] for r in first.collect()) == [1, 2]
    _land(spark, f"{root}/in/1", [(2, "b", T, "lunch"), (3, "c", T, "see you")])
    again = inbox.classify_stream(spark, f"{root}/in/*", model, f"{root}/out", f"{root}/ckpt")
    got = {r["msg_id"]: r["prediction"] for r in again.collect()}
    assert sorted(got) == [1, 2, 3] and got[1] == 1 and got[2] == 0


def _inbox_job(spark, first_rows):
    model = bayes.train(with_tokens(labelled_messages(
        spark.createDataFrame(TRAIN, "msg_id long, text string, label long")
    )))
    root = tempfile.mkdtemp(prefix="kestrel-job-", dir="/tmp")
    _land(spark, f"{root}/in/0", first_rows)
    run = lambda checkpoint: inbox.classify_stream(spark, f"{root}/in/*", model, f"{root}/out", f"{root}/{checkpoint}")
    return root, run


def test_stop_between_output_and_the_record_of_the_batch(spark, monkeypatch):
    root, run = _inbox_job(spark, [(1, "a", T, "win cash"), (2, "b", T, "lunch")])
    real = inbox.classify_batch

    class WriteThenStop:
        """Stands in for a batch whose job stops right after its output is stored."""

        def __init__(self, df):
            self.write, self.df = self, df

        def mode(self, how):
            return self

        def parquet(self, path):
            self.df.write.mode("append").parquet(path)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(inbox, "classify_batch", lambda batch, model: WriteThenStop(real(batch, model)))
    with pytest.raises(Exception, match="stopped for the test"):
        run("ckpt")
    monkeypatch.setattr(inbox, "classify_batch", real)
    _land(spark, f"{root}/in/1", [(2, "b", T, "lunch"), (3, "c", T, "see you")])
    assert sorted(r["msg_id"] for r in run("ckpt").collect()) == [1, 2, 3]


def test_new_checkpoint_over_existing_output(spark):
    root, run = _inbox_job(spark, [(1, "a", T, "win cash"), (2, "b", T, "lunch")])
    assert run("one").count() == 2
    _land(spark, f"{root}/in/1", [(3, "c", T, "see you")])
    assert sorted(r["msg_id"] for r in run("two").collect()) == [1, 2, 3]


def test_state_is_kept_in_one_part_for_each_core(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) != spark.sparkContext.defaultParallelism
    root, run = _inbox_job(spark, [(1, "a", T, "win cash"), (2, "b", T, "lunch")])
    assert run("ckpt").count() == 2
    parts = [name for name in os.listdir(f"{root}/ckpt/state/0") if name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_hourly_table_grows_with_each_micro_batch(spark):
    root, classify = _inbox_job(spark, [(1, "a", T, "win cash"), (2, "b", T, "lunch")])
    assert classify("earlier").count() == 2  # stored before any hour was counted
    hour = dt.timedelta(hours=1)
    _land(spark, f"{root}/in/1", [(3, "c", T, "see you"), (4, "d", T + hour, "win")])
    _land(spark, f"{root}/in/2", [(3, "c", T, "see you"), (5, "e", T, "lunch at noon")])
    model = bayes.train(with_tokens(labelled_messages(spark.createDataFrame(TRAIN, "msg_id long, text string, label long"))))
    run = lambda: inbox.hourly_class_counts_stream(spark, f"{root}/in/*", model, f"{root}/out", f"{root}/ckpt")
    rows = lambda df: {(r["hour"], r["prediction"]): r["n_messages"] for r in df.collect()}
    assert rows(run()) == {(T, 1): 1, (T, 0): 3, (T + hour, 1): 1}
    table = lambda: sorted((r["batch"], r["hour"], r["prediction"], r["n_messages"]) for r in spark.read.parquet(f"{root}/out_hourly").collect())
    first = table()
    assert [r for r in first if r[0] > 0] == [(1, T, 0, 1), (1, T + hour, 1, 1), (2, T, 0, 1)]

    # A message that comes late is counted in its own hour; what was counted stays as it is.
    _land(spark, f"{root}/in/3", [(6, "f", T, "cash prize")])
    assert rows(run()) == {(T, 1): 2, (T, 0): 3, (T + hour, 1): 1}
    assert table() == sorted([*first, (3, T, 1, 1)])


def test_hours_are_counted_once_when_a_micro_batch_is_replayed(spark):
    root, _ = _inbox_job(spark, [(1, "a", T, "win cash"), (2, "b", T, "lunch")])
    _land(spark, f"{root}/in/1", [(3, "c", T, "see you")])
    model = bayes.train(with_tokens(labelled_messages(spark.createDataFrame(TRAIN, "msg_id long, text string, label long"))))
    run = lambda: inbox.hourly_class_counts_stream(spark, f"{root}/in/*", model, f"{root}/out", f"{root}/ckpt")
    expected = {(T, 1, 1), (T, 0, 2)}
    assert {tuple(r) for r in run().collect()} == expected
    # As after a stop between the counts and the record of the last micro-batch.
    for name in ("1", ".1.crc"):
        os.remove(f"{root}/ckpt/commits/{name}")
    assert {tuple(r) for r in run().collect()} == expected
    assert spark.read.parquet(f"{root}/out_hourly").where("batch = 1").count() == 2
