import pytest

from kestrel.operators import backtest, bayes, multinomial_bayes, smoothing_search
from kestrel.operators.text_counts import store_both_word_counts, with_tokens, word_counts

# Messages made up for the test.
MESSAGES = [(1, 1, "win cash cash"), (2, 0, "lunch at noon"), (3, 1, ""), (4, 0, "cash at lunch")]


@pytest.fixture
def counted(spark):
    """The messages with their tokens, and a counter of how often a message was read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "msg_id bigint, label bigint, text string"
    return with_tokens(spark.createDataFrame(MESSAGES, schema).mapInArrow(count, schema)), read


def test_all_tables_of_a_model_come_from_one_pass(counted):
    messages, read = counted
    model = bayes.train(messages)
    assert {tuple(r) for r in model.classes.collect()} == {(0, 2, 6), (1, 2, 3)}
    assert (1, "cash", 1) in {tuple(r) for r in model.words.collect()}
    assert ("cash", 1, 1) in {tuple(r) for r in model.pivot_by_token().collect()}
    assert read.value == len(MESSAGES)


def test_occurrences_of_the_multinomial_model_come_from_one_pass(counted):
    messages, read = counted
    model = multinomial_bayes.train(messages)
    assert model.vocabulary == 5
    assert ("cash", 1, 2) in {tuple(r) for r in model.per_word.collect()}
    assert read.value == len(MESSAGES)


@pytest.mark.parametrize("repeats", [False, True])
def test_each_text_is_split_once(spark, tmp_path, repeats):
    schema = "msg_id bigint, label bigint, text string"
    spark.createDataFrame(MESSAGES, schema).write.parquet(f"{tmp_path}/messages")
    counts = word_counts(with_tokens(spark.read.parquet(f"{tmp_path}/messages")), repeats)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_both_word_counts_come_from_one_pass(counted):
    messages, read = counted
    rows = lambda table: {tuple(r) for r in table.collect()}
    got = [rows(table) for table in store_both_word_counts(messages)]
    assert read.value == len(MESSAGES)
    assert got == [rows(word_counts(messages, repeats)) for repeats in (False, True)]


def test_messages_are_classified_for_all_strengths_by_one_scan(spark, tmp_path):
    """Common and rare words are looked up apart, but come from the same shuffled texts."""
    spark.createDataFrame(MESSAGES, "msg_id bigint, label bigint, text string").write.parquet(f"{tmp_path}/messages")
    predicted = smoothing_search.fold_predictions(with_tokens(spark.read.parquet(f"{tmp_path}/messages").distinct()), [0.1, 1.0])
    assert len(predicted.collect()) == len(MESSAGES)
    plan = predicted._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("text:string") == 1


def test_weekly_metrics_count_and_classify_by_one_scan(spark, tmp_path):
    """The empty message is classified too, and the first week has nothing to learn from."""
    schema = "msg_id bigint, label bigint, text string"
    spark.createDataFrame(MESSAGES, schema).write.parquet(f"{tmp_path}/messages")
    unique = with_tokens(spark.read.parquet(f"{tmp_path}/messages").distinct())
    weekly = unique.selectExpr("date_add(DATE'2026-03-02', CAST(7 * (msg_id - 1) AS INT)) AS week", "msg_id", "label", "tokens")
    metrics = backtest.weekly_metrics(backtest.weekly_predictions(weekly))
    assert sorted((r["n_train"], r["n_messages"]) for r in metrics.collect()) == [(1, 1), (2, 1), (3, 1)]
    plan = metrics._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("text:string") == 1
