"""Spam/ham jobs over the ``messages``, ``inbox`` and ``classes`` tables.

Training messages are the labelled rows of ``messages``, one per ``msg_id``;
null text counts as empty. Held-out evaluation splits them by ascending
``msg_id``: the first floor(n * 75 / 100) train and the rest are held out.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import is_blank, tokens
from kestrel.operators import backtest, bayes, label_review, multinomial_bayes, sender_history, sketches, smoothing_search, spam_reasons, thresholds
from kestrel.operators import text_counts as tc
from kestrel.operators.metrics import confusion_counts, with_rates
from kestrel.operators.ordering import rank_by_keys
from kestrel.session import scratch_path
from kestrel.sources.messages import (
    distinct_inbox,
    labelled_messages,
    read_classes,
    read_inbox,
    read_messages,
)

HOLDOUT_TRAIN_PERCENT = 75
HAM, SPAM = 0, 1

# The query text of the single-message smoothing example.
DEFAULT_QUERY_TEXT = "Your parcel is waiting , confirm the address today !"


def training_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(msg_id, label, text, tokens)``: one row per labelled message."""
    return tc.with_tokens(labelled_messages(read_messages(spark, tables_dir)))


def inbox_messages(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """``(msg_id, text, *extra, tokens)``: one row per inbox message."""
    return tc.with_tokens(distinct_inbox(read_inbox(spark, tables_dir), *extra))


def labelled_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled msg_ids, read without the message text."""
    msgs = read_messages(spark, tables_dir)
    return msgs.where(F.col("label").isNotNull()).select("msg_id").distinct()


def holdout_split(labelled: DataFrame, ids: DataFrame | None = None, percent: int = HOLDOUT_TRAIN_PERCENT):
    """(train, held_out) by ascending msg_id; only the cutoff id reaches the driver.

    ``ids`` (the distinct labelled msg_ids) lets the ranking skip the text.
    """
    ranked = rank_by_keys(ids if ids is not None else labelled.select("msg_id"), ["msg_id"])
    in_train = ranked.train_condition(percent)
    return labelled.where(in_train), labelled.where(~in_train)


# ---------------------------------------------------------------- counts


def labelled_id_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(msg_id, label)`` once per labelled message, read without the text."""
    msgs = read_messages(spark, tables_dir)
    return msgs.where(F.col("label").isNotNull()).select("msg_id", "label").distinct()


def class_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.class_doc_counts(labelled_id_labels(spark, tables_dir))


def class_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.class_doc_freq(training_messages(spark, tables_dir))


def class_token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.class_token_occurrences(training_messages(spark, tables_dir))


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.class_token_totals(training_messages(spark, tables_dir))


def corpus_token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.corpus_token_total(training_messages(spark, tables_dir))


def class_top_tokens(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return tc.class_top_tokens(tc.class_doc_freq(training_messages(spark, tables_dir)), n)


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's tokens, one row per msg_id, labelled or not."""
    msgs = read_messages(spark, tables_dir).select("msg_id", "text").distinct()
    return msgs.select("msg_id", tokens("text").alias("tokens"))


def message_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_messages(spark, tables_dir).select("msg_id", "text").distinct()
    return tc.message_token_stats(tc.with_tokens(msgs))


def message_split_assignment(spark: SparkSession, tables_dir: str, percent: int = HOLDOUT_TRAIN_PERCENT) -> DataFrame:
    ranked = rank_by_keys(labelled_id_labels(spark, tables_dir), ["msg_id"], carry=["label"])
    cut = ranked.cutoff_size(percent)
    return ranked.positions.select(
        "msg_id", "label", "position", (F.col("position") <= F.lit(cut)).alias("train")
    )


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.vocabulary_size(training_messages(spark, tables_dir))


def frequent_tokens_approx(spark: SparkSession, tables_dir: str, share: float = 0.002) -> DataFrame:
    return sketches.frequent_tokens(training_messages(spark, tables_dir), share)


# ---------------------------------------------------------------- model parameters


def _model(spark: SparkSession, tables_dir: str) -> bayes.NaiveBayesModel:
    return bayes.train(training_messages(spark, tables_dir))


def nb_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's share of the labelled messages (K rows; the total is a window over them)."""
    counts = tc.class_doc_counts(labelled_id_labels(spark, tables_dir))
    total = F.sum("n_docs").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", (F.col("n_docs") / total).alias("prior"))


def nb_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).likelihoods()


def nb_smoothed_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).smoothed_params()


def inbox_doc_freq_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox message, class and distinct word: occurrences and the class doc_freq (0 if unseen)."""
    model = _model(spark, tables_dir)
    occ = tc.message_token_occurrences(inbox_messages(spark, tables_dir))
    pivot = model.pivot_by_token()
    looked_up = occ.join(pivot, "token", "left")
    per_class = F.array(
        *[
            F.struct(
                F.lit(s.label).cast("long").alias("label"),
                F.coalesce(F.col(f"df_{i}"), F.lit(0)).cast("long").alias("doc_freq"),
            )
            for i, s in enumerate(model.stats)
        ]
    )
    return looked_up.select("msg_id", "token", "occurrences", F.inline(per_class)).select(
        "msg_id", "label", "token", "occurrences", "doc_freq"
    )


# ---------------------------------------------------------------- inbox scoring


def _inbox_scores(spark: SparkSession, tables_dir: str, variant: str, *extra: str):
    model = _model(spark, tables_dir)
    wide = bayes.score_wide(inbox_messages(spark, tables_dir, *extra), model, variants=(variant,))
    return model, wide


def nb_scores_unsmoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, wide = _inbox_scores(spark, tables_dir, "plain")
    return bayes.scores_long(wide, model, "plain")


def nb_scores_token_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, wide = _inbox_scores(spark, tables_dir, "token_prior")
    return bayes.scores_long(wide, model, "token_prior")


def nb_scores_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, wide = _inbox_scores(spark, tables_dir, "smoothed")
    return bayes.scores_long(wide, model, "smoothed")


def nb_classify_unsmoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, wide = _inbox_scores(spark, tables_dir, "plain")
    return bayes.predict(wide, model, "plain")


def nb_classify_token_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, wide = _inbox_scores(spark, tables_dir, "token_prior")
    return bayes.predict(wide, model, "token_prior")


def nb_classify_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, wide = _inbox_scores(spark, tables_dir, "smoothed")
    return bayes.predict(wide, model, "smoothed")


def nb_predicted_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox messages per predicted class, with every class named and zero counts kept."""
    predictions = nb_classify_smoothed(spark, tables_dir)
    counts = predictions.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    classes = read_classes(spark, tables_dir).select("label", "name")
    return classes.join(counts, "label", "full_outer").select(
        "label", "name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_predicted")
    )


def sender_spam_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: distinct inbox messages, those predicted spam (label 1), and the share.

    The hot sender's rows are counted with partial aggregation, so it never
    lands in a single task as raw rows.
    """
    model, wide = _inbox_scores(spark, tables_dir, "smoothed", "sender")
    predictions = bayes.predict(wide, model, "smoothed", keep=["sender"])
    return (
        predictions.groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("prediction") == 1).alias("n_spam"),
        )
        .withColumn("spam_share", F.col("n_spam") / F.col("n_messages"))
    )


def inbox_spam_reasons(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The words that spoke most strongly for spam in each inbox message predicted as spam."""
    return spam_reasons.strongest_words(inbox_messages(spark, tables_dir), _model(spark, tables_dir), SPAM, HAM, n)


def nb_classify_one_text(
    spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY_TEXT, variant: str = "smoothed"
) -> DataFrame:
    """Score one caller-given text against a model trained on every labelled message."""
    if variant not in bayes.VARIANTS:
        raise ValueError(f"variant must be one of {bayes.VARIANTS}")
    model = _model(spark, tables_dir)
    query = spark.createDataFrame([(q,)], "q string").select(tokens("q").alias("t"))
    query_tokens = query.first()["t"]
    scores = bayes.single_text_scores(query_tokens, model, variant)
    best = min(
        scores,
        key=lambda ls: (float("inf") if ls[1] is None else -round(ls[1], bayes.TIE_DECIMALS), ls[0]),
    )[0]
    rows = [(label, score, label == best) for label, score in scores]
    return spark.createDataFrame(rows, "label bigint, log_score double, chosen boolean")


# ---------------------------------------------------------------- held-out evaluation


def holdout_spam_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train smoothed Naive Bayes on the first 75% of labelled messages and predict the rest."""
    train, held_out = holdout_split(training_messages(spark, tables_dir), labelled_ids(spark, tables_dir))
    model = bayes.train(train)
    wide = bayes.score_wide(held_out, model, variants=("smoothed",))
    return bayes.predict(wide, model, "smoothed", keep=["label"])


def holdout_spam_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = holdout_spam_predictions(spark, tables_dir)
    return with_rates(confusion_counts(scored, "label", "prediction", positive=1)).select(
        "n", "tp", "fp", "fn", "tn", "accuracy", "recall", "precision", "f1"
    )


def nb_variant_holdout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the plain, token-prior and smoothed rules on one split.

    All three rules are scored from the same join and counted in one aggregate.
    """
    train, held_out = holdout_split(training_messages(spark, tables_dir), labelled_ids(spark, tables_dir))
    model = bayes.train(train)
    wide = bayes.score_wide(held_out, model)
    choices = wide.select(
        "msg_id", "label", *[bayes.predicted_label(model, v).alias(f"p_{v}") for v in bayes.VARIANTS]
    )
    counts = choices.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"p_{v}") == F.col("label")).alias(f"c_{v}") for v in bayes.VARIANTS],
    )
    rows = F.array(*[
        F.struct(F.lit(v).alias("variant"), F.col("n").alias("n_heldout"), F.col(f"c_{v}").alias("n_correct"))
        for v in bayes.VARIANTS
    ])
    out = counts.select(F.inline(rows))
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_heldout")))


def spam_classifier_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A text classifier trained on the first 75% and applied to the held-out rest.

    Multinomial Naive Bayes over token occurrences (unseen words skipped) is the
    learner. It trains with two aggregates and scores with one join. On held-out
    messages it is at least as accurate as the word-presence rule, whose
    smoothing pushes messages full of new words to the smaller class.
    """
    train, held_out = holdout_split(training_messages(spark, tables_dir), labelled_ids(spark, tables_dir))
    return multinomial_bayes.predict(held_out, multinomial_bayes.train(train))


def spam_weekly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a filter that is retrained every Monday would have done in each week."""
    labelled = tc.with_tokens(labelled_messages(read_messages(spark, tables_dir), "loaded_at"))
    weekly = labelled.select(backtest.week_of("loaded_at").alias("week"), "msg_id", "label", "tokens")
    return backtest.weekly_metrics(backtest.weekly_predictions(weekly))


def spam_filter_thresholds(spark: SparkSession, tables_dir: str, per_mille: tuple[int, ...] = (1, 10, 50)) -> DataFrame:
    """For each tolerated share of flagged ham, the score to ask for and the spam that it catches.

    The score is a held-out message's smoothed log score for spam minus that for ham, without
    the classes' common denominator, rounded to 9 decimals.
    """
    train, held_out = holdout_split(training_messages(spark, tables_dir), labelled_ids(spark, tables_dir))
    model = bayes.train(train, labels=(HAM, SPAM))
    ham, spam = (f"smoothed_{model.labels.index(label)}" for label in (HAM, SPAM))
    wide = bayes.score_wide(held_out, model, variants=("smoothed",))
    scores = wide.select(F.round(F.col(spam) - F.col(ham), bayes.TIE_DECIMALS).alias("score"), (F.col("label") == SPAM).alias("wanted")).persist()
    try:
        n_spam, n_ham = scores.agg(F.count_if("wanted"), F.count_if(~F.col("wanted"))).first()
        cuts = thresholds.lowest_scores(scores, [share * n_ham // 1000 for share in per_mille])
    finally:
        scores.unpersist()
    rows = [(share, cut.threshold, cut.wrong, cut.right, cut.right / n_spam if n_spam else None) for share, cut in zip(per_mille, cuts)]
    return spark.createDataFrame(rows, "per_mille int, threshold double, ham_flagged bigint, spam_flagged bigint, recall double")


def spam_classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the multinomial learner and the three word-presence rules per sender domain.

    The domain is what follows the last @ of the sender; senders without one share a null domain.
    """
    labelled = tc.with_tokens(labelled_messages(read_messages(spark, tables_dir), "sender"))
    train, held_out = holdout_split(labelled, labelled_ids(spark, tables_dir))
    after_last_at = F.when(F.contains("sender", F.lit("@")), F.substring_index("sender", "@", -1))
    held_out = held_out.withColumn("domain", F.translate(after_last_at, string.ascii_uppercase, string.ascii_lowercase)).drop("sender")
    presence, occurrences = tc.store_both_word_counts(train)
    model = bayes.from_counts(presence)
    learned = multinomial_bayes.predict(held_out, multinomial_bayes.from_counts(occurrences)).withColumnRenamed("prediction", "multinomial")
    chosen = bayes.score_wide(held_out, model).select("msg_id", "label", "domain", *[bayes.predicted_label(model, v).alias(v) for v in bayes.VARIANTS])
    return chosen.join(learned, "msg_id").groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_heldout"),
        *[F.avg((F.col(v) == F.col("label")).cast("int")).alias(f"{v}_accuracy") for v in (*bayes.VARIANTS, "multinomial")],
    )


def message_label_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled messages that a filter trained on all others would put in another class."""
    return label_review.doubtful_labels(training_messages(spark, tables_dir))


def nb_smoothing_search(spark: SparkSession, tables_dir: str, percents: tuple[int, ...] = (1, 10, 50, 100, 200, 1000)) -> DataFrame:
    """Cross-validated accuracy of smoothing strengths, given in percent of add-one smoothing."""
    return smoothing_search.accuracy_by_strength(training_messages(spark, tables_dir), list(percents))


def message_sender_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each labelled message's sender when it was sent."""
    known = read_messages(spark, tables_dir).where("label IS NOT NULL").select("msg_id", "label", "sender", "sent_at", "loaded_at")
    return sender_history.sender_history(known.distinct())


# ---------------------------------------------------------------- validation and stored models


def message_problems(messages: DataFrame, classes: DataFrame) -> DataFrame:
    """``(msg_id, problem, copies)`` for re-deliveries, missing/unknown labels and missing/blank text.

    Per-row flags are reduced per msg_id with fixed-width aggregates (counts,
    max of booleans and of the label), so the group-by stays a hash aggregate
    with a partial step before the shuffle.
    """
    text = F.col("text")
    per_id = messages.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("label").alias("label"),
        F.max(F.col("label").isNull()).alias("label_missing"),
        F.max(text.isNull()).alias("text_missing"),
        F.max(text.isNotNull() & is_blank(text)).alias("text_blank"),
    )
    known = classes.select(F.col("label").alias("known_label")).distinct()
    checked = per_id.join(known, per_id["label"] == known["known_label"], "left")
    problems = F.array(
        F.when(F.col("copies") > 1, F.lit("redelivered")),
        F.when(F.col("label_missing"), F.lit("no_label")),
        F.when(~F.col("label_missing") & F.col("known_label").isNull(), F.lit("unknown_label")),
        F.when(F.col("text_missing"), F.lit("no_text")),
        F.when(F.col("text_blank"), F.lit("blank_text")),
    )
    return checked.select(
        "msg_id", F.explode(F.array_compact(problems)).alias("problem"), "copies"
    )


def message_validation(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """List message problems and store them as a quarantine table."""
    path = quarantine_path or scratch_path(spark, "message_quarantine")
    problems = message_problems(read_messages(spark, tables_dir), read_classes(spark, tables_dir))
    problems.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_model(model: bayes.NaiveBayesModel, path: str) -> None:
    """Store the class table and the word table under ``path``."""
    model.classes.select("label", "n_docs", "n_tokens").write.mode("errorifexists").parquet(f"{path}/classes")
    model.words.select("label", "token", "doc_freq").write.mode("errorifexists").parquet(f"{path}/words")


def read_model(spark: SparkSession, path: str) -> bayes.NaiveBayesModel:
    return bayes.from_tables(spark.read.parquet(f"{path}/classes"), spark.read.parquet(f"{path}/words"))


def model_rows(model: bayes.NaiveBayesModel) -> DataFrame:
    """``(label, token, doc_freq, n_docs, n_tokens)``: word rows with their class counts."""
    return model.words.join(F.broadcast(model.classes), "label").select(
        "label", "token", "doc_freq", "n_docs", "n_tokens"
    )


def nb_model_train(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the count model from all labelled messages and store it as two tables."""
    path = model_path or scratch_path(spark, "nb_model")
    write_model(_model(spark, tables_dir), path)
    return model_rows(read_model(spark, path))


def nb_model_incremental_update(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2026-04-01 00:00:00",
    model_path: str | None = None,
) -> DataFrame:
    """Build the stored model from rows loaded before ``cutoff``, then merge in the later rows."""
    from kestrel.operators.model_store import CountModelStore

    store = CountModelStore(spark, model_path or scratch_path(spark, "nb_model_store"))
    msgs = read_messages(spark, tables_dir)
    early = msgs.where(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff)))
    late = msgs.where(F.col("loaded_at") >= F.to_timestamp(F.lit(cutoff)))
    store.merge(early)
    store.merge(late)
    return store.model_rows()
