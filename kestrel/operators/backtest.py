"""Weekly retraining of the spam classifier, replayed in one pass over the messages.

Every message is classified by a model of all labelled messages of earlier weeks. The models
are not trained one by one. Word counts are summed per week and class, and a running sum over
the weeks gives each word's counts as of the start of a week. A message needs a word's counts
only for its own week, and the word has a row there because the message itself holds it. So
the counts are found by an equal join on week and word.

The running sum has at most one row for each word and week. Counts of words that are common in a
week are sent to every task, and their part of a message is added up where its text is read.
Only the other words are shuffled to find their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.ratios import safe_ratio
from kestrel.operators.bayes import best_label
from kestrel.operators.metrics import confusion_counts, with_rates

WEEK = "week"
# A word is common in a week if at least this share of all messages hold it there. However many
# messages and weeks there are, that holds for at most 10,000 words and weeks for each different
# word that a message has on average.
COMMON_SHARE = 0.0001


def week_of(time: str) -> F.Column:
    """The Monday on which the week of a timestamp begins."""
    return F.date_trunc("week", time).cast("date")


def weekly_predictions(messages: DataFrame) -> DataFrame:
    """``(week, msg_id, label, prediction, n_train)`` for each message with earlier weeks to learn from.

    ``messages`` has one row per ``msg_id`` with ``label``, ``tokens`` and ``week``. Scores are
    those of smoothed Naive Bayes. A class that no earlier week holds is never predicted.
    """
    per_week = messages.groupBy(WEEK, "label").agg(F.count(F.lit(1)).alias("n")).collect()
    labels = sorted({r["label"] for r in per_week})
    if not labels:
        return messages.select(WEEK, "msg_id", "label", F.col("label").alias("prediction"), F.lit(0).cast("long").alias("n_train"))
    # Weeks are few: their class sizes are summed on the driver and sent to every task.
    sizes, before = {(r[WEEK], r["label"]): r["n"] for r in per_week}, [0] * len(labels)
    rows = []
    for week in sorted({r[WEEK] for r in per_week}):
        rows.append((week, sum(before), *before))
        before = [n + sizes.get((week, label), 0) for n, label in zip(before, labels)]
    classes = range(len(labels))
    names = ", ".join(f"n_{k} bigint" for k in classes)
    known = F.broadcast(messages.sparkSession.createDataFrame(rows, f"{WEEK} date, n_train bigint, {names}").where("n_train > 0"))

    earlier = Window.partitionBy("token").orderBy(WEEK).rowsBetween(Window.unboundedPreceding, -1)
    # Weeks are never null. All uses of the words ask for that, and share one shuffle of the texts if it is said here.
    words = messages.where(F.col(WEEK).isNotNull()).select(WEEK, "msg_id", "label", "tokens")
    in_week = (
        words.select(WEEK, "label", F.explode_outer(F.array_distinct("tokens")).alias("token"))
        .groupBy("token", WEEK).agg(*[F.count_if(F.col("label") == label).alias(f"df_{k}") for k, label in enumerate(labels)])
    )
    common = (sum(F.col(f"df_{k}") for k in classes) >= COMMON_SHARE * sum(sizes.values())).alias("common")
    counts = in_week.select("token", WEEK, common, *[F.coalesce(F.sum(f"df_{k}").over(earlier), F.lit(0)).alias(f"df_{k}") for k in classes])
    words = words.select(WEEK, "msg_id", "label", F.explode_outer("tokens").alias("token")).join(known, WEEK)
    looked_up = words.join(F.broadcast(counts.where("common")), ["token", WEEK], "left")
    rare = looked_up.where("common IS NULL AND token IS NOT NULL").select(*words.columns).join(counts.where("NOT common"), ["token", WEEK])
    # A message without words has one row without a token.
    found = looked_up.where("common IS NOT NULL OR token IS NULL").unionByName(rare)
    of_class = [F.coalesce(F.sum(F.log((F.col(f"df_{k}") + 1) / (F.col(f"n_{k}") + 2))), F.lit(0.0)).alias(f"words_{k}") for k in classes]
    sums = found.groupBy(WEEK, "msg_id", "label", "n_train", *[f"n_{k}" for k in classes]).agg(*of_class)
    present = sum(((F.col(f"n_{k}") > 0).cast("int") for k in classes), F.lit(0))
    scores = [F.when(F.col(f"n_{k}") > 0, F.log((F.col(f"n_{k}") + 1) / (F.col("n_train") + present)) + F.col(f"words_{k}")) for k in classes]
    return sums.select(WEEK, "msg_id", "label", best_label(scores, labels).alias("prediction"), "n_train")


def weekly_metrics(predictions: DataFrame, positive: int = 1) -> DataFrame:
    """``(week, n_train, n_messages, accuracy, recall, precision, f1)``: one row per week."""
    # Right and wrong predictions are counted apart, so that one pass gives the accuracy of any number of classes too.
    marked = predictions.withColumn("right", F.col("label") == F.col("prediction"))
    apart = confusion_counts(marked, "label", "prediction", positive, by=[WEEK, "n_train", "right"])
    counts = apart.groupBy(WEEK, "n_train").agg(
        *[F.sum(c).alias(c) for c in ("n", "tp", "fp", "fn", "tn")], F.sum(F.when(F.col("right"), F.col("n")).otherwise(0)).alias("n_right")
    )
    return with_rates(counts).select(
        WEEK, "n_train", F.col("n").alias("n_messages"), safe_ratio(F.col("n_right"), F.col("n")).alias("accuracy"), "recall", "precision", "f1"
    )
