"""Cross-validation of smoothing strengths for the word-presence classifier.

The models of all folds come from one stored table of word counts. A word's counts outside a
fold are its counts in all folds less those in the fold. A message needs them for its own fold
only.

Common words make up most of a text, and there are few of them. Their evidence is sent to every
task, so that a message adds it up where its text is read. Only the other words are shuffled:
once to find their counts by an equal join on word and fold, and once, with nothing but these
counts, back to their messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.ratios import safe_ratio
from kestrel.operators.bayes import best_label
from kestrel.operators.text_counts import store_word_counts

# Words in at least this share of the messages are common. There are at most a thousand times as
# many as a message has different words on average, however many messages there are.
COMMON_SHARE = 0.001


def fold_predictions(messages: DataFrame, strengths: list[float], folds: int = 5) -> DataFrame:
    """``(msg_id, label, p_0, p_1, ..)``: the class that each strength predicts for a message.

    ``messages`` has one row per ``msg_id`` with ``label`` and ``tokens``. The fold of a message
    is its id modulo ``folds``, and a model of the other folds classifies it. Messages are left
    out if the other folds are empty. A class that they do not hold is never predicted.
    """
    fold = F.pmod("msg_id", F.lit(folds)).cast("int").alias("fold")
    groups = messages.select(F.struct(fold, "label").alias("label"), "tokens")
    counted = store_word_counts(groups, repeats=False).select("label.fold", "label.label", "token", "n")
    sizes = {(r["fold"], r["label"]): r["n"] for r in counted.where("token IS NULL").collect()}
    labels = sorted({label for _, label in sizes})
    if not labels:
        return messages.select("msg_id", "label", *[F.col("label").alias(f"p_{s}") for s in range(len(strengths))])
    classes = range(len(labels))
    outside = [(f, *(sum(n for (g, l), n in sizes.items() if l == label and g != f) for label in labels)) for f in range(folds)]
    known = F.broadcast(
        messages.sparkSession.createDataFrame([r for r in outside if any(r[1:])], "fold int, " + ", ".join(f"n_{k} bigint" for k in classes))
    )

    everywhere = Window.partitionBy("token")
    in_fold = counted.where("token IS NOT NULL").groupBy("token", "fold").agg(
        *[F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(f"df_{k}") for k, label in enumerate(labels)]
    )
    counts = in_fold.select(
        "token", "fold", *[(F.sum(f"df_{k}").over(everywhere) - F.col(f"df_{k}")).alias(f"df_{k}") for k in classes],
        (F.sum(sum(F.col(f"df_{k}") for k in classes)).over(everywhere) >= COMMON_SHARE * sum(sizes.values())).alias("common"),
    )
    each = [(s, a, k) for s, a in enumerate(strengths) for k in classes]
    evidence = [F.log((F.col(f"df_{k}") + a) / (F.col(f"n_{k}") + 2 * a)).alias(f"w_{s}_{k}") for s, a, k in each]
    added_up = [F.coalesce(F.sum(f"w_{s}_{k}"), F.lit(0.0)).alias(f"w_{s}_{k}") for s, _, k in each]
    message = ["msg_id", "label", "fold"]

    common = counts.where("common").join(known, "fold").select("token", "fold", F.lit(True).alias("common"), *evidence)
    # Ids are never null. Both sums below ask for that, and share one shuffle of the texts if it is said here.
    texts = messages.where("msg_id IS NOT NULL").select("msg_id", "label", fold, F.explode_outer("tokens").alias("token"))
    words = texts.join(F.broadcast(common), ["token", "fold"], "left")
    of_common = words.groupBy(*message).agg(*added_up)
    rare = words.where("common IS NULL").select(*message, "token").join(counts.where("NOT common").drop("common"), ["token", "fold"])
    # The counts of a word take less room than its evidence for every strength, so they are what is shuffled.
    returned = rare.select(*message, *[f"df_{k}" for k in classes]).repartition(*message)
    of_rare = returned.join(known, "fold").select(*message, *evidence).groupBy(*message).agg(*added_up)
    both = [(F.col(f"c.w_{s}_{k}") + F.coalesce(f"r.w_{s}_{k}", F.lit(0.0))).alias(f"w_{s}_{k}") for s, _, k in each]
    sums = of_common.alias("c").join(of_rare.alias("r"), message, "left").select(*message, *both).join(known, "fold")
    n, present = sum(F.col(f"n_{k}") for k in classes), sum((F.col(f"n_{k}") > 0).cast("int") for k in classes)
    score = lambda s, a, k: F.when(F.col(f"n_{k}") > 0, F.log((F.col(f"n_{k}") + a) / (n + present * a)) + F.col(f"w_{s}_{k}"))
    return sums.select("msg_id", "label", *[best_label([score(s, a, k) for k in classes], labels).alias(f"p_{s}") for s, a in enumerate(strengths)])


def accuracy_by_strength(messages: DataFrame, percents: list[int]) -> DataFrame:
    """``(strength_percent, n_messages, n_correct, accuracy, best)``: one row per strength.

    ``best`` marks the highest accuracy, and the smallest strength among equals. Without
    messages to classify, accuracies are null and no strength is best.
    """
    if not percents or min(percents) <= 0:
        raise ValueError("smoothing strengths must be above 0")
    percents = sorted(set(percents))
    predicted = fold_predictions(messages, [percent / 100 for percent in percents])
    n, *right = predicted.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"p_{s}") == F.col("label")) for s in range(len(percents))]).first()
    best = right.index(max(right)) if n else None
    rows = [(percent, n, r, s == best) for s, (percent, r) in enumerate(zip(percents, right))]
    return messages.sparkSession.createDataFrame(rows, "strength_percent int, n_messages bigint, n_correct bigint, best boolean").select(
        "strength_percent", "n_messages", "n_correct", safe_ratio(F.col("n_correct"), F.col("n_messages")).alias("accuracy"), "best"
    )
