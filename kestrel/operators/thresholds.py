"""How high a score must be for a filter to flag few enough wanted messages.

The scores are counted first, so that equal ones stay together, and dealt to partitions by
range. The totals of each partition tell in which one a tolerated number of wrong flags is
used up. Only that partition is summed up in order. No task ever sorts or sums all scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir


@dataclass(frozen=True)
class Cut:
    """The lowest score that is flagged, and the messages that are; no score if there are none."""

    threshold: float | None
    wrong: int
    right: int


def lowest_scores(scores: DataFrame, budgets: list[int], partitions: int | None = None) -> list[Cut]:
    """For each budget, the lowest score at which no more than so many unwanted flags arise.

    ``scores`` has ``score`` and the boolean ``wanted``: whether a flag would be right. A cut
    flags every row that scores at least as high. Rows without a score are never flagged.
    """
    spark = scores.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = scores.where("score IS NOT NULL").groupBy("score").agg(
        F.count_if(~F.col("wanted")).alias("wrong"), F.count_if("wanted").alias("right")
    )
    ranged = counted.repartitionByRange(parts, F.col("score").desc()).checkpoint().withColumn("part", F.spark_partition_id())
    totals = ranged.groupBy("part").agg(F.sum("wrong").alias("wrong"), F.sum("right").alias("right"), F.min("score").alias("score")).orderBy("part").collect()

    before, split = {}, {}
    for budget in set(budgets):
        cut = Cut(None, 0, 0)
        for t in totals:
            if cut.wrong + t["wrong"] > budget:
                split[budget] = t["part"]
                break
            cut = Cut(t["score"], cut.wrong + t["wrong"], cut.right + t["right"])
        before[budget] = cut
    if split:
        falling = Window.partitionBy("part").orderBy(F.desc("score"))
        summed = ranged.where(F.col("part").isin(list(set(split.values())))).withColumn("so_far", F.sum("wrong").over(falling))
        within = {b: (F.col("part") == part) & (F.col("so_far") <= b - before[b].wrong) for b, part in split.items()}
        found = summed.agg(*[
            F.struct(*(how(F.when(condition, F.col(c))).alias(c) for c, how in (("score", F.min), ("wrong", F.sum), ("right", F.sum)))).alias(f"b{b}")
            for b, condition in within.items()
        ]).first()
        for b in within:
            more, cut = found[f"b{b}"], before[b]
            if more["score"] is not None:
                before[b] = Cut(more["score"], cut.wrong + more["wrong"], cut.right + more["right"])
    return [before[b] for b in budgets]
