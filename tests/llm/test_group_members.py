"""What reaches the groups of near-equal texts."""

from pyspark.sql import functions as F

from kestrel.llm import ngram_join


def test_copies_of_a_text_reach_its_group_once(spark):
    docs = spark.createDataFrame([("one two three",)] * 50 + [("one two four",), (None,), (" ",)], "text string")
    placed = (
        docs.where("text > ' '").groupBy(F.xxhash64("text").alias("key")).agg(F.count("*").alias("copies"))
        .select("key", F.lit(1).alias("component"), "copies", F.lit(3).alias("blocks"), F.lit(1).alias("block"))
    )
    rows = ngram_join._members(docs, placed).collect()
    assert sorted((r["copies"], r["first"], r["second"]) for r in rows) == [(n, *pair) for n in (1, 50) for pair in ((0, 1), (1, 1), (1, 2))]
