import pytest
from pyspark.sql import functions as F

from kestrel.operators.ordering import key_at_most, rank_by_keys


@pytest.mark.parametrize("n, percent, expected", [(28, 85, 23), (28, 75, 21), (90, 70, 63), (1, 85, 0)])
def test_cutoff_sizes(spark, n, percent, expected):
    df = spark.range(n).select((F.col("id") * 7 % 1009).alias("k"))
    ranked = rank_by_keys(df, ["k"])
    assert ranked.cutoff_size(percent) == expected
    train = df.where(ranked.train_condition(percent)).count()
    assert train == expected


def test_positions_follow_key_order(spark):
    # Composite keys scattered over many input partitions.
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 7).cast("string").alias("file"), (F.col("id") * 31 % 5003).alias("line_no")
    )
    ranked = rank_by_keys(df, ["file", "line_no"], num_partitions=6)
    got = [(r["file"], r["line_no"], r["position"]) for r in ranked.positions.collect()]
    got.sort(key=lambda r: r[2])
    assert [r[2] for r in got] == list(range(1, 5001))
    assert [(r[0], r[1]) for r in got] == sorted((r[0], r[1]) for r in got)
    cut = ranked.cutoffs([85])[85]
    assert cut == (got[4249][0], got[4249][1])
    assert df.where(key_at_most(("file", "line_no"), cut)).count() == 4250
