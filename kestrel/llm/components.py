"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kestrel.session import checkpoint_dir


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _up_to_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node, component`` (its smallest node).

    ``edges`` has integer columns ``a`` and ``b``; self-loops, repeated and reversed edges
    are fine, rows with a null are left out. Stars are contracted in turn until nothing
    changes, which takes a number of passes that grows with the logarithm of the longest
    chain. Each pass is checkpointed to the session's shared folder. A node with very many
    neighbours is reduced to a minimum by partial aggregates before any shuffle.
    """
    checkpoint_dir(edges.sparkSession)
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = state.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 2**31).alias("sum"), F.bit_xor(F.xxhash64("b", "a")).alias("mix")).first()
        if mark == before:
            break
        before = mark
        state = _up_to_smallest(_towards_smallest(state).distinct()).distinct().checkpoint()
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
