"""Exact positions and ordered train/test splits without a single-partition sort.

A global ``row_number()`` window moves every row into one task. Instead the
keys are range-partitioned and sorted within each partition, then written to
the shared checkpoint folder: range boundaries are sampled, so the layout must
be fixed once before it is counted and numbered (a reliable checkpoint also
survives a lost executor). A row's position is then the number of rows in
earlier partitions plus its index inside its own partition; both come from the
checkpointed data, so they always agree.

Only the key columns are ranked, so the shuffle and the checkpoint hold a few
bytes per row. The per-partition row counts (one number per partition) are the
only values brought to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

POSITION = "position"


@dataclass(frozen=True)
class Ranked:
    """Keys in order with their 1-based ``position``; ``n`` is the row count."""

    positions: DataFrame
    keys: tuple[str, ...]
    n: int

    def cutoff_size(self, percent: int) -> int:
        """Training rows for a share: floor(n * percent / 100) in integer arithmetic."""
        return self.n * percent // 100

    def cutoffs(self, percents: list[int]) -> dict[int, tuple | None]:
        """Key of the last training row for each share (None when no row trains)."""
        sizes = {p: self.cutoff_size(p) for p in percents}
        wanted = sorted({k for k in sizes.values() if k > 0})
        found: dict[int, tuple] = {}
        if wanted:
            rows = (
                self.positions.where(F.col(POSITION).isin(wanted))
                .select(POSITION, *self.keys)
                .collect()
            )
            found = {r[POSITION]: tuple(r[k] for k in self.keys) for r in rows}
        return {p: (found[k] if k > 0 else None) for p, k in sizes.items()}

    def train_condition(self, percent: int) -> Column:
        """True for rows whose key is at or before the share's cutoff key."""
        return key_at_most(self.keys, self.cutoffs([percent])[percent])


def key_at_most(keys: tuple[str, ...], cutoff: tuple | None) -> Column:
    """Lexicographic ``(keys) <= cutoff``; constant false when cutoff is None."""
    if cutoff is None:
        return F.lit(False)
    terms = []
    for i, name in enumerate(keys):
        equal_prefix = [F.col(k) == F.lit(v) for k, v in zip(keys[:i], cutoff[:i])]
        last = i == len(keys) - 1
        cmp = F.col(name) <= F.lit(cutoff[i]) if last else F.col(name) < F.lit(cutoff[i])
        terms.append(reduce(lambda a, b: a & b, equal_prefix + [cmp]))
    return reduce(lambda a, b: a | b, terms)


def rank_by_keys(
    df: DataFrame,
    keys: list[str],
    carry: list[str] | tuple[str, ...] = (),
    num_partitions: int | None = None,
) -> Ranked:
    """Positions 1..n of the rows of ``df`` in ascending key order.

    The keys must be unique in ``df`` (callers de-duplicate first). Only the key
    columns and the few ``carry`` columns are shuffled and checkpointed.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.select(*keys, *carry)
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The checkpoint file is written from the persisted copy instead of running
    # the range shuffle and sort a second time.
    ranged = staged.checkpoint(eager=True)
    staged.unpersist()
    pid = F.spark_partition_id()
    counts = dict(ranged.groupBy(pid.alias("pid")).count().collect())
    n_parts = max(counts) + 1 if counts else 0
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    if n_parts:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), pid + 1)
        index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        positions = ranged.withColumn(POSITION, offset + index + 1)
    else:
        positions = ranged.withColumn(POSITION, F.lit(None).cast("long"))
    return Ranked(positions=positions, keys=tuple(keys), n=running)
