"""Parallelism floor for CPU-heavy row work (JSON parsing) over few input splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Inputs from this size on stay as the scan splits them: reshuffling payloads would cost more than idle cores.
SMALL_BYTES = 1 << 30


def size_estimate(df: DataFrame) -> int:
    """The optimizer's estimate of the size of ``df``; some 2**63 where it can't tell, as for a streamed batch."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows of a small input over the cluster's cores when its scan yields fewer splits.

    A table of a few unsplittable files, or a streamed batch of them, would
    otherwise parse on a few cores only. A large table is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if SMALL_BYTES <= size_estimate(df) < 1 << 62:
        return df
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
