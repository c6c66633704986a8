"""Positions in a global order and offset/limit pages, without a single-task sort.

Small pages (``offset + limit`` up to ``TOP_K_ROWS``) use Spark's top-k, whose
memory is bounded by the page. Anything larger, or a page without a limit, takes
positions from a range-partitioned sort: each partition counts its rows (one
number per partition reaches the driver), prefix sums give each partition its
first position, and every row adds its index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest offset + limit served by one top-k; larger pages use the distributed path.
TOP_K_ROWS = 100_000

_PID = "_wx_pid"
_MID = "_wx_mid"


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the ascending order ``order``.

    Rows equal in every ordering column get consecutive positions in some order;
    a row id is added as the last sort key so that a run of equal keys (copies of
    one row, say) is still split across range partitions. The sorted data is
    checkpointed to the session's checkpoint folder, so the positions come from
    one materialised sort and survive executor loss.
    """
    spark = df.sparkSession
    cols = _order_columns(order)
    from ..session import checkpoint_root

    checkpoint_root(spark)
    ranked = (
        df.withColumn("_wx_tie", F.monotonically_increasing_id())
        .orderBy(*cols, F.col("_wx_tie"))
        .drop("_wx_tie")
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r[0], r[1]) for r in ranked.groupBy(_PID).count().collect())
    starts, acc = [], 0
    for pid, n in counts:
        starts.append((pid, acc))
        acc += n
    start_df = spark.createDataFrame(starts or [(0, 0)], f"{_PID} int, _wx_start bigint")
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        ranked.join(F.broadcast(start_df), _PID, "left")
        .withColumn(name, F.col("_wx_start") + local_index)
        .drop(_PID, _MID, "_wx_start")
    )


def page(
    df: DataFrame,
    order: Sequence[str | Column],
    offset: int = 0,
    limit: int | None = None,
    name: str = "position",
) -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + limit - 1`` of the order, with ``name``.

    ``limit=None`` keeps every row from ``offset`` on.
    """
    offset = max(int(offset or 0), 0)
    cols = _order_columns(order)
    if limit is not None and offset + int(limit) <= TOP_K_ROWS:
        top = df.orderBy(*cols).offset(offset).limit(int(limit)) if offset else df.orderBy(*cols).limit(int(limit))
        return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)) + F.lit(offset - 1).cast("bigint"))
    positioned = with_global_position(df, cols, name)
    cond = F.col(name) >= offset
    if limit is not None:
        cond = cond & (F.col(name) < offset + int(limit))
    return positioned.where(cond)
