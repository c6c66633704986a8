"""The observation history in a relational table reached over JDBC.

The table holds the 22 observation columns and a unique key on
(dt, location_name). Reads are split over ``dt`` ranges so each task reads one
range; appends insert only keys the table does not hold, the smallest id
winning among batch rows that share a key. The database's unique key remains
the guard against concurrent writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.history import first_per_key


def read_history_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict, lower_dt: int, upper_dt: int, partitions: int
) -> DataFrame:
    """The table's rows, read in ``partitions`` parallel ``dt`` ranges between the bounds."""
    df = spark.read.jdbc(
        url, table, column="dt", lowerBound=lower_dt, upperBound=upper_dt, numPartitions=partitions,
        properties=properties,
    )
    return df.select(*[F.col(c) for c in schemas.OBS_COLUMNS])


def append_history_jdbc(batch: DataFrame, url: str, table: str, properties: dict, partitions: int = 16) -> int:
    """Append the batch rows whose (dt, location_name) the table lacks; return the number appended.

    Only the table's keys inside the batch's ``dt`` range are read (the range
    filter is pushed to the database).
    """
    spark = batch.sparkSession
    winners = first_per_key(batch.select(*schemas.OBS_COLUMNS), ["dt", "location_name"], ["id"])
    bounds = winners.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    existing = read_history_jdbc(spark, url, table, properties, bounds["lo"], bounds["hi"] + 1, partitions)
    existing = existing.where(F.col("dt").between(bounds["lo"], bounds["hi"])).select("dt", "location_name")
    new = winners.join(existing, ["dt", "location_name"], "left_anti").persist()
    try:
        n = new.count()
        new.write.jdbc(url, table, mode="append", properties=properties)
        return n
    finally:
        new.unpersist()
