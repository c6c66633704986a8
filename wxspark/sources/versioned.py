"""A small table that is replaced as a whole, such as the archive manifest.

Every replacement is a new folder ``version=N``. It counts once its ``_SUCCESS``
file is there, which Spark writes last. So readers see the old rows or the new
ones, and a failed run leaves the old version current. Old versions stay, for
looking back; remove them with the storage's own retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all version folders, completed or not, newest first."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in fs.listStatus(root) if x.isDirectory()] if fs.exists(root) else []
    return sorted((int(x.removeprefix("version=")) for x in names if x.startswith("version=")), reverse=True)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest completed version; none if there is no version yet."""
    for number in _versions(spark, path):
        folder = f"{path.rstrip('/')}/version={number}"
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
        if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
            return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)


def replace(table: DataFrame, path: str) -> None:
    """Make the rows of ``table`` the current version. They may derive from the version before.

    Of two runs that replace it at once, one fails.
    """
    number = max(_versions(table.sparkSession, path), default=0) + 1
    table.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={number}")
