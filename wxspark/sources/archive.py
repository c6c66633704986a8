"""The observation archive: Parquet split by UTC year and month of ``created_at``.

Layout: ``<root>/year=YYYY/month=M/part-*.parquet``. Flat folders of month
files (``weather_data_YYYY_MM.parquet``) and single files read too. Names
starting with ``.`` or ``_`` are skipped, as Spark's file sources do.

Months are rewritten only when their content changes. A rewrite is staged in
a separate folder first and then copied over the month with dynamic partition
overwrite, so a failure never leaves a month half-written from its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.key_marks import with_possible

MONTH_COLUMNS = ["year", "month"]


def with_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of ``created_at`` in UTC."""
    return df.withColumn("year", F.year("created_at")).withColumn("month", F.month("created_at"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Observation rows of an archive path, keeping ``year``/``month`` when partitioned.

    A missing path raises an error rather than giving an empty result.
    """
    return spark.read.schema(schemas.OBS).parquet(path)


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """Exactly the 22 observation columns of every stored row, duplicates included."""
    return read_archive(spark, path).select(*schemas.OBS_COLUMNS)


def month_key(year, month):
    return year * 100 + month


def month_filter(df: DataFrame, start_month: int | None, end_month: int | None) -> DataFrame:
    """Keep partitions with ``start_month <= year*100+month <= end_month`` (pruned at planning)."""
    if "year" not in df.columns or "month" not in df.columns:
        return df
    key = month_key(F.col("year"), F.col("month"))
    if start_month is not None:
        df = df.where(key >= start_month)
    if end_month is not None:
        df = df.where(key <= end_month)
    return df


def _salt(files_per_month: int):
    return F.pmod(F.xxhash64("id", "dt", "location_name"), F.lit(files_per_month))


# Aimed-at size of one archive file, and the most files one month is split into.
TARGET_FILE_BYTES = 512 * 1024**2
MAX_FILES_PER_MONTH = 10_000


def files_per_month_for(df: DataFrame, months: int = 1) -> int:
    """Files per month so that each holds about ``TARGET_FILE_BYTES``, from the plan's size estimate.

    Without an estimate it falls back to a quarter of the shuffle partitions.
    """
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    return int(min(MAX_FILES_PER_MONTH, max(1, -(-size // (max(months, 1) * TARGET_FILE_BYTES)))))


def write_months(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    files_per_month: int | None = None,
    max_records_per_file: int = 5_000_000,
    dynamic: bool = False,
    months: int | None = None,
) -> None:
    """Write rows (with ``year``/``month``) as month partitions.

    Each month is spread over ``files_per_month`` tasks by a row hash, so one
    busy month is not one task. By default their number comes from the size of
    the input and the number of ``months`` it has, counted if not given, so that
    a file holds about 512 MB. Rows are sorted by location and time inside
    each file so row-group statistics can skip data on those columns.
    """
    if "year" not in df.columns:
        df = with_month(df)
    if files_per_month is None:
        files_per_month = files_per_month_for(df)
        if files_per_month > 1:
            files_per_month = files_per_month_for(df, months or len(_months_of(df)))
    _save_months(_by_month(df, files_per_month), path, mode, max_records_per_file, dynamic)


def _by_month(df: DataFrame, files_per_month: int) -> DataFrame:
    return df.repartition(F.col("year"), F.col("month"), _salt(files_per_month))


def _save_months(df: DataFrame, path: str, mode: str = "errorifexists", max_records_per_file: int = 5_000_000, dynamic: bool = False) -> None:
    """Write rows as month partitions from the tasks that hold them, without a shuffle.

    Meant for rows that already lie by month, such as those read from an archive:
    a task then adds a file to few months.
    """
    out = (
        df.sortWithinPartitions("year", "month", "location_name", "created_at")
        .select(*schemas.OBS_COLUMNS, *MONTH_COLUMNS)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if dynamic:
        out = out.option("partitionOverwriteMode", "dynamic")
    out.partitionBy(*MONTH_COLUMNS).parquet(path)


def archive_write(df: DataFrame, path: str, files_per_month: int | None = None) -> DataFrame:
    """Write observations split by UTC month; return the folder read back with year and month.

    Every source row is kept. Empty input writes no partition.
    """
    write_months(df, path, mode="errorifexists", files_per_month=files_per_month)
    # The partition columns are stated: an empty archive has no folder to infer them from.
    return df.sparkSession.read.schema(f"{schemas.OBS_DDL}, year int, month int").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def month_sizes(spark: SparkSession, path: str, months: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """(data files, stored bytes) of each listed month folder (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sizes = {}
    for y, m in months:
        hpath = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/year={y}/month={m}")
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            sizes[(y, m)] = (0, 0)
            continue
        files = [f for f in fs.listStatus(hpath) if f.isFile() and not f.getPath().getName().startswith((".", "_"))]
        sizes[(y, m)] = (len(files), int(fs.getContentSummary(hpath).getLength()))
    return sizes


def _months_of(df: DataFrame) -> list[tuple[int, int]]:
    # One row per month present: bounded by the calendar, not by the data volume.
    return sorted((r["year"], r["month"]) for r in df.select(*MONTH_COLUMNS).distinct().collect())


def month_in(months: list[tuple[int, int]]):
    """Whether a row is of one of these months; prunes partitions."""
    keys = [y * 100 + m for y, m in months]
    return month_key(F.col("year"), F.col("month")).isin(keys)


def month_states(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """``files:bytes:latest modification`` of each month with a data file, from the file listing alone."""
    jvm = spark.sparkContext._jvm
    found = {}
    for year, month in stored_months(spark, path):
        folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/year={year}/month={month}")
        files = [x for x in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder) if not x.getPath().getName().startswith((".", "_"))]
        found[year, month] = f"{len(files)}:{sum(x.getLen() for x in files)}:{max(x.getModificationTime() for x in files)}"
    return found


def read_months(spark: SparkSession, path: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Observation rows with ``year`` and ``month`` of a month-partitioned archive, which may be missing or empty."""
    columns = f"{schemas.OBS_DDL}, year int, month int"
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    # The partition columns are stated: an empty archive has no folder to infer them from.
    rows = spark.read.schema(columns).parquet(path)
    return rows if months is None else rows.where(month_in(months))


#: Columns of a digest: the row count, and the row hashes summed in three parts, none of which can overflow.
DIGEST = ["row_count", "high", "middle", "low"]


def row_hash(seed: int = 42):
    """A 64-bit hash of all observation columns; which of them are null counts too."""
    return F.xxhash64(F.lit(seed), *schemas.OBS_COLUMNS, *(F.isnull(c) for c in schemas.OBS_COLUMNS))


def day_digests(rows: DataFrame, days: bool = True) -> DataFrame:
    """Digest of the rows of each UTC day (or month): equal for the same rows in any order.

    Only these sums are shuffled, and digests of separate rows add up to that of all.
    """
    hashed, part = rows.withColumn("_hash", row_hash()), F.lit((1 << 21) - 1)
    keys = [*MONTH_COLUMNS, *([F.to_date("created_at").alias("day")] if days else [])]
    sums = [F.shiftright("_hash", 42), F.shiftright("_hash", 21).bitwiseAND(part), F.col("_hash").bitwiseAND(part)]
    return hashed.groupBy(*keys).agg(F.count("*").alias(DIGEST[0]), *(F.sum(x).alias(name) for x, name in zip(sums, DIGEST[1:], strict=True)))


def stored_months(spark: SparkSession, path: str) -> set[tuple[int, int]]:
    """Months that have a data file in their ``year=Y/month=M`` folder (file-system listing only)."""
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    months = set()
    for ydir in fs.listStatus(root):
        yname = ydir.getPath().getName()
        if not (ydir.isDirectory() and yname.startswith("year=")):
            continue
        for mdir in fs.listStatus(ydir.getPath()):
            mname = mdir.getPath().getName()
            if not (mdir.isDirectory() and mname.startswith("month=")):
                continue
            if any(not f.getPath().getName().startswith((".", "_")) for f in fs.listStatus(mdir.getPath())):
                months.add((int(yname[5:]), int(mname[6:])))
    return months


def _altered_months(old: DataFrame, new: DataFrame) -> list[tuple[int, int]]:
    """Months in which a new row isn't stored yet, or a row is stored more than once.

    Two hashes of each row are compared instead of the row itself, so that a
    month that stays as it is costs a shuffle of some 20 bytes a row.
    """
    hashes = [*MONTH_COLUMNS, row_hash().alias("a"), row_hash(7).alias("b")]
    both = old.select(*hashes, F.lit(1).alias("stored")).unionByName(new.select(*hashes, F.lit(0).alias("stored")))
    return _months_of(both.groupBy(*MONTH_COLUMNS, "a", "b").agg(F.sum("stored").alias("copies")).where("copies != 1"))


def merge_into_archive(
    spark: SparkSession, archive_path: str, rows: DataFrame, staging_path: str
) -> DataFrame:
    """Merge observation rows into the archive, month by month.

    A touched month becomes the union of its stored rows and the new ones, rows
    equal in all 22 columns kept once (nulls equal). A month the archive does
    not hold yet is written straight in. A stored month is rewritten, through a
    staging folder, only when a row is new to it or stored more than once.
    Returns one row per month now in the archive:
    ``year, month, row_count, files, bytes, rewritten``.
    """
    new = with_month(rows.select(*schemas.OBS_COLUMNS))
    months = _months_of(new)
    stored = stored_months(spark, archive_path)
    fresh = [m for m in months if m not in stored]
    touched = [m for m in months if m in stored]
    changed = list(fresh)
    if fresh:
        write_months(new.where(month_in(fresh)).distinct(), archive_path, mode="overwrite", dynamic=True, months=len(fresh))
    if touched:
        old, own = read_months(spark, archive_path, touched), new.where(month_in(touched))
        altered = _altered_months(old, own)
        if altered:
            both = old.where(month_in(altered)).unionByName(own.where(month_in(altered)))
            write_months(both.distinct(), staging_path, mode="errorifexists", months=len(altered))
            _save_months(read_months(spark, staging_path), archive_path, mode="overwrite", dynamic=True)
        changed += altered
    report_ddl = "year int, month int, row_count bigint, files int, bytes bigint, rewritten boolean"
    if not stored and not months:
        return spark.createDataFrame([], report_ddl)
    counts = read_archive(spark, archive_path).groupBy(*MONTH_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    all_months = sorted((r["year"], r["month"], r["row_count"]) for r in counts.collect())
    sizes = month_sizes(spark, archive_path, [(y, m) for y, m, _ in all_months])
    changed_set = set(changed)
    return spark.createDataFrame(
        [(y, m, n, *sizes[(y, m)], (y, m) in changed_set) for y, m, n in all_months], report_ddl
    )


def merge_archives(spark: SparkSession, target_path: str, source_path: str, staging_path: str) -> DataFrame:
    """Merge the archive at ``source_path`` into the one at ``target_path``, as :func:`merge_into_archive` does.

    Both must exist.
    """
    for path in (target_path, source_path):
        if not path_exists(spark, path):
            raise FileNotFoundError(f"no archive at {path}")
    return merge_into_archive(spark, target_path, archive_scan(spark, source_path), staging_path)


def delete_from_archive(
    spark: SparkSession, archive_path: str, ids: DataFrame, staging_path: str
) -> int:
    """Remove every row whose ``id`` is in ``ids`` (all copies); return the number removed.

    Per-month counts of the matching rows and of the touched months tell which
    months lose rows and which lose all of them. Only months that lose rows are
    rewritten (staged first). A month left with no rows keeps no data file, and
    no longer counts as stored.

    Stored rows are filtered where they lie. Only those whose id may be among
    the given ones, by its hash, are shuffled to compare them.
    """
    keys = ids.select(F.col(ids.columns[0]).cast("string").alias("id")).distinct()
    archive = with_possible(read_months(spark, archive_path), keys, ["id"])
    possible = archive.where("_possible")
    # One row per touched month: bounded by the calendar.
    removed = {
        (r["year"], r["month"]): r["count"]
        for r in possible.join(keys, "id", "left_semi").groupBy(*MONTH_COLUMNS).count().collect()
    }
    if not removed:
        return 0
    months = sorted(removed)
    touched = read_months(spark, archive_path, months)
    totals = {(r["year"], r["month"]): r["count"] for r in touched.groupBy(*MONTH_COLUMNS).count().collect()}
    emptied = [m for m in months if totals[m] == removed[m]]
    kept = [m for m in months if m not in emptied]
    if kept:
        spared = possible.where(month_in(kept)).join(keys, "id", "left_anti")
        files = files_per_month_for(touched, len(kept))
        remaining = archive.where(month_in(kept) & ~F.col("_possible")).unionByName(_by_month(spared, files))
        _save_months(remaining, staging_path)
        _save_months(read_months(spark, staging_path), archive_path, mode="overwrite", dynamic=True)
    # Without rows, a partitioned write leaves no file behind.
    empty = spark.createDataFrame([], schemas.OBS).withColumn("part", F.lit(0))
    for y, m in emptied:
        folder = f"{archive_path.rstrip('/')}/year={y}/month={m}"
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(folder)
    return sum(removed.values())
