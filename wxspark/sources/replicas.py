"""Bringing two copies of the observation archive into agreement, month by month.

What is read and moved shrinks in three steps. A month whose files are as the
last sync left them is not read. The rest is summed up by day on each side, and
days with equal digests are left alone; no row is shuffled for that. Only rows of
differing days are compared, and the side that lacks some gets just those, as
new files in its month folder.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from . import versioned
from .archive import DIGEST, MONTH_COLUMNS, day_digests, month_in, month_states, read_months, write_months

#: The manifest columns, the month's row count, and the state of its files on both sides after the sync.
SYNC_MANIFEST = f"{schemas.MANIFEST_DDL}, row_count bigint, local_state string, remote_state string"
REPORT = "year int, month int, action string, local_rows bigint, remote_rows bigint, synced_rows bigint"
LOCAL, REMOTE = 1, 2


def month_folder(month: tuple[int, int]) -> str:
    return f"year={month[0]}/month={month[1]}"


def one_sided(local: DataFrame, remote: DataFrame) -> DataFrame:
    """The different rows that only one side holds, with ``side``, where they are; nulls compare equal."""
    both = local.withColumn("side", F.lit(LOCAL)).unionByName(remote.withColumn("side", F.lit(REMOTE)))
    return both.groupBy(*schemas.OBS_COLUMNS, *MONTH_COLUMNS).agg(F.bit_or("side").alias("side")).where(F.col("side") != LOCAL + REMOTE)


def archive_sync(spark: SparkSession, local_path: str, remote_path: str, manifest_path: str, staging_path: str) -> DataFrame:
    """Make both archives hold the union of their rows; one report row for each month that either holds.

    ``action`` is 'none' if both held the same rows, 'download' or 'upload' if
    only the local or only the remote side lacked some, 'merge' if both did.
    Each archive is to hold a row once, as refresh and merge leave it. The
    manifest is replaced in one step at the end. A run that fails before that has
    at most added rows that belong there, and the next one completes it.
    """
    paths = {LOCAL: local_path, REMOTE: remote_path}
    states = {side: month_states(spark, path) for side, path in paths.items()}
    # One manifest row for each month: bounded by the calendar, as is all that follows on the driver.
    known = {x["s3_key"]: x for x in versioned.read_current(spark, manifest_path, SYNC_MANIFEST).collect()}
    months = sorted(set(states[LOCAL]) | set(states[REMOTE]))
    report, entries, open_months = {}, {}, []
    for month in months:
        entry = known.get(month_folder(month))
        if entry and (entry["local_state"], entry["remote_state"]) == (states[LOCAL].get(month), states[REMOTE].get(month)):
            report[month] = ("none", *[entry["row_count"]] * 3)
            entries[month] = entry
        else:
            open_months.append(month)

    rows = {side: read_months(spark, path, open_months) for side, path in paths.items()}
    days = {side: {tuple(x)[:3]: tuple(x)[3:] for x in day_digests(own).collect()} for side, own in rows.items()} if open_months else {LOCAL: {}, REMOTE: {}}
    differing = sorted(day for day in set(days[LOCAL]) | set(days[REMOTE]) if days[LOCAL].get(day) != days[REMOTE].get(day))
    totals = {side: defaultdict(lambda: (0,) * len(DIGEST)) for side in paths}
    for side, own in days.items():
        for (year, month, _), digest in own.items():
            totals[side][year, month] = tuple(map(sum, zip(totals[side][year, month], digest, strict=True)))

    moved = {side: {} for side in paths}
    if differing:
        wanted = F.to_date("created_at").isin([day for _, _, day in differing]) & month_in(sorted({day[:2] for day in differing}))
        one_sided(*(own.where(wanted) for own in rows.values())).write.parquet(staging_path)
        staged = spark.read.schema(f"{schemas.OBS_DDL}, year int, month int, side int").parquet(staging_path)
        for side, other in ((LOCAL, REMOTE), (REMOTE, LOCAL)):
            lacking = staged.where(F.col("side") == other).drop("side")
            moved[side] = {tuple(x)[:2]: tuple(x)[2:] for x in day_digests(lacking, days=False).collect()}
            if moved[side]:
                write_months(lacking, paths[side], mode="append", months=len(moved[side]))
        states = {side: month_states(spark, path) for side, path in paths.items()}

    actions = {(False, False): "none", (True, False): "download", (False, True): "upload", (True, True): "merge"}
    for month in open_months:
        digest = tuple(map(sum, zip(totals[LOCAL][month], moved[LOCAL].get(month, (0,) * len(DIGEST)), strict=True)))
        before = totals[LOCAL][month][0], totals[REMOTE][month][0]
        report[month] = (actions[month in moved[LOCAL], month in moved[REMOTE]], *before, digest[0])
        local, remote = (states[side].get(month) for side in (LOCAL, REMOTE))
        _, size, modified = (int(x) for x in (local or remote).split(":"))
        etag = hashlib.md5(repr(digest).encode()).hexdigest()
        entries[month] = (month_folder(month), etag, modified // 1000, size, local is not None, remote is not None, digest[0], local, remote)
    if open_months or set(known) != {month_folder(x) for x in months}:
        versioned.replace(spark.createDataFrame([tuple(entries[x]) for x in months], SYNC_MANIFEST).coalesce(1), manifest_path)
    return spark.createDataFrame([(*month, *report[month]) for month in months], REPORT)


def sync_totals(report: DataFrame) -> DataFrame:
    """Months and moved rows for each action of a report."""
    moved = 2 * F.col("synced_rows") - F.col("local_rows") - F.col("remote_rows")
    return report.groupBy("action").agg(F.count("*").alias("months"), F.sum(moved).alias("moved_rows"))
