"""Reads of the observation history: filters, counts, tiers, pages and keyed lookups.

The date filter is ``start_date 00:00 UTC <= created_at <= end_date 00:00 UTC``:
the end date counts only its midnight instant. On an archive partitioned by
month the same bounds also prune whole month folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import ordering
from ..functions.times import as_date, first_of_month, midnight_utc
from ..sources.archive import month_filter

DEFAULT_PAGE_LIMIT = 10
DEFAULT_HISTORY_DAYS = 7


def history_filter(
    obs: DataFrame,
    name: str | None = None,
    server: str | None = None,
    start_date=None,
    end_date=None,
) -> DataFrame:
    """Rows matching the given location name, server and date bounds; absent ones do not filter.

    Predicates are on bare columns so they reach the Parquet scan; on a
    month-partitioned archive the date bounds also become partition filters.
    """
    start, end = midnight_utc(start_date), midnight_utc(end_date)
    if name is not None:
        obs = obs.where(F.col("location_name") == F.lit(name))
    if server is not None:
        obs = obs.where(F.col("server") == F.lit(server))
    if start is not None:
        obs = obs.where(F.col("created_at") >= F.lit(start))
    if end is not None:
        obs = obs.where(F.col("created_at") <= F.lit(end))
    return month_filter(
        obs,
        start.year * 100 + start.month if start is not None else None,
        end.year * 100 + end.month if end is not None else None,
    )


def history_count(obs: DataFrame, **filters) -> DataFrame:
    """One row, ``total``: rows passing the filters, repeats counted each time."""
    return history_filter(obs, **filters).agg(F.count(F.lit(1)).alias("total"))


def history_recent(obs: DataFrame, as_of, name=None, server=None, days: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """The default view: from ``as_of - days`` through ``as_of`` midnight, UTC."""
    end = as_date(as_of)
    return history_filter(obs, name=name, server=server, start_date=end - _dt.timedelta(days=days), end_date=end)


def archive_cutoff(as_of) -> _dt.datetime:
    """First instant of ``as_of``'s UTC month; older rows belong to the archive."""
    return midnight_utc(first_of_month(as_of))


def reads_archive(as_of, start_date) -> bool:
    """A request reads the archive when its start is absent or before the current month."""
    return start_date is None or as_date(start_date) < first_of_month(as_of)


def history_tiered(
    hot: DataFrame, archive: DataFrame, as_of, name=None, server=None, start_date=None, end_date=None
) -> DataFrame:
    """Answer from exactly one tier, chosen on the driver before planning; adds ``tier``."""
    use_archive = reads_archive(as_of, start_date)
    source = archive if use_archive else hot
    rows = history_filter(source, name=name, server=server, start_date=start_date, end_date=end_date)
    return rows.select(*schemas.OBS_COLUMNS).withColumn("tier", F.lit("archive" if use_archive else "hot"))


def history_tiered_union(
    hot: DataFrame, archive: DataFrame, as_of, name=None, server=None, start_date=None, end_date=None
) -> DataFrame:
    """Archive rows plus the hot rows whose (dt, location_name) is not archived, then filtered.

    The archived keys are cut to the ``dt`` range of the candidate hot rows
    before the anti-join (exact, since a match needs an equal ``dt``), so the
    archive side reads only row groups whose statistics overlap that range.
    """
    filters = dict(name=name, server=server, start_date=start_date, end_date=end_date)
    archived = history_filter(archive, **filters).select(*schemas.OBS_COLUMNS).withColumn("tier", F.lit("archive"))
    candidates = history_filter(hot, **filters).select(*schemas.OBS_COLUMNS)
    bounds = candidates.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds["lo"] is None:
        return archived
    archived_keys = archive.where(F.col("dt").between(bounds["lo"], bounds["hi"])).select("dt", "location_name")
    if name is not None:
        archived_keys = archived_keys.where(F.col("location_name") == F.lit(name))
    fresh = (
        candidates.join(archived_keys.distinct(), ["dt", "location_name"], "left_anti")
        .select(*schemas.OBS_COLUMNS)
        .withColumn("tier", F.lit("hot"))
    )
    return archived.unionByName(fresh)


TIME_ORDER = ["created_at", "id"]


def history_page(obs: DataFrame, offset: int = 0, limit: int = DEFAULT_PAGE_LIMIT, **filters) -> DataFrame:
    """One page in time order with ``position``, the request's ``offset``/``limit`` and ``total``."""
    rows = history_filter(obs, **filters).select(*schemas.OBS_COLUMNS)
    total = rows.agg(F.count(F.lit(1))).first()[0]
    paged = ordering.page(rows, TIME_ORDER, offset, limit)
    return paged.select(
        "position",
        *schemas.OBS_COLUMNS,
        F.lit(int(offset)).cast("bigint").alias("offset"),
        F.lit(int(limit)).cast("bigint").alias("limit"),
        F.lit(int(total)).cast("bigint").alias("total"),
    )


def archive_page(archive: DataFrame, offset: int = 0, limit: int | None = None, **filters) -> DataFrame:
    """Filtered archive rows in global time order from ``offset`` on, at most ``limit``."""
    rows = history_filter(archive, **filters).select(*schemas.OBS_COLUMNS)
    return ordering.page(rows, TIME_ORDER, offset, limit).select("position", *schemas.OBS_COLUMNS)


def archive_read_count(archive: DataFrame, offset: int = 0, limit: int | None = None, **filters) -> DataFrame:
    """One row, ``row_count``: passing rows after skipping ``offset``, capped at ``limit``."""
    n = F.count(F.lit(1))
    kept = F.greatest(n - F.lit(int(offset or 0)), F.lit(0))
    if limit is not None:
        kept = F.least(kept, F.lit(int(limit)))
    return history_filter(archive, **filters).agg(kept.cast("bigint").alias("row_count"))


def lookup_by_key(obs: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows whose (dt, location_name) is among ``keys`` (columns ``dt``, ``location_name``).

    A semi-join: each stored row appears once per occurrence however many keys
    match it. Keys are deduplicated first; AQE broadcasts them when small.
    """
    k = keys.select(F.col("dt").cast("bigint").alias("_k_dt"), F.col("location_name").alias("_k_name")).distinct()
    cond = (F.col("dt").cast("bigint") == F.col("_k_dt")) & (F.col("location_name") == F.col("_k_name"))
    return obs.join(k, cond, "left_semi").select(*schemas.OBS_COLUMNS)


def rows_for_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose ``on`` columns match a row of ``keys``: observations by ``id`` or by
    ``(dt, location_name)``, cache rows by ``id``, manifest rows by ``s3_key``.

    A semi-join against the distinct keys, so each stored row appears once per occurrence.
    """
    return table.join(keys.select(*on).distinct(), on, "left_semi")


def key_conflicts(obs: DataFrame) -> DataFrame:
    """(dt, location_name) keys held as two or more distinct rows (all 22 columns, nulls equal).

    Two aggregations with map-side combine: whole rows first, then keys.
    """
    rows = obs.groupBy(*schemas.OBS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        rows.groupBy("dt", "location_name")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("_copies").alias("total_rows"),
            F.array_sort(F.collect_set("server")).alias("servers"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def history_insert(target: DataFrame, batch: DataFrame, order: list[str], keep: str | None = None) -> DataFrame:
    """Batch rows whose (dt, location_name) no target row has, one per key.

    ``order`` ranks batch rows sharing a key; the first wins. With ``keep``, a
    key whose winner has ``keep`` false inserts nothing (rank rejected rows last
    to insert the first accepted one). The winners are checkpointed, so the
    batch is read once; the target side is then cut to the winners' ``dt``
    range (exact, since a match needs an equal ``dt``), which Parquet
    statistics turn into skipped row groups.
    """
    from ..session import checkpoint_root

    winners = first_per_key(batch, ["dt", "location_name"], order)
    if keep is not None:
        winners = winners.where(F.col(keep)).drop(keep)
    checkpoint_root(batch.sparkSession)
    winners = winners.checkpoint(eager=True)
    bounds = winners.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds["lo"] is None:
        return winners
    existing = target.where(F.col("dt").between(bounds["lo"], bounds["hi"])).select("dt", "location_name")
    return winners.join(existing, ["dt", "location_name"], "left_anti")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each key group by ``order`` (ascending), as a whole row.

    Uses ``min`` over a struct led by the ordering columns: a partial aggregate,
    so a key holding a third of all rows is combined map-side, not in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return picked.select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)


def schema_backfill(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Unite rows written before ``server`` existed with current rows; a missing server is 'N/A'."""
    merged = current.unionByName(legacy, allowMissingColumns=True)
    return merged.withColumn("server", F.coalesce(F.col("server"), F.lit("N/A"))).select(*schemas.OBS_COLUMNS)
