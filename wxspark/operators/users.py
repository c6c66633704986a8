"""The authorized-user dimension: active users and the reload mark."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_users(users: DataFrame) -> DataFrame:
    """Users that are not soft-deleted, as ``email, created_at``."""
    return users.where(F.col("deleted_at").isNull()).select("email", "created_at")


def users_change_mark(users: DataFrame, previous_mark: _dt.datetime | None = None) -> DataFrame:
    """One row: latest creation, latest deletion, their later one, and whether a reload is due.

    A reload is due unless the mark and ``previous_mark`` both exist and the
    mark is no later than the previous one.
    """
    prev = F.lit(previous_mark).cast("timestamp")
    marks = users.agg(F.max("created_at").alias("max_created"), F.max("deleted_at").alias("max_deleted"))
    mark = F.greatest("max_created", "max_deleted")
    due = ~(mark.isNotNull() & prev.isNotNull() & (mark <= prev))
    return marks.select("max_created", "max_deleted", mark.alias("mark"), due.alias("reload_due"))


def users_refresh(users: DataFrame, previous_mark: _dt.datetime | None = None) -> DataFrame:
    """Active users with the current mark when a reload is due, else no rows."""
    state = users_change_mark(users, previous_mark).first()
    rows = active_users(users)
    if not state["reload_due"]:
        return rows.limit(0).withColumn("mark", F.lit(None).cast("timestamp"))
    return rows.withColumn("mark", F.lit(state["mark"]).cast("timestamp"))


def users_backfill(users: DataFrame, now) -> DataFrame:
    """Upgrade user rows written before creation and deletion times existed.

    A missing ``created_at`` becomes ``now`` and a missing ``deleted_at`` is
    null (the user is active); rows that have them are unchanged.
    """
    for name in ("created_at", "deleted_at"):
        if name not in users.columns:
            users = users.withColumn(name, F.lit(None).cast("timestamp"))
    return users.select(
        "email",
        F.coalesce(F.col("created_at"), F.lit(now).cast("timestamp")).alias("created_at"),
        F.col("deleted_at").cast("timestamp").alias("deleted_at"),
    )
