"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from wxspark.operators import history, locations
from wxspark.sources import archive as arch
from wxspark.tables import read_table

from .builders import obs_df, obs_row


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_filter_prunes_months_and_pushes_to_parquet(spark, work):
    rows = [obs_row(at=f"2024-{m:02d}-10 00:00:00", id=str(m)) for m in range(1, 7)]
    arch.write_months(obs_df(spark, rows), f"{work}/a")
    got = history.history_filter(arch.read_archive(spark, f"{work}/a"), start_date="2024-02-01", end_date="2024-03-01")
    plan = _plan(got)
    scan = [line for line in plan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "year" in scan and "month" in scan and "202402" in scan and "202403" in scan
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert sorted(r.id for r in got.collect()) == ["2"]


def test_projection_reads_only_needed_columns(spark, data_root):
    obs = read_table(spark, f"{data_root}/sf0.001", "weather_obs")
    plan = _plan(history.history_count(obs, start_date="2024-01-01"))
    assert "ReadSchema: struct<created_at:timestamp>" in plan


def test_nearest_lookup_is_an_equi_join(spark, data_root):
    root = f"{data_root}/sf0.001"
    reqs = read_table(spark, root, "location_requests").where("lat IS NOT NULL AND lon IS NOT NULL")
    plan = _plan(locations.location_nearest(reqs, read_table(spark, root, "location_cache")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scale_settings_size_partitions_to_the_input():
    from wxspark.session import scale_settings

    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 1024**2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_checkpoint_folder_without_a_setting(tmp_path):
    import os
    import subprocess
    import sys

    code = (
        "from pyspark.sql import SparkSession\n"
        "from wxspark.session import checkpoint_root\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "a = checkpoint_root(s); b = checkpoint_root(s)\n"
        "assert a == b, (a, b)\n"
        "assert s.range(3).checkpoint().count() == 3\n"
        "print('ok')\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path), PYTHONPATH=os.getcwd())
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]
