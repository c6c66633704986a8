"""The command line runs jobs by name or alias."""

from __future__ import annotations

from wxspark.__main__ import jobs, main
from wxspark.sources.archive import write_months


def test_every_job_is_listed():
    names = jobs()
    assert {"history_count", "sync_plan", "stream_record", "history_daily"} <= set(names)


def test_alias_runs_and_writes(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "count")
    assert main(["read", "--root", f"{data_root}/sf0.001", "--out", out, "--param", "start_date=none",
                 "--param", "end_date=none", "--param", "offset=0", "--param", "limit=none"]) == 0
    total = spark.read.parquet(f"{data_root}/sf0.001/weather_obs.parquet").count()
    assert spark.read.parquet(out).first().row_count == total
