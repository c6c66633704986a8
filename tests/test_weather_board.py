"""The weather board: late, repeated and reordered arrivals of made-up documents, and a restart."""

import json
import random

from wxspark import schemas
from wxspark.streaming import board

from .builders import docs_df, payload, ts

NOON = 1705320000


def _forecast(doc_id, landed, request, start, high=290.0):
    entries = [{"dt": start + 43200 * i, "main": {"temp_max": high + i, "temp_min": 280.0 - i}} for i in range(4)] if start else []
    return (doc_id, ts(landed), request, json.dumps({"list": entries, "city": {"timezone": 0}}))


def test_board_keeps_the_newest_of_both_feeds(spark, tmp_path):
    weather = [
        (1, "2024-01-15 12:00:00", "A", "east", payload(dt=NOON)),
        (2, "2024-01-15 12:01:00", "A", "west", payload(dt=NOON + 60, main={"temp": 300.0, "temp_min": 1.0, "temp_max": 2.0, "pressure": 3.0, "humidity": 4})),
        (3, "2024-01-15 12:02:00", "A", "east", payload(dt=NOON + 60)),  # as new as 2, with a larger doc_id
        (4, "2024-01-15 12:03:00", "A", "east", payload(dt=NOON + 999, main={})),  # rejected
        (5, "2024-01-15 12:04:00", "A", "east", payload(dt=NOON - 999)),  # late
        (6, "2024-01-15 12:05:00", None, "east", payload(name="B")),
        (7, "2024-01-15 12:06:00", "C", "east", "{"),
    ]
    forecasts = [
        _forecast(1, "2024-01-15 12:00:00", "A", NOON), _forecast(2, "2024-01-15 13:00:00", "A", NOON, high=295.0),
        _forecast(3, "2024-01-15 14:00:00", "A", NOON - 86400), _forecast(4, "2024-01-15 15:00:00", "A", None),
        _forecast(5, "2024-01-15 12:00:00", "D", NOON),
    ]
    boards = []
    for seed in (1, 2):
        land, work = str(tmp_path / f"land{seed}"), str(tmp_path / f"work{seed}")
        own = [docs_df(spark, [r]) for r in weather + weather[:2]], [spark.createDataFrame([r], schemas.FORECAST_DOCS) for r in forecasts]
        for tables in own:
            random.Random(seed).shuffle(tables)
        for part in range(2):  # the second part lands after the streams have ended once
            for feed, tables in zip(("w", "f"), own):
                for i, table in enumerate(tables[part::2]):
                    table.coalesce(1).write.parquet(f"{land}/{feed}-{part}-{i}")
            for query in board.stream_weather_board(spark, f"{land}/w-*", f"{land}/f-*", f"{work}/board", f"{work}/ck", max_files_per_trigger=3):
                query.awaitTermination()
        boards.append({r.location_name: r for r in board.read_board(spark, f"{work}/board").collect()})
    assert boards[0] == boards[1]
    found = boards[0]
    assert set(found) == {"A", "B", "D"}
    assert round(found["A"].temperature_f, 2) == 80.33 and found["A"].observed_at == ts("2024-01-15 12:01:00").replace(tzinfo=None)
    assert str(found["A"].forecast_date) == "2024-01-15" and round(found["A"].high_f - (295 * 1.8 - 459.67), 6) == 0
    assert found["B"].forecast_date is None and found["D"].observed_at is None and found["D"].low_f is not None
