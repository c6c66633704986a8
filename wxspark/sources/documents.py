"""Landed weather and forecast payloads parsed with fixed schemas.

Payloads are JSON text landed by an outside collector. A payload that is not a
JSON object (truncated text, an HTML error page) parses to nulls with
``parsed = false``; nothing fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.partitioning import spread
from ..functions.times import from_epoch


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.json_object_keys(text).isNotNull()


def _precip(s: Column) -> Column:
    # Keys one_hour / three_hour are spellings of 1h / 3h; 1h and 3h win when both occur.
    return F.when(
        s.isNotNull(),
        F.struct(F.coalesce(s["1h"], s["one_hour"]).alias("1h"), F.coalesce(s["3h"], s["three_hour"]).alias("3h")),
    )


_CORRUPT = "_corrupt_payload"


def weather_documents(docs: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One typed nested row per landed current-weather payload, repeats included.

    With ``keep_payload`` the text itself comes last, as ``payload``.

    The payload is parsed once. A record the parser flags as corrupt is either
    not a JSON object or an object with a value of the wrong type; only those
    rare rows are tokenised again to tell the two apart.
    """
    j = F.from_json(
        F.col("payload"), f"{schemas.WEATHER_PAYLOAD}, {_CORRUPT} string", {"columnNameOfCorruptRecord": _CORRUPT}
    )
    staged = spread(docs).select(
        "doc_id", "landed_at", "request", "server", "payload", F.explode(F.array(j)).alias("_j")
    )
    parsed = (
        F.when(F.col("_j").isNull(), F.lit(False))
        .when(F.col("_j")[_CORRUPT].isNull(), F.lit(True))
        .otherwise(is_json_object(F.col("payload")))
    )
    kept = ["payload"] if keep_payload else []
    staged = staged.select("doc_id", "landed_at", "request", "server", parsed.alias("parsed"), "_j", *kept)

    def field(name: str) -> Column:
        value = F.col("_j")[name]
        if name in ("rain", "snow"):
            value = _precip(value)
        return F.when(F.col("parsed"), value).alias(name)

    return staged.select(
        "doc_id", "landed_at", "request", "server", "parsed", *[field(c) for c in schemas.WEATHER_DOC_COLUMNS], *kept
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``; re-deliveries are exact copies, so any copy will do.

    Deduplicated with a partial (map-side) aggregate, so a doc_id delivered many
    times costs one row per partition in the shuffle.
    """
    return docs.dropDuplicates(["doc_id"])


def forecast_entries(forecasts: DataFrame) -> DataFrame:
    """One row per entry of each distinct landed forecast, with the city's offset and sun times.

    Unparsable payloads and empty lists give no rows.
    """
    # An unparsable payload parses to a null list and so gives no entries. The one-element
    # explode keeps the parse a single expression, so the list and the city are read from
    # one parse instead of one parse each.
    # Re-deliveries go after parsing, so only the fields in use are shuffled, not the texts.
    parsed = spread(forecasts).select(
        "doc_id", "request", F.explode(F.array(F.from_json(F.col("payload"), schemas.FORECAST_PAYLOAD))).alias("_j")
    )
    exploded = distinct_documents(parsed).select(
        "doc_id", "request", F.col("_j")["city"].alias("_city"), F.posexplode(F.col("_j")["list"]).alias("position", "_e")
    )
    e = F.col("_e")
    rain, snow = _precip(e["rain"]), _precip(e["snow"])
    return exploded.select(
        "doc_id",
        "request",
        F.col("position").cast("int").alias("position"),
        from_epoch(e["dt"]).alias("dt"),
        e["main"]["temp"].alias("temp"),
        e["main"]["feels_like"].alias("feels_like"),
        e["main"]["temp_min"].alias("temp_min"),
        e["main"]["temp_max"].alias("temp_max"),
        e["main"]["pressure"].alias("pressure"),
        e["main"]["humidity"].alias("humidity"),
        F.transform(e["weather"], lambda w: w["icon"]).alias("icons"),
        rain["3h"].alias("rain_3h"),
        snow["3h"].alias("snow_3h"),
        F.col("_city")["timezone"].alias("timezone"),
        from_epoch(F.col("_city")["sunrise"]).alias("sunrise"),
        from_epoch(F.col("_city")["sunset"]).alias("sunset"),
    )
