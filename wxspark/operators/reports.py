"""Per-document summaries of current weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import place_label
from ..functions.times import from_epoch, wall_time
from ..functions.units import kelvin_to_fahrenheit


def conditions_report(documents: DataFrame) -> DataFrame:
    """Temperatures in Fahrenheit, first condition, local time and place label per document.

    Takes parsed documents (see ``sources.documents.weather_documents``); only
    parsed ones are reported, one row per ``doc_id``.
    """
    docs = documents.where(F.col("parsed")).dropDuplicates(["doc_id"])
    first = F.get(F.col("weather"), 0)
    main = F.col("main")
    return docs.select(
        "doc_id",
        kelvin_to_fahrenheit(main["temp"]).alias("temp_f"),
        kelvin_to_fahrenheit(main["feels_like"]).alias("feels_like_f"),
        kelvin_to_fahrenheit(main["temp_min"]).alias("temp_min_f"),
        kelvin_to_fahrenheit(main["temp_max"]).alias("temp_max_f"),
        first["main"].alias("condition"),
        first["description"].alias("description"),
        wall_time(from_epoch(F.col("dt")), F.col("timezone")).alias("local_time"),
        place_label(F.col("name"), F.col("sys")["country"], F.col("coord")["lat"], F.col("coord")["lon"]).alias(
            "label"
        ),
    )
