"""ISO 3166-1 alpha-2 country codes.

The list of assigned codes is the JVM's own (``java.util.Locale.getISOCountries``),
so it is not repeated here.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_CODES: list[str] = []


def iso_alpha2_codes(spark: SparkSession) -> list[str]:
    """Assigned ISO 3166-1 alpha-2 codes, upper case."""
    if not _CODES:
        _CODES.extend(str(c) for c in spark.sparkContext._jvm.java.util.Locale.getISOCountries())
    return list(_CODES)


def country_code_or_null(spark: SparkSession, text: Column) -> Column:
    """``text`` upper-cased when it is an assigned alpha-2 code, else null."""
    upper = F.upper(text)
    return F.when(upper.isin(iso_alpha2_codes(spark)), upper)
