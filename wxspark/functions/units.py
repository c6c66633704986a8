"""Unit conversions used by reports and series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MM_PER_INCH = 25.4


def kelvin_to_fahrenheit(k: Column) -> Column:
    return k * 1.8 - 459.67


def kelvin_to_celsius(k: Column) -> Column:
    return k - 273.15


def mm_to_inches(mm: Column) -> Column:
    return mm / MM_PER_INCH


def hpa_to_kpa(hpa: Column) -> Column:
    return hpa / 10.0


def kpa_to_hpa(kpa: Column) -> Column:
    return kpa * 10.0


def precip_inches(rain: Column, snow: Column) -> Column:
    """Rain plus snow in inches, a missing amount counting as zero."""
    return mm_to_inches(F.coalesce(rain, F.lit(0.0)) + F.coalesce(snow, F.lit(0.0)))
