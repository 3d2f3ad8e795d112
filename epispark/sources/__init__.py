"""Declared schemas, table readers and writers."""

from epispark.sources.schemas import (
    CLEAN_DISCHARGES,
    CLEAN_REGISTRY,
    DISCHARGE_RAW,
    DQ_REPORT,
    POPULATION,
    REGISTRY_RAW,
)
from epispark.sources.tables import SurveillanceInputs, load_inputs, read_table, stream_table

__all__ = [
    "CLEAN_DISCHARGES",
    "CLEAN_REGISTRY",
    "DISCHARGE_RAW",
    "DQ_REPORT",
    "POPULATION",
    "REGISTRY_RAW",
    "SurveillanceInputs",
    "load_inputs",
    "read_table",
    "stream_table",
]
