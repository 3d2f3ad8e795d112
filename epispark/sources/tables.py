"""Reading the three inputs with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epispark.sources.csv import read_input_csv
from epispark.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, so a
    FIPS code such as 01001 can never turn into a number)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input as a stream of Parquet files.

    ``path`` is either a directory that new files land in, or a single file,
    in which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, base = os.path.split(path)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


@dataclass(frozen=True)
class SurveillanceInputs:
    """The three raw inputs of a surveillance run."""

    discharge_raw: DataFrame
    registry_raw: DataFrame
    population: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> SurveillanceInputs:
    """Lazily read discharge_raw, registry_raw and population from a folder."""
    return SurveillanceInputs(
        discharge_raw=read_table(spark, data_dir, "discharge_raw"),
        registry_raw=read_table(spark, data_dir, "registry_raw"),
        population=read_table(spark, data_dir, "population"),
    )


def load_csv_inputs(spark: SparkSession, csv_dir: str, stored_dir: str) -> SurveillanceInputs:
    """The three inputs from raw CSV files in the folders discharge_raw,
    registry_raw and population of ``csv_dir``. The files are parsed once,
    into Parquet tables in ``stored_dir``, which the result reads."""
    for name in ("discharge_raw", "registry_raw", "population"):
        table = read_input_csv(spark, f"{csv_dir.rstrip('/')}/{name}", RAW_SCHEMAS[name])
        table.write.mode("overwrite").parquet(table_path(stored_dir, name))
    return load_inputs(spark, stored_dir)
