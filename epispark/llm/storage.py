"""Tables between the steps of a job, kept where every executor reads them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epispark.session import remember_made, remove_made, work_location
from epispark.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table; other columns never load."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


_groups: list[list[tuple[str, str]]] = []


@contextmanager
def only_kept(spark: SparkSession, *names: str) -> Iterator[None]:
    """Of the tables stored inside this block, remove all but those named when
    it ends. Nothing that outlives the block may read the others."""
    made: list[tuple[str, str]] = []
    _groups.append(made)
    try:
        yield
    finally:
        _groups.pop()
        for name, path in made:
            if name not in names:
                remove_made(spark, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs only the tasks of the step
    that runs, and a table that two steps use is computed once.
    """
    path = work_location(df.sparkSession, f"corpus/{name}", fresh=True)
    remember_made(df.sparkSession, path)
    for group in _groups:
        group.append((name, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
