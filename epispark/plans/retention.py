"""Retention of stored tables: what is still needed, what is not, and the
removal of the latter.

Runs, loads and streams never change what they have written; they write anew
and then say what is valid. So older folders pile up. A folder is needed while

* a run: it is one of the last published ones, which readers resolve to;
* a stream's table: its segment is in the newest list of segments;
* a load: its commit is the newest for some admission month or arrival day.

Every other folder stays for a grace period, since a reader may still be in it
or an unfinished run may still be writing it. After that it is removed if this
process made it, and otherwise reported as unneeded, for whoever owns the
storage to remove. Pointers, progress entries and the audit history are never
touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.plans.incremental import COMMIT_COL, PARTITION_COL, read_progress
from epispark.plans.run import published_runs
from epispark.session import made_here, qualified, remove_made
from epispark.streaming.keyed_table import newest_list

SCHEMA = "folder string, n_files long, n_bytes long, last_written timestamp, status string"
GRACE = dt.timedelta(hours=24)
KEEP_RUNS = 2


def stored_folders(spark: SparkSession, root: str, depth: int = 1) -> DataFrame:
    """(folder, n_files, n_bytes, last_written) for the folders ``depth``
    levels below ``root``; contents are not read. None if ``root`` is
    missing."""
    start = qualified(spark, root)
    inner = F.substring("path", F.lit(len(start) + 2), F.length("path"))
    folder = F.concat(F.lit(f"{start}/"), F.substring_index(inner, "/", depth)).alias("folder")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        files = listing.load(start)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], SCHEMA).drop("status")
        raise
    return files.groupBy(folder).agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"), F.max("modificationTime").alias("last_written"))


def sweep(spark: SparkSession, root: str, needed: list[str], grace: dt.timedelta = GRACE, depth: int = 1) -> DataFrame:
    """Remove what nobody needs below ``root`` and report every folder with
    its status: needed, recent, removed or unneeded. ``needed`` names folders;
    there is one row per folder, so the report is small."""
    kept = {qualified(spark, path) for path in needed}
    since = dt.datetime.now() - grace
    report = []
    for row in stored_folders(spark, root, depth).collect():
        status = "needed" if row.folder in kept else "recent" if row.last_written > since else "unneeded"
        if status == "unneeded" and made_here(spark, row.folder):
            remove_made(spark, row.folder)
            status = "removed"
        report.append((*row, status))
    return spark.createDataFrame(report, SCHEMA)


def sweep_runs(spark: SparkSession, out_dir: str, keep_runs: int = KEEP_RUNS, grace: dt.timedelta = GRACE) -> DataFrame:
    """Retention of the surveillance runs in ``out_dir``. The last
    ``keep_runs`` published ones stay, at least one."""
    runs = published_runs(spark, out_dir).orderBy(F.desc("published_at")).limit(max(1, keep_runs))
    return sweep(spark, f"{out_dir}/_attempts", [r.location for r in runs.collect()], grace)


def sweep_stream_table(spark: SparkSession, state_dir: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """Retention of the stored table that a stream maintains."""
    table = f"{state_dir}/table"
    return sweep(spark, f"{table}/segments", [s.segment for s in newest_list(spark, table)], grace)


def sweep_discharge_load(spark: SparkSession, table_dir: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """Retention of the month versions of an incremental discharge load."""
    months = read_progress(spark, table_dir).select("commit_seq", F.explode("months").alias("month"))
    valid = months.groupBy("month").agg(F.max("commit_seq").alias("seq")).collect()
    needed = [f"{table_dir}/data/{COMMIT_COL}={r.seq}/{PARTITION_COL}={r.month}" for r in valid]
    return sweep(spark, f"{table_dir}/data", needed, grace, depth=2)


def sweep_registry_load(spark: SparkSession, table_dir: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """Retention of the commits of an incremental registry load."""
    valid = read_progress(spark, table_dir).groupBy("first_day").agg(F.max("commit_seq").alias("seq")).collect()
    return sweep(spark, f"{table_dir}/data", [f"{table_dir}/data/{COMMIT_COL}={r.seq}" for r in valid], grace)
