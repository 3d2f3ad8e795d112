"""Condition names as they were sent, resolved to known conditions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.functions.codes import ENTERIC_ICD10, lookup
from epispark.functions.text import WHITESPACE, strip_ws

MAX_EDITS = 2


def condition_resolution(registry_raw: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Each distinct raw (condition_name, icd10_code) with the known condition
    it stands for and what tells so: the name, else the nearest spelling
    within ``max_edits`` single-character edits if no other is as near, else
    the diagnosis code. ``code_conflict`` marks names whose code belongs to
    another known condition.

    Pairs are counted before anything is compared, so spellings are looked at
    once however many reports carry them.
    """
    pairs = registry_raw.groupBy("condition_name", "icd10_code").agg(F.count("*").alias("n_reports"))
    name = F.lower(F.regexp_replace(strip_ws("condition_name"), f"[{WHITESPACE}]+", " "))
    code = F.upper(F.regexp_replace("icd10_code", f"[.{WHITESPACE}]", ""))
    distances = F.array_sort(F.array(*[F.struct(F.levenshtein(F.col("name"), F.lit(known.lower())).alias("edits"), F.lit(known).alias("known")) for known in ENTERIC_ICD10.values()]))
    read = pairs.select(
        "*", name.alias("name"), lookup(code, {c.replace(".", ""): known for c, known in ENTERIC_ICD10.items()}, None).alias("by_code")
    ).withColumn("nearest", distances)
    first, second = F.col("nearest")[0], F.col("nearest")[1]
    clear = (first["edits"] <= max_edits) & (first["edits"] < second["edits"])
    basis = _first_true([("name", first["edits"] == 0), ("spelling", clear), ("code", F.col("by_code").isNotNull())], "none")
    resolved = read.withColumn("basis", basis)
    named = F.col("basis").isin("name", "spelling")
    return resolved.select(
        "condition_name",
        "icd10_code",
        "n_reports",
        F.when(named, first["known"]).otherwise(F.col("by_code")).alias("resolved_condition"),
        "basis",
        F.coalesce((named & (F.col("by_code") != first["known"])).cast("int"), F.lit(0)).alias("code_conflict"),
    )


def _first_true(choices: list[tuple[str, Column]], otherwise: str) -> Column:
    return reduce(lambda rest, choice: F.when(choice[1], choice[0]).otherwise(rest), reversed(choices), F.lit(otherwise))
