"""CSV at the edges: header files for exchange with other tools.

Parquet is the format between jobs; CSV is written only for export and read
with a declared schema, never with inference.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that pandas-style readers take for a missing value.
MISSING_TOKENS: Sequence[str] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
ROWS_PER_FILE = 1_000_000  # a file with line breaks in fields is read by one task

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write header CSV files, replacing any earlier export at ``path``.

    Every field is quoted, so tabs and line breaks survive in any reader;
    quotes are doubled, white space is written as is, NULL is an empty field
    and dates are ISO. ``single_file`` gathers the rows into one file and is
    meant only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    options = {**_CSV_OPTIONS, "quoteAll": "true", "maxRecordsPerFile": ROWS_PER_FILE}
    out.write.mode("overwrite").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with a declared schema; the header must name the
    schema's columns (checked, not assumed by position)."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_raw_csv(
    spark: SparkSession, path: str, missing: Sequence[str] = MISSING_TOKENS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Read a raw header CSV with every column as text, turning missing-value
    tokens into NULL, so that codes such as 01001 keep their zeros. ``extra``
    adds columns that describe where a row was read."""
    header = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = read_csv(spark, path, schema)
    return df.select(*[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in header], *extra)


def read_input_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read raw CSV files as an input table with the columns of ``schema``.

    Columns are matched by name; those the files lack are NULL, except
    ``record_seq``: it numbers the rows in file order, by file name and then
    by line. A number that cannot be read is NULL.
    """
    raw = read_raw_csv(spark, path, extra=[F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row")])
    missing = {f.name for f in schema.fields} - set(raw.columns)
    if "record_seq" in missing:
        location = lambda uri: urlsplit(uri).path
        files = sorted(map(location, raw.inputFiles()), key=lambda p: (p.rsplit("/", 1)[-1], p))
        places = spark.createDataFrame(list(enumerate(files)), "_place long, _path string")
        # The low 33 bits count the rows of a task, and a file is read by one task.
        line = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
        raw = raw.join(places, F.parse_url("_file", F.lit("PATH")) == F.col("_path"), "left").withColumn("record_seq", F.shiftleft("_place", 33) + line)
        missing.remove("record_seq")

    def typed(field: T.StructField) -> Column:
        if field.name in missing:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(field.name)
        if isinstance(field.dataType, T.IntegralType):
            value = F.coalesce(value.try_cast("bigint"), value.try_cast("double").try_cast("bigint"))
        return value.try_cast(field.dataType).alias(field.name)

    return raw.select(*map(typed, schema.fields))


def read_typed_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, string_cols: Sequence[str] = ()
) -> DataFrame:
    """Read header CSV with a declared schema, or, without one, with
    inferred types where ``string_cols`` are pinned to text (so that a code
    such as 01001 is never read as a number). Inference costs a pass over
    the files, so jobs at scale should pass ``schema``; the data itself is
    read with the settled schema."""
    if schema is None:
        inferred = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path).schema
        schema = T.StructType(
            [T.StructField(f.name, T.StringType() if f.name in string_cols else f.dataType) for f in inferred.fields]
        )
    return read_csv(spark, path, schema)
