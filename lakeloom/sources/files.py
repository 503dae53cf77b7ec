"""File readers and writers: CSV (declared, inferred or all-text), JSON Lines, multi-line
JSON, plain text and Parquet.

CSV is read and written with RFC 4180 quoting (a quote inside a value is doubled), so text
holding commas and quotes survives a round trip. A missing value is written as nothing at all and empty text as
two quotes, so that both come back as they were.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.sources.messages import CORRUPT, JSON_OPTIONS, with_corrupt_column

# Header row, RFC 4180 quoting, and text kept exactly (Spark's writer trims spaces by default).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader takes this text, and a field with nothing in it, for a missing value. No other text may be lost that way.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00"}
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}

JSON_MODES = {"keep": "PERMISSIVE", "drop": "DROPMALFORMED", "fail": "FAILFAST"}

log = logging.getLogger("lakeloom")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read CSV with a header row.

    With ``schema`` the columns are bound by position and the header is skipped; with
    ``infer`` the types are inferred from the values (an extra pass); otherwise every
    column is a string named from the header.
    """
    reader = spark.read.options(**READ_OPTIONS).option("sep", sep).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists", **options: str) -> None:
    """Write CSV with a header to ``path`` (by default a new location)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep).options(**options).csv(path)


def read_csv_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, **options: str) -> DataFrame:
    """:func:`read_csv` of ``path`` if it exists, otherwise no rows with ``schema``.

    Only a missing path is treated this way; any other failure is raised.
    """
    try:
        return read_csv(spark, path, schema=schema, **options)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def delimited_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType | str,
    sep: str = ",",
) -> tuple[DataFrame, int]:
    """Read delimited text with a declared schema, store it as Parquet at the new location
    ``target``, and count the rows.

    Returns the stored rows (read back from ``target``) and their count, taken from the
    Parquet files.
    """
    read_csv(spark, source, schema=schema, sep=sep).write.mode("errorifexists").parquet(target)
    stored = spark.read.parquet(target)
    rows = stored.count()
    log.info("stored %d rows from %s as Parquet at %s", rows, source, target)
    return stored, rows


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, replacing ``path``."""
    df.write.mode("overwrite").json(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    policy: str = "keep",
    multiline: bool = False,
) -> DataFrame:
    """Read JSON files against ``schema`` under a bad-record policy ('keep', 'drop', 'fail').

    With 'keep' the result has a ``_corrupt_record`` column holding the raw text of
    malformed records. ``multiline`` reads documents (or arrays of them) spanning several
    lines; such files are read whole, one task each.
    """
    if policy not in JSON_MODES:
        raise ValueError(f"policy must be one of {sorted(JSON_MODES)}, not {policy!r}")
    full = with_corrupt_column(schema) if policy == "keep" else schema
    reader = (
        spark.read.schema(full)
        .options(**JSON_OPTIONS)
        .option("mode", JSON_MODES[policy])
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", str(multiline).lower())
    )
    if multiline:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as plain text, one line per row, replacing ``path``."""
    df.select(column).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as rows of ``value``."""
    return spark.read.text(path)
