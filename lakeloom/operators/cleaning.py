"""Column-level cleaning of whole tables: renaming, type selection, NULL handling."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.text import pascal_case, strip_characters
from lakeloom.operators.catalog import save_managed_table
from lakeloom.operators.profiling import row_null_count


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming the first column that ``df`` lacks."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise ValueError(f"column {c!r} does not exist; columns are {df.columns}")


def rename_columns(df: DataFrame, rename: Mapping[str, str] | None = None, case_insensitive: bool = True) -> DataFrame:
    """Rename columns in one projection, rejecting two columns with the same new name."""
    mapping = dict(rename or {})
    names = [mapping.get(c, c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        key = new.lower() if case_insensitive else new
        if key in seen:
            raise ValueError(f"renaming {old!r} to {new!r} collides with {seen[key]!r}")
        seen[key] = old
    return df.toDF(*names)


def pascal_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to PascalCase (``date_of_birth`` -> ``DateOfBirth``)."""
    return rename_columns(df, {c: pascal_case(c) for c in df.columns})


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = True) -> DataFrame:
    """Cast the named columns; ``lenient`` gives NULL for values that do not convert instead
    of failing the job."""
    require_columns(df, types)
    return df.withColumns(
        {c: (F.col(f"`{c}`").try_cast(t) if lenient else F.col(f"`{c}`").cast(t)) for c, t in types.items()}
    )


def select_by_type(df: DataFrame, data_type: type[T.DataType] = T.IntegerType) -> DataFrame:
    """Only the columns of exactly ``data_type`` (by default 32-bit integers), in table order."""
    keep = [f.name for f in df.schema.fields if type(f.dataType) is data_type]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def strip_characters_in(df: DataFrame, columns: Sequence[str], chars: str) -> DataFrame:
    """Remove each character of ``chars`` from the given string columns."""
    require_columns(df, columns)
    return df.withColumns({c: strip_characters(F.col(f"`{c}`"), chars) for c in columns})


def fill_numeric_checked(df: DataFrame, column: str, value: float = 0.0) -> DataFrame:
    """After checking ``column`` exists, replace its NULL and NaN values by ``value``."""
    require_columns(df, [column])
    return df.na.fill(value, subset=[column])


def fill_strings_checked(df: DataFrame, columns: Sequence[str], value: str = "") -> DataFrame:
    """After checking the columns exist, replace NULL in those string columns by ``value``."""
    require_columns(df, columns)
    return df.na.fill(value, subset=list(columns))


def fill_string_nulls(df: DataFrame, value: str = "0") -> DataFrame:
    """Replace NULL in every string column by ``value``; other types keep their NULLs."""
    return df.na.fill(value)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """Keep rows with no NULL in the given columns (all by default).

    With ``nan_is_missing`` a NaN in a floating-point column also drops the row.
    """
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for c in cols:
        col = F.col(f"`{c}`")
        ok = col.isNotNull()
        if nan_is_missing and isinstance(types[c], (T.FloatType, T.DoubleType)):
            ok = ok & ~F.isnan(col)
        checks.append(ok)
    if not checks:
        return df
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return df.where(cond)


def store_null_treatments(tables: Mapping[str, DataFrame], database: str, value: str = "0") -> DataFrame:
    """Save two copies of each table in ``database`` and report what changed; the tables stay as they are.

    ``<name>_filled`` has ``value`` for NULL in string columns. ``<name>_complete`` has only the rows without
    NULL and NaN. Earlier copies are replaced. Returns one row per table: its rows, the NULLs filled, those
    that remain in other columns, and the complete rows.
    """
    counts = []
    for name, df in tables.items():
        filled = save_managed_table(fill_string_nulls(df, value), database, f"{name}_filled")
        complete = save_managed_table(drop_incomplete(df), database, f"{name}_complete")
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        counts += [
            part.withColumn("table_name", F.lit(name))
            for part in (
                df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_null_count(texts)).alias("filled_values")),
                filled.agg(F.sum(row_null_count(df.columns)).alias("remaining_nulls")),
                complete.agg(F.count(F.lit(1)).alias("complete_rows")),
            )
        ]
    report = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    columns = ["rows", "filled_values", "remaining_nulls", "complete_rows"]
    return report.groupBy("table_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])
