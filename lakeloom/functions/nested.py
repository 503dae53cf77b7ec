"""Nested records: flattening structs into columns and removing struct fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_leaf_columns(schema: T.StructType, column: str, depth: int = 2) -> list[tuple[str, str]]:
    """(path, leaf name) pairs for the fields of struct ``column``, ``depth`` levels down."""
    field = schema[column]
    out: list[tuple[str, str]] = []

    def walk(dtype: T.DataType, path: str, level: int) -> None:
        for f in dtype.fields:
            sub = f"{path}.`{f.name}`"
            if isinstance(f.dataType, T.StructType) and level < depth:
                walk(f.dataType, sub, level + 1)
            else:
                out.append((sub, f.name))

    if not isinstance(field.dataType, T.StructType):
        raise ValueError(f"column {column!r} is not a struct")
    walk(field.dataType, f"`{column}`", 1)
    return out


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] | None = None, depth: int = 2) -> DataFrame:
    """Replace struct ``column`` by top-level columns named after its leaf fields.

    ``keep`` lists the other columns to carry (all others by default). A leaf name that
    collides with another output column, ignoring case, is an error.
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != column]
    leaves = struct_leaf_columns(df.schema, column, depth)
    seen: dict[str, str] = {}
    for name in carried + [leaf for _, leaf in leaves]:
        key = name.lower()
        if key in seen:
            raise ValueError(f"flattening {column!r} gives two columns named {name!r}")
        seen[key] = name
    return df.select(*[F.col(f"`{c}`") for c in carried], *[F.col(p).alias(leaf) for p, leaf in leaves])


def drop_struct_fields(struct: Column | str, names: Sequence[str]) -> Column:
    """The struct without the named fields; unknown names are ignored.

    Dropping every field is an error (Spark rejects an empty struct).
    """
    c = F.col(struct) if isinstance(struct, str) else struct
    return c.dropFields(*names) if names else c


def existing_fields(schema: T.StructType, column: str, names: Sequence[str]) -> list[str]:
    """The subset of ``names`` that are fields of struct ``column``."""
    fields = {f.name for f in schema[column].dataType.fields}
    return [n for n in names if n in fields]
