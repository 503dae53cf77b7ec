"""Scalar user-defined functions, vectorised with Arrow.

Each has a native column expression that Spark can compile and optimise, and that is what
the jobs use by default; these UDFs are the extension point for logic that has no built-in
form, and they must give the same answers as the native expressions. They are built on first
use, so importing this module needs no running session.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.numeric import FEET_PER_CM_PRECISE


def _feet(height: pd.Series) -> pd.Series:
    """Height in centimetres to feet (x 3.2808); NULL stays NULL."""
    return height.astype("float64") * FEET_PER_CM_PRECISE


def _integer_mean(a: pd.Series, b: pd.Series) -> pd.Series:
    """(a + b) / 2 in integers, rounded toward zero; NULL if either is NULL."""
    total = a.astype("Int64") + b.astype("Int64")
    values = np.trunc(total.astype("float64") / 2)
    return pd.Series(values, index=total.index).astype("Int32")


def _string_length(text: pd.Series) -> pd.Series:
    """Number of Unicode code points; NULL stays NULL."""
    return text.str.len().astype("Int32")


@functools.cache
def _udfs() -> dict:
    return {
        "feet": F.pandas_udf(_feet, "double"),
        "integer_mean": F.pandas_udf(_integer_mean, "int"),
        "string_length": F.pandas_udf(_string_length, "int"),
    }


def feet_udf(height: Column | str) -> Column:
    """Arrow UDF: height in feet."""
    return _udfs()["feet"](height)


def integer_mean_udf(a: Column | str, b: Column | str) -> Column:
    """Arrow UDF: integer mean rounded toward zero."""
    return _udfs()["integer_mean"](a, b)


def string_length_udf(text: Column | str) -> Column:
    """Arrow UDF: length in code points."""
    return _udfs()["string_length"](text)


def register_udfs(spark: SparkSession) -> None:
    """Make the UDFs callable from SQL as feet, integer_mean and string_length."""
    for name, udf in _udfs().items():
        spark.udf.register(name, udf)
