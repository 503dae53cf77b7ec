"""Parsing raw post messages (JSON text) under an explicit bad-record policy.

A message is one JSON object. It is malformed when it is not one object, or when a field that
is present cannot be read as its declared type (for example an id written as a quoted string,
or text cut short). Single-quoted names and strings are accepted; absent or null fields are
NULL and unknown fields are ignored. Empty values are not records at all.

Policies, as in Spark's file readers:

* ``keep``  -- every record; a malformed one has every field NULL and its raw text in
  ``_corrupt_record``.
* ``drop``  -- well-formed records only.
* ``fail``  -- well-formed records, but the job raises at the first malformed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

PLACE_TYPE = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["coordinates", "name", "placeType", "fullName", "countryCode"]]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("hashTags", T.ArrayType(T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("userScreenName", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("retweetCount", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("favoriteCount", T.IntegerType()),
        T.StructField("user", T.StringType()),
        T.StructField("place", PLACE_TYPE),
    ]
)

MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

JSON_OPTIONS = {"allowSingleQuotes": "true"}

POLICIES = ("keep", "drop", "fail")


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """``schema`` plus the string column that holds the raw text of malformed records."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def is_empty(value: Column) -> Column:
    """True for values that are not records: empty or blank text."""
    return F.trim(value) == F.lit("")


def is_one_object(value: Column) -> Column:
    """True for text that holds one JSON object and nothing after it, which Spark's parser would ignore."""
    items = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<struct<id:string>>", JSON_OPTIONS)
    return F.coalesce(F.size(items) == 1, F.lit(False))


def parse_json_column(value: Column, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """JSON text -> struct of ``schema`` plus ``_corrupt_record``.

    A malformed record gets every field NULL and its raw text in ``_corrupt_record`` (Spark
    would otherwise keep the fields it could read).
    """
    parsed = F.from_json(
        value,
        with_corrupt_column(schema),
        {**JSON_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT},
    )
    bad = parsed.isNull() | parsed.getField(CORRUPT).isNotNull() | ~is_one_object(value)
    fields = [F.when(~bad, parsed.getField(f.name)).alias(f.name) for f in schema.fields]
    return F.struct(*fields, F.when(bad, value).alias(CORRUPT))


def parse_messages(
    df: DataFrame,
    policy: str = "keep",
    value_col: str = "value",
    carry: list[str] | None = None,
    schema: T.StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Parse ``value_col`` of ``df`` into message columns under a bad-record policy.

    ``carry`` names input columns kept in front (default: partition and offset). Empty values
    give no row under every policy.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    carry = ["partition", "offset"] if carry is None else list(carry)
    value = F.col(value_col)
    records = df.where(value.isNotNull() & ~is_empty(value))
    if policy == "fail":
        strict = F.from_json(value, schema, {**JSON_OPTIONS, "mode": "FAILFAST"})
        return _fail_fast(records.select(*carry, F.when(is_one_object(value), strict).alias("_m")), carry, schema)
    parsed = records.select(*carry, parse_json_column(value, schema).alias("_m"))
    out = parsed.select(
        *carry,
        *[F.col(f"_m.`{f.name}`").alias(f.name) for f in schema.fields],
        F.col(f"_m.{CORRUPT}").alias(CORRUPT),
    )
    if policy == "drop":
        return out.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return out


def _fail_fast(parsed: DataFrame, carry: list[str], schema: T.StructType) -> DataFrame:
    # FAILFAST raises on text that is not JSON or a field of the wrong type; a JSON value
    # that is not an object parses to NULL and is rejected here.
    guard = F.when(F.col("_m").isNull(), F.raise_error(F.lit("malformed record: not one JSON object")))
    checked = parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    return checked.select(*carry, *[F.col(f"_m.`{f.name}`").alias(f.name) for f in schema.fields])


def parse_feed_lenient(df: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every feed record, parsed or not: unparsed ones (empty, malformed) have NULL fields.

    Used by the stream jobs and the per-record projections, which keep one row per record.
    """
    carry = ["partition", "offset"] if carry is None else list(carry)
    value = F.col("value")
    parsed = parse_json_column(value).alias("_m")
    m = F.when(value.isNotNull() & ~is_empty(value), parsed)
    return df.select(*carry, *[m.getField(f).alias(f) for f in MESSAGE_FIELDS])
