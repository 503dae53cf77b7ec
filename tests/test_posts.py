import ast
import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from tests.support import  data_dir

FOLDERS = ["sf0.01", "odd"]
INT32 = 2**31
INT64 = 2**63
STRINGS = ["text", "userScreenName", "lang", "user"]
PLACE = ["coordinates", "name", "placeType", "fullName", "countryCode"]
FIELDS = ["hashTags", "text", "userScreenName", "id", "createdAt", "retweetCount", "lang", "favoriteCount", "user", "place"]


class Malformed(Exception):
    pass


def _as_string(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    raise Malformed


def _as_int(v, bound):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not -bound <= v < bound:
        raise Malformed
    return v


def brute_force_parse(value):
    """Brute-force reading of one feed value: None if not a record, 'BAD' if malformed,
    else a dict of the message fields."""
    if value is None or value.strip() == "":
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        try:
            doc = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            return "BAD"
    if not isinstance(doc, dict):
        return "BAD"
    try:
        out = {}
        tags = doc.get("hashTags")
        if tags is not None and not isinstance(tags, list):
            raise Malformed
        out["hashTags"] = None if tags is None else [_as_string(t) for t in tags]
        for f in STRINGS:
            out[f] = _as_string(doc.get(f))
        out["id"] = _as_int(doc.get("id"), INT64)
        out["createdAt"] = _as_int(doc.get("createdAt"), INT64)
        out["retweetCount"] = _as_int(doc.get("retweetCount"), INT32)
        out["favoriteCount"] = _as_int(doc.get("favoriteCount"), INT32)
        place = doc.get("place")
        if place is not None and not isinstance(place, dict):
            raise Malformed
        out["place"] = None if place is None else tuple(_as_string(place.get(k)) for k in PLACE)
    except Malformed:
        return "BAD"
    return out


def feed_rows(spark, folder):
    return spark.read.parquet(f"{data_dir(folder)}/post_feed.parquet").collect()


def test_single_quotes_and_empty_values(spark):
    from lakeloom.sources.messages import parse_messages

    # Made-up feed values for the test.
    rows = [(0, 1, "{'id': 7, 'text': 'hi'}"), (0, 2, ""), (0, 3, '{"id": "8"}'), (0, 4, '{"id": 9, "x": 1}'), (0, 5, "[1]")]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    got = {r.offset: (r.id, r._corrupt_record) for r in parse_messages(df, "keep").collect()}
    assert got == {1: (7, None), 3: (None, '{"id": "8"}'), 4: (9, None), 5: (None, "[1]")}


def _parsed(spark, folder):
    out = []
    for r in feed_rows(spark, folder):
        m = brute_force_parse(r.value)
        out.append((r, None if m in (None, "BAD") else m))
    return out


def test_epoch_format_example(spark):
    from lakeloom.functions.dates import format_epoch_millis_utc

    df = spark.createDataFrame([(1700000000123,), (None,)], "m bigint")
    assert [r.t for r in df.select(format_epoch_millis_utc("m").alias("t")).collect()] == ["11-14-2023 22:13:20", None]


def test_drop_every_field_is_an_error(spark):
    from lakeloom.functions.nested import drop_struct_fields

    df = spark.createDataFrame([((1, 2),)], "s struct<a:int,b:int>")
    assert df.select(drop_struct_fields("s", ["zz"]).alias("s")).first().s == (1, 2)
    with pytest.raises(PySparkException):
        df.select(drop_struct_fields("s", ["a", "b"])).collect()


def test_flatten_rejects_collisions(spark):
    from lakeloom.functions.nested import flatten_struct

    df = spark.createDataFrame([(1, (2, 3))], "name int, place struct<name:int,b:int>")
    with pytest.raises(ValueError):
        flatten_struct(df, "place")
