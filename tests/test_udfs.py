from lakeloom.functions.udfs import register_udfs
from lakeloom.plans import films
from tests.support import assert_same_rows, data_dir


def test_sql_udfs_equal_native_expressions(spark):
    d = data_dir("odd")
    register_udfs(spark)
    spark.read.parquet(f"{d}/film_people.parquet").createOrReplaceTempView("people_for_udfs")
    via_sql = spark.sql(
        "SELECT imdb_name_id, feet(height) AS feet, integer_mean(spouses, divorces) AS mean, "
        "string_length(name) AS name_length FROM people_for_udfs"
    )
    assert_same_rows(via_sql.collect(), films.people_measures(spark, d).collect(), rel=1e-12)


def test_string_length_counts_code_points(spark):
    from lakeloom.functions.udfs import string_length_udf
    from pyspark.sql import functions as F

    # Made-up names for the test: accents, a non-BMP character and NULL.
    df = spark.createDataFrame([("Zoë",), ("a\U0001F600b",), (None,)], "n string")
    got = df.select(string_length_udf("n").alias("u"), F.length("n").alias("v")).collect()
    assert [(r.u, r.v) for r in got] == [(3, 3), (3, 3), (None, None)]
