"""Jobs over film credits: filters, joins to people, lookups, de-duplication, bucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.catalog import save_managed_table
from lakeloom.operators.joins import lookup_join
from lakeloom.operators.ranking import top_k
from lakeloom.session import fresh_name, read_table

CREDIT_COLUMNS = ["imdb_title_id", "ordering", "imdb_name_id", "category", "job", "characters"]

# Department of each credit category: (category, department).
CATEGORY_DEPARTMENTS = [
    ("actor", "cast"),
    ("actress", "cast"),
    ("self", "cast"),
    ("archive_footage", "cast"),
    ("director", "direction"),
    ("writer", "writing"),
    ("producer", "production"),
    ("composer", "sound"),
    ("cinematographer", "camera"),
    ("editor", "editing"),
    ("production_designer", "art"),
]


def credits_in_category(spark: SparkSession, data_dir: str, category: str = "director") -> DataFrame:
    """Credits whose category equals ``category`` exactly; the filter reaches the scan."""
    return read_table(spark, data_dir, "title_credits").where(F.col("category") == F.lit(category))


CREDITS_DIRECTORS_SQL = "SELECT * FROM title_credits WHERE category = 'director'"


def credits_known_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits whose person is in the people file (semi join: never multiplied)."""
    credits = read_table(spark, data_dir, "title_credits")
    people = read_table(spark, data_dir, "film_people").select("imdb_name_id")
    return credits.join(people, "imdb_name_id", "left_semi").select(*CREDIT_COLUMNS)


CREDITS_KNOWN_PEOPLE_SQL = """
SELECT * FROM title_credits c
WHERE EXISTS (SELECT 1 FROM film_people p WHERE p.imdb_name_id = c.imdb_name_id)
"""


def credits_unknown_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits whose person is not in the people file; a NULL id counts as unknown."""
    credits = read_table(spark, data_dir, "title_credits")
    people = read_table(spark, data_dir, "film_people").select("imdb_name_id")
    return credits.join(people, "imdb_name_id", "left_anti").select(*CREDIT_COLUMNS)


CREDITS_UNKNOWN_PEOPLE_SQL = """
SELECT * FROM title_credits c
WHERE NOT EXISTS (SELECT 1 FROM film_people p WHERE p.imdb_name_id = c.imdb_name_id)
"""


def credits_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credit joined to the person it names, with the person's name and birth name."""
    credits = read_table(spark, data_dir, "title_credits")
    people = read_table(spark, data_dir, "film_people").select("imdb_name_id", "name", "birth_name")
    return credits.join(people, "imdb_name_id").select(*CREDIT_COLUMNS, "name", "birth_name")


CREDITS_WITH_PEOPLE_SQL = """
SELECT c.*, p.name, p.birth_name FROM title_credits c JOIN film_people p ON p.imdb_name_id = c.imdb_name_id
"""


def credit_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits labelled with their department from a literal lookup copied to every worker;
    categories outside the lookup give no row."""
    credits = read_table(spark, data_dir, "title_credits")
    lookup = spark.createDataFrame(CATEGORY_DEPARTMENTS, "category string, department string")
    return lookup_join(credits, lookup, "category").select(*CREDIT_COLUMNS, "department")


CREDIT_DEPARTMENTS_SQL = "SELECT c.*, d.department FROM title_credits c JOIN (VALUES " + ", ".join(
    f"('{c}', '{d}')" for c, d in CATEGORY_DEPARTMENTS
) + ") AS d(category, department) ON d.category = c.category"


def credits_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct credit row once (NULLs equal to each other)."""
    return read_table(spark, data_dir, "title_credits").distinct()


CREDITS_DISTINCT_SQL = "SELECT DISTINCT * FROM title_credits"


def credits_bucketed(spark: SparkSession, data_dir: str, database: str | None = None, buckets: int = 10) -> DataFrame:
    """Credits saved as a managed table hashed into ``buckets`` buckets by person id, read
    back; grouping or joining the table by person then needs no shuffle."""
    credits = read_table(spark, data_dir, "title_credits")
    db = database or fresh_name("credits_store")
    return save_managed_table(credits, db, "credits", buckets=(buckets, "imdb_name_id"))


CREDITS_ROUND_TRIP_SQL = "SELECT * FROM title_credits"


def person_credit_counts(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` people with most credits (ties by id), with their names, ranked 1..k.

    Counting is a map-side-combined aggregate, so prolific people do not skew it; only the
    ``k`` winners meet the people table, through a broadcast of those ``k`` rows.
    """
    credits = read_table(spark, data_dir, "title_credits")
    people = read_table(spark, data_dir, "film_people").select("imdb_name_id", "name")
    counts = credits.groupBy("imdb_name_id").agg(F.count(F.lit(1)).alias("credits"))
    winners = top_k(counts, [F.col("credits").desc(), F.col("imdb_name_id").asc()], k)
    named = people.join(F.broadcast(winners.select("imdb_name_id")), "imdb_name_id")
    return (
        winners.join(named, "imdb_name_id", "left")
        .select("imdb_name_id", "name", "credits", F.col("rank").cast("int"))
        .orderBy("rank")
    )


PERSON_CREDIT_COUNTS_SQL = """
WITH c AS (SELECT imdb_name_id, count(*) AS credits FROM title_credits GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY credits DESC, imdb_name_id) AS INTEGER) AS rank FROM c)
SELECT t.imdb_name_id, p.name, t.credits, t.rank FROM t LEFT JOIN film_people p ON p.imdb_name_id = t.imdb_name_id
WHERE t.rank <= 30
"""
