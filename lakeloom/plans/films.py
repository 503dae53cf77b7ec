"""Jobs over the film catalogue: people, films and their vote histograms.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` reading Parquet tables from
``data_dir``. Where DuckDB SQL can state the result, a ``*_SQL`` constant beside the job
does, over views named after the tables; tests compare the two.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import (
    as_date_literal,
    parse_day_month_year,
    parse_mixed_date,
    utc_midnight,
    whole_years_between,
)
from lakeloom.functions.numeric import (
    FEET_PER_CM_PRECISE,
    FEET_PER_CM_SHORT,
    absolute_difference,
    histogram_mean,
    histogram_median,
    integer_mean,
    scale,
)
from lakeloom.functions.text import first_token, parse_money
from lakeloom.operators.cleaning import drop_incomplete, pascal_case_columns, strip_characters_in
from lakeloom.operators.profiling import compare_means, summary_stats, value_frequencies
from lakeloom.operators.ranking import dense_rank_top_per_group, top_k
from lakeloom.plans import _sql
from lakeloom.session import read_table

VOTE_BINS = [f"votes_{i}" for i in range(1, 11)]

# Characters that leak into name fields from the source system.
STRAY_NAME_CHARACTERS = "#@!$%"


def _epoch(run_epoch: int | None) -> int:
    return int(time.time()) if run_epoch is None else int(run_epoch)


def people_clean(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_epoch: int | None = None
) -> DataFrame:
    """Cleaned people: no bio or death details, parsed birth date, age, height in feet,
    the run's epoch, PascalCase column names, sorted by name (NULLs first)."""
    people = read_table(spark, data_dir, "film_people")
    birth = parse_mixed_date("date_of_birth")
    cleaned = people.drop("bio", "death_details").withColumns(
        {
            "date_of_birth": birth,
            "epoch": F.lit(_epoch(run_epoch)).cast("bigint"),
            "height_feet": scale("height", FEET_PER_CM_SHORT),
            "age": whole_years_between(birth, as_date_literal(as_of)),
        }
    )
    return pascal_case_columns(cleaned).orderBy(F.col("Name").asc_nulls_first())


PEOPLE_CLEAN_SQL = f"""
SELECT imdb_name_id AS ImdbNameId, name AS Name, birth_name AS BirthName, height AS Height,
       {_sql.mixed_date('date_of_birth')} AS DateOfBirth, place_of_birth AS PlaceOfBirth,
       date_of_death AS DateOfDeath, spouses AS Spouses, divorces AS Divorces, children AS Children,
       CAST({{run_epoch}} AS BIGINT) AS Epoch, height * 3.281 AS HeightFeet,
       {_sql.whole_years(_sql.mixed_date('date_of_birth'), "DATE '{as_of}'")} AS Age
FROM film_people
"""


def first_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each first word of a birth name occurs, most frequent first."""
    people = read_table(spark, data_dir, "film_people")
    return value_frequencies(people, first_token("birth_name"), "first_name")


FIRST_NAME_COUNTS_SQL = """
SELECT CASE WHEN strpos(birth_name, ' ') = 0 THEN birth_name
            ELSE substr(birth_name, 1, strpos(birth_name, ' ') - 1) END AS first_name,
       count(*) AS count
FROM film_people GROUP BY 1
"""


def people_birth_dates(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Birth-date text parsed from mixed formats, and the age in whole years at ``as_of``."""
    people = read_table(spark, data_dir, "film_people")
    birth = parse_mixed_date("date_of_birth")
    return people.select(
        "imdb_name_id",
        "date_of_birth",
        birth.alias("birth_date"),
        whole_years_between(birth, as_date_literal(as_of)).alias("age"),
    )


PEOPLE_BIRTH_DATES_SQL = f"""
SELECT imdb_name_id, date_of_birth, {_sql.mixed_date('date_of_birth')} AS birth_date,
       {_sql.whole_years(_sql.mixed_date('date_of_birth'), "DATE '{as_of}'")} AS age
FROM film_people
"""


def people_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height in feet (x 3.2808), integer mean of spouses and divorces, name length.

    Native expressions; :mod:`lakeloom.functions.udfs` holds the equivalent Arrow UDFs.
    """
    people = read_table(spark, data_dir, "film_people")
    return people.select(
        "imdb_name_id",
        scale("height", FEET_PER_CM_PRECISE).alias("feet"),
        integer_mean("spouses", "divorces").alias("mean"),
        F.length("name").alias("name_length"),
    )


def people_measures_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`people_measures` computed by the Arrow UDFs."""
    from lakeloom.functions.udfs import feet_udf, integer_mean_udf, string_length_udf

    people = read_table(spark, data_dir, "film_people")
    return people.select(
        "imdb_name_id",
        feet_udf("height").alias("feet"),
        integer_mean_udf("spouses", "divorces").alias("mean"),
        string_length_udf("name").alias("name_length"),
    )


PEOPLE_MEASURES_SQL = """
SELECT imdb_name_id, height * 3.2808 AS feet,
       CAST(trunc((spouses + divorces) / 2.0) AS INTEGER) AS mean,
       CAST(length(name) AS INTEGER) AS name_length
FROM film_people
"""


def people_strip_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and birth name without the stray characters # @ ! $ %."""
    people = read_table(spark, data_dir, "film_people").select("imdb_name_id", "name", "birth_name")
    return strip_characters_in(people, ["name", "birth_name"], STRAY_NAME_CHARACTERS)


PEOPLE_STRIP_CHARACTERS_SQL = """
SELECT imdb_name_id, regexp_replace(name, '[#@!$%]', '', 'g') AS name,
       regexp_replace(birth_name, '[#@!$%]', '', 'g') AS birth_name
FROM film_people
"""


def titles_clean(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_epoch: int | None = None
) -> DataFrame:
    """Films published on a dd.MM.yyyy date, with the run's epoch, the date, the film's age
    and the budget as a number; rows with any NULL are dropped."""
    titles = read_table(spark, data_dir, "film_titles")
    published = parse_day_month_year("date_published")
    dated = titles.withColumns(
        {
            "epoch": F.lit(_epoch(run_epoch)).cast("bigint"),
            "published": published,
            "age": whole_years_between(published, as_date_literal(as_of)),
            "budget_amount": parse_money("budget"),
        }
    ).where(F.col("published").isNotNull())
    return drop_incomplete(dated, nan_is_missing=False)


TITLES_CLEAN_SQL = f"""
SELECT * FROM (
  SELECT t.*, CAST({{run_epoch}} AS BIGINT) AS epoch, {_sql.dmy_date('date_published')} AS published,
         {_sql.whole_years(_sql.dmy_date('date_published'), "DATE '{as_of}'")} AS age,
         {_sql.money('budget')} AS budget_amount
  FROM film_titles t) x
WHERE COLUMNS(*) IS NOT NULL
"""


def title_budget_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's budget text and its amount, currency marks removed (no conversion)."""
    titles = read_table(spark, data_dir, "film_titles")
    return titles.select("imdb_title_id", "budget", parse_money("budget").alias("budget_amount"))


TITLE_BUDGET_AMOUNTS_SQL = f"""
SELECT imdb_title_id, budget, {_sql.money('budget')} AS budget_amount FROM film_titles
"""


def title_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication dates written dd.MM.yyyy as dates and as midnight UTC; NULL otherwise."""
    titles = read_table(spark, data_dir, "film_titles")
    published = parse_day_month_year("date_published")
    return titles.select(
        "imdb_title_id", "date_published", published.alias("published"), utc_midnight(published).alias("published_ts")
    )


TITLE_DATE_PARSE_SQL = f"""
SELECT imdb_title_id, date_published, {_sql.dmy_date('date_published')} AS published,
       CAST({_sql.dmy_date('date_published')} AS TIMESTAMP) AS published_ts
FROM film_titles
"""


def ratings_vote_stats(spark: SparkSession, data_dir: str, run_epoch: int | None = None) -> DataFrame:
    """Mean and median score from each vote histogram and their gaps to the weighted vote."""
    ratings = read_table(spark, data_dir, "title_ratings")
    return ratings.select(
        "imdb_title_id",
        F.lit(_epoch(run_epoch)).cast("bigint").alias("epoch"),
        F.col("votes_10").cast("bigint").alias("votes_10"),
        histogram_mean(VOTE_BINS, "total_votes").alias("my_mean"),
        histogram_median(VOTE_BINS).alias("my_median"),
        absolute_difference("weighted_average_vote", "mean_vote").alias("mean_diff"),
        absolute_difference("weighted_average_vote", "median_vote").alias("median_diff"),
    )


def _median_sql() -> str:
    cums = []
    for k in range(1, 11):
        cums.append(" + ".join(f"coalesce(votes_{i}, 0)" for i in range(1, k + 1)))
    n = cums[-1]

    def at(pos: str) -> str:
        return "CASE " + " ".join(f"WHEN ({c}) >= {pos} THEN {k}" for k, c in enumerate(cums, 1)) + " END"

    return f"CASE WHEN ({n}) > 0 THEN ({at(f'(({n}) + 1) // 2')} + {at(f'(({n}) + 2) // 2')}) / 2.0 END"


RATINGS_VOTE_STATS_SQL = f"""
SELECT imdb_title_id, CAST({{run_epoch}} AS BIGINT) AS epoch, CAST(votes_10 AS BIGINT) AS votes_10,
       CASE WHEN total_votes <> 0 THEN
         ({' + '.join(f'{i} * coalesce(votes_{i}, 0)' for i in range(1, 11))}) / CAST(total_votes AS DOUBLE) END AS my_mean,
       {_median_sql()} AS my_median,
       abs(weighted_average_vote - mean_vote) AS mean_diff,
       abs(weighted_average_vote - median_vote) AS median_diff
FROM title_ratings
"""


def gender_vote_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether male or female voters give higher scores on average across all ratings."""
    ratings = read_table(spark, data_dir, "title_ratings")
    return compare_means(ratings, "males_allages_avg_vote", "females_allages_avg_vote", ("males", "females"))


GENDER_VOTE_VERDICT_SQL = """
SELECT m AS males_mean, f AS females_mean,
       CASE WHEN m > f THEN 'males' WHEN m < f THEN 'females' WHEN m = f THEN 'tie' END AS verdict
FROM (SELECT avg(males_allages_avg_vote) AS m, avg(females_allages_avg_vote) AS f FROM title_ratings)
"""


def most_voted_titles(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` films with the most votes (NULLs last, ties by id), numbered 1..k."""
    titles = read_table(spark, data_dir, "film_titles").select("imdb_title_id", "title", "votes")
    return top_k(titles, [F.col("votes").desc_nulls_last(), F.col("imdb_title_id").asc()], k)


MOST_VOTED_TITLES_SQL = """
SELECT imdb_title_id, title, votes,
       CAST(row_number() OVER (ORDER BY votes DESC NULLS LAST, imdb_title_id) AS INTEGER) AS rank
FROM film_titles ORDER BY votes DESC NULLS LAST, imdb_title_id LIMIT 100
"""


def country_title_rankings(spark: SparkSession, data_dir: str, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """Per country, films with a top-``k`` weighted vote (dense rank), among films with at
    least ``min_votes`` votes."""
    titles = read_table(spark, data_dir, "film_titles")
    ratings = read_table(spark, data_dir, "title_ratings")
    rated = (
        ratings.where(F.col("total_votes") >= min_votes).select("imdb_title_id", "weighted_average_vote").distinct()
    )
    listed = titles.select(
        F.explode(F.split("country", ",")).alias("country"), "imdb_title_id", "title"
    ).select(F.trim("country").alias("country"), "imdb_title_id", "title").distinct()
    films = listed.join(rated, "imdb_title_id")
    top = dense_rank_top_per_group(films, "country", "weighted_average_vote", k)
    return top.select("country", "imdb_title_id", "title", "weighted_average_vote", F.col("rank").cast("int"))


COUNTRY_TITLE_RANKINGS_SQL = """
WITH listed AS (
  SELECT DISTINCT trim(c) AS country, imdb_title_id, title
  FROM film_titles, unnest(string_split(country, ',')) AS s(c)),
rated AS (SELECT DISTINCT imdb_title_id, weighted_average_vote FROM title_ratings WHERE total_votes >= 1000),
ranked AS (
  SELECT l.country, l.imdb_title_id, l.title, r.weighted_average_vote,
         CAST(dense_rank() OVER (PARTITION BY l.country ORDER BY r.weighted_average_vote DESC) AS INTEGER) AS rank
  FROM listed l JOIN rated r USING (imdb_title_id))
SELECT * FROM ranked WHERE rank <= 10
"""


def titles_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, approximate quartiles and max of the numeric film columns."""
    titles = read_table(spark, data_dir, "film_titles")
    columns = ["year", "duration", "avg_vote", "votes", "metascore", "reviews_from_users", "reviews_from_critics"]
    return summary_stats(titles, columns)


TITLE_COLUMNS = [
    "imdb_title_id", "title", "original_title", "year", "date_published", "genre", "duration", "country",
    "language", "director", "writer", "production_company", "actors", "description", "avg_vote", "votes",
    "budget", "usa_gross_income", "metascore", "reviews_from_users", "reviews_from_critics",
]


def managed_table_save(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The film table saved as managed table ``titles`` of ``database`` (created if
    missing, the table replaced on rerun), read back."""
    from lakeloom.operators.catalog import save_managed_table
    from lakeloom.session import fresh_name

    titles = read_table(spark, data_dir, "film_titles")
    return save_managed_table(titles, database or fresh_name("films"), "titles")


def titles_partitioned_table(
    spark: SparkSession, data_dir: str, language: str = "Polish", database: str | None = None
) -> DataFrame:
    """Films saved as a managed table with one directory per language; the rows of one
    language read back, from that directory only."""
    from lakeloom.operators.catalog import save_managed_table
    from lakeloom.session import fresh_name

    titles = read_table(spark, data_dir, "film_titles")
    stored = save_managed_table(titles, database or fresh_name("films"), "titles_by_language", partition_by=["language"])
    return stored.where(F.col("language") == F.lit(language))


FILM_TITLES_SQL = "SELECT * FROM film_titles"
TITLES_POLISH_SQL = "SELECT * FROM film_titles WHERE language = 'Polish'"


VOTE_COUNTS = [*(f"votes_{i}" for i in range(10, 0, -1)), "total_votes"]
GROUP_VOTE_COUNTS = ["males_allages_votes", "females_allages_votes"]


def genre_vote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated films and summed vote counts per genre, with the mean score that these votes give.

    A film counts once in each genre it lists. Repeated rating rows count once.
    """
    ratings = read_table(spark, data_dir, "title_ratings").select("imdb_title_id", *VOTE_COUNTS, *GROUP_VOTE_COUNTS).distinct()
    names = F.array_distinct(F.transform(F.split("genre", ","), lambda name: F.trim(name)))
    titles = read_table(spark, data_dir, "film_titles").select("imdb_title_id", names.alias("genres"))
    films = titles.join(ratings, "imdb_title_id").withColumn("genre", F.explode("genres")).where("genre <> ''")
    sums = films.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in VOTE_COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in GROUP_VOTE_COUNTS],
    )
    votes = sum((F.col(f"votes_{i}") for i in range(2, 11)), F.col("votes_1"))
    points = sum((F.col(f"votes_{i}") * i for i in range(2, 11)), F.col("votes_1"))
    return sums.withColumn("mean_score", F.try_divide(points.cast("double"), votes.cast("double")))


GENRE_VOTE_PROFILE_SQL = f"""
WITH listed AS (
  SELECT DISTINCT imdb_title_id, trim(g) AS genre FROM (SELECT imdb_title_id, unnest(string_split(genre, ',')) AS g FROM film_titles)
), sums AS (
  SELECT genre, count(*) AS films, {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in VOTE_COUNTS)},
         {", ".join(f"CAST(coalesce(sum({c}), 0) AS DOUBLE) AS {c}" for c in GROUP_VOTE_COUNTS)}
  FROM listed JOIN (SELECT DISTINCT * FROM title_ratings) USING (imdb_title_id) WHERE genre <> '' GROUP BY genre
)
SELECT *, ({" + ".join(f"{i} * votes_{i}" for i in range(1, 11))})::DOUBLE
          / nullif({" + ".join(f"votes_{i}" for i in range(1, 11))}, 0) AS mean_score
FROM sums
"""
