"""Careers of the people credited on films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.pairs import shared_groups
from lakeloom.operators.windows import global_prefix_sum
from lakeloom.session import read_table


def film_person_filmographies(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Per credited person: films, years, mean vote, main category, best film, and who shares most films with them.

    Only films and people that have a row of their own count. A film with very many credits is paired in several tasks.
    """
    films = read_table(spark, data_dir, "film_titles").select("imdb_title_id", "year", "avg_vote", "votes")
    people = read_table(spark, data_dir, "film_people").select("imdb_name_id", "name")
    credits = read_table(spark, data_dir, "title_credits").select("imdb_name_id", "imdb_title_id", "category")
    # People are numbered in the order of their ids; many more pairs of numbers fit into a shuffle than pairs of texts.
    ids = people.select("imdb_name_id").where("imdb_name_id IS NOT NULL").distinct().withColumn("one", F.lit(1))
    numbers = global_prefix_sum(ids, ["imdb_name_id"], "one", "number").select("imdb_name_id", F.col("number").cast("int"))
    credits = credits.join(numbers, "imdb_name_id").join(films.select("imdb_title_id"), "imdb_title_id", "left_semi").distinct()
    on_film = credits.select("imdb_name_id", "number", "imdb_title_id").distinct()

    # The least of each struct is the one wanted: most first, ties by text.
    careers = on_film.join(films, "imdb_title_id").groupBy("imdb_name_id").agg(
        F.max("number").alias("number"), F.count(F.lit(1)).alias("films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.avg("avg_vote").alias("mean_vote"),
        F.min(F.struct(-F.col("avg_vote"), -F.col("votes"), "imdb_title_id"))["imdb_title_id"].alias("best_title_id"),
    )
    held = credits.groupBy("imdb_name_id", "category").agg(F.count(F.lit(1)).alias("films"))
    main = held.groupBy("imdb_name_id").agg(F.min(F.struct(-F.col("films"), "category"))["category"].alias("main_category"))

    pairs = shared_groups(on_film, "imdb_title_id", "number", both_ways=True, **split)
    best = pairs.groupBy(F.col("a").alias("number")).agg(F.min(F.struct((-F.col("together")).alias("less"), "b")).alias("partner"))
    partners = numbers.select(F.col("imdb_name_id").alias("partner_id"), F.col("number").alias("b"))
    best = best.select("number", "partner.*").join(partners, "b")
    found = people.join(careers, "imdb_name_id").join(main, "imdb_name_id").join(best, "number", "left")
    return found.select(
        "imdb_name_id", "name", "films", "first_year", "last_year", "mean_vote", "main_category", "best_title_id",
        "partner_id", F.coalesce(-F.col("less"), F.lit(0)).alias("partner_films"),
    )


FILM_PERSON_FILMOGRAPHIES_SQL = """
WITH c AS (SELECT DISTINCT imdb_name_id, imdb_title_id, category FROM title_credits
           WHERE imdb_name_id IN (SELECT imdb_name_id FROM film_people) AND imdb_title_id IN (SELECT imdb_title_id FROM film_titles)),
     pf AS (SELECT DISTINCT imdb_name_id, imdb_title_id FROM c),
     careers AS (SELECT imdb_name_id, count(*) AS films, min(year) AS first_year, max(year) AS last_year, avg(avg_vote) AS mean_vote
                 FROM pf JOIN film_titles USING (imdb_title_id) GROUP BY 1),
     best AS (SELECT imdb_name_id, imdb_title_id FROM pf JOIN film_titles USING (imdb_title_id)
              QUALIFY row_number() OVER (PARTITION BY imdb_name_id ORDER BY avg_vote DESC, votes DESC, imdb_title_id) = 1),
     main AS (SELECT imdb_name_id, category FROM c GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY imdb_name_id ORDER BY count(*) DESC, category) = 1),
     partners AS (SELECT a.imdb_name_id, b.imdb_name_id AS partner, count(*) AS n
                  FROM pf a JOIN pf b ON a.imdb_title_id = b.imdb_title_id AND a.imdb_name_id <> b.imdb_name_id GROUP BY 1, 2
                  QUALIFY row_number() OVER (PARTITION BY a.imdb_name_id ORDER BY count(*) DESC, b.imdb_name_id) = 1)
SELECT p.imdb_name_id, p.name, films, first_year, last_year, mean_vote, category, best.imdb_title_id, partner, coalesce(n, 0)
FROM film_people p JOIN careers USING (imdb_name_id) JOIN best USING (imdb_name_id) JOIN main USING (imdb_name_id)
LEFT JOIN partners USING (imdb_name_id)
"""
