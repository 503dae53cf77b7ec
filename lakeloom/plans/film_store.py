"""The film files as one consistent store, and how its people are connected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.catalog import save_managed_table
from lakeloom.session import fresh_location, fresh_name, read_table

# The ids that each file refers to, and the file that has them.
REFERENCES = {
    "film_people": {},
    "film_titles": {},
    "title_ratings": {"imdb_title_id": "film_titles"},
    "title_credits": {"imdb_title_id": "film_titles", "imdb_name_id": "film_people"},
}


def film_catalogue_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the film files into tables of ``database`` and report per file what became of its rows.

    Each table has the file's distinct rows. Those that refer to a film or person without a row of its own go to
    ``<file>_orphans`` instead. Running the load again replaces the tables.
    """
    database = database or fresh_name("films")
    reports = []
    for file, references in REFERENCES.items():
        rows = read_table(spark, data_dir, file)
        distinct = rows.distinct()
        for number, (column, target) in enumerate(references.items()):
            known = read_table(spark, data_dir, target).select(F.col(column).alias(f"_known{number}")).distinct()
            distinct = distinct.join(known, F.col(column) == F.col(f"_known{number}"), "left")
        missing = F.lit(False)
        for number in range(len(references)):
            missing = missing | F.col(f"_known{number}").isNull()
        # Sorted out once and stored together; both tables are read from there.
        folder = fresh_location(spark, f"{file}-sorted")
        distinct.select(*rows.columns, missing.alias("_orphan")).write.parquet(folder)
        stored = spark.read.parquet(folder)
        loaded = save_managed_table(stored.where("NOT _orphan").drop("_orphan"), database, file)
        counts = [rows.select(F.lit("rows").alias("what")), loaded.select(F.lit("loaded").alias("what"))]
        if references:
            orphans = save_managed_table(stored.where("_orphan").drop("_orphan"), database, f"{file}_orphans")
            counts.append(orphans.select(F.lit("orphans").alias("what")))
        for part in counts:
            reports.append(part.groupBy(F.lit(file).alias("file"), "what").agg(F.count(F.lit(1)).alias("n")))
    report = spark.createDataFrame([(f,) for f in REFERENCES], "file string")
    found = reports[0]
    for part in reports[1:]:
        found = found.unionByName(part)
    count = lambda what: F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(what)
    report = report.join(found, "file", "left").groupBy("file").agg(count("rows"), count("loaded"), count("orphans"))
    return report.select("file", "rows", "loaded", (F.col("rows") - F.col("loaded") - F.col("orphans")).alias("repeated"), "orphans")


FILM_CATALOGUE_LOAD_SQL = """
WITH p AS (SELECT DISTINCT * FROM film_people), t AS (SELECT DISTINCT * FROM film_titles),
     r AS (SELECT DISTINCT * FROM title_ratings), c AS (SELECT DISTINCT * FROM title_credits),
     ro AS (SELECT count(*) AS n FROM r WHERE imdb_title_id NOT IN (SELECT imdb_title_id FROM t)),
     co AS (SELECT count(*) AS n FROM c WHERE imdb_title_id NOT IN (SELECT imdb_title_id FROM t) OR imdb_name_id NOT IN (SELECT imdb_name_id FROM p)),
     counts(file, rows, different, orphans) AS (
       SELECT 'film_people', (SELECT count(*) FROM film_people), (SELECT count(*) FROM p), 0 UNION ALL
       SELECT 'film_titles', (SELECT count(*) FROM film_titles), (SELECT count(*) FROM t), 0 UNION ALL
       SELECT 'title_ratings', (SELECT count(*) FROM title_ratings), (SELECT count(*) FROM r), (SELECT n FROM ro) UNION ALL
       SELECT 'title_credits', (SELECT count(*) FROM title_credits), (SELECT count(*) FROM c), (SELECT n FROM co))
SELECT file, rows, different - orphans AS loaded, rows - different AS repeated, orphans FROM counts
"""


def film_collaboration_distance(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """The number of shared films between each credited person and ``start``, by default the person with most films.

    Each round goes from the people found last to their films, and from those to everyone credited there. A film and a person
    are visited once, so no pairs of people are made. People whom no chain reaches have no distance.
    """
    folder = fresh_location(spark, "credits-by-film")
    read_table(spark, data_dir, "title_credits").select("imdb_name_id", "imdb_title_id").distinct().write.parquet(folder)
    credits = spark.read.parquet(folder)
    if start is None:
        top = credits.groupBy("imdb_name_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "imdb_name_id").first()
        start = top and top.imdb_name_id
    places = fresh_location(spark, "distances")
    people = credits.select("imdb_name_id").distinct()
    people.where(F.col("imdb_name_id") == F.lit(start)).write.parquet(f"{places}/people/distance=0")
    films, distance = f"{places}/films", 0
    schema = "imdb_name_id string, distance int"
    while True:
        found = spark.read.schema(schema).parquet(f"{places}/people")
        now = found.where(F.col("distance") == distance).select("imdb_name_id")
        new_films = credits.join(now, "imdb_name_id", "left_semi").select("imdb_title_id").distinct()
        if distance:
            new_films = new_films.join(spark.read.schema("imdb_title_id string, round int").parquet(films).select("imdb_title_id"), "imdb_title_id", "left_anti")
        new_films.write.parquet(f"{films}/round={distance}")
        new_films = spark.read.schema("imdb_title_id string").parquet(f"{films}/round={distance}")
        if new_films.isEmpty():
            return people.join(found, "imdb_name_id", "left")
        reached = credits.join(new_films, "imdb_title_id", "left_semi").select("imdb_name_id").distinct()
        distance += 1
        reached.join(found, "imdb_name_id", "left_anti").write.parquet(f"{places}/people/distance={distance}")


FILM_COLLABORATION_DISTANCE_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT imdb_name_id AS p, imdb_title_id AS f FROM title_credits),
     start AS (SELECT p FROM c GROUP BY p ORDER BY count(*) DESC, p LIMIT 1),
     reached(p, d) AS (SELECT p, 0 FROM start UNION SELECT b.p, d + 1 FROM reached r JOIN c a ON a.p = r.p JOIN c b ON b.f = a.f WHERE d < 12)
SELECT p AS imdb_name_id, min(d) AS distance FROM (SELECT DISTINCT p FROM c) LEFT JOIN reached USING (p) GROUP BY p
"""
