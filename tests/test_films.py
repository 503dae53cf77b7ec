import datetime as dt

import pytest

from lakeloom.plans import films
from tests.support import assert_matches_sql, data_dir

FOLDERS = ["sf0.01", "odd"]
AS_OF = "2025-06-15"
EPOCH = 1_750_000_000


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_clean(spark, folder):
    d = data_dir(folder)
    df = films.people_clean(spark, d, as_of=AS_OF, run_epoch=EPOCH)
    assert df.columns == [
        "ImdbNameId", "Name", "BirthName", "Height", "DateOfBirth", "PlaceOfBirth", "DateOfDeath",
        "Spouses", "Divorces", "Children", "Epoch", "HeightFeet", "Age",
    ]
    assert_matches_sql(df, films.PEOPLE_CLEAN_SQL, d, as_of=AS_OF, run_epoch=EPOCH)
    names = [r.Name for r in df.select("Name").collect()]
    assert names == sorted(names, key=lambda n: (n is not None, n or ""))


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_name_counts(spark, folder):
    d = data_dir(folder)
    df = films.first_name_counts(spark, d)
    assert_matches_sql(df, films.FIRST_NAME_COUNTS_SQL, d)
    counts = [r["count"] for r in df.collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_birth_dates(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(films.people_birth_dates(spark, d, as_of=AS_OF), films.PEOPLE_BIRTH_DATES_SQL, d, as_of=AS_OF)


def test_birth_date_rules(spark):
    from pyspark.sql import functions as F

    from lakeloom.functions.dates import parse_mixed_date, whole_years_between

    rows = [
        ("07.02.1925", dt.date(1925, 2, 7)),
        ("31.02.1999", None),
        ("1961-13-45", None),
        ("5/3/1970", None),
        (" 1920 ", dt.date(1920, 1, 1)),
        ("1930-04", dt.date(1930, 4, 1)),
        ("c. 1920", None),
        ("unknown", None),
        (None, None),
        ("1999-02-03 in Rome", None),
    ]
    df = spark.createDataFrame(rows, "t string, want date")
    got = df.select("want", parse_mixed_date("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]
    ages = spark.createDataFrame([(dt.date(2020, 2, 29),)], "b date").select(
        whole_years_between("b", F.lit(dt.date(2021, 2, 28))).alias("a")
    )
    assert ages.first().a == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_measures(spark, folder):
    d = data_dir(folder)
    native = films.people_measures(spark, d)
    assert_matches_sql(native, films.PEOPLE_MEASURES_SQL, d)
    assert_matches_sql(films.people_measures_udf(spark, d), films.PEOPLE_MEASURES_SQL, d)


def test_integer_mean_rounds_toward_zero(spark):
    from lakeloom.functions.numeric import integer_mean
    from lakeloom.functions.udfs import integer_mean_udf

    df = spark.createDataFrame([(-3, 0), (3, 0), (-1, -2), (None, 1)], "a int, b int")
    native = [r.m for r in df.select(integer_mean("a", "b").alias("m")).collect()]
    udf = [r.m for r in df.select(integer_mean_udf("a", "b").alias("m")).collect()]
    assert native == udf == [-1, 1, -1, None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_strip_characters(spark, folder):
    d = data_dir(folder)
    df = films.people_strip_characters(spark, d)
    assert_matches_sql(df, films.PEOPLE_STRIP_CHARACTERS_SQL, d)
    from lakeloom.operators.cleaning import strip_characters_in

    twice = strip_characters_in(df, ["name", "birth_name"], films.STRAY_NAME_CHARACTERS)
    assert twice.exceptAll(df).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_titles_clean(spark, folder):
    d = data_dir(folder)
    df = films.titles_clean(spark, d, as_of=AS_OF, run_epoch=EPOCH)
    assert df.columns[-4:] == ["epoch", "published", "age", "budget_amount"]
    assert_matches_sql(df, films.TITLES_CLEAN_SQL, d, as_of=AS_OF, run_epoch=EPOCH)


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_budget_amounts(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(films.title_budget_amounts(spark, d), films.TITLE_BUDGET_AMOUNTS_SQL, d)


def test_money_rules(spark):
    from lakeloom.functions.text import parse_money

    df = spark.createDataFrame([("$ 1200",), ("EUR 50",), ("$ 1,200",), ("unknown",), (None,), ("GBP",)], "b string")
    got = [r.a for r in df.select(parse_money("b").alias("a")).collect()]
    assert [None if g is None else float(g) for g in got] == [1200.0, 50.0, None, None, None, None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_date_parse(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(films.title_date_parse(spark, d), films.TITLE_DATE_PARSE_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ratings_vote_stats(spark, folder):
    d = data_dir(folder)
    df = films.ratings_vote_stats(spark, d, run_epoch=EPOCH)
    assert_matches_sql(df, films.RATINGS_VOTE_STATS_SQL, d, run_epoch=EPOCH)


def test_histogram_median(spark):
    from lakeloom.functions.numeric import histogram_median

    # bins 1..3: [1, 0, 1] -> scores 1, 3 -> median 2; [0, 2, 0] -> 2; [] -> NULL; NULL bin as 0
    df = spark.createDataFrame([(1, 0, 1), (0, 2, 0), (0, 0, 0), (None, 1, 2)], "a int, b int, c int")
    got = [r.m for r in df.select(histogram_median(["a", "b", "c"]).alias("m")).collect()]
    assert got == [2.0, 2.0, None, 3.0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_gender_vote_verdict(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(films.gender_vote_verdict(spark, d), films.GENDER_VOTE_VERDICT_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_most_voted_titles(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(films.most_voted_titles(spark, d), films.MOST_VOTED_TITLES_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_title_rankings(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(films.country_title_rankings(spark, d), films.COUNTRY_TITLE_RANKINGS_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_titles_summary_stats(spark, folder):
    from tests.support import duck_rows

    d = data_dir(folder)
    rows = {r.column_name: r for r in films.titles_summary_stats(spark, d).collect()}
    assert set(rows) == {"year", "duration", "avg_vote", "votes", "metascore", "reviews_from_users", "reviews_from_critics"}
    for c, r in rows.items():
        n, mean, sd, lo, hi = duck_rows(
            f"SELECT count({c}), avg({c}), stddev_samp({c}), min({c}), max({c}) FROM film_titles", d
        )[0]
        assert r["count"] == n and r["min"] == lo and r["max"] == hi
        assert abs(r["mean"] - mean) <= 1e-9 * max(1, abs(mean))
        assert (r["stddev"] is None and sd is None) or abs(r["stddev"] - sd) <= 1e-9 * max(1, abs(sd))
        values = sorted(v for (v,) in duck_rows(f"SELECT {c} FROM film_titles WHERE {c} IS NOT NULL", d))
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert r[name] in values
            first = values.index(r[name])
            last = len(values) - 1 - values[::-1].index(r[name])
            target = q * n
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n + 1


def test_dense_rank_top_per_group(spark):
    from lakeloom.operators.ranking import dense_rank_top_per_group

    # Made-up scores: one large group with ties and a NULL, one small group.
    rows = [("big", i, float(i % 37)) for i in range(600)] + [("big", 999, None), ("small", 1, 2.0), ("small", 2, 2.0), ("small", 3, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, s double")
    ranked = dense_rank_top_per_group(df, "g", "s", 3)
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().toString()
    got = ranked.select("g", "id", "rank").collect()
    want = {("big", i, 1 + (36 - i % 37)) for i in range(600) if i % 37 >= 34} | {("small", 1, 1), ("small", 2, 1), ("small", 3, 2)}
    assert {tuple(r) for r in got} == want
