"""Sales upkeep, baskets, cubes, careers and joins in time, against SQL and plain versions. Rows written here are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.pairs import shared_groups
from lakeloom.operators.timelines import latest_event, totals_over_time
from lakeloom.operators.upkeep import take_delivery
from lakeloom.plans import accounts, film_store, filmographies, retail, sales, shop
from tests.support import assert_matches_sql, assert_same_rows, data_dir

QUERIES = {
    sales.retail_daily_sales_upkeep: sales.RETAIL_DAILY_SALES_SQL,
    sales.retail_basket_rules: sales.RETAIL_BASKET_RULES_SQL,
    sales.retail_revenue_cube: sales.RETAIL_REVENUE_CUBE_SQL,
    sales.retail_cohort_retention: sales.RETAIL_COHORT_RETENTION_SQL,
    filmographies.film_person_filmographies: filmographies.FILM_PERSON_FILMOGRAPHIES_SQL,
    accounts.settlement_previous_transaction: accounts.SETTLEMENT_PREVIOUS_TRANSACTION_SQL,
    accounts.settlement_running_stats: accounts.SETTLEMENT_RUNNING_STATS_SQL,
    shop.shop_order_assortment: shop.SHOP_ORDER_ASSORTMENT_SQL,
    film_store.film_collaboration_distance: film_store.FILM_COLLABORATION_DISTANCE_SQL,
    retail.retail_stockcode_query: retail.RETAIL_STOCKCODE_LOOKUP_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", QUERIES, ids=lambda f: f.__name__)
def test_equals_sql(spark, job, folder):
    assert_matches_sql(job(spark, data_dir(folder)), QUERIES[job], data_dir(folder), rel=1e-7)


@pytest.mark.parametrize("job", [accounts.settlement_previous_transaction, accounts.settlement_running_stats, shop.shop_order_assortment], ids=lambda f: f.__name__)
def test_split_keys_change_nothing(spark, job):
    found = job(spark, data_dir(), hot_rows=40, block_rows=60)
    assert_matches_sql(found, QUERIES[job], data_dir(), rel=1e-7)


@pytest.mark.parametrize("job", [sales.retail_basket_rules, filmographies.film_person_filmographies], ids=lambda f: f.__name__)
def test_split_groups_change_nothing(spark, job):
    assert_matches_sql(job(spark, data_dir(), split_items=3), QUERIES[job], data_dir(), rel=1e-7)


def test_large_group_is_paired_in_several_tasks(spark):
    members = spark.range(300).select(F.lit("all").alias("g"), F.col("id").alias("i")).union(spark.createDataFrame([("few", 1), ("few", 2), (None, 5)], "g string, i long"))
    found = {(r.a, r.b): r.together for r in shared_groups(members, "g", "i", split_items=20).collect()}
    assert len(found) == 300 * 299 // 2 and found[1, 2] == 2 and set(found.values()) == {1, 2}


def test_pairs_both_ways_equal_pairs(spark):
    rows = [(g, i) for g in range(30) for i in range(1, 40) if (g * i) % 7 < 3]
    members = spark.createDataFrame([*rows, (None, 5), (77, 100)], "g int, i int")
    once = {(r.a, r.b): r.together for r in shared_groups(members, "g", "i", split_items=6).collect()}
    both = shared_groups(members, "g", "i", split_items=6, both_ways=True).collect()
    assert len(both) == 2 * len(once)
    assert {(r.a, r.b): r.together for r in both} == once | {(b, a): n for (a, b), n in once.items()}


LINES = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, CustomerID long, Country string, ingested_at timestamp"


def line(country: str, day: str, quantity: int, arrived: dt.datetime) -> tuple:
    return ("1", "a", None, quantity, f"{day} 10:00", 2.5, None, country, arrived)


def test_daily_sales_change_only_touched_days(spark, tmp_path):
    jan, feb = dt.datetime(2026, 1, 31, 23, 59), dt.datetime(2026, 2, 1)
    first = spark.createDataFrame([line("A", "01/05/2026", 2, jan), line("A", "01/06/2026", -1, jan), line("B", "01/06/2026", 4, jan), line("A", "no date", 4, jan)], LINES)
    late = spark.createDataFrame([line("A", "01/06/2026", 3, feb), line("A", "02/01/2026", 1, feb)], LINES)
    store = f"{tmp_path}/daily"

    def files() -> dict:
        return {p.parent.name: p.name for p in (tmp_path / "daily/result").rglob("part-*.parquet")}

    def rows(df) -> list:
        return sorted(tuple(r) for r in df.select(*sales.DAILY_SALES).collect())

    sales.take_sales(first, dt.date(2026, 1, 1), store)
    before = files()
    found = rows(sales.take_sales(late, dt.date(2026, 2, 1), store))
    day = lambda m, d: dt.date(2026, m, d)
    assert found == [
        ("A", day(1, 5), 5.0, 0.0, 1, 0, day(1, 1)), ("A", day(1, 6), 7.5, -2.5, 2, 1, day(2, 1)),
        ("A", day(2, 1), 2.5, 0.0, 1, 0, day(2, 1)), ("B", day(1, 6), 10.0, 0.0, 1, 0, day(1, 1)),
    ]
    after = files()
    assert after["day=2026-01-05"] == before["day=2026-01-05"] and after["day=2026-01-06"] != before["day=2026-01-06"]
    # Taken again, in any order, deliveries change nothing.
    assert rows(sales.take_sales(first, dt.date(2026, 1, 1), store)) == found
    assert rows(sales.take_sales(late, dt.date(2026, 2, 1), store)) == found


def test_upkeep_rerun_and_empty_input(spark, tmp_path):
    first = sales.retail_daily_sales_upkeep(spark, data_dir("odd"), f"{tmp_path}/s").collect()
    assert_same_rows(sales.retail_daily_sales_upkeep(spark, data_dir("odd"), f"{tmp_path}/s").collect(), first)
    spark.createDataFrame([], LINES).write.parquet(f"{tmp_path}/none/retail_lines.parquet")
    for job in (sales.retail_daily_sales_upkeep, sales.retail_basket_rules, sales.retail_revenue_cube, sales.retail_cohort_retention):
        assert job(spark, f"{tmp_path}/none").count() == 0


def test_delivery_merges_only_its_groups(spark, tmp_path):
    """Text groups aren't needed: a whole number or a date names a directory without loss."""
    seen = []

    def merge(parts):
        seen.append({r.g for r in parts.select("g").distinct().collect()})
        return parts.groupBy("g").agg(F.sum("n").alias("n"))

    part = lambda *rows: spark.createDataFrame(list(rows), "g int, n long")
    take_delivery(part((1, 1), (2, 1)), 1, f"{tmp_path}/x", "g", merge)
    found = take_delivery(part((2, 5), (3, 1)), 2, f"{tmp_path}/x", "g", merge)
    assert sorted(map(tuple, found.select("g", "n").collect())) == [(1, 1), (2, 6), (3, 1)] and seen[-1] == {2, 3}


@pytest.mark.parametrize("split", [{}, {"hot_rows": 5, "block_rows": 7}], ids=["plain", "blocks"])
@pytest.mark.parametrize("keys", [[], ["k"]], ids=["whole", "keyed"])
@pytest.mark.parametrize("same_time", [False, True])
def test_latest_event_equals_plain_search(spark, keys, same_time, split):
    rng = random.Random(len(keys) + same_time)
    pick = lambda n: [(rng.choice([None, 1, 1, 1, 2]), rng.choice([None, *range(60)]), rng.randrange(5)) for _ in range(n)]
    rows, events = pick(150), pick(40)
    make = lambda data: spark.createDataFrame(data, "k int, t int, v int")
    found = latest_event(make(rows), "t", make(events), "t", F.struct("t", "v"), "e", keys, same_time=same_time, **split)
    want = []
    for k, t, v in rows:
        fits = [(a, b) for j, a, b in events if t is not None and a is not None and (not keys or j == k) and (a <= t if same_time else a < t)]
        want.append((k, t, v, max(fits, default=None)))
    assert_same_rows([(*r[:3], r.e and tuple(r.e)) for r in found.collect()], want)


def test_totals_over_time_equal_plain_counts(spark):
    rng = random.Random(6)
    at = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)
    rows = [(at(a), None if rng.random() < 0.2 else at(a + rng.randrange(-2, 20)), rng.randrange(9), rng.choice(["x", "y", None])) for a in (rng.randrange(50) for _ in range(60))]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, v int, g string")
    moments = spark.createDataFrame([(at(n / 2),) for n in range(-2, 160)], "t timestamp")
    steps = totals_over_time(df, "s", "e", "v", "g")
    for r in latest_event(moments, "t", steps, "at", F.struct("open", "total", "groups"), "o", same_time=True).collect():
        fits = [(v, g) for s, e, v, g in rows if s <= r.t and (e is None or e >= r.t)]
        assert tuple(r.o or (0, 0, 0)) == (len(fits), sum(v for v, _ in fits), len({g for _, g in fits}))


def test_catalogue_sorts_out_orphans(spark, tmp_path):
    film = data_dir("odd")
    database = "catalogue_test"
    first = film_store.film_catalogue_load(spark, film, database).collect()
    assert_same_rows(film_store.film_catalogue_load(spark, film, database).collect(), first)
    assert_matches_sql(film_store.film_catalogue_load(spark, film, database), film_store.FILM_CATALOGUE_LOAD_SQL, film)
    credits, films = spark.table(f"{database}.title_credits"), spark.table(f"{database}.film_titles")
    assert credits.join(films, "imdb_title_id", "left_anti").isEmpty() and not spark.table(f"{database}.title_credits_orphans").isEmpty()


def test_collaboration_distance_by_rounds(spark, tmp_path):
    films = {"f1": "ab", "f2": "bc", "f3": "cd", "f4": "ad", "f5": "xy", "f6": "de", "f7": "a"}
    rows = [(f, 1, p, "actor") for f, people in films.items() for p in people for _ in range(2)]
    spark.createDataFrame(rows, "imdb_title_id string, ordering int, imdb_name_id string, category string").write.parquet(f"{tmp_path}/title_credits.parquet")
    found = lambda start: {r.imdb_name_id: r.distance for r in film_store.film_collaboration_distance(spark, str(tmp_path), start).collect()}
    assert found(None) == {"a": 0, "b": 1, "d": 1, "c": 2, "e": 2, "x": None, "y": None}
    assert found("x") == {"x": 0, "y": 1, **dict.fromkeys("abcde")} and set(found("nobody").values()) == {None}
