import pytest

from lakeloom.session import ensure_database, fresh_location, fresh_name, table_path, work_root


def test_locations_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = fresh_location(spark, "some job"), fresh_location(spark, "some job")
    assert a.startswith(root + "/") and b.startswith(root + "/") and a != b
    assert "some_job" in a
    assert table_path("/data/x/", "orders") == "/data/x/orders.parquet"


def test_databases_get_their_own_folder(spark):
    name = fresh_name("Scratch DB")
    assert name.startswith("scratch_db_")
    ensure_database(spark, name)
    assert spark.catalog.databaseExists(name)
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first().info_value
    assert work_root(spark).split(":")[-1] in location and name in location
    ensure_database(spark, name)
    with pytest.raises(ValueError):
        ensure_database(spark, "bad name; DROP")
