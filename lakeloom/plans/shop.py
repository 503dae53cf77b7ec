"""Jobs over the shop tables (products, order headers): missing values, fills, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import local_to_utc, utc_to_local
from lakeloom.operators.aggregates import aggregate_by, distinct_mean_max
from lakeloom.operators.cleaning import (
    drop_incomplete,
    fill_numeric_checked,
    fill_string_nulls,
    fill_strings_checked,
    select_by_type,
    store_null_treatments,
)
from lakeloom.operators.profiling import null_counts_of, row_null_count
from lakeloom.operators.timelines import latest_event, totals_over_time
from lakeloom.session import read_table

SHOP_TABLES = ["shop_products", "shop_orders"]


def shop_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in every column of every shop table, one scan per table."""
    return null_counts_of({t: read_table(spark, data_dir, t) for t in SHOP_TABLES})


def _null_counts_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM {table}"
        for c in columns
    )


PRODUCT_COLUMNS = [
    "ProductID", "Name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size", "Weight",
    "ProductCategoryID", "ProductModelID", "SellStartDate", "SellEndDate", "DiscontinuedDate", "ModifiedDate",
]
ORDER_COLUMNS = [
    "SalesOrderID", "RevisionNumber", "OrderDate", "DueDate", "ShipDate", "Status", "OnlineOrderFlag",
    "PurchaseOrderNumber", "AccountNumber", "CustomerID", "ShipMethod", "SubTotal", "TaxAmt", "Freight",
    "TotalDue", "Comment",
]

SHOP_NULL_COUNTS_SQL = (
    _null_counts_sql("shop_products", PRODUCT_COLUMNS) + " UNION ALL " + _null_counts_sql("shop_orders", ORDER_COLUMNS)
)


def shop_tables_null_treatment(spark: SparkSession, data_dir: str, database: str = "shop_null_treatment") -> DataFrame:
    """Store a copy of every shop table with missing text filled and one without incomplete rows, and report the changes."""
    return store_null_treatments({t: read_table(spark, data_dir, t) for t in SHOP_TABLES}, database)


def product_row_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in each product row."""
    products = read_table(spark, data_dir, "shop_products")
    return products.select("ProductID", row_null_count(products.columns).alias("null_count"))


PRODUCT_ROW_NULL_COUNTS_SQL = (
    "SELECT ProductID, CAST("
    + " + ".join(f'CAST("{c}" IS NULL AS INTEGER)' for c in PRODUCT_COLUMNS)
    + " AS INTEGER) AS null_count FROM shop_products"
)


def orders_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with no NULL (or NaN) in any column."""
    return drop_incomplete(read_table(spark, data_dir, "shop_orders"), nan_is_missing=True)


ORDERS_COMPLETE_SQL = "SELECT * FROM shop_orders WHERE COLUMNS(*) IS NOT NULL"


def products_fill_strings(spark: SparkSession, data_dir: str, value: str = "0") -> DataFrame:
    """Products with NULL text replaced by ``value``; other types keep their NULLs."""
    return fill_string_nulls(read_table(spark, data_dir, "shop_products"), value)


PRODUCTS_FILL_STRINGS_SQL = """
SELECT ProductID, coalesce(Name, '0') AS Name, coalesce(ProductNumber, '0') AS ProductNumber,
       coalesce(Color, '0') AS Color, StandardCost, ListPrice, coalesce(Size, '0') AS Size, Weight,
       ProductCategoryID, ProductModelID, SellStartDate, SellEndDate, DiscontinuedDate, ModifiedDate
FROM shop_products
"""


def products_fill_weight(spark: SparkSession, data_dir: str, column: str = "Weight") -> DataFrame:
    """Products with NULL and NaN in ``column`` set to 0.0, after checking it exists."""
    return fill_numeric_checked(read_table(spark, data_dir, "shop_products"), column, 0.0)


PRODUCTS_FILL_WEIGHT_SQL = """
SELECT * REPLACE (CASE WHEN Weight IS NULL OR isnan(Weight) THEN 0.0 ELSE Weight END AS Weight) FROM shop_products
"""


def products_fill_text_checked(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("Color", "Size")
) -> DataFrame:
    """Products with NULL in the listed text columns set to '', after checking they exist."""
    return fill_strings_checked(read_table(spark, data_dir, "shop_products"), list(columns), "")


PRODUCTS_FILL_TEXT_CHECKED_SQL = """
SELECT * REPLACE (coalesce(Color, '') AS Color, coalesce(Size, '') AS Size) FROM shop_products
"""


def order_tax_freight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct count (5% target error), mean and maximum of tax and freight."""
    orders = read_table(spark, data_dir, "shop_orders")
    return distinct_mean_max(orders, {"TaxAmt": "tax", "Freight": "freight"})


def product_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average standard cost per product model (NULL model its own group)."""
    products = read_table(spark, data_dir, "shop_products")
    return products.groupBy("ProductModelID").agg(F.avg("StandardCost").alias("avg_standard_cost"))


PRODUCT_COST_BY_MODEL_SQL = (
    "SELECT ProductModelID, avg(StandardCost) AS avg_standard_cost FROM shop_products GROUP BY 1"
)


def product_weight_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of product weight per colour; NULL for no or constant weights."""
    products = read_table(spark, data_dir, "shop_products")
    return products.groupBy("Color").agg(F.skewness("Weight").alias("weight_skewness"))


PRODUCT_WEIGHT_SKEWNESS_SQL = """
SELECT Color, CASE WHEN var_pop(Weight) > 0 THEN
  (avg(Weight * Weight * Weight) - 3 * avg(Weight) * avg(Weight * Weight) + 2 * pow(avg(Weight), 3))
  / pow(var_pop(Weight), 1.5) END AS weight_skewness
FROM shop_products GROUP BY 1
"""


def product_cost_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population excess kurtosis of standard cost per category; NULL for constant costs."""
    products = read_table(spark, data_dir, "shop_products")
    return products.groupBy("ProductCategoryID").agg(F.kurtosis("StandardCost").alias("cost_kurtosis"))


PRODUCT_COST_KURTOSIS_SQL = """
SELECT ProductCategoryID, CASE WHEN var_pop(StandardCost) > 0 THEN kurtosis_pop(StandardCost) END AS cost_kurtosis
FROM shop_products GROUP BY 1
"""

PRODUCT_AGGREGATES = {"StandardCost": "avg", "ListPrice": "max", "Weight": "sum"}


def product_multi_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped by category, model and colour, one aggregate per column."""
    products = read_table(spark, data_dir, "shop_products")
    return aggregate_by(products, ["ProductCategoryID", "ProductModelID", "Color"], PRODUCT_AGGREGATES)


PRODUCT_MULTI_AGGREGATE_SQL = """
SELECT ProductCategoryID, ProductModelID, Color, avg(StandardCost) AS avg_StandardCost,
       max(ListPrice) AS max_ListPrice, sum(Weight) AS sum_Weight
FROM shop_products GROUP BY ALL
"""


def product_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the 32-bit integer columns of the products table."""
    return select_by_type(read_table(spark, data_dir, "shop_products"))


PRODUCT_INT_COLUMNS_SQL = "SELECT ProductID, ProductCategoryID, ProductModelID FROM shop_products"


def order_time_zone_shift(spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Order times converted between ``zone`` wall-clock time and UTC, both ways."""
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.select(
        "SalesOrderID",
        "OrderDate",
        local_to_utc("OrderDate", zone).alias("la_to_utc"),
        utc_to_local("OrderDate", zone).alias("utc_to_la"),
    )


ORDER_TIME_ZONE_SHIFT_SQL = """
SELECT SalesOrderID, OrderDate,
       timezone('America/Los_Angeles', timezone('UTC', OrderDate)) AS la_to_utc,
       timezone('UTC', timezone('America/Los_Angeles', OrderDate)) AS utc_to_la
FROM shop_orders
"""


def products_over_price(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    threshold: float = 1000.0,
    table: str = '"SHOP"."PRODUCTS"',
) -> DataFrame:
    """ProductID, Name and ListPrice of products priced above ``threshold``; the database
    evaluates the filter (NULL prices never match)."""
    from lakeloom.sources.jdbc import read_query

    query = f'SELECT "ProductID", "Name", "ListPrice" FROM {table} WHERE "ListPrice" > {float(threshold)!r}'
    return read_query(spark, url, query, properties)


PRODUCTS_OVER_PRICE_SQL = "SELECT ProductID, Name, ListPrice FROM shop_products WHERE ListPrice > 1000"


def _null_treatment_sql(table: str, columns: list[str], texts: list[str]) -> str:
    def nulls(names: list[str]) -> str:
        return " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in names)

    others = [c for c in columns if c not in texts]
    complete = " AND ".join(f'"{c}" IS NOT NULL' for c in columns)
    if table == "shop_products":
        complete += ' AND NOT isnan("Weight")'
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, {nulls(texts)} AS filled_values, "
        f"{nulls(others)} AS remaining_nulls, count(*) FILTER (WHERE {complete}) AS complete_rows FROM {table}"
    )


SHOP_TABLES_NULL_TREATMENT_SQL = (
    _null_treatment_sql("shop_products", PRODUCT_COLUMNS, ["Name", "ProductNumber", "Color", "Size"])
    + " UNION ALL "
    + _null_treatment_sql("shop_orders", ORDER_COLUMNS, ["PurchaseOrderNumber", "AccountNumber", "ShipMethod", "Comment"])
)


def shop_order_assortment(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """For every order, the products and categories on sale when it was placed, and the products' mean list price."""
    orders = read_table(spark, data_dir, "shop_orders").select("SalesOrderID", "OrderDate")
    products = read_table(spark, data_dir, "shop_products").withColumn("price", F.col("ListPrice").cast("decimal(20,6)"))
    sale = totals_over_time(products, "SellStartDate", "SellEndDate", "price", "ProductCategoryID", **split)
    found = latest_event(orders, "OrderDate", sale, "at", F.struct("open", "total", "groups"), "sale", same_time=True, **split)
    count = lambda name: F.coalesce(F.col(f"sale.{name}"), F.lit(0)).cast("long")
    mean = F.try_divide(F.col("sale.total").cast("double"), count("open"))
    return found.select("SalesOrderID", "OrderDate", count("open").alias("products"), count("groups").alias("categories"), mean.alias("mean_list_price"))


SHOP_ORDER_ASSORTMENT_SQL = """
SELECT SalesOrderID, OrderDate, count(ProductID) AS products, count(DISTINCT ProductCategoryID) AS categories, avg(ListPrice) AS mean_list_price
FROM shop_orders LEFT JOIN shop_products ON SellStartDate <= OrderDate AND (SellEndDate IS NULL OR SellEndDate >= OrderDate)
GROUP BY 1, 2
"""
