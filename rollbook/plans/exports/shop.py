"""Predefined SQL reports over the school shop and volunteer sign-up exports.

The dated exports overlap, so every query first deduplicates them to one row per order or payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.user_functions import registered
from rollbook.plans.exports import shop_rules
from rollbook.plans.exports.merging import ORDER_COLUMNS, PAYMENT_COLUMNS
from rollbook.plans.exports.querying import TableOptions, query_exports
from rollbook.plans.exports.reshaping import reshape_exports
from rollbook.sources.csv_exports import SCHOOL_KEY, CsvExports
from rollbook.sources.tables import SchoolIds
from rollbook.storage.workspace import resolve_output_path

SHOP_TABLES = {
    "Orders": [name.replace(" ", "") for name in ORDER_COLUMNS],
    "Payments": [name.replace(" ", "") for name in PAYMENT_COLUMNS],
    "Volunteer_Signups": [
        "ParentEmail",
        "TaskName",
        "ShiftDate",
        "ShiftHours",
        "Confirmed",
    ],
}

_AMOUNT_PATTERN = r"r'^-?\d{1,9}(\.\d{1,2})?\z'"
_TRIM_PATTERN = r"r'(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z'"

CONFIRMED_SHIFTS = """
SELECT school_key AS school_id, ParentEmail, TaskName, ShiftDate, ShiftHours
FROM Volunteer_Signups
WHERE Confirmed = 'Yes' AND ParentEmail LIKE '%@%'
"""

UNPAID_ORDERS = f"""
WITH totals AS (
    SELECT school_key, OrderNumber, max(CAST(TotalAmount AS DECIMAL(18, 2))) AS total
    FROM Orders
    WHERE OrderNumber <> '' AND TotalAmount RLIKE {_AMOUNT_PATTERN}
    GROUP BY school_key, OrderNumber
), received AS (
    SELECT school_key, OrderNumber, sum(CAST(Amount AS DECIMAL(18, 2))) AS paid, count(*) AS payments
    FROM (SELECT DISTINCT school_key, OrderNumber, PaymentNumber, Amount FROM Payments WHERE Amount RLIKE {_AMOUNT_PATTERN})
    GROUP BY school_key, OrderNumber
)
SELECT school_key AS school_id, OrderNumber, total,
       CAST(coalesce(paid, 0) AS DECIMAL(18, 2)) AS paid,
       CAST(total - coalesce(paid, 0) AS DECIMAL(18, 2)) AS balance,
       coalesce(payments, 0) AS payments
FROM totals LEFT JOIN received USING (school_key, OrderNumber)
WHERE coalesce(paid, 0) < total
"""

TOP_PRODUCTS = f"""
WITH sales AS (
    SELECT school_key, ProductName, max(CAST(TotalAmount AS DECIMAL(18, 2))) AS amount
    FROM Orders
    WHERE OrderNumber <> '' AND ProductName <> '' AND TotalAmount RLIKE {_AMOUNT_PATTERN}
    GROUP BY school_key, OrderNumber, ProductName
), ranked AS (
    SELECT school_key AS school_id,
           row_number() OVER (PARTITION BY school_key ORDER BY sum(amount) DESC, ProductName) AS place,
           ProductName, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue
    FROM sales
    GROUP BY school_key, ProductName
    HAVING count(*) >= 2
)
SELECT * FROM ranked WHERE place <= 3
"""

BUYERS_WITHOUT_SHIFT = f"""
SELECT school_key AS school_id, lower(regexp_replace(BuyerEmail, {_TRIM_PATTERN}, '')) AS email
FROM Orders
WHERE BuyerEmail LIKE '%@%'
EXCEPT
SELECT school_key, lower(regexp_replace(ParentEmail, {_TRIM_PATTERN}, ''))
FROM Volunteer_Signups
WHERE Confirmed = 'Yes'
"""

VOLUNTEER_HOURS_BY_TASK = """
SELECT school_key AS school_id, TaskName, count(*) AS shifts, count(DISTINCT ParentEmail) AS volunteers,
       CAST(coalesce(sum(hours), 0) AS DECIMAL(18, 2)) AS hours
FROM (
    SELECT school_key, TaskName, ParentEmail, max(try_cast(ShiftHours AS DECIMAL(6, 2))) AS hours
    FROM Volunteer_Signups
    WHERE Confirmed = 'Yes' AND TaskName <> ''
    GROUP BY school_key, TaskName, ParentEmail, ShiftDate
)
GROUP BY school_key, TaskName
"""

UNITS_BY_PRICE = """
WITH sold AS (
    SELECT DISTINCT school_key, OrderNumber, ProductName, Quantity, TotalAmount
    FROM Orders
    WHERE has_buyer(nullif(BuyerEmail, ''))
)
SELECT school_id, ProductName, price, sum(units) AS units
FROM priced_units(TABLE(sold))
GROUP BY school_id, ProductName, price
"""


def csv_sql_user_query(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    sql: str = VOLUNTEER_HOURS_BY_TASK,
    dedupe: str = "none",
    skip_records: int = 0,
    schools: SchoolIds = None,
) -> DataFrame:
    """Run a SQL query over the stored exports and write the result. The default query sums volunteer hours by task."""
    options = TableOptions(dedupe, skip_records, SHOP_TABLES)
    return query_exports(
        CsvExports.read(spark, data_dir, schools),
        sql,
        resolve_output_path(spark, output, "result"),
        options,
    )


def csv_sql_filter_project(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return confirmed volunteer shifts, skipping the second header row that repeats the sign-up form's questions."""
    return csv_sql_user_query(
        spark,
        data_dir,
        output,
        sql=CONFIRMED_SHIFTS,
        dedupe="first",
        skip_records=1,
        schools=schools,
    )


def csv_sql_unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return shop orders whose payments sum to less than the order total."""
    return csv_sql_user_query(
        spark, data_dir, output, sql=UNPAID_ORDERS, schools=schools
    )


def csv_sql_top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return each school's top three products by revenue, among those ordered at least twice."""
    return csv_sql_user_query(
        spark, data_dir, output, sql=TOP_PRODUCTS, schools=schools
    )


def csv_sql_missing_volunteers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return parents who ordered from the shop but have no confirmed volunteer shift."""
    return csv_sql_user_query(
        spark, data_dir, output, sql=BUYERS_WITHOUT_SHIFT, schools=schools
    )


def csv_sql_units_by_price(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return units sold to known buyers by product and price, using SQL that calls the shop's UDFs.

    Every version of an amended order is counted, so that price changes are visible.
    """
    with registered(spark, shop_rules.FUNCTIONS):
        return csv_sql_user_query(
            spark, data_dir, output, sql=UNITS_BY_PRICE, schools=schools
        )


def csv_user_functions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Apply the shop's rules to write each school's distinct orders that have a buyer email, adding the unit price."""
    orders = CsvExports.read(spark, data_dir, schools).named("Orders")
    columns = [
        "Order_Number",
        "Buyer_Email",
        "Product_Name",
        "Quantity",
        "Total_Amount",
    ]
    priced_orders = reshape_exports(
        orders, columns, shop_rules.STEPS, output_dir, "priced_orders", True, schools
    )
    return priced_orders.withColumnRenamed(SCHOOL_KEY, "school_id")
