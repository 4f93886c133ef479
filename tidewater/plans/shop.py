"""A shop's customers and payments: the six join types, sales per country and top spenders.

Customers are the small side and one customer may hold a large share of all transactions.
Aggregating questions sum transactions per customer before joining, so the hot customer is one
row when it meets the customer list. Row-level joins are built so that a hot customer never
lands in one task: adaptive execution splits skewed partitions of inner joins and of the
transaction side of joins that keep every transaction; a join that must keep every customer
adds the customers without transactions through an anti join against distinct transaction
keys; semi and anti joins only look at distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import outer_join_in_parts
from tidewater.sources.tables import read_table

JOINED_COLUMNS = (
    "customer_id",
    "country",
    "signup_date",
    "transaction_id",
    "txn_customer_id",
    "amount",
    "transaction_time",
)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "store_customers"), read_table(spark, data_dir, "store_transactions")


def join_customers(customers: DataFrame, transactions: DataFrame, how: str) -> DataFrame:
    """Customers joined to transactions on ``CustomerID`` with both ids kept apart.

    ``how`` is any Spark join type. NULL ids match nothing. Semi and anti joins return the
    customer columns only.
    """
    c = customers.select(
        F.col("CustomerID").alias("customer_id"),
        F.col("Country").alias("country"),
        F.col("SignupDate").alias("signup_date"),
    )
    t = transactions.select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("CustomerID").alias("txn_customer_id"),
        F.col("Amount").alias("amount"),
        F.col("TransactionTime").alias("transaction_time"),
    )
    if how in ("left_semi", "semi", "left_anti", "anti"):
        # Only whether a key occurs matters: distinct keys collapse a hot customer to one row.
        keys = t.select("txn_customer_id").distinct()
        matched = customers.join(keys, customers["CustomerID"] == keys["txn_customer_id"], how)
        return matched.select(*customers.columns)
    if how in ("left", "right", "full"):
        # Transactions are the large side, where one customer may hold many rows.
        return outer_join_in_parts(c, t, "customer_id", "txn_customer_id", how, large="right").select(*JOINED_COLUMNS)
    return c.join(t, c["customer_id"] == t["txn_customer_id"], how).select(*JOINED_COLUMNS)


def store_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer row paired with each of its transactions."""
    return join_customers(*_sides(spark, data_dir), "inner")


def store_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their transactions, keeping customers that have none."""
    return join_customers(*_sides(spark, data_dir), "left")


def store_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their customers, keeping transactions of unknown customers."""
    return join_customers(*_sides(spark, data_dir), "right")


def store_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and transactions matched where possible, keeping the rest of both sides."""
    return join_customers(*_sides(spark, data_dir), "full")


def store_join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with at least one transaction."""
    return join_customers(*_sides(spark, data_dir), "left_semi")


def store_join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows without any transaction."""
    return join_customers(*_sides(spark, data_dir), "left_anti")


def sales_per_country(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Total amount per customer country over matching (customer row, transaction) pairs.

    Transactions are summed per customer first; a customer listed twice then contributes its
    total twice, exactly as the row-level join would.
    """
    per_customer = (
        transactions.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.sum("Amount").alias("amount"))
    )
    return (
        customers.select("CustomerID", "Country")
        .join(per_customer, "CustomerID")
        .groupBy("Country")
        .agg(F.sum("amount").alias("total_amount"))
    )


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transaction amount per customer country."""
    return sales_per_country(*_sides(spark, data_dir))


# The same question in SQL over registered view names.
SALES_BY_COUNTRY_SQL = """
    SELECT c.Country, sum(t.Amount) AS total_amount
    FROM store_customers c JOIN store_transactions t ON c.CustomerID = t.CustomerID
    GROUP BY c.Country
"""


def sql_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by country as SQL over the inputs registered as views; errors are raised."""
    customers, transactions = _sides(spark, data_dir)
    customers.createOrReplaceTempView("store_customers")
    transactions.createOrReplaceTempView("store_transactions")
    return spark.sql(SALES_BY_COUNTRY_SQL)


TOP_CUSTOMERS = 10


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in that month and the ones after.

    A customer belongs to the month of their earliest sign-up date. Transactions are reduced to one row
    per customer and month before the join.
    """
    customers, transactions = _sides(spark, data_dir)
    members = (
        customers.filter("CustomerID IS NOT NULL").groupBy("CustomerID")
        .agg(F.trunc(F.min("SignupDate"), "month").alias("cohort_month")).filter("cohort_month IS NOT NULL")
    )
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = transactions.select("CustomerID", F.trunc("TransactionTime", "month").alias("month")).distinct()
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return (
        months.join(members, "CustomerID").withColumn("month_number", since).filter("month_number >= 0")
        .groupBy("cohort_month", "month_number").agg(F.count("*").alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_number", "active_customers", "cohort_size",
                (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
    )


CUSTOMER_COHORT_RETENTION_SQL = """
    WITH members AS (SELECT CustomerID, date_trunc('month', min(SignupDate))::DATE AS cohort_month
                     FROM store_customers WHERE CustomerID IS NOT NULL GROUP BY 1 HAVING min(SignupDate) IS NOT NULL),
         sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1),
         active AS (SELECT cohort_month, date_diff('month', cohort_month, TransactionTime::DATE)::INT AS month_number,
                           count(DISTINCT CustomerID) AS active_customers
                    FROM members JOIN store_transactions USING (CustomerID) GROUP BY 1, 2)
    SELECT cohort_month, month_number, active_customers, cohort_size, active_customers / cohort_size
    FROM active JOIN sizes USING (cohort_month) WHERE month_number >= 0
"""


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest total amount, ties to the smaller id.

    ``orderBy(...).limit(n)`` is planned as a top-k per partition and a merge of k rows each,
    never a full sort; the rank is numbered over those ten rows only.
    """
    transactions = read_table(spark, data_dir, "store_transactions")
    totals = (
        transactions.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.sum("Amount").alias("total_amount"))
        .filter(F.col("total_amount").isNotNull())
    )
    order = [F.col("total_amount").desc(), F.col("CustomerID").asc()]
    top = totals.orderBy(*order).limit(TOP_CUSTOMERS)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "CustomerID", "total_amount"
    )


# ---------------------------------------------------------------- SQL statements of the same questions

_C = "(SELECT CustomerID AS customer_id, Country AS country, SignupDate AS signup_date FROM store_customers)"
_T = """(SELECT TransactionID AS transaction_id, CustomerID AS txn_customer_id, Amount AS amount,
                TransactionTime AS transaction_time FROM store_transactions)"""


def _join_sql(how: str) -> str:
    return f"SELECT c.*, t.* FROM {_C} c {how} JOIN {_T} t ON c.customer_id = t.txn_customer_id"


STORE_JOIN_INNER_SQL = _join_sql("INNER")
STORE_JOIN_LEFT_SQL = _join_sql("LEFT")
STORE_JOIN_RIGHT_SQL = _join_sql("RIGHT")
STORE_JOIN_FULL_SQL = _join_sql("FULL")
STORE_JOIN_SEMI_SQL = """
    SELECT * FROM store_customers c
    WHERE EXISTS (SELECT 1 FROM store_transactions t WHERE t.CustomerID = c.CustomerID)
"""
STORE_JOIN_ANTI_SQL = """
    SELECT * FROM store_customers c
    WHERE NOT EXISTS (SELECT 1 FROM store_transactions t WHERE t.CustomerID = c.CustomerID)
"""
TOP_CUSTOMERS_BY_SPEND_SQL = """
    WITH totals AS (
        SELECT CustomerID, sum(Amount) AS total_amount FROM store_transactions
        WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING sum(Amount) IS NOT NULL)
    SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, CustomerID) AS INTEGER) AS rank,
           CustomerID, total_amount
    FROM totals ORDER BY total_amount DESC, CustomerID LIMIT 10
"""
