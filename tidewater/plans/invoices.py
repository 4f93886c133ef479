"""Point-of-sale invoices: nested records flattened to one row per line item.

The same ``invoice_lines`` transform serves the batch job and the stream, so both give the same
rows. Only the nested fields that reach the output are read; Parquet and the JSON reader prune
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import set_aside
from tidewater.sources.catalog import read_catalog_table, save_table
from tidewater.sources.tables import read_table

# Header and lines may differ by less than a cent from rounding.
AMOUNT_TOLERANCE = 0.005

HEADER_COLUMNS = ("InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType")
ADDRESS_COLUMNS = ("City", "State", "PinCode")
ITEM_COLUMNS = ("ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue")
LINE_COLUMNS = HEADER_COLUMNS + ADDRESS_COLUMNS + ITEM_COLUMNS


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per line item: invoice header, delivery address parts and the item's fields.

    Invoices with an empty or NULL item list give no rows; a NULL address gives NULL parts.
    """
    exploded = invoices.select(
        *HEADER_COLUMNS,
        *[F.col(f"DeliveryAddress.{c}").alias(c) for c in ADDRESS_COLUMNS],
        F.explode("InvoiceLineItems").alias("item"),
    )
    return exploded.select(*HEADER_COLUMNS, *ADDRESS_COLUMNS, *[F.col(f"item.{c}").alias(c) for c in ITEM_COLUMNS])


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two items sold on one invoice: on how many, and how much more often than by chance.

    ``lift`` is 1 if the two items meet as often as independent ones would. Replayed invoices count
    once. Pairs are made within an invoice, so their number follows the invoices' lengths.
    """
    invoices = read_table(spark, data_dir, "invoices").distinct().select(
        F.array_distinct(F.filter("InvoiceLineItems.ItemCode", lambda code: code.isNotNull())).alias("items"))
    total = invoices.count()
    held = invoices.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    pairs = (
        invoices.select("items", F.explode("items").alias("item_a"))
        .select("item_a", F.explode("items").alias("item_b")).filter("item_a < item_b")
        .groupBy("item_a", "item_b").agg(F.count("*").alias("invoices"))
    )
    return (
        pairs.join(held.select(F.col("item").alias("item_a"), F.col("n").alias("a")), "item_a")
        .join(held.select(F.col("item").alias("item_b"), F.col("n").alias("b")), "item_b")
        .select("item_a", "item_b", "invoices",
                (F.col("invoices").cast("double") * total / (F.col("a").cast("double") * F.col("b"))).alias("lift"))
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
    WITH sold AS (SELECT row_number() OVER () AS n, InvoiceLineItems AS lines FROM (SELECT DISTINCT * FROM invoices)),
         items AS (SELECT DISTINCT n, line.ItemCode AS item FROM (SELECT n, unnest(lines) AS line FROM sold)
                   WHERE line.ItemCode IS NOT NULL),
         held AS (SELECT item, count(*) AS n FROM items GROUP BY item)
    SELECT a.item, b.item, count(*), count(*)::DOUBLE * (SELECT count(*) FROM sold) / (any_value(x.n) * any_value(y.n))
    FROM items a JOIN items b ON a.n = b.n AND a.item < b.item
    JOIN held x ON x.item = a.item JOIN held y ON y.item = b.item GROUP BY a.item, b.item
"""


def invoice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose header disagrees with their line items, in number or in amount.

    They are set aside whole, lines included, and the others are stored as the clean table that sales are
    reported from. Replayed invoices count once. A header without the number or amount disagrees.
    """
    lines = F.coalesce(F.size("InvoiceLineItems"), F.lit(0)).cast("bigint")
    amounts = F.filter("InvoiceLineItems.TotalValue", lambda value: value.isNotNull())
    total = F.coalesce(F.aggregate(amounts, F.lit(0.0), lambda so_far, value: so_far + value), F.lit(0.0))
    items_differ = ~F.col("NumberOfItems").eqNullSafe(lines)
    total_differs = F.coalesce(F.abs(F.col("TotalAmount") - total) > AMOUNT_TOLERANCE, F.lit(True))
    _, differing = set_aside(
        read_table(spark, data_dir, "invoices").distinct(), items_differ | total_differs, "clean_invoices", "differing_invoices")
    return differing.select(
        "InvoiceNumber", "StoreID", "NumberOfItems", lines.alias("lines"), "TotalAmount", total.alias("lines_total"),
        items_differ.alias("items_differ"), total_differs.alias("total_differs"))


INVOICE_AUDIT_SQL = """
    WITH judged AS (
        SELECT InvoiceNumber, StoreID, NumberOfItems, coalesce(len(InvoiceLineItems), 0) AS lines, TotalAmount,
               coalesce(list_sum(list_transform(InvoiceLineItems, lambda item: item.TotalValue)), 0) AS lines_total
        FROM (SELECT DISTINCT * FROM invoices)),
    flagged AS (
        SELECT *, NumberOfItems IS DISTINCT FROM lines AS items_differ,
               coalesce(abs(TotalAmount - lines_total) > 0.005, true) AS total_differs FROM judged)
    SELECT * FROM flagged WHERE items_differ OR total_differs
"""


def invoice_lines_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all invoices in one batch run and replace the stored line table."""
    save_table(invoice_lines(read_table(spark, data_dir, "invoices")), "dev", "invoice_line_items")
    return read_catalog_table(spark, "dev", "invoice_line_items")


def sales_by_state(lines: DataFrame) -> DataFrame:
    return lines.groupBy("State", "DeliveryType").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ItemQty").cast("bigint").alias("items"),
        F.sum("TotalValue").alias("sales"),
    )


def invoice_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts, items and sales per delivery state and delivery type."""
    return sales_by_state(invoice_lines(read_table(spark, data_dir, "invoices")))


INVOICE_LINES_SQL = """
    SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
           DeliveryAddress.City AS City, DeliveryAddress.State AS State, DeliveryAddress.PinCode AS PinCode,
           item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice,
           item.ItemQty AS ItemQty, item.TotalValue AS TotalValue
    FROM (SELECT *, unnest(InvoiceLineItems) AS item FROM invoices)
"""

INVOICE_SALES_BY_STATE_SQL = f"""
    WITH l AS ({INVOICE_LINES_SQL})
    SELECT State, DeliveryType, count(*) AS lines, CAST(sum(ItemQty) AS BIGINT) AS items, sum(TotalValue) AS sales
    FROM l GROUP BY State, DeliveryType
"""

STORE_INVOICE_TOTALS_SQL = """
    SELECT StoreID, count(*) AS invoices, sum(TotalAmount) AS total_amount FROM invoices GROUP BY StoreID
"""
