"""Hourly sales from a stream in which invoices may be sent again at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.jobs import invoice_stream, replace_with, start_stateful


def invoice_key(invoices: DataFrame) -> DataFrame:
    """Add ``invoice_key``, which is equal for invoices equal in every column, and for no others.

    JSON text keeps the nested values apart; NULL fields are written, so a missing value differs from an empty one.
    """
    whole = F.to_json(F.struct(*invoices.columns), {"ignoreNullFields": "false"})
    return invoices.withColumn("invoice_key", F.sha2(whole, 256))


def hourly_sales(invoices: DataFrame) -> DataFrame:
    """Number of invoices and their total amount per UTC hour and store."""
    hour = F.expr("CreatedTime - pmod(CreatedTime, 3600000)")
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=hour / 1000)
    return invoices.groupBy(start.alias("hour_start"), "StoreID").agg(
        F.count("*").alias("invoices"), F.sum("TotalAmount").alias("total_amount"))


def hourly_sales_stream(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep the hourly sales table current as invoices land, counting an invoice sent again once.

    The checkpoint remembers the key of every invoice seen, without a watermark: a copy may arrive years
    later, and no invoice is too late to count. For many invoices keep this state on disk, by the RocksDB
    state store. Read the table with ``read_replaced_table``.
    """
    sales = hourly_sales(invoice_key(invoice_stream(spark, landing_dir)).dropDuplicates(["invoice_key"]))
    writer = (
        sales.writeStream.outputMode("complete")
        .foreachBatch(replace_with(table_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return start_stateful(spark, writer.start, state_partitions)


# The same rows by SQL over the ``invoices`` table.
HOURLY_STORE_SALES_SQL = """
    SELECT TIMESTAMP '1970-01-01' + to_milliseconds(CreatedTime - (CreatedTime % 3600000)) AS hour_start,
           StoreID, count(*) AS invoices, sum(TotalAmount) AS total_amount
    FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1, 2
"""
