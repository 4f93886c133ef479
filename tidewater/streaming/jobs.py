"""The streaming jobs: word counts, invoice lines, store totals and review facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import RECORD_SEPARATOR, words_of_records
from tidewater.operators.versions import VersionedTable
from tidewater.plans.invoices import invoice_lines
from tidewater.plans.text_files import count_words
from tidewater.plans.warehouse import review_facts, reviews_staging
from tidewater.sources.tables import INVOICE_SCHEMA, REVIEWS_SCHEMA


def replace_with(table_path: str):
    """A batch writer that makes the batch (the full result so far) the table's new version.

    Each batch is committed as a version of a versioned table, so readers switch from one
    complete result to the next at once and no file is ever deleted. A batch replayed after a
    failure commits the same rows again.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        VersionedTable(batch.sparkSession, table_path).write(batch, "overwrite")

    return write


def read_replaced_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current result of a stream that replaces its table every batch."""
    return VersionedTable(spark, table_path).as_of()


def start_stateful(spark: SparkSession, start, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query with ``state_partitions`` state partitions.

    Spark fixes a stateful query's partition count in its checkpoint at the first start, from
    the session's shuffle partition setting; this sets that setting for the start call only.
    Restarts keep the count recorded in the checkpoint whatever is passed.
    """
    if state_partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def text_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """New text files of a folder as a stream of records ending at full stops."""
    return spark.readStream.option("lineSep", RECORD_SEPARATOR).text(landing_dir)


def word_count_stream(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Running word counts over landed text files, replacing the counts table every batch
    (read it with ``read_replaced_table``).

    The counts are state in the checkpoint (one entry per distinct word), so each batch only
    tokenises its new files. ``state_partitions`` sizes the state at the first start.
    """
    counts = count_words(words_of_records(text_records(spark, landing_dir), "value"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace_with(table_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return start_stateful(spark, writer.start, state_partitions)


def invoice_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """New JSON invoice files read with the declared nested schema."""
    return spark.readStream.schema(INVOICE_SCHEMA).json(landing_dir)


def invoice_lines_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Invoice line items appended to a Parquet table; each landed invoice is processed once.

    The file sink commits each batch in its own log, so a batch replayed after a failure is not
    appended twice.
    """
    return (
        invoice_lines(invoice_stream(spark, landing_dir))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_path)
        .trigger(availableNow=True)
        .start()
    )


def store_totals(invoices: DataFrame) -> DataFrame:
    """Invoice count and total amount per store."""
    return invoices.groupBy("StoreID").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("total_amount")
    )


def store_totals_stream(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Running invoice count and sales per store, replacing the totals table every batch.
    ``state_partitions`` sizes the state at the first start."""
    writer = (
        store_totals(invoice_stream(spark, landing_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(replace_with(table_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return start_stateful(spark, writer.start, state_partitions)


def review_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """New Parquet files of landed reviews, read with the declared raw schema."""
    return spark.readStream.schema(REVIEWS_SCHEMA).parquet(landing_dir)


def review_facts_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Review facts appended as reviews land, each landed row once."""
    return (
        review_facts(reviews_staging(review_stream(spark, landing_dir)))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_path)
        .trigger(availableNow=True)
        .start()
    )


def debug_view(stream: DataFrame, name: str, output_mode: str = "complete") -> StreamingQuery:
    """Run a stream into an in-memory table ``name`` for interactive SQL while debugging.

    The memory sink keeps every row on the driver, so give it an aggregated (bounded) stream.
    """
    return stream.writeStream.format("memory").queryName(name).outputMode(output_mode).trigger(availableNow=True).start()
