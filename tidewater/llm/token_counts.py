"""Token counts of documents, kept in a cache by content and tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import read_documents, text_or_empty
from tidewater.llm.storing import in_slices, stored
from tidewater.llm.tokenizing import TokenizerFile, tokenizer_file
from tidewater.operators.joins import broadcast_if_small
from tidewater.sources.storage import fresh_path

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, or an empty table if none were stored yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache: str, limit: int,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Give each document's ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``cache`` is a folder on shared storage. It holds the counts of every content met so far, by the
    content's digest and that of the tokenizer file. Only distinct contents it lacks are encoded, and
    their counts are appended to it. ``normalize`` may bring texts to one form before that; it must not
    change their counts. Two runs at once may both store a count, which does no harm.

    NULL text counts as empty, which has no tokens. Repeated texts are encoded once. An empty table
    gives an empty result; other columns are not kept.
    """
    spark = docs.sparkSession
    content = normalize(text_or_empty())
    digest = F.unhex(F.sha2(content, 256))
    keyed = docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), digest.alias("content"))

    def known() -> DataFrame:
        ours = read_cache(spark, cache).filter(F.col("tokenizer") == tokenizer.digest)
        return ours.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = stored(
        keyed.groupBy("content").agg(F.min(F.struct("doc_id")).alias("holder"))
        .join(known(), "content", "left_anti").select("content", F.col("holder.doc_id").alias("holder")),
        "token_count_misses",
    )
    texts = docs.select("doc_id", content.alias("text"), digest.alias("content")).alias("d").join(
        broadcast_if_small(misses).alias("m"),
        (F.col("d.content") == F.col("m.content")) & F.col("d.doc_id").eqNullSafe(F.col("m.holder")), "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = tokenizer.counts()
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(counts.count(batch.column("text").to_pylist()), pa.int64())],
                ["content", "n_tokens"])

    encoded = texts.select("content", "text").mapInArrow(encode, "content binary, n_tokens bigint")
    encoded.select("content", F.lit(tokenizer.digest).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return keyed.join(known(), "content", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_all_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents by the 32k piece model, with those over 4,096 tokens marked.

    It starts a cache of its own, so that its result and cost do not hang on earlier runs; a scheduled
    job passes ``count_tokens`` a lasting folder.
    """
    tokenizer = TokenizerFile(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return count_tokens(read_documents(spark, data_dir), tokenizer, fresh_path(spark, "token_counts"), limit=4096)
