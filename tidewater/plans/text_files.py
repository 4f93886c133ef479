"""Word counts over landed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import words_of_records, words_of_text
from tidewater.sources.catalog import read_catalog_table, save_table
from tidewater.sources.tables import read_table


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every landed text file and replace the stored counts table.

    Records end at full stops, tokens split on single spaces, are trimmed of spaces and
    lower-cased, and only tokens holding a Latin letter are kept.
    """
    counts = count_words(words_of_text(read_table(spark, data_dir, "text_files"), "body"))
    save_table(counts, "dev", "word_counts")
    return read_catalog_table(spark, "dev", "word_counts")


def word_scores(records: DataFrame, file: str, files: int) -> DataFrame:
    """How characteristic each word is for each file: its count there, times the log of its rarity among files.

    ``records`` has a ``value`` and the ``file`` it came from; ``files`` is the number of all files, those without
    words included. A word that every file holds scores 0.
    """
    counts = words_of_records(records, "value", keep=(file,)).groupBy(file, "word").agg(F.count("*").alias("count"))
    held = counts.groupBy("word").agg(F.count("*").alias("files"))
    return counts.join(held, "word").select(
        file, "word", "count", "files", (F.col("count") * F.log(F.lit(files) / F.col("files"))).alias("score"))


BATCH_WORD_COUNT_SQL = """
    WITH t AS (SELECT lower(replace(unnest(regexp_split_to_array(body, '[. ]')), 'İ', 'i' || chr(775))) AS word
               FROM text_files)
    SELECT word, count(*) AS count FROM t WHERE regexp_matches(word, '[a-z]') GROUP BY word
"""

TEXT_FILE_WORD_SCORES_SQL = """
    WITH t AS (SELECT file_name, lower(replace(unnest(regexp_split_to_array(body, '[. ]')), 'İ', 'i' || chr(775))) AS word
               FROM text_files),
    counts AS (SELECT file_name, word, count(*) AS count FROM t WHERE regexp_matches(word, '[a-z]') GROUP BY ALL),
    held AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
    SELECT file_name, word, count, files, count * ln((SELECT count(*) FROM text_files)::DOUBLE / files) AS score
    FROM counts JOIN held USING (word)
"""
