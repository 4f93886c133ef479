"""Text tokenisers used by the word counts and the review text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Records end at a full stop and words are split on single spaces, so either character ends a
# token. Splitting on both at once gives the same tokens as splitting records first.
RECORD_OR_WORD_BREAK = r"[. ]"
# Records of a text source end at a full stop.
RECORD_SEPARATOR = "."
# A kept word holds at least one Latin letter after lower-casing.
LATIN_LETTER = "[a-z]"
# Maximal runs of characters that are neither Unicode white space nor the information
# separators U+001C to U+001F.
NON_SPACE_RUN = r"(?U)[^\s\x{1C}-\x{1F}]+"


def normalise_word(token: Column) -> Column:
    """Lower-case a token after trimming spaces (line breaks and punctuation stay)."""
    return F.lower(F.trim(token))


def words_of_records(records: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per kept token of text already split into records at full stops."""
    tokens = records.select(*keep, F.explode(F.split(F.col(text_col), " ")).alias("token"))
    return _keep_words(tokens, keep)


def words_of_text(df: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per kept token of whole texts, records ending at full stops."""
    tokens = df.select(*keep, F.explode(F.split(F.col(text_col), RECORD_OR_WORD_BREAK)).alias("token"))
    return _keep_words(tokens, keep)


def _keep_words(tokens: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    words = tokens.select(*keep, normalise_word(F.col("token")).alias("word"))
    return words.filter(F.col("word").rlike(LATIN_LETTER))


def whitespace_tokens(c: Column | str) -> Column:
    """The non-empty white-space-separated words of a text, in order; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit(NON_SPACE_RUN), F.lit(0))


def reverse_text(c: Column | str) -> Column:
    """A text reversed by Unicode code point; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.reverse(c)
