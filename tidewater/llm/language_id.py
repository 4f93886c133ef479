"""Language of texts: known words first, then ever shorter character runs of unknown words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import fold_of, read_documents
from tidewater.llm.storing import in_slices

UNDETERMINED = "und"
MAX_LABELLED = 20_000
MAX_ENTRIES = 50_000
LONGEST_RUN = 5
WORD_SIGNS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """The maximal runs of letters in a text, in order.

    Signs such as fractions and superscript digits are word characters to a pattern, but no letters.
    Naming them all in the pattern makes it slow on every text, so they are split off only where they occur.
    """
    runs = WORD_SIGNS.findall(text)
    if "".join(runs).isalpha():
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


class LanguageModel:
    """Word and character-run counts per language, and the scores they give a word.

    ``counts`` maps a word, marked by a leading ``=``, or a character run to its count in each of the
    ``languages``. The ends of a word count as a space in its runs.
    """

    def __init__(self, languages: list[str], counts: dict[str, list[int]]):
        self.languages = languages
        self.rows = {key: i for i, key in enumerate(counts)}
        seen = np.array(list(counts.values()), float).reshape(len(counts), len(languages))
        kinds = np.array([0 if key[0] == "=" else len(key) for key in counts])
        # Log frequency among the words or among the runs of the same length; the last row is for no match.
        self.logs = np.zeros((len(counts) + 1, len(languages)))
        for kind in set(kinds.tolist()):
            mine = np.flatnonzero(kinds == kind)
            self.logs[mine] = np.log((seen[mine] + 0.5) / (seen[mine].sum(axis=0) + len(mine) / 2))
        self.memo: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def evidence(self, word: str) -> list[int]:
        """The row of a known word, or those of the longest known runs of an unknown one."""
        if (row := self.rows.get("=" + word)) is not None:
            return [row]
        padded = f" {word} "
        for n in range(min(LONGEST_RUN, len(padded)), 0, -1):
            runs = (padded[i:i + n] for i in range(len(padded) - n + 1))
            if found := [self.rows[x] for x in runs if x in self.rows]:
                return found
        return [len(self.rows)]

    def score_words(self, words: list[str]) -> np.ndarray:
        """Mean log frequency of each word's evidence in each language."""
        found = [self.evidence(w) for w in words]
        sizes = np.array([len(x) for x in found])
        rows = np.fromiter(chain.from_iterable(found), int, sizes.sum())
        return np.add.reduceat(self.logs[rows], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for each text."""
        if len(self.memo) > 500_000:
            self.memo, self.scores = {}, self.scores[:0]
        split = [letter_runs((x or "").lower()) for x in texts]
        new = list({w for words in split for w in words if w not in self.memo})
        if new and self.languages:
            self.memo.update(zip(new, range(len(self.memo), len(self.memo) + len(new))))
            self.scores = np.concatenate([self.scores, self.score_words(new)])
        found = []
        for words in split:
            if not words or not self.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[[self.memo[w] for w in words]].sum(axis=0)
            share = np.exp(total - total.max())
            best = int(share.argmax())
            found.append((self.languages[best], float(share[best] / share.sum())))
        return found


def learn_languages(docs: DataFrame, most: int = MAX_LABELLED, entries: int = MAX_ENTRIES) -> LanguageModel:
    """Count words and their character runs per language over documents with ``text`` and ``lang``.

    Of more than ``most`` documents about ``most`` are used, chosen by a hash of their text. The model
    keeps the ``entries`` most frequent words and as many of the character runs.
    """
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, most / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    words = words.groupBy("lang", "word").count()
    runs = words.select("lang", "count", F.concat(F.lit(" "), "word", F.lit(" ")).alias("w")).select(
        "lang", "count", F.explode(F.flatten(F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_RUN), F.length("w"))),
            lambda n: F.transform(F.sequence(F.lit(1), F.length("w") - n + 1), lambda i: F.substring("w", i, n)),
        ))).alias("key"))
    counts: dict[str, dict[str, int]] = {}
    for table in (words.select("lang", "count", F.concat(F.lit("="), "word").alias("key")), runs):
        each = table.groupBy("key", "lang").agg(F.sum("count").alias("n"))
        whole = each.groupBy("key").agg(
            F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
        counts |= {r["key"]: r["by_lang"] for r in whole.orderBy(F.desc("n"), "key").limit(entries).collect()}
    languages = sorted({lang for n in counts.values() for lang in n})
    return LanguageModel(languages, {key: [n.get(x, 0) for x in languages] for key, n in counts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's probability, to each ``doc_id``.

    Only ``text`` is read. NULL texts and texts without a letter are ``und`` with score 0, as is every
    text if the model has learned no language. Other columns are not kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            languages, scores = zip(*sent.value.predict(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def identify_all_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them by id."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.filter(fold_of("doc_id", 3) != 1))
    return identify_languages(docs, model).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
