"""Every operator on odd rows, on an empty table and with extra columns named like its own."""

import os

import pytest

from tests.llm.rows import no_documents, odd_documents
from tidewater.llm import (
    decontamination, language_id, language_model, line_dedup, near_duplicates, packing, quality, sharding,
    token_counts, toxicity,
)
from tidewater.llm.tokenizing import TokenizerFile, tokenizer_file
from tidewater.sources.storage import fresh_path


def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 1), (7, 0, 0), (None, None, None), (99, 1, 1)],
                                 "doc_id bigint, quality int, toxic int")


def items(spark):
    return spark.createDataFrame([(0, None), (1, ""), (2, "one"), (2, "one"), (None, "word3 word4 word5")],
                                 "item_id bigint, text string")


def ids(name):
    return TokenizerFile(tokenizer_file(name))


OPERATORS = {
    "packing": lambda s, d: packing.pack_documents(d, ids("word_bpe_49k.json"), capacity=64),
    "language_model": lambda s, d: language_model.score_texts(d.selectExpr("*", "doc_id = 2 AS held_out"), passes=1),
    "language_id": lambda s, d: language_id.identify_languages(d, language_id.learn_languages(d)),
    "near_duplicates": lambda s, d: near_duplicates.near_duplicate_classes(d),
    "quality": lambda s, d: quality.learn_and_judge(d, labels(s)),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, labels(s))),
    "sharding": lambda s, d: sharding.shard_documents(d, 3),
    "line_dedup": lambda s, d: line_dedup.remove_repeated_lines(d),
    "token_counts": lambda s, d: token_counts.count_tokens(d, ids("piece_bpe_32k.model"), fresh_path(s, "counts"), 50),
    "decontamination": lambda s, d: decontamination.find_benchmark_items(d, items(s)),
}
CLASHING = dict.fromkeys(("node", "window", "size", "shard", "score", "kept", "removed_lines", "rank", "block"), "x")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_result_each(spark, name):
    docs = odd_documents(spark)
    rows = OPERATORS[name](spark, docs).collect()
    if name == "packing":
        assert sum(r["piece"] == 0 for r in rows) == docs.count()
    elif name == "decontamination":
        assert {(r["doc_id"], r["item_id"]) for r in rows} == {(7, 2), (6, None)}
    else:
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r["doc_id"]) for r in docs.collect())
    again = OPERATORS[name](spark, odd_documents(spark, **CLASHING))
    assert again.count() == len(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, no_documents(spark)).count() == 0


def test_stated_results_for_missing_text(spark):
    docs = odd_documents(spark)
    assert {r["lang_pred"] for r in OPERATORS["language_id"](spark, docs).collect() if r["doc_id"] in (3, 4, 5, 8)} == {"und"}
    counts = {r["doc_id"]: r for r in OPERATORS["token_counts"](spark, docs).collect()}
    assert (counts[3]["n_bytes"], counts[3]["n_tokens"], counts[4]["n_tokens"]) == (0, 0, 0)
    assert counts[6]["over_limit"]
    judged = {r["doc_id"]: r for r in OPERATORS["quality"](spark, docs).collect()}
    assert judged[3]["n_words"] == 0 and judged[3]["base_failed"] and not judged[3]["kept"]
    scored = {r["doc_id"]: r for r in OPERATORS["language_model"](spark, docs).collect()}
    assert scored[3]["n_tokens"] == scored[4]["n_tokens"] == 1
