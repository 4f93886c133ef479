"""Operators against brute-force versions on small made-up tables."""

import math
import random
import re
import time
import timeit
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, odd_documents, prose
from tidewater.llm import (
    decontamination, language_id, language_model, line_dedup, near_duplicates, packing, quality, sharding, toxicity,
)
from tidewater.llm.tokenizing import PieceCounts, TokenizerFile, WordIds, tokenizer_file

# Texts on which splitting at white space could go wrong.
TRICKY = ["", "a  b", " lead", "x▁ y", "ﬁ İΣ ΟΔΟΣ", "don't I'LL 's", "<|endoftext|> <s>", "H̱ é ́", "\x1c a\x1cb",
          "no-break x", "日本 語", "x" * 100 + " y", "of%%% a_b _ __x", "A.B. ..,, É", "\n\t x\n", "﻿a ​b"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)


def test_remembered_words_give_the_library_s_tokens():
    from sentencepiece import SentencePieceProcessor

    words, model = tokenizer_file("word_bpe_49k.json"), tokenizer_file("piece_bpe_32k.model")
    whole, pieces = Tokenizer.from_file(words), SentencePieceProcessor(model_file=model)
    texts = TRICKY + [prose(i, stem="Wörd") for i in range(5)]
    with open(words, "rb") as a, open(model, "rb") as b:
        ids, counts = WordIds(a.read()), PieceCounts(b.read())
    for _ in range(2):
        found = [np.frombuffer(x, "<u4").tolist() for x in ids.encode([t.encode() for t in texts])]
        assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.count(texts) == [len(pieces.encode(t)) for t in texts]


def test_packing_fills_sequences_without_gaps_and_reaches_the_bound():
    rng = random.Random(1)
    for capacity, most, n in ((100, 100, 5000), (100, 60, 37), (4096, 4096, 20_000), (10, 9, 8), (7, 3, 100)):
        lengths = Counter(rng.randint(1, most) for _ in range(n))
        plan = packing.PackingPlan(dict(lengths), capacity)
        filled, placed = {}, Counter()
        for length, _, pieces, each, sequence, at in plan.runs:
            placed[length] += pieces
            for i in range(pieces):
                filled.setdefault(sequence + i // each, []).append((at + i % each * length, length))
        assert placed == lengths and len(filled) == plan.sequences
        for parts in filled.values():
            ends = 0
            for at, length in sorted(parts):
                assert at == ends
                ends += length
            assert ends <= capacity
        assert plan.sequences <= math.ceil(1.25 * sum(k * v for k, v in lengths.items()) / capacity) + 1
    assert packing.PackingPlan({60: 2, 40: 2, 30: 1, 70: 1}, 100).sequences == 3


def test_shards_are_minimal_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    for _ in range(30):
        sizes, parts = [rng.randint(0, 9) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)
        cuts = sharding.minimax_cuts(sizes, parts)
        assert len(cuts) == parts and cuts == sorted(cuts) and cuts[-1] == len(sizes)
        largest = max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        best = min(c for c in range(sum(sizes) + 1) if c >= max(sizes) and
                   len(sharding.fill_greedily([0, *np.cumsum(sizes).tolist()], c, 0, len(sizes))) <= parts)
        assert largest == best
    cuts = sharding.minimax_cuts([1, 26, *[1] * 173], 8)
    assert len(cuts) == 8 and max(b - a + 25 * (a <= 1 < b) for a, b in zip([0, *cuts], cuts)) == 27
    rows = sharding.shard_documents(odd_documents(spark), 3).collect()
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert all(len({r["shard"] for r in rows if r["text_crc32"] == c}) == 1 for c in {r["text_crc32"] for r in rows})


def test_quality_counts(spark):
    texts = ["a b c a b c a b c x", "one two\none two\n\n\none two", "# $5 <b> ok", "a b c d e a b c", "x y"]
    found = quality.judge_quality(documents(spark, texts), [0.0] * 16).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_repeat_words"] == len(twice) and row["n_dup_lines"] == len(lines) - len(set(lines))


def test_later_passages_go_and_the_first_stays(spark):
    passage = "shared line one\nshared line two\n\nshared line three\nshared line four"
    texts = [prose(1) + "\n" + passage, passage + "\n" + prose(2), prose(3), "shared line one\nshared line two", passage]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], prose(2), texts[2], texts[3], ""]
    assert [r["removed_lines"] for r in rows] == [0, 5, 0, 0, 5]


def test_long_passages_of_one_or_two_lines_go_too(spark):
    one, two, short = prose(1, 51, 51), prose(2, 52, 26), prose(3, 50, 25)
    texts = [f"{one}\nfirst", f"{two}\nsecond", short, f"third\n  {one}", f"fourth\n{two}", one, two, short,
             f"fifth\n{one}\n\n{two}\nsixth"]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [*texts[:3], "third", "fourth", "", "", short, "fifth\n\nsixth"]
    assert [r["removed_lines"] for r in rows] == [0, 0, 0, 1, 2, 1, 2, 0, 3]


def test_signatures_estimate_weighted_similarity():
    hashes, rng, errors = near_duplicates.WordHashes(), random.Random(4), []
    for _ in range(20):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice((20, 150)))] * rng.randint(1, 9)
        other = list(words) + words[:len(words) // 3]
        other[rng.randrange(len(other))] = "new"
        bags = [near_duplicates.shingle_bag(" ".join(x), hashes) for x in (words, other)]
        a, b = (Counter(zip(*[x[i:] for i in range(5)])) for x in (words, other))
        exact = (a & b).total() / (a | b).total()
        assert abs(near_duplicates.similarity(*bags) - exact) < 1e-9
        one, two = near_duplicates.bag_signatures(bags, 2048)
        errors.append((one == two).mean() - exact)
    assert abs(np.mean(errors)) < 0.01 and max(map(abs, errors)) < 0.06


def classes_by_all_pairs(texts):
    bags = [Counter(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    found = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((found[i], found[j]))
                found = [low if x == high else x for x in found]
    return found


def test_links_between_texts_unlike_the_hubs_are_found(spark, monkeypatch):
    """Twenty pairs of near copies share buckets, but each pair is too unlike the others for a link."""
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    source, texts = prose(90, 300).split(), []
    for pair in range(20):
        words = list(source)
        for at in range(pair % 4, 300, 42):
            words[at] = f"pair{pair}"
        texts.append(" ".join(words))
        words[150] = "changed"
        texts.append(" ".join(words))
    wanted = classes_by_all_pairs(texts)
    assert len(set(wanted)) == 20
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in rows] == wanted


def test_near_duplicate_classes_match_all_pairs(spark):
    rng, texts = random.Random(5), []
    for seed in range(12):
        words = prose(seed, 150).split()
        texts.append(" ".join(words))
        for _ in range(seed % 4):
            changed = list(words)
            changed[rng.randrange(150)] = "changed"
            texts.append(" ".join(changed))
    texts += texts[:3] + [prose(70, 150)]
    docs, wanted = documents(spark, texts), classes_by_all_pairs(texts)
    rows = near_duplicates.near_duplicate_classes(docs).orderBy("doc_id").collect()
    assert [r["class_id"] for r in rows] == wanted
    kept = near_duplicates.keep_one_per_class(docs.unionByName(docs)).orderBy("doc_id")
    assert [r["doc_id"] for r in kept.collect()] == sorted(set(wanted)) and kept.columns == docs.columns


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [(i, prose(100 + i, 20 + i)) for i in range(40)]
    texts, wanted = [prose(900)], set()
    for item, text in items:
        words = text.upper().split()
        for _ in range(item % 4):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice(([], ["new"], [words[at], "more"]))
        wanted.add((len(texts), item))
        texts.append(" ".join([prose(item, 40), *words, prose(item + 50, 40)]))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmark_items(documents(spark, texts), table).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert found <= wanted and len(found) >= 0.97 * len(wanted)
    assert {(d, i) for d, i in wanted if i % 4 == 0} <= found


def test_language_model_is_exact_and_beats_single_words(spark):
    texts = [prose(i, 200, stem="ab"[i % 2]).replace("\n", " ") for i in range(40)]
    docs = documents(spark, texts).selectExpr("*", "doc_id % 7 = 2 AS held_out")
    rows = language_model.score_texts(docs, states=2, passes=8, classes=64).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*t.split(), ""])
    total, words = counts.total(), len(counts)
    for r in rows:
        tokens = [*texts[r["doc_id"]].split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + words + 1)) for w in tokens)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert r["train_tokens"] == total and math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert sum(r["score"] - r["base_score"] for r in rows if r["held_out"]) > 0


def test_more_passes_than_usual_bring_little(spark):
    texts = [prose(i, 200, stem="ab"[i % 2]) for i in range(40)]
    docs = documents(spark, texts).selectExpr("*", "false AS held_out")

    def per_token(**more):
        rows = language_model.score_texts(docs, **more).collect()
        return sum(r["score"] for r in rows) / sum(r["n_tokens"] for r in rows)

    assert abs(per_token() - per_token(passes=12)) < 0.01


def test_forward_recursion_equals_the_sum_over_all_paths():
    model = language_model.HiddenMarkovModel.untrained(2, np.array([3.0, 2.0, 1.0]))
    seen = np.array([0, 2, 1, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.emits[path[0], seen[0]]
        for a, b, word in zip(path, path[1:], seen[1:]):
            chance *= model.moves[a, b] * model.emits[b, word]
        total += chance
    found = model.log10_likelihoods(seen, np.array([0]), np.array([4]))
    assert math.isclose(found[0], math.log10(total), rel_tol=1e-9)


def test_letter_runs_hold_all_letters_and_take_little_longer_than_words():
    signs = [chr(i) for i in range(0x110000)]
    assert language_id.letter_runs(" ".join(signs)) == [c for c in signs if c.isalpha()]
    assert language_id.letter_runs("x²y a_b ½ né٣Ⅷz") == ["x", "y", "a", "b", "né", "z"]
    assert language_id.letter_runs("½ 12 _") == language_id.letter_runs("") == []
    text = "plain words and größere Wörter " * 10_000

    def seconds(work):
        return min(timeit.repeat(lambda: work(text), timer=time.process_time, number=1, repeat=5))

    assert seconds(language_id.letter_runs) < 5 * seconds(re.compile(r"\w+").findall)


def test_classifiers_on_held_out_texts(spark):
    stems = {"en": "the", "de": "und"}
    rows = [(i, prose(i, 60, stem=stems[lang]) + (" scoundrelly" if i % 3 == 0 else ""), lang, "a", 0)
            for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    train, test = docs.filter("doc_id < 80"), docs.filter("doc_id >= 80")
    found = language_id.identify_languages(test, language_id.learn_languages(train)).collect()
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in found)
    signs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate(("½ ² ①", "x²", "Ⅷ ٣"))], SCHEMA)
    none = language_id.identify_languages(signs, language_id.learn_languages(train)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in none] == [True, False, True]
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    scores = toxicity.score_toxicity(test, toxicity.learn_toxicity(train, labels)).collect()
    assert all(r["predicted"] == (r["doc_id"] % 3 == 0) for r in scores)
