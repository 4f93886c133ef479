"""Conversation tries, spelling variants and page texts against brute force and hand-made pages."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.rows import odd_documents
from tidewater.llm import spelling
from tidewater.llm.html_text import extract_main_texts, main_text
from tidewater.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def trie_by_hand(talks):
    nodes = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(node))
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_of_made_up_conversations(spark):
    """Chat turns made up for the test: shared beginnings, copies, and some longer than a block of columns."""
    rng, talks = random.Random(3), {}
    for conv in range(60):
        start = talks[rng.randrange(conv)] if conv and rng.random() < 0.7 else []
        talks[conv] = start[:rng.choice((3, 8, 16, 99))] + [
            (rng.choice(("user", "")), rng.choice(("", "a", "hé", "long text"))) for _ in range(rng.choice((0, 1, 2, 9)))]
    rows = [(c, i, role or None, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], TURNS)
    extra = turns.selectExpr("*", "'x' AS node", "'x' AS depth", "'x' AS top")
    found = prefix_trie(extra, spark.createDataFrame([(c,) for c in talks], "conv_id bigint")).collect()
    assert {tuple(r) for r in found} == trie_by_hand(talks) and len(found) == len({tuple(r) for r in found})


def test_turns_without_a_number_come_first_and_repeated_ones_count(spark):
    rows = [(1, 2, "user", "b"), (1, 2, "user", "b"), (1, None, "user", "a")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == trie_by_hand({1: [("user", "a"), ("user", "b"), ("user", "b")]})
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def near_by_hand(a, b):
    def cut(word):
        return {word[:i] + word[i + 1:] for i in range(len(word))}

    return a != b and (a in cut(b) or b in cut(a) or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1))


@pytest.mark.parametrize("subtree", [20_000, 40, 8])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, subtree):
    """Small subtrees make the search use deep ones, and cut those of words with equal letters into parts."""
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
    rng = random.Random(7)
    words = {"".join(rng.choice("enéx日") for _ in range(rng.choice((1, 3, 4, 5)))): rng.choice((1, 2, 9, 60)) for _ in range(150)}
    words |= {"e" * 3000: 5, "e" * 2999 + "n": 30}
    expected = {}
    for word, n in words.items():
        near = [w for w in words if near_by_hand(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        expected[word] = (best if near and words[best] >= 5 * n else None, len(near))
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    rows = spelling.spelling_variants(table.selectExpr("*", "'x' AS form", "1 AS part")).collect()
    assert {r["word"]: (r["form"], r["n_near"]) for r in rows} == expected and len(rows) == len(words)
    for row in rows:
        last = row["word"]
        while expected[last][0]:
            last = expected[last][0]
        assert row["root"] == last and row["form_n"] == words.get(row["form"])


def test_words_of_odd_documents(spark):
    words = spelling.words_in_texts(odd_documents(spark, word="x")).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in words} == {1: 360, 2: 120, None: 120, 6: 30_000, 7: 1, 9: 2}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


# Pages made up for the test.
ARTICLE = "<h1>A &amp; B</h1><p>First <b>bold</b>ly  told\nstory of some length, with several words in it.<p>End.</p>"
PAGES = [
    (f"<nav><a href='/'>Home</a></nav><div class='ad'>Buy this now, it is very good and cheap</div><article>{ARTICLE}</article>"
     "<footer>&copy; us</footer>", "A & B First boldly told story of some length, with several words in it. End."),
    (f"<body class='no-sidebar'><div id=site-header>Site</div><div class=text>{ARTICLE}<aside>Aside</aside></div>"
     "<ul><li><a>One</a><li><a>Two</a></ul><section class='reader-comments'><article>I liked this text a lot, thanks!"
     "</article></section>", "A & B First boldly told story of some length, with several words in it. End."),
    ("<main><article><header><h1>Title</h1></header>Line<br>break<form>Name <input></form><script>if (a < b) '</p>'</script>"
     "<p hidden>secret</p><p>caf&eacute;&nbsp;&#x41;</p></article></main>", "Title Line break café A"),
    ("just text", "just text"), ("", ""), (None, ""), ("<nav>only a menu</nav>", ""),
    ("<![if !IE]>a<![endif]><![foo[ x ]]> </b></div>b", "a b"), ("<p>" + "word " * 200_000, ("word " * 200_000).strip()),
]


@pytest.mark.parametrize("at", range(len(PAGES)))
def test_main_text_of_made_up_pages(at):
    html, text = PAGES[at]
    assert main_text(html or "") == text


def test_pages_table_with_odd_rows(spark):
    rows = [(i, None if i % 2 else f"u{i}", html, "x") for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id bigint, url string, html string, text string")
    found = extract_main_texts(pages).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found) == sorted(
        (i, text, len(text)) for i, text in [*enumerate(t for _, t in PAGES), (0, PAGES[0][1])])
    assert extract_main_texts(pages.limit(0)).count() == 0
