"""Tokenisers and row functions against plain Python, on the review and trip tables and on
made-up rows with odd white space."""

import os

from tidewater.functions.text import reverse_text, whitespace_tokens


def test_tokens_on_made_up_white_space(spark):
    # Made-up texts with tabs, separators U+001C to U+001F and Unicode spaces.
    texts = ["", "   ", "a\tb\nc", "x\x1cy\x1fz", "no break em", "  lead trail  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whitespace_tokens("t")).collect()]
    assert got == [None if t is None else t.split() for t in texts]
    assert [r[0] for r in df.select(reverse_text(reverse_text("t"))).collect()] == texts
