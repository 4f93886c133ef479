"""Properties over generated inputs: each example is a batch of made-up strings sent through
Spark once and compared with a plain Python statement of the same rule."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions.columns import parse_money, surrogate_key
from tidewater.functions.text import whitespace_tokens, words_of_text

# Characters Java and Python lower-case alike: ASCII, accented and Greek/Cyrillic letters,
# digits, punctuation, separators and several kinds of white space.
ALPHABET = (
    "abcXYZ eE.,!?$-'\"019" "\t\n\r\x0b\x0c\x1c\x1d\x1e\x1f  　"
    "éÉüÜßİΩωЖж́"
)
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)
SETTINGS = settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_words(body: str) -> list[str]:
    words = []
    for token in re.split(r"[. ]", body):
        word = token.strip(" ").lower()
        if re.search("[a-z]", word):
            words.append(word)
    return words


@SETTINGS
@given(texts)
def test_word_rules_match_python(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = sorted(r.word for r in words_of_text(df, "body").collect())
    assert got == sorted(w for b in bodies for w in python_words(b))


@SETTINGS
@given(texts)
def test_white_space_tokens_match_python(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "t string")
    assert [r[0] for r in df.select(whitespace_tokens("t")).collect()] == [b.split() for b in bodies]


money_texts = st.lists(
    st.one_of(
        st.decimals(min_value=-99999, max_value=99999, places=2, allow_nan=False).map(lambda d: f"${d}"),
        st.decimals(min_value=0, max_value=9999, places=3, allow_nan=False).map(lambda d: f" $ {d} "),
        st.text(alphabet="$0123456789., -abc", max_size=10),
    ),
    min_size=1,
    max_size=30,
)


def python_money(text):
    stripped = text.replace("$", "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", stripped):
        return None
    value = Decimal(stripped).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("100000000") else None


@SETTINGS
@given(money_texts)
def test_money_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(parse_money("p")).collect()]
    assert got == [python_money(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="ab|:-~1", max_size=4)),
                          st.one_of(st.none(), st.text(alphabet="ab|:-~1", max_size=4))), min_size=1, max_size=40))
def test_surrogate_keys_are_equal_exactly_for_equal_rows(spark, rows):
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    for (a, ka) in zip(rows, keys):
        for (b, kb) in zip(rows, keys):
            assert (a == b) == (ka == kb)


# Made-up keys with NULLs and repeats on both sides.
_keys = st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=12)


@SETTINGS
@given(_keys, _keys)
def test_outer_joins_in_parts_equal_spark_outer_joins(spark, left_keys, right_keys):
    from tidewater.operators.joins import outer_join_in_parts

    left = spark.createDataFrame([(k, i) for i, k in enumerate(left_keys)], "lk int, lv int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate(right_keys)], "rk int, rv int")
    for large in ("left", "right"):
        for how in ("left", "right", "full"):
            native = left.join(right, left["lk"] == right["rk"], how).select("lk", "lv", "rk", "rv")
            parts = outer_join_in_parts(left, right, "lk", "rk", how, large).select("lk", "lv", "rk", "rv")
            got = sorted(map(tuple, parts.collect()), key=str)
            assert got == sorted(map(tuple, native.collect()), key=str), (how, large)


_pick_rows = st.lists(
    st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""])),
              st.one_of(st.none(), st.integers(-1, 1))),
    min_size=1, max_size=25,
)


@SETTINGS
@given(_pick_rows)
def test_latest_per_key_matches_sorting(spark, rows):
    import datetime as dt

    from tidewater.operators.scd import latest_per_key

    base = dt.datetime(2024, 1, 1)
    data = [(k, None if u is None else base + dt.timedelta(days=u), t1, t2) for k, u, t1, t2 in rows]
    df = spark.createDataFrame(data, "k int, u timestamp_ntz, t1 string, t2 int")
    got = sorted(map(tuple, latest_per_key(df, "k", "u", ["t1", "t2"]).collect()))

    def order(r):
        # Latest time first (NULL last), then each tie column ascending with NULL last.
        return (r[1] is None, -(r[1] - base).total_seconds() if r[1] else 0, r[2] is None, r[2] or "", r[3] is None, r[3] or 0)

    expected = {}
    for r in sorted(data, key=order):
        expected.setdefault(r[0], r)
    assert got == sorted(expected.values())


def test_latest_pick_ignores_the_session_time_zone(spark):
    import datetime as dt

    from tidewater.operators.scd import latest_per_key

    # Made-up rows around a daylight-saving gap in New York (02:30 does not exist there).
    rows = [(1, dt.datetime(2024, 3, 10, 2, 30), "a"), (1, dt.datetime(2024, 3, 10, 3, 30), "b")]
    df = spark.createDataFrame(rows, "k int, u timestamp_ntz, t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        picked = latest_per_key(df, "k", "u", ["t"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.t for r in picked] == ["b"]
