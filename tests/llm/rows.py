"""Small document tables made up for the tests, with the odd rows every operator must take."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))


def prose(seed: int, words: int = 120, line: int = 12, stem: str = "w") -> str:
    rng = random.Random(seed)
    made = [f"{stem}{rng.randrange(3000)}" for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) for i in range(0, words, line))


def odd_documents(spark, **more):
    """NULLs in each column, empty, blank and long texts, repeated rows and ids, and columns ``more``."""
    texts = [
        (1, prose(1), "en", "a", 5), (1, prose(1), "en", "a", 5), (1, prose(2), None, None, None),
        (2, prose(1), "en", "b", 5), (None, prose(3), "de", None, 1), (None, None, None, None, None),
        (3, None, "en", "a", 0), (4, "", "en", "a", 0), (5, " \n\t ", "en", "a", 3), (6, LONG, "en", "a", 9),
        (7, "one", "de", "a", 3), (8, "|| 12 %%", "de", "a", 8), (9, "é ß 日本 ́ ́", "fr", "a", 8),
    ]
    names = SCHEMA + "".join(f", {name} string" for name in more)
    return spark.createDataFrame([(*row, *more.values()) for row in texts], names)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
