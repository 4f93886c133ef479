"""Row-at-a-time Python forms of a few column functions.

Jobs use the built-in expressions (``F.concat``, ``+``, ``F.reverse``,
``regexp_extract_all``), which stay in the JVM. These Python versions exist to show what each
built-in replaces and to check that both give identical values; every one returns NULL for a
NULL input.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType


def _concat_dash(a, b):
    if a is None or b is None:
        return None
    return f"{a}-{b}"


def _add(a, b):
    if a is None or b is None:
        return None
    return float(a) + float(b)


def _reverse(s):
    return None if s is None else s[::-1]


def _split_words(s):
    return None if s is None else s.split()


concat_dash_udf = F.udf(_concat_dash, StringType())
add_udf = F.udf(_add, DoubleType())
reverse_udf = F.udf(_reverse, StringType())
split_words_udf = F.udf(_split_words, ArrayType(StringType()))
