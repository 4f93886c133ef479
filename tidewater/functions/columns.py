"""Column expressions for cleansing and keys.

All of these are built from Spark's own functions, so they run inside whole-stage code
generation and can be pushed around by the optimizer.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent,
# no thousands separator. It ends in \z because $ also matches before a final line break.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, data_type: str = "double") -> Column:
    """Read text as a number, ignoring leading and trailing spaces.

    Anything that is not a plain decimal number after trimming (empty, ``n/a``, a thousands
    comma, NULL) becomes NULL; with ANSI mode on or off the result is the same.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(data_type))


# Digits grouped by thousands separators, e.g. 1,250 or 12,345,678.50.
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?\z"


def parse_money(c: Column | str, symbol: str = "$", lenient: bool = False) -> Column:
    """Money text such as ``$1250.50`` or ``$ 85.00`` as ``decimal(10,2)``.

    Every currency symbol is removed, the rest is trimmed and must be a plain decimal number;
    otherwise the value is NULL (this includes ``$1,250.50`` and ``TBD``). With ``lenient``,
    correctly grouped thousands separators are accepted too (``$1,250.50`` is 1250.50, while
    ``1,25`` stays NULL).
    """
    stripped = F.trim(F.replace(_col(c), F.lit(symbol), F.lit("")))
    if lenient:
        stripped = F.when(stripped.rlike(GROUPED_NUMBER), F.replace(stripped, F.lit(","), F.lit(""))).otherwise(stripped)
    return parse_number(stripped, "decimal(10,2)")


def text_flag(c: Column | str, true_text: str = "t", false_text: str = "f") -> Column:
    """``t``/``f`` text as a boolean; anything else, including NULL and empty, is NULL."""
    c = _col(c)
    return F.when(c == true_text, F.lit(True)).when(c == false_text, F.lit(False))


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic 32-hex-digit key of several columns.

    Each value is cast to text and written with its length in front (``5:hello``); NULL is
    written as ``~``. The encoding is injective, so rows that differ in any column (NULL included)
    never share a key, and rows equal in all of them always do.
    """
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(
            F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("~"))
        )
    return F.md5(F.concat_ws("|", *parts))


def shorten(c: Column | str, width: int = 50, marker: str = "...") -> Column:
    """Text longer than ``width`` characters cut to ``width`` and followed by ``marker``."""
    c = _col(c)
    return F.when(F.char_length(c) > width, F.concat(F.substring(c, 1, width), F.lit(marker))).otherwise(c)


def changed(a: Column, b: Column) -> Column:
    """True when two values differ, NULL being equal only to NULL."""
    return ~a.eqNullSafe(b)


def ntz_literal(at: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = at.isoformat(sep=" ") if isinstance(at, datetime) else str(at)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(day: date | str) -> Column:
    """A ``date`` literal."""
    return F.lit(day.isoformat() if isinstance(day, date) else str(day)).cast("date")


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 read off a timestamp's wall clock.

    Built from the date, hour, minute and seconds fields, so no session time zone takes part:
    two different ``timestamp_ntz`` values never compare equal, even inside a daylight-saving
    gap of the session's zone.
    """
    c = _col(c)
    day = F.unix_date(F.to_date(c)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
