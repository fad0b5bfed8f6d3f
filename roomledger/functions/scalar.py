"""Scalar column functions.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strict text form of a day: four-digit year, two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_first_run(price) -> Column:
    """The first run of ASCII digits of a price text, as an int.

    This is the warehouse's historical price rule: '$85.00' gives 85 and
    '$1,250.00' gives 1 (the thousands separator ends the run).  Null when the
    text is null or holds no digit; never fails.
    """
    digits = F.regexp_extract(_col(price), r"([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def price_full_amount(price) -> Column:
    """The whole amount of a price text: '$' and ',' removed, truncated to whole units.

    '$1,250.00' gives 1250.  Null when the text is null, holds no digit, or is
    not a plain number once the symbols are removed.
    """
    p = _col(price)
    plain = F.regexp_replace(p, r"[$,]", "")
    amount = plain.try_cast("decimal(38,6)")
    return F.when(p.rlike("[0-9]"), amount.try_cast("int"))


def parse_ymd(text) -> Column:
    """A 'yyyy-MM-dd' text as a date; null when null or in any other form.

    The cast accepts looser forms ('2025-3-1', a time suffix, blanks); the
    date is kept only when its canonical text equals the input, which holds
    exactly for four-digit years with two-digit month and day.
    """
    t = _col(text)
    day = t.try_cast("date")
    return F.when(day.cast("string") == t, day)


def whole_word(text, word: str) -> Column:
    """``word`` when it occurs in ``text`` as a whole word (case-sensitive), else null."""
    found = F.regexp_extract(_col(text), r"\b(" + word + r")\b", 1)
    return F.when(found != "", found)


def recode(code, mapping: dict[str, str]) -> Column:
    """Map exact code values to labels; anything else (other case, null) gives null."""
    expr = None
    for value, label in mapping.items():
        expr = (F.when(_col(code) == value, F.lit(label)) if expr is None
                else expr.when(_col(code) == value, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def differs_any(left: list[Column], right: list[Column]) -> Column:
    """True when some pair is non-null on both sides and differs.

    SQL's three-valued ``a != b`` is unknown when either side is null, so a
    change to or from null alone is not seen.  The warehouse's change feeds
    have always been merged under this rule.
    """
    tests = [F.coalesce(a != b, F.lit(False)) for a, b in zip(left, right)]
    return reduce(lambda x, y: x | y, tests)


def differs_any_null_safe(left: list[Column], right: list[Column]) -> Column:
    """True when some pair differs, treating null as a value (null equals null)."""
    tests = [~a.eqNullSafe(b) for a, b in zip(left, right)]
    return reduce(lambda x, y: x | y, tests)


def attr_or_star(c) -> Column:
    """Aggregate: the group's value when it has exactly one distinct non-null value, else '*'."""
    x = _col(c)
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.lit("*"))


def percent_text(pct) -> Column:
    """A percentage as text with two decimals and a percent sign ('37.50%')."""
    return F.format_string("%.2f%%", _col(pct).cast("double"))


# Markup line breaks in review comments: '<br/>' or '<br />', any case.
_BREAK = r"(?i)<br ?/>"
# Unicode white space, plus the ASCII separators U+001C..U+001F that Python's
# str.strip also removes.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def clean_comment(text) -> Column:
    """Review text for display: markup breaks become newlines, edges trimmed, empty becomes null."""
    t = F.regexp_replace(_col(text), _BREAK, "\n")
    t = F.regexp_replace(t, _EDGE_SPACE, "")
    return F.when(t != "", t)
