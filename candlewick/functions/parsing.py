"""Column expressions that type raw bar strings.

Raw bars carry six strings. A measure is valid when, trimmed of white space,
it is an optional sign and ASCII digits with an optional fraction and exponent,
or ``inf`` / ``infinity`` in any case (kept infinite). Blanks, ``NaN``, grouping
commas, hex, non-ASCII digits and suffixed numbers such as ``1.5d`` are invalid.

A datetime is valid when, trimmed, it is ``yyyy-MM-dd`` (midnight) or
``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` between the parts, optional
fractional seconds and an optional trailing ``Z``, and names a real calendar
time with hours 0 to 23. It is read as UTC (see :mod:`candlewick.session`).

Everything here is a built-in expression, so it stays inside whole-stage code
generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("open", "high", "low", "close", "volume")

# Accepted number text, white space around it allowed: signed decimal with
# optional exponent, or inf/infinity in any case.
NUMBER_PATTERN = (
    r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"
)

# Accepted datetime text, white space around it allowed: a date alone, or a
# date, a space or T, a time, optional fractional seconds and an optional Z.
DATE_ONLY_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"
DATE_TIME_PATTERN = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:(\.[0-9]{1,6})[0-9]*)?Z?\s*$"
)
# The strict parse alone would also take signed years and years of five digits.
FOUR_DIGIT_YEAR = "^[0-9]{4}-"
CANONICAL_DATETIME = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The string with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_measure(c: str | Column) -> Column:
    """A raw measure string as a double, or null when it is not valid.

    One anchored pattern match gates the cast; the cast itself ignores the
    surrounding white space the pattern allows.
    """
    x = _col(c)
    return F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))


def canonical_datetime(c: str | Column) -> Column:
    """Rewrite an accepted datetime shape as ``yyyy-MM-dd HH:mm:ss[.ffffff]``.

    Fractions beyond microseconds are truncated. Other text is left as it is
    and then fails the strict parse in :func:`parse_bar_datetime`.
    """
    date_only = F.regexp_replace(_col(c), DATE_ONLY_PATTERN, "$1 00:00:00")
    return F.regexp_replace(date_only, DATE_TIME_PATTERN, "$1 $2$3")


def parse_bar_datetime(c: str | Column) -> Column:
    """A raw datetime string as a UTC timestamp, or null when it is not valid.

    The strict parse rejects impossible days and hours outside 0 to 23.
    """
    text = canonical_datetime(c)
    return F.when(text.rlike(FOUR_DIGIT_YEAR), F.try_to_timestamp(text, F.lit(CANONICAL_DATETIME)))


def parse_date(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` string (trimmed) as a date, or null when it is not a real date."""
    t = trimmed(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )


def is_finite(c: str | Column) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_finite(*cols: str | Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond
