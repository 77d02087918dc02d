"""Column expressions over provider payload bodies.

A payload body is one JSON document per row. It is parsed once with
``from_json`` into a map, which keeps the document's entry order, and every
later step works on arrays inside that row: flattening, choosing the
second-latest entry, or sorting a history never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.json_text import json_object
from candlewick.functions.parsing import MEASURES

# Member names and field labels used by the quote provider.
INTRADAY_SERIES = "Time Series Crypto (60min)"
DAILY_SERIES = "Time Series (Digital Currency Daily)"
DAILY_LABELS = {
    "open": "1a. open (USD)",
    "high": "2a. high (USD)",
    "low": "3a. low (USD)",
    "close": "4a. close (USD)",
    "volume": "5. volume",
    "cap": "6. market cap (USD)",
}
# Intraday field names carry a prefix of this many characters ("1. open").
FIELD_PREFIX_LENGTH = 3

_FIELDS = T.MapType(T.StringType(), T.StringType())


def series_schema(member: str) -> T.StructType:
    return T.StructType([T.StructField(member, T.MapType(T.StringType(), _FIELDS))])


def parse_series(body: Column, member: str) -> Column:
    """The member's map from entry key to field map; null for bodies without it or invalid JSON."""
    return F.from_json(json_object(body), series_schema(member))[member]


def strip_prefix(name: Column) -> Column:
    """A field name without its first three characters."""
    return F.substring(name, FIELD_PREFIX_LENGTH + 1, 1 << 30)


def last_field(fields: Column, name: str) -> Column:
    """The value of the last field whose stripped name is ``name``, or null.

    Filtering the entries keeps the later of two names that coincide once
    stripped, without building a map with duplicate keys.
    """
    matching = F.filter(F.map_entries(fields), lambda e: strip_prefix(e["key"]) == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def intraday_entries(body: Column) -> Column:
    """The intraday series as ``array<struct<ts, datetime, open .. volume>>`` in body order.

    ``ts`` is the entry key read as ``yyyy-MM-dd HH:mm:ss`` (null if it is not),
    used only to order entries; ``datetime`` and the fields stay as written.
    """
    series = parse_series(body, INTRADAY_SERIES)
    return F.transform(
        F.map_entries(series),
        lambda e: F.struct(
            F.try_to_timestamp(e["key"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
            e["key"].alias("datetime"),
            *[last_field(e["value"], m).alias(m) for m in MEASURES],
        ),
    )


def daily_entries(body: Column) -> Column:
    """The daily series as ``array<struct<date, open .. volume, cap>>`` in body order."""
    series = parse_series(body, DAILY_SERIES)
    return F.transform(
        F.map_entries(series),
        lambda e: F.struct(
            e["key"].alias("date"),
            *[F.try_element_at(e["value"], F.lit(label)).alias(name) for name, label in DAILY_LABELS.items()],
        ),
    )
