"""Message envelopes on the bar topic.

A message value is UTF-8 JSON ``{"format": TAG, "data": BARS}``, where ``data``
is one bar object (``hour``) or a list of bars (``train``), and the key is the
symbol as UTF-8. Decoding parses ``data`` as text first and then as a list of
bars, which wraps a lone object into a list of one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.json_text import json_object
from candlewick.functions.parsing import MEASURES

HOUR = "hour"
TRAIN = "train"
RAW_BAR_FIELDS = ("datetime", *MEASURES)
RAW_BAR = T.StructType([T.StructField(f, T.StringType()) for f in RAW_BAR_FIELDS])
ENVELOPE = T.StructType(
    [T.StructField("format", T.StringType()), T.StructField("data", T.StringType())]
)


def value_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else null."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object."""
    return json_object(text).isNotNull()


def envelope(text: Column) -> Column:
    """``struct<format, data>`` with ``data`` kept as JSON text."""
    return F.from_json(text, ENVELOPE)


def envelope_bars(data: Column) -> Column:
    """The bars of an envelope's ``data`` text as ``array<raw bar>``; an object becomes one bar."""
    return F.from_json(data, T.ArrayType(RAW_BAR))


def key_symbol(key: Column, default_symbol: str | None = None) -> Column:
    """The message key as a symbol; a null key means ``default_symbol``."""
    symbol = key.cast("string")
    return symbol if default_symbol is None else F.coalesce(symbol, F.lit(default_symbol))


def encode_key(symbol: Column) -> Column:
    return F.encode(symbol, "UTF-8")


def encode_value(fmt: Column, data: Column) -> Column:
    """UTF-8 JSON of ``{format, data}``, writing null fields as ``null``."""
    return F.encode(
        F.to_json(F.struct(fmt.alias("format"), data.alias("data")), {"ignoreNullFields": "false"}),
        "UTF-8",
    )


def number_text(x: Column) -> Column:
    """A double as decimal text that reads back to the same double.

    Spark's cast to string writes the shortest representation that round-trips
    (``1.0E-4`` style for small and large magnitudes), which JSON readers and
    the bar parser both accept.
    """
    return x.cast("string")


def datetime_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, keeping any fraction of a second."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(micros == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
