"""Telling whole, valid JSON objects from text that merely starts like one.

Spark's JSON functions read the first value of a text and ignore what follows it, and they
take single quotes. A text is one valid object only if it still parses as the sole element of an
array and as a member of an object: whatever closes one of the two wrappers early breaks the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def json_object(text: str | Column) -> Column:
    """The text if it is exactly one valid JSON object, white space around it allowed, else null."""
    text = F.col(text) if isinstance(text, str) else text
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", STRICT)["value"]
    return F.when(text.rlike(r"^\s*\{") & (F.size(element) == 1) & element[0].isNotNull() & member.isNotNull(), text)
