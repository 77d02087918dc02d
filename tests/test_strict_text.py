"""Texts that look valid at first sight: JSON with something behind it, datetimes with odd digits or signs."""

import pytest
from pyspark.sql import functions as F

from candlewick.functions.json_text import json_object
from candlewick.functions.parsing import parse_bar_datetime


@pytest.mark.parametrize("kind", ["valid", "invalid"])
def test_only_whole_json_objects_pass(spark, kind):
    texts = {
        "valid": ['{"a": 1}', ' {"a": {"b": [1, "x"]}} \n', "{}", '{"a": null}'],
        "invalid": ["{'a': 1}", '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{}] x", "{}} x", '{"a": 1', "[1]", "1", "", None],
    }[kind]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", json_object("text").alias("kept")).collect()
    assert [r.kept for r in rows] == [r.text if kind == "valid" else None for r in rows]


def test_datetimes_with_odd_digits_or_signs_are_invalid(spark):
    wrong = ["2026-01-01 12:00:005", "2026-01-01 12:00:00123Z", "+12026-01-01 00:00:00", "-2026-01-01 00:00:00", "12026-01-01 00:00:00"]
    right = ["2026-01-01 12:00:00.1234567Z", "2026-01-01T12:00:00", " 2026-01-01 "]
    rows = spark.createDataFrame([(t,) for t in wrong + right], "text string").select(parse_bar_datetime("text").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False] * len(wrong) + [True] * len(right)
