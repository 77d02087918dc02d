"""Spark's parsing of raw strings against a plain Python statement of the same rules."""

import datetime as dt
import math
import random
import re

from candlewick.functions import parsing

NUMBER = re.compile(r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))")
DATETIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?Z?)?")


def python_measure(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return None
    return float(t)


def python_datetime(s):
    if s is None:
        return None
    m = DATETIME.fullmatch(s.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, se, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0))
    except ValueError:
        return None
    micros = int((frac or "")[:6].ljust(6, "0")) if frac else 0
    return base + dt.timedelta(microseconds=micros)


def _numbers(rng, n):
    pieces = ["0", "1", "9", "12", "007", ".", "e", "E", "+", "-", " ", "inf", "Infinity", "nan", ",", "x", "d", "٣"]
    return [None] + ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(n)]


def _datetimes(rng, n):
    out = [None]
    for _ in range(n):
        y = rng.choice(["2026", "2024", "0999", "26"])
        mo = rng.choice(["01", "02", "12", "13", "00", "1"])
        d = rng.choice(["01", "28", "29", "30", "31", "00"])
        t = rng.choice(["", " 00:00:00", "T23:59:59", " 24:00:00", " 12:60:00", " 01:02:03.5", "T01:02:03.1234567Z", " 1:02:03"])
        pad = rng.choice(["", " ", "\t"])
        out.append(pad + f"{y}-{mo}-{d}" + t + rng.choice(["", "Z", " "]))
    return out


def test_measures_follow_the_rules(spark):
    rng = random.Random(7)
    values = _numbers(rng, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = dict(df.select("i", parsing.parse_measure("s").alias("v")).collect())
    for i, v in enumerate(values):
        want = python_measure(v)
        if want is None or got[i] is None:
            assert got[i] == want, (v, got[i], want)
        elif math.isinf(want):
            assert got[i] == want
        else:
            assert math.isclose(got[i], want, rel_tol=1e-15), (v, got[i], want)


def test_datetimes_follow_the_rules(spark):
    rng = random.Random(11)
    values = _datetimes(rng, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = dict(df.select("i", parsing.parse_bar_datetime("s").alias("t")).collect())
    for i, v in enumerate(values):
        assert got[i] == python_datetime(v), (v, got[i])
