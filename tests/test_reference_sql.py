"""The loader that assembles reference statements from the SQL files beside the jobs."""

import duckdb
import pytest

from candlewick.plans import reference


def test_dependencies_become_common_table_expressions():
    sql = reference.reference_sql("scaled_close_samples")
    assert sql.startswith("WITH typed_bar_records AS (")
    for name in ("clean_bars", "finite_clean_bars"):
        assert f"{name} AS (" in sql
    assert "@measure" not in sql and "@datetime" not in sql


def test_typing_tokens_follow_the_parsing_rules():
    con = duckdb.connect()
    sql = reference._expand(
        "SELECT @measure(a) AS m, @datetime(b) AS d FROM (VALUES (' 1e3 ', '2026-03-01T05:00:00.25Z'), "
        "('1,000', '2026-02-30'), ('inf', ' 2026-03-01 ')) t(a, b)"
    )
    rows = con.sql(sql).fetchall()
    assert rows[0][0] == 1000.0 and rows[0][1].isoformat() == "2026-03-01T05:00:00.250000"
    assert rows[1] == (None, None)
    assert rows[2][0] == float("inf") and rows[2][1].isoformat() == "2026-03-01T00:00:00"


def test_cycles_are_reported(monkeypatch):
    texts = {"a": "-- needs: b\nSELECT 1", "b": "-- needs: a\nSELECT 2"}
    monkeypatch.setattr(reference, "sql_text", lambda n: texts[n])
    with pytest.raises(ValueError):
        reference.reference_sql("a")
