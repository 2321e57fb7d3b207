"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("text_lines", "file_genres", "weighted_node_lines", "hop_node_lines", "link_lines")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows: list[tuple], digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(df: DataFrame, tables_dir: str, sql: str, digits: int = 12, rel_tol: float = 1e-9) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    got = multiset(spark_rows(df), digits)
    want = multiset(expected, digits)
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra, rel_tol)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def _key(row: tuple) -> tuple:
    return tuple(v for v in row if not isinstance(v, float))


def _close(a: tuple, b: tuple, rel_tol: float) -> bool:
    return all(
        math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


def _pair_close(missing: Counter, extra: Counter, rel_tol: float) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only in floating-point rounding."""
    by_key: dict[tuple, list[tuple]] = {}
    for row, n in extra.items():
        by_key.setdefault(_key(row), []).extend([row] * n)
    still_missing: Counter = Counter()
    for row, n in missing.items():
        for _ in range(n):
            candidates = by_key.get(_key(row), [])
            hit = next((c for c in candidates if _close(row, c, rel_tol)), None)
            if hit is None:
                still_missing[row] += 1
            else:
                candidates.remove(hit)
    still_extra = Counter(r for rows in by_key.values() for r in rows)
    return still_missing, still_extra
