"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", "")
    return ("s", v)


def _key(row):
    out = []
    for tag, v in row:
        if tag == "n":
            out.append((tag, float(f"{v:.6g}")))
        else:
            out.append((tag, v))
    return tuple(out)


def _same(a, b) -> bool:
    for (ta, va), (tb, vb) in zip(a, b):
        if ta != tb:
            return False
        if ta == "n":
            if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif va != vb:
            return False
    return True


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in rows_of(df)]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _same(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
