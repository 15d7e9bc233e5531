"""Compare a Spark DataFrame with the rows DuckDB returns for reference SQL.

Both sides are turned into sorted lists of normalised tuples: doubles are
rounded, timestamps compared in UTC, arrays compared element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

TABLES = ["car_evaluations", "car_csv_lines", "price_requests", "price_bands"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if False else v
    return v


def normalise(rows: Iterable[tuple], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, digits: int = 6) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"{len(a)} vs {len(b)} rows; only in spark: {sorted(sa - sb, key=str)[:3]}; "
            f"only in sql: {sorted(sb - sa, key=str)[:3]}")
