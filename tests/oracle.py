"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["song_files", "listen_events", "event_rows", "riders", "stations", "trips", "payments",
          "agencies", "employees", "payroll"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, None)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 6))
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        x, y = a[1], b[1]
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    return a == b


def compare(df, root: str, sql: str, ordered: bool = False, key_count: int | None = None) -> list[str]:
    """Return a list of differences (empty when the results agree).

    Rows are compared as multisets; with ``ordered`` the Spark row order must
    match the oracle's order on the first ``key_count`` columns as well.
    """
    problems = []
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, rows = duckdb_rows(root, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} oracle {cols}")
        return problems
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in rows]
    if len(a) != len(b):
        problems.append(f"row count differs: spark {len(a)} oracle {len(b)}")
    if ordered:
        k = key_count or len(cols)
        ka = [r[:k] for r in a]
        kb = [r[:k] for r in b]
        if len(ka) == len(kb) and not all(all(_close(x, y) for x, y in zip(r1, r2)) for r1, r2 in zip(ka, kb)):
            problems.append("row order differs")
    sa, sb = sorted(a, key=repr), sorted(b, key=repr)
    if len(sa) == len(sb):
        for r1, r2 in zip(sa, sb):
            if not all(_close(x, y) for x, y in zip(r1, r2)):
                problems.append(f"row differs: spark {r1} oracle {r2}")
                if len(problems) > 5:
                    break
    return problems
