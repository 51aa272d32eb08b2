"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math

import duckdb

TABLES = ("minute_bars", "trades", "quotes", "bar_csv_lines", "instruments", "venues")


def duckdb_rows(data_dir: str, sql: str):
    """Column names and rows (plain Python values) of a DuckDB statement."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (5, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, 0)
        if math.isinf(v):
            return (2, v)
        return (3, float(f"{v:.7g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rtol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rtol, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rtol: float = 1e-7):
    """Same column names and the same multiset of rows (floats within ``rtol``)."""
    (acols, arows), (ecols, erows) = actual, expected
    assert acols == ecols, (acols, ecols)
    assert len(arows) == len(erows), f"{len(arows)} rows, expected {len(erows)}"
    a = sorted(arows, key=lambda r: tuple(_key(v) for v in r))
    e = sorted(erows, key=lambda r: tuple(_key(v) for v in r))
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rtol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
