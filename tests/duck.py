"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["customers", "cards", "card_transactions", "cards_processor_a", "cards_processor_b",
          "code_equivalences", "financial_rules", "tx_anomalies", "card_feed_versions", "card_links"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 4)) if isinstance(x, float) else repr(x)) for x in row)


def differences(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets, floats within ``rel``."""
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(sorted(got, key=_key), sorted(want, key=_key)):
        for u, v in zip(a, b):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return f"{a} != {b}"
            elif u != v:
                return f"{a} != {b}"
    return None


def check(df, con, sql: str) -> None:
    res = con.execute(sql)
    columns = [d[0] for d in res.description]
    want = [tuple(norm(v) for v in r) for r in res.fetchall()]
    assert df.columns == columns
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    diff = differences(got, want)
    assert diff is None, diff
