"""Shared fixtures: one local Spark session, data folders and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from holdwise.session import build_session

TABLES = ("trip_sequences", "risk_scores", "hold_requests", "risk_scenarios", "cost_cases", "feed_lines")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="holdwise-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="holdwise-test-ckpt-"))
    out = tempfile.mkdtemp(prefix="holdwise-test-out-")
    session.conf.set("spark.holdwise.outputDir", out)
    yield session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_match(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within tolerance), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                if not math.isclose(u, float(w), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
            elif isinstance(w, float) and isinstance(u, int) and not isinstance(u, bool):
                if not math.isclose(float(u), w, rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} vs {w!r}"
            elif u != w:
                return f"row {i} col {j}: {u!r} vs {w!r}\n{x}\n{y}"
    return None


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """Compare a Spark result with a DuckDB query over the same tables, by column name."""
    cols = df.columns
    rel = con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    if missing:
        return f"SQL result lacks columns {missing}"
    left = [tuple(r) for r in df.select(*cols).collect()]
    right = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    return rows_match(left, right)
