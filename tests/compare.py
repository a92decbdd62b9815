"""Compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ("bookings", "booking_cancellations", "driver_shifts", "vehicles", "plate_fixes", "km_sheets", "api_pages")


def duck_with_feeds(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: Sequence[str]) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) > 10 and len(str(b)) > 10 else str(a)[:10] == str(b)[:10]
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: Sequence[str] | None = None,
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns (by name), same number of rows, and row-by-row equal after
    sorting by ``key`` (or by all columns)."""
    assert list(got.columns) == list(want.columns), f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    cols = list(got.columns)
    order = [cols.index(k) for k in (key or cols)]
    g = sorted(_rows(got, cols), key=lambda r: _key(tuple(r[i] for i in order)))
    w = sorted(_rows(want, cols), key=lambda r: _key(tuple(r[i] for i in order)))
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _same(a, b, rel, abs_), f"column {c}: {a!r} != {b!r}\n got row {rg}\nwant row {rw}"
