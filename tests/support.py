"""Test helpers: the test-data folder, DuckDB queries over the raw tables and
row-by-row comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import numbers
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "farm_output", "sensor_frames", "log_dumps", "lab_strengths", "dev_projects", "fund_investors",
    "mail_messages", "meeting_transcripts", "products", "catalog_changes", "shop_users", "shop_orders",
    "events", "embeddings", "conversations",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if v.__class__.__name__ == "Decimal":
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_plain(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _order_key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, numbers.Real) and not isinstance(v, (bool, np.bool_)):
        return (1, round(float(v), 9))
    return (2, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Same columns, same rows as a multiset (floats within tolerance).  Rows
    are lined up by ``keys`` and then by every column, so repeated or null
    keys still compare row by row."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    order = [actual.columns.get_loc(k) for k in keys] + list(range(len(actual.columns)))

    def rows(df: pd.DataFrame) -> list[tuple]:
        return sorted(df.itertuples(index=False, name=None), key=lambda r: tuple(_order_key(r[i]) for i in order))

    columns = list(actual.columns)
    for i, (ra, re_) in enumerate(zip(rows(actual), rows(expected))):
        for c, x, y in zip(columns, ra, re_):
            xn, yn = _is_null(x), _is_null(y)
            if xn or yn:
                assert xn == yn, f"column {c} row {i}: {x!r} vs {y!r}\n{dict(zip(columns, ra))}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    f"column {c} row {i}: {x!r} vs {y!r}\n{dict(zip(columns, ra))}"
                )
            else:
                assert x == y, f"column {c} row {i}: {x!r} vs {y!r}\n{dict(zip(columns, ra))}"
