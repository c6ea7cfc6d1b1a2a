"""Frame comparison used by the reference-SQL tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return float(v)
    if isinstance(v, (int, float, np.integer, np.floating, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else ((1, v) if isinstance(v, float) else (2, str(v))) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Same column names, same row multiset, numbers equal within tolerance, NULL equal to NULL."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _rows(actual)
    e = _rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    rounded = lambda rows: sorted(rows, key=lambda r: _sort_key(tuple(round(v, 6) if isinstance(v, float) and math.isfinite(v) else v for v in r)))
    a, e = rounded(a), rounded(e)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                same = (x == y) or (math.isfinite(x) and math.isfinite(y) and abs(x - y) <= atol + rtol * abs(y))
                assert same, f"row {i} column {c}: {x} != {y}\n{ra}\n{re_}"
            else:
                assert x == y, f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
