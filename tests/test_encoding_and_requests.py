"""Encoding without a column per value, and the feature table of scoring requests, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from riskframe.functions.columns import dedupe_names, sanitize_name
from riskframe.plans import cleaning
from riskframe.plans.features import SERVED_FEATURES


def plain_numbers(train: list[dict], rows: list[dict], text: list[str], columns: list[str]) -> dict:
    """(key, feature) -> value, encoded column by column."""
    codes, wide = {}, []
    for c in text:
        values = {r[c] for r in train}
        ordered = sorted(v for v in values if v is not None) + [None] * (None in values)
        if len(ordered) <= 2:
            codes |= {(c, v): i for i, v in enumerate(ordered)}
        else:
            wide += [(c, v) for v in ordered if v is not None]
    names = dict(zip(wide, dedupe_names([sanitize_name(f"{c}_{v}") for c, v in wide], taken=columns)))
    out = {}
    for r in rows:
        for c in columns:
            v = r.get(c)
            if c in ("SK_ID_CURR", "TARGET"):
                continue
            if c not in text:
                if v is not None and not math.isnan(v):
                    out[r["SK_ID_CURR"], c] = float(v)
            elif (c, v) in codes:
                out[r["SK_ID_CURR"], c] = float(codes[c, v])
            elif (c, v) in names:
                out[r["SK_ID_CURR"], names[c, v]] = 1.0
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_numeric_matrix_equals_encoding_column_by_column(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = (spark.read.parquet(f"{data_dir}/application_{t}.parquet") for t in ("train", "test"))
    text = [name for name, kind in train.dtypes if kind == "string"]
    labelled = [r.asDict() for r in train.collect()]
    expected = plain_numbers(labelled, labelled + [r.asDict() for r in test.collect()], text, train.columns)
    found = cleaning.numeric_matrix(spark, data_dir).collect()
    assert {(r["SK_ID_CURR"], r["feature"]): r["value"] for r in found} == expected and len(found) == len(expected)
