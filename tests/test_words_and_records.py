"""Word counts and run-record file jobs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from canopy.operators import words


def test_split_keeps_empty_words_and_other_whitespace(spark):
    # Made-up texts for the test.
    texts = spark.createDataFrame([("a  b\tc ",), (None,), ("A a",)], "text string")
    got = {r.word: r.n for r in words.count_words(texts).collect()}
    assert got == {"a": 2, "": 2, "b\tc": 1, "A": 1}


def _truncate_ms(rows, index):
    out = []
    for r in rows:
        r = list(r)
        ts = r[index]
        if isinstance(ts, str):
            r[index] = ts[:23]
        out.append(tuple(r))
    return sorted(out, key=repr)
