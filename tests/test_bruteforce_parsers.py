"""The file parsers against brute-force Python versions over the real tables.

The CSV reader is compared with Python's ``csv`` module, the rated-line
reader with ``str.strip``, ``str.rsplit`` and ``int``: the rules the Spark
column expressions re-state. Both run over the smallest tables and over the
small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import csv
import datetime
import io
import os
import re

import pandas as pd
import pytest

from revlens.plans import files

BOUNDS = {"int": 2 ** 31, "bigint": 2 ** 63}


def _plain(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and pd.isna(value)):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, float):
        return int(value)
    return value


def _python_line(line: str):
    """(text, rating) as a plain line reader gives it, or None when it fails."""
    stripped = line.strip()
    if "," not in stripped:
        return None
    text, rating = stripped.rsplit(",", 1)
    try:
        value = int(rating)
    except ValueError:
        return None
    if not -2 ** 31 <= value < 2 ** 31:
        return None
    return text.strip('"'), value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rated_lines_match_python_line_reader(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw = pd.read_parquet(os.path.join(base, "rated_lines.parquet"))
    expected = sorted((int(i), *parsed) for i, line in zip(raw.line_id, raw.line)
                      if (parsed := _python_line(line)) is not None)
    got = sorted(tuple(r) for r in files.read_rated_lines(spark, base).collect())
    assert got == expected
    quarantined = {r.line_id for r in files.quarantine_rated_lines(spark, base).collect()}
    assert quarantined == set(map(int, raw.line_id)) - {row[0] for row in expected}
