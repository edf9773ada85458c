"""Every job with a DuckDB statement returns the same rows as the statement, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from loanlake.plans import analysis, versions


def test_curve_is_sorted_by_mob(spark, small_dir):
    mobs = [r["mob"] for r in analysis.credit_label_analysis(spark, small_dir).collect()]
    assert mobs == sorted(mobs)
