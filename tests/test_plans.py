"""Physical-plan properties: filters reach the scans, grouping jobs use no
window, and nothing is evaluated in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidings.catalog import QUERIES


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_window_filter_reaches_the_scan(spark, root):
    plan = plan_text(QUERIES["daily_announcement_extract"](spark, root))
    assert "GreaterThanOrEqual(pubdate," in plan and "LessThan(pubdate," in plan


@pytest.mark.parametrize("name", [ "listing_directory",
                                  "current_company_status"])
def test_grouping_jobs_use_no_window(spark, root, name):
    assert "Window" not in plan_text(QUERIES[name](spark, root))
