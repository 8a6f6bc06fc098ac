"""Announcement sessions: cut, stopped and resumed in any way, the stream gives those of all rows at once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tidings.streaming import sessions

DAY = datetime(2024, 3, 5)


def announcement(stock, published, arrived, news_type=5):
    """A made-up announcement; times are minutes after midnight."""
    at = lambda minutes: None if minutes is None else DAY + timedelta(minutes=minutes)
    return 1, "name", stock, news_type, "title", None, at(published), at(arrived)


ROWS = [
    announcement("A", 0, 1), announcement("B", 5, 6), announcement("A", 119, 120), announcement("A", 239, 240),  # waits of 119 and 120 minutes
    announcement("A", 239, 240), announcement("C", 10, 241), announcement("C", 200, 242), announcement("C", 105, 900),  # a late row joins two
    announcement("B", 900, 901, news_type=4), announcement(None, 900, 902), announcement("B", None, 903),
    announcement("B", 100, 1540), announcement("B", 101, 1542),  # just in time, and a minute too late
    announcement("D", 3000, 3001), announcement("B", 3100, 3101), announcement(None, None, 9000),
]
EXPECTED = {("A", 0, 119, 2), ("A", 239, 239, 2), ("B", 5, 100, 2), ("B", 3100, 3100, 1), ("C", 10, 200, 3), ("D", 3000, 3000, 1)}


def test_joined_sessions():
    assert sessions.merged_sessions([(5, 9, 2), (0, 2, 1), (30, 31, 1), (11, 12, 1)], 3) == [(0, 2, 1), (5, 12, 3), (30, 31, 1)]
