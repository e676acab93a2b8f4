"""Post ingestion and activity reports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pandas as pd

import brute
from tickerlens.sources import tables
from tickerlens import schemas


def test_read_posts_declares_schema(spark, sf001):
    assert tables.read_posts(spark, sf001).schema == schemas.POSTS
