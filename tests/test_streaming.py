"""Streaming jobs end where the batch queries are, however deliveries and events arrive, and
runs that find nothing new, restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from tarmac.operators.deliveries import published_lines
from tarmac.plans import events
from tarmac.sources.tables import flight_lines

from compare import normalise


def rows(df, columns):
    return normalise([tuple(r) for r in df.select(*columns).collect()])


@pytest.fixture()
def work():
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    return {n: os.path.join(root, n) for n in ("landing", "out", "ckpt", "status")}


def _waves(spark, folder):
    """The lines of all deliveries in two waves of files, dealt out without regard to deliveries."""
    lines = flight_lines(spark, folder)
    first = F.pmod(F.xxhash64("archive", "landed_at", "line_no"), F.lit(3)) == 0
    return [lines.where(w).repartition(5, "line_no") for w in (first, ~first)]


def _event_waves(df):
    tagged = df.withColumn("_w", F.rand(3) < 0.5)
    return [tagged.filter(F.col("_w") == flag).drop("_w").repartition(4) for flag in (True, False)]


def test_lines_to_publish_are_shuffled_once(spark, small, work):
    lines = flight_lines(spark, small)
    got = published_lines(lines, gather=True)
    tasks = got.select("archive", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r["archive"] for r in tasks}) > 0
    assert rows(got, got.columns) == rows(published_lines(lines), got.columns)
    # The text of a line crosses a shuffle once: on its way to the task of its archive.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(archive#" in plan and not re.search(r"hashpartitioning\([^)]*line_no", plan)
