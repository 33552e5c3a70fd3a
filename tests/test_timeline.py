"""Timeline operators against plain Python over all pairs of rows, and airport versions whose
validity ends too early. The flights are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F
from tarmac.plans.flights import airport_version_validity
from tarmac.plans.reference_sql import STATEMENTS

from compare import assert_same, duckdb_over

START = datetime(2015, 3, 1, 20, tzinfo=timezone.utc)


def test_airport_versions_that_ended_before_the_flight(spark, small, tmp_path):
    for name in os.listdir(small):
        if name != "airport_lines.parquet":
            os.symlink(os.path.join(small, name), tmp_path / name)
    lines = spark.read.parquet(os.path.join(small, "airport_lines.parquet"))
    early = F.regexp_replace("line_text", r",2016-\d\d-\d\d,", ",2015-06-30,")
    lines.withColumn("line_text", early).toPandas().to_parquet(tmp_path / "airport_lines.parquet")
    found = airport_version_validity(spark, str(tmp_path))
    assert found.count() > 0
    assert_same(found, duckdb_over(str(tmp_path)), STATEMENTS["airport_version_validity"])
