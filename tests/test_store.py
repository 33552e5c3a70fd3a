"""The raw store: publications replace archives all at once, and months find their archives."""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from tarmac.sources.archives import _unzip_batches

from compare import normalise


def rows(df, columns=None):
    return normalise([tuple(r) for r in df.select(*(columns or df.columns)).collect()])


@pytest.fixture()
def path():
    return os.path.join(tempfile.mkdtemp(prefix="tarmac-store-"), "raw")


def test_an_archive_is_read_without_a_copy_of_it():
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:  # not compressed, so the archive is as large as its lines
        archive.writestr("a.csv", f"{'x' * 999}\n" * 20_000)
    given = pa.RecordBatch.from_pylist([{"path": "file:/landing/a.zip", "modificationTime": datetime(2015, 2, 3),
                                         "content": content.getvalue()}])
    tracemalloc.start()
    try:
        lines = sum(batch.num_rows for batch in _unzip_batches(None, 100)(iter([given])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lines == 20_000
    assert peak < len(content.getvalue()) / 2
