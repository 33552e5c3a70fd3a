"""Monthly zip archives in a landing folder, read as numbered CSV lines.

Each archive is one ``binaryFile`` row; archives are spread over tasks and unpacked in parallel
by ``mapInArrow`` with the standard ``zipfile`` module, emitting bounded Arrow batches of lines,
so no archive's lines are ever held whole in Python and nothing passes through the driver.
Zip archives do not split, so parallelism is one task per archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("csv_member", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line_text", T.StringType()),
])

# Lines per Arrow batch handed back to Spark.
BATCH_LINES = 8192


def _unzip_batches(member_glob: str | None, batch_lines: int):
    """The per-partition function: self-contained, so executors need only the standard library
    and pyarrow."""

    def unzip(batches):
        import fnmatch
        import io
        import zipfile

        import pyarrow as pa

        out_schema = pa.schema([("archive", pa.string()), ("csv_member", pa.string()),
                                ("landed_at", pa.timestamp("us", tz="UTC")),
                                ("line_no", pa.int64()), ("line_text", pa.string())])

        def flush(buf):
            return pa.RecordBatch.from_pylist(buf, schema=out_schema)

        for batch in batches:
            about = batch.select(["path", "modificationTime"]).to_pylist()
            for row, content in zip(about, batch.column("content")):
                archive = row["path"].rsplit("/", 1)[-1]
                # Read in place: an archive may be large, and a copy would double it.
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                    names = [n for n in zf.namelist() if not n.endswith("/")]
                    if member_glob is not None:
                        names = [n for n in names if fnmatch.fnmatch(n, member_glob)]
                    if not names:
                        raise ValueError(f"{archive} has no member {member_glob or ''}".rstrip())
                    member = names[0]
                    buf = []
                    with zf.open(member) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8",
                                                newline="\n")
                        for no, line in enumerate(text, start=1):
                            buf.append({"archive": archive, "csv_member": member,
                                        "landed_at": row["modificationTime"], "line_no": no,
                                        "line_text": line[:-1] if line.endswith("\n") else line})
                            if len(buf) >= batch_lines:
                                yield flush(buf)
                                buf = []
                    if buf:
                        yield flush(buf)

    return unzip


def read_zipped_lines(spark: SparkSession, landing: str, member_glob: str | None = None,
                      batch_lines: int = BATCH_LINES) -> DataFrame:
    """``archive, csv_member, landed_at, line_no, line_text`` for every ``*.zip`` under
    ``landing`` (searched recursively): the lines of the archive's first CSV member, or of its
    first member matching ``member_glob``, numbered from 1, line ends removed (a CR before the
    LF is kept, as delivered). ``landed_at`` is the archive file's modification time. An archive
    without such a member, or with bytes that are not UTF-8, fails the job."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(landing)
             .select("path", "modificationTime", "content"))
    return files.mapInArrow(_unzip_batches(member_glob, batch_lines), LINES_SCHEMA)
